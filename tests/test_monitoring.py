"""Live monitoring and calibration against plain computations on the same decisions."""

import numpy as np
import pandas as pd
import pytest

from credrisk.operators import vintages
from credrisk.operators.calibration import fit_calibration, with_calibration
from credrisk.operators.drift import category_drift, number_drift
from credrisk.operators.metrics import roc_auc
from credrisk.plans import intake, scoring


def pair_auc(p, y):
    late, paid = p[y == 1].to_numpy(), p[y == 0].to_numpy()
    if not len(late) or not len(paid):
        return None
    return ((late[:, None] > paid).mean() + 0.5 * (late[:, None] == paid).mean())


@pytest.fixture(scope="module")
def live(spark, sf0001):
    """First valid deliveries with their decision and newest known outcome, put together in pandas."""
    requests = intake.parse_score_requests(spark, sf0001).toPandas()
    requests["valid"] = requests.pop("errors").map(len) == 0
    decided = scoring.score_requests_batch(spark, sf0001).toPandas().drop_duplicates(["request_id", "received_at"])
    first = requests.sort_values("received_at").drop_duplicates("request_id")
    first = first[first["valid"]].merge(decided, on=["request_id", "received_at"])
    outcomes = pd.read_parquet(f"{sf0001}/request_outcomes.parquet").dropna(subset=["default_flg"])
    newest = outcomes.sort_values("reported_at").drop_duplicates("request_id", keep="last")
    return first.merge(newest[["request_id", "default_flg"]], on="request_id", how="left")


def same(got, want):
    return got == pytest.approx(want) if want is not None and not pd.isna(want) else got is None


def test_drift_without_rows_is_null(spark):
    df = spark.createDataFrame([(1, "a"), (None, None)], "n int, c string")
    for found in (number_drift(df, df.limit(0), ["n"]), category_drift(df.limit(0), df, ["c"])):
        assert [tuple(r)[1:] for r in found.collect()] == [(None, None)]
    assert number_drift(df, df, ["n"]).first()["drift"] == 0.0


def test_auc_per_group_counts_ties_half(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"g": rng.integers(0, 5, 2000), "p": rng.integers(0, 30, 2000) / 30, "y": rng.integers(0, 2, 2000)})
    rows.loc[rows["g"] == 4, "y"] = 1
    got = {r["g"]: r["auc"] for r in roc_auc(spark.createDataFrame(rows), "p", "y", ["g"]).collect()}
    for g, own in rows.groupby("g"):
        assert same(got[g], pair_auc(own["p"], own["y"]))


def plain_steps(p, y):
    """Pool neighbours until the default rates rise: (from, to, rows, defaults) per step."""
    steps = []
    for value in sorted(set(p)):
        own = [b for a, b in zip(p, y) if a == value]
        steps.append((value, value, len(own), sum(own)))
        while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
            last, before = steps.pop(), steps.pop()
            steps.append((before[0], last[1], before[2] + last[2], before[3] + last[3]))
    return steps


@pytest.mark.parametrize("distinct", [5, 40, 100_000])
def test_calibration_is_the_best_rising_step_function(spark, distinct):
    rng = np.random.default_rng(distinct)
    p = (rng.integers(0, distinct, 3000) / distinct).tolist()
    y = [int(rng.random() < 0.3 * x) for x in p]
    scored = spark.createDataFrame(list(zip(p, y)) + [(p[0], None)], "probability_default double, default_flg int").repartition(7)
    curve, steps = fit_calibration(scored)
    got = [tuple(r) for r in steps.orderBy("step").collect()]
    assert [r[1:5] for r in got] == plain_steps(p, y)
    assert [r[0] for r in got] == list(range(1, len(got) + 1)) and all(r[5] == r[4] / r[3] for r in got)
    # The saved curve gives each observed probability the rate of its step.
    fitted = with_calibration(scored, curve).select("probability_default", "calibrated").distinct().collect()
    for value, rate in fitted:
        assert rate == pytest.approx(next(r[5] for r in got if r[1] <= value <= r[2]))


def test_a_correction_changes_only_later_ages(spark):
    requests = spark.sql("SELECT id AS request_id, timestamp'2025-03-03 00:00:00Z' AS received_at FROM range(3)")
    outcomes = spark.sql("""SELECT * FROM VALUES
        (0L, timestamp'2025-04-02 00:00:00Z', 1), (0L, timestamp'2025-05-10 00:00:00Z', 0), (1L, timestamp'2025-04-02 00:00:01Z', 1),
        (1L, timestamp'2025-04-20 00:00:00Z', NULL), (9L, timestamp'2025-07-08 00:00:00Z', 1), (NULL, NULL, 1)
        AS t(request_id, reported_at, default_flg)""")
    got = [tuple(r)[1:5] for r in vintages.default_vintages(requests, outcomes).orderBy("months").collect()]
    assert got == [(1, 3, 1, 1), (2, 3, 2, 2), (3, 3, 2, 1), (4, 3, 2, 1)]
    assert vintages.default_vintages(requests, outcomes.limit(0)).count() == 0
