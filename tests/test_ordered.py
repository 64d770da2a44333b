import random

import numpy as np
import pytest

from credrisk.operators.ordered import exact_quantiles


def test_quantiles_of_many_values_match_numpy(spark):
    rng = random.Random(1)
    rows = [("spread", rng.gauss(0, 1)) for _ in range(30_000)] + [("few", float(rng.randrange(3))) for _ in range(20_000)]
    rows += [("small", float(k)) for k in range(4)] + [("spread", None), ("empty", None)]
    df = spark.createDataFrame(rows, "name string, value double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    for part, groups in ((df, ["name"]), (df.where("name = 'spread'").drop("name"), [])):
        got = exact_quantiles(part, "value", probs, groups, whole_below=1000).collect()
        values = {name: [v for n, v in rows if n == name and v is not None] for name in (("spread", "few", "small") if groups else ("spread",))}
        assert len(got) == len(values) * len(probs)
        for r in got:
            mine = values[r["name"] if groups else "spread"]
            assert r["n"] == len(mine) and r["q"] == pytest.approx(np.quantile(mine, r["p"]), abs=1e-12)


def test_only_values_near_a_quantile_are_counted_one_by_one(spark):
    from credrisk.operators import ordered

    values = spark.range(50_000).selectExpr("CAST(id AS double) AS _v")
    low, high = ordered._quantile_ranges(values, [0.5], [], 1000).select("_low", "_high").first()
    assert low[0] <= 24_999 and high[0] >= 25_000 and high[0] - low[0] < 100


def test_quantiles_without_values_are_null(spark):
    got = exact_quantiles(spark.createDataFrame([(None,)], "value double"), "value", [0.5]).collect()
    assert [tuple(r) for r in got] == [(0.5, 0, None)]
