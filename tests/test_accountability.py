"""Decline reasons, the fairness audit and retraining against plain computations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from credrisk.operators.sampling import latest_split
from credrisk.plans import accountability, scoring, training


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return training.served_model(spark, sf0001)


def test_a_model_without_training_means_gives_no_reasons(model):
    encoder, classifier = model.stages
    state = encoder.encoder_state()
    state.slot_means = []
    bare = type(model)([type(encoder)(state=state.to_json(), outputCol=encoder.getOrDefault("outputCol")), classifier])
    with pytest.raises(ValueError, match="train it again"):
        accountability.contributions(bare)


def test_fairness_audit_matches_a_plain_computation(spark, sf0001, model):
    apps = scoring.decide(model, scoring.read_applications(spark, sf0001)).select("id", "gender_cd", "age", "approved").toPandas()
    test = training.split_rows(spark, sf0001, extra=["gender_cd"]).where("split = 'test' AND default_flg = 0")
    repaid = scoring.decide(model, test).select("gender_cd", "age", "approved").toPandas()
    got = {(r["attribute"], r["value"]): r for r in accountability.approval_fairness_audit(spark, sf0001).collect()}
    seen = 0
    for name, group in (("gender_cd", lambda d: d["gender_cd"]), ("age", lambda d: (d["age"] // 10 * 10).map(lambda v: None if v != v else str(int(v))))):
        known, paid = apps[group(apps).notna()], repaid[group(repaid).notna()]
        for value, rows in known.groupby(group(known)):
            r, others, own = got[name, value], known.drop(rows.index)["approved"], paid[group(paid) == value]["approved"]
            assert (r["n"], r["n_repaid"]) == (len(rows), len(own))
            assert r["approved_share"] == pytest.approx(rows["approved"].mean())
            assert r["approval_ratio"] == (pytest.approx(rows["approved"].mean() / others.mean()) if others.any() else None)
            assert r["wrongly_declined_share"] == (pytest.approx(1 - own.mean()) if len(own) else None)
            seen += 1
    assert seen == len(got) > 4
    assert got["gender_cd", "F"]["approval_ratio"] * got["gender_cd", "M"]["approval_ratio"] == pytest.approx(1)


def test_extra_columns_leave_the_split_alone(spark, sf0001):
    plain, wider = (training.split_rows(spark, sf0001, extra=e).select("_rk", "split") for e in ([], ["gender_cd"]))
    assert plain.exceptAll(wider).count() == 0 == wider.exceptAll(plain).count()


@pytest.mark.parametrize("n, moments", [(0, 1), (1, 1), (9, 1), (500, 4), (501, 10_000)])
def test_the_latest_fifth_is_exact_with_equal_times(spark, n, moments):
    rng = np.random.default_rng(n)
    rows = [(int(k), int(t)) for k, t in zip(rng.permutation(n) + (1 << 60), rng.integers(0, moments, n))]
    df = spark.createDataFrame(rows, "key long, t long").select("key", F.timestamp_micros("t").alias("at"))
    got = {r["key"] for r in latest_split(df, "at", "key").where("split = 'test'").collect()}
    assert got == {k for k, _ in sorted(rows, key=lambda r: (r[1], r[0]))[n - math.ceil(n / 5):]}
