import numpy as np
import pytest

from credrisk.operators.features import encoded_array, fit_encoder
from credrisk.operators.sampling import stratified_folds, stratified_split, holdout_quotas
from credrisk.plans import feature_study as fs
from tests.oracle import assert_matches

CASES = [
    (fs.impute_median_values, fs.IMPUTE_MEDIAN_VALUES_SQL),
    (fs.impute_mode_values, fs.IMPUTE_MODE_VALUES_SQL),
    (fs.standard_scale, fs.STANDARD_SCALE_SQL),
    (fs.one_hot_levels, fs.ONE_HOT_LEVELS_SQL),
    (fs.feature_names, fs.FEATURE_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


def test_encoder_edge_cases(spark):
    train = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, None)], "x double, c string")
    state = fit_encoder(train, ["x"], ["c"])
    assert state.medians["x"] == 2.5 and state.levels["c"] == ["a", "b"] and state.modes["c"] == "b"
    assert state.means["x"] == pytest.approx(4.0) and state.stds["x"] == pytest.approx(3.535534, abs=1e-6)
    apply = spark.createDataFrame([(None, "a"), (4.0, "b"), (4.0, "z"), (float("nan"), None)], "x double, c string")
    rows = [r[0] for r in apply.select(encoded_array(state)).collect()]
    assert rows[0][1:] == [1.0, 0.0] and rows[1][1:] == [0.0, 1.0] and rows[2][1:] == [0.0, 0.0]
    assert rows[3][1:] == [0.0, 1.0]
    assert rows[0][0] == pytest.approx((2.5 - 4.0) / 3.5355339)
    const = fit_encoder(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"], [])
    assert const.scale("x") == 1.0


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert fit_encoder(df, [], ["c"]).modes["c"] == "a"


def test_quotas_by_largest_remainder():
    assert holdout_quotas({0: 90, 1: 10}, 0.2) == {0: 18, 1: 2}
    assert holdout_quotas({0: 7, 1: 4}, 0.2) == {0: 2, 1: 1}
    assert holdout_quotas({0: 5, 1: 5}, 0.1) == {0: 0, 1: 1}


def test_split_and_folds_are_exact_and_repeatable(spark):
    rows = [(i, 1 if i < 10 else 0) for i in range(100)] + [(5, 1), (5, 1)]
    df = spark.createDataFrame(rows, "id long, default_flg int")
    split = stratified_split(df, "default_flg", 0.2, seed=3)
    counts = {(r["default_flg"], r["split"]): r["n"] for r in split.groupBy("default_flg", "split").count()
              .withColumnRenamed("count", "n").collect()}
    quotas = holdout_quotas({0: 90, 1: 12}, 0.2)
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    assert split.count() == len(rows)
    again = stratified_split(df.repartition(7), "default_flg", 0.2, seed=3)
    assert sorted(split.collect()) == sorted(again.collect())
    folds = stratified_folds(df, "default_flg", 5, seed=3)
    per = folds.groupBy("default_flg", "fold").count().collect()
    for r in per:
        n_c = 90 if r["default_flg"] == 0 else 12
        assert r["count"] in (n_c // 5, -(-n_c // 5))


def test_split_of_training_table(spark, sf001):
    out = fs.stratified_split(spark, sf001).toPandas()
    n = len(out)
    assert (out["split"] == "test").sum() == -(-n // 5)
    for c, grp in out.groupby("default_flg"):
        assert abs((grp["split"] == "test").sum() - len(grp) / 5) < 1


def test_pca_matches_numpy(spark, sf0001):
    enc = fs.encode_features(spark, sf0001).toPandas()
    x = np.stack(enc["features"].to_numpy())
    proj = fs.pca_projection(spark, sf0001).toPandas()
    assert len(proj) == len(x)
    cov = np.cov(x, rowvar=False)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert abs(proj["pc1"].mean()) < 1e-9 and abs(proj["pc2"].mean()) < 1e-9
    assert proj["pc1"].var() == pytest.approx(vals[0], rel=1e-6)
    assert proj["pc2"].var() == pytest.approx(vals[1], rel=1e-6)


def test_balanced_table_keeps_every_row_and_evens_the_classes(spark, sf0001):
    before = fs.encode_features(spark, sf0001).toPandas()
    after = fs.smote_balance(spark, sf0001).toPandas()
    assert sorted(after.loc[~after["synthetic"], "id"]) == sorted(before["id"])
    assert after["default_flg"].value_counts().nunique() == 1
    assert after.loc[after["synthetic"], "id"].isna().all()


def test_balanced_projection_is_centred_on_even_classes(spark, sf0001):
    rows = fs.pca_balanced_projection(spark, sf0001).toPandas()
    assert rows["default_flg"].value_counts().nunique() == 1
    assert abs(rows["pc1"].mean()) < 1e-9 and abs(rows["pc2"].mean()) < 1e-9
    assert rows["pc1"].var() >= rows["pc2"].var() > 0
