import pytest

from credrisk.plans import profile_study as p
from tests.oracle import assert_matches

CASES = [
    (p.join_application_labels, p.JOIN_APPLICATION_LABELS_SQL),
    (p.modelling_table, p.MODELLING_TABLE_REFERENCE_SQL),
    (p.column_info, p.COLUMN_INFO_SQL),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL),
    (p.duplicate_count, p.DUPLICATE_COUNT_SQL),
    (p.null_counts, p.NULL_COUNTS_SQL),
    (p.missing_ranking, p.MISSING_RANKING_SQL),
    (p.cardinality, p.CARDINALITY_SQL),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL),
    (p.label_correlation_ranking, p.LABEL_CORRELATION_RANKING_SQL),
    (p.class_balance, p.CLASS_BALANCE_SQL),
    (p.preview_rows, p.PREVIEW_ROWS_SQL),
    (p.table_shape_by_step, p.TABLE_SHAPE_BY_STEP_SQL),
    (p.label_join_audit, p.LABEL_JOIN_AUDIT_SQL),
    (p.data_profile_report, p.DATA_PROFILE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


def test_infer_feature_roles(spark, sf0001):
    rows = {r["column"]: r for r in p.infer_feature_roles(spark, sf0001).collect()}
    assert len(rows) == 15
    assert rows["home_address_cd"]["role"] == "numeric"
    assert rows["education_cd"]["role"] == "categorical"
    assert rows["education_cd"]["position"] == 1 and rows["Air_flg"]["position"] == 15


def test_describe_edge_cases(spark):
    from credrisk.operators.profiling import correlation_matrix, describe_numeric, duplicate_count

    df = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, 5), (10.0, 5), (None, 5)], "x double, c int")
    r = describe_numeric(df, ["x"]).first()
    assert r["count"] == 4
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    corr = {(x["a"], x["b"]): x["r"] for x in correlation_matrix(df.dropna(), ["x", "c"]).collect()}
    assert corr[("x", "c")] is None and corr[("c", "c")] is None and corr[("x", "x")] == 1.0
    same = spark.createDataFrame([(1, "a")] * 3, "a int, b string")
    assert duplicate_count(same).first()["duplicate_rows"] == 2
