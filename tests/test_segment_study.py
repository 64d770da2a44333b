import pytest

from credrisk.plans import segment_study as s
from tests.oracle import assert_matches

CASES = [
    (s.base_default_rate, s.BASE_DEFAULT_RATE_SQL),
    (s.rule_evaluation, s.RULE_EVALUATION_SQL),
    (s.segment_risk_report, s.SEGMENT_RISK_SUMMARY_SQL),
    (s.rule_approved_applications, s.RULE_APPROVED_SQL),
    (s.default_rate_by_segment, s.DEFAULT_RATE_BY_SEGMENT_SQL),
    (s.safest_enquiry_segments, s.SAFEST_ENQUIRY_SEGMENTS_SQL),
    (s.score_quintile_edges, s.SCORE_QUINTILE_EDGES_SQL),
    (s.default_rate_by_score_bin, s.DEFAULT_RATE_BY_SCORE_BIN_SQL),
    (s.rule_threshold_sweep, s.RULE_THRESHOLD_SWEEP_SQL),
    (s.default_rate_crosstab, s.DEFAULT_RATE_CROSSTAB_SQL),
    (s.default_rate_by_application_month, s.DEFAULT_RATE_BY_APPLICATION_MONTH_SQL),
    (s.score_bki_auc, s.SCORE_BKI_AUC_SQL),
    (s.approval_rule_search, s.APPROVAL_RULE_SEARCH_SQL),
    (s.rule_f1, s.RULE_F1_SQL),
    (s.rule_classification_report, s.RULE_CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


def test_approx_quintiles_within_error(spark, sf001):
    rows = s.analysis_table(spark, sf001).select("Score_bki").toPandas()["Score_bki"]
    n = len(rows)
    got = s.approx_score_quintiles(spark, sf001).orderBy("p").collect()
    assert [r["p"] for r in got] == [0.2, 0.4, 0.6, 0.8]
    edges = [r["edge"] for r in got]
    assert edges == sorted(edges)
    for r in got:
        p, e = r["p"], r["edge"]
        assert e in set(rows)
        assert (rows <= e).sum() >= (p - 0.01) * n
        assert (rows >= e).sum() >= (1 - p - 0.01) * n


def test_quantile_edge_cases(spark):
    from credrisk.operators.segments import default_rate_by_bin, quantile_edges

    df = spark.createDataFrame([(float(x), 0) for x in [1, 1, 1, 1, 1, 2, 3, 4, 5]], "Score_bki double, default_flg int")
    assert quantile_edges(df, "Score_bki", 4) == [1.0, 3.0, 5.0]
    bins = default_rate_by_bin(df, "Score_bki", 4).orderBy("bin").collect()
    assert [r["n"] for r in bins] == [7, 2]
    df2 = spark.createDataFrame([(float(x), 0) for x in [1, 1, 1, 1, 2, 3]], "Score_bki double, default_flg int")
    assert quantile_edges(df2, "Score_bki", 5) == [1.0, 2.0, 3.0]
    assert [r["n"] for r in default_rate_by_bin(df2, "Score_bki", 5).orderBy("bin").collect()] == [5, 1]


def test_rule_bounds_are_inclusive(spark):
    from credrisk.operators.segments import rule_evaluation

    df = spark.createDataFrame([(-1.7, 0, 3, 50, 1), (-1.69, 0, 3, 50, 0)],
                               "Score_bki double, appl_rej_cnt int, out_request_cnt int, region_rating int, default_flg int")
    r = rule_evaluation(df).first()
    assert (r["n_rows"], r["n_pass"], r["pass_default_rate"]) == (2, 1, 1.0)
    none = rule_evaluation(df.where("Score_bki > 0")).first()
    assert none["n_pass"] == 0 and none["pass_default_rate"] is None


def test_auc_with_ties(spark):
    from credrisk.operators.metrics import roc_auc

    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert roc_auc(df, "s", "y").first()["auc"] == pytest.approx(0.875)
