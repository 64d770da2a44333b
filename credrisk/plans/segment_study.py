"""Segment-risk study: default rates by segment and bin, and the approval rule.

Every job reads ``application_info`` and ``default_flg`` under ``base_dir``,
joins them on ``id`` and keeps complete labelled rows (NaN counts as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.operators import metrics, rule_search, segments
from credrisk.operators.cleaning import analysis_rows, join_labels
from credrisk.plans.reference_sql import ANALYSIS_ROWS_SQL as _ROWS
from credrisk.plans.reference_sql import RULE_SQL as _RULE
from credrisk.schema import LABEL
from credrisk.session import new_output_dir
from credrisk.sources.tables import read_applications, read_labels


def analysis_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete labelled applications: the join without rows holding a null in any of 20 columns."""
    return analysis_rows(join_labels(read_applications(spark, base_dir), read_labels(spark, base_dir)))


def base_default_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall default rate of complete labelled applications."""
    return segments.base_default_rate(analysis_table(spark, base_dir))


def rule_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass share of the approval rule, the default rate of those passing, and the base rate."""
    return segments.rule_evaluation(analysis_table(spark, base_dir))


def rule_approved_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete labelled applications that pass the approval rule."""
    return segments.rule_approved(analysis_table(spark, base_dir))


def approval_rule_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thresholds of the approval rule that no others beat on both approvals and default rate."""
    rows = analysis_table(spark, base_dir).select("Score_bki", "appl_rej_cnt", "out_request_cnt", "region_rating", LABEL).checkpoint()
    best = rule_search.unbeaten(rule_search.rule_outcomes(rows))
    return best.select("max_score", "max_rejections", "max_enquiries", "min_region", "n_pass",
                       (F.col("n_pass") / F.lit(max(1, rows.count()))).alias("pass_share"), "default_rate")


def default_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per value of past rejections, enquiries and region rating, lowest first."""
    return segments.default_rate_by(analysis_table(spark, base_dir))


def safest_enquiry_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten enquiry counts with the lowest default rate."""
    return segments.safest_segments(analysis_table(spark, base_dir)).select(
        "out_request_cnt", "n", "default_rate", "rank")


def score_quintile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right-closed Score_bki quintile bins with repeated edges merged."""
    return segments.quantile_bins(analysis_table(spark, base_dir).select("Score_bki", LABEL).checkpoint(), "Score_bki", 5)


def default_rate_by_score_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and default rate per Score_bki quintile bin."""
    return segments.default_rate_by_bin(analysis_table(spark, base_dir).select("Score_bki", LABEL).checkpoint(), "Score_bki", 5)


def approx_score_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based Score_bki quintile edges for very large tables."""
    return segments.approx_quantile_edges(analysis_table(spark, base_dir), "Score_bki")


def rule_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass share and default rate of the rule for Score_bki cut-offs -3.0 .. -0.5."""
    return segments.rule_threshold_sweep(analysis_table(spark, base_dir))


def default_rate_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per (past rejections, region rating) pair."""
    return segments.default_rate_crosstab(analysis_table(spark, base_dir))


def default_rate_by_application_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per calendar month of application."""
    return segments.default_rate_by_month(analysis_table(spark, base_dir))


def score_bki_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well Score_bki alone ranks defaulters (higher score = riskier)."""
    return metrics.roc_auc(analysis_table(spark, base_dir), "Score_bki", "default_flg")


def rule_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and class-1 F1 of the rule used as a default classifier."""
    preds = segments.rule_predictions(analysis_table(spark, base_dir))
    return metrics.f1_from_counts(metrics.confusion_counts(preds, "default_flg", "prediction"))


def rule_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the rule as a classifier."""
    preds = segments.rule_predictions(analysis_table(spark, base_dir))
    return metrics.classification_report(preds, "default_flg", "prediction")


def segment_risk_study(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """All parts of the study: summary, rate by segment, safest enquiries, rate by score bin."""
    rows = rows if rows is not None else analysis_table(spark, base_dir)
    ev = segments.rule_evaluation(rows)
    summary = ev.select("n_rows", "base_default_rate", "n_pass", "pass_share", "pass_default_rate")
    return {
        "summary": summary,
        "by_segment": segments.default_rate_by(rows, ["appl_rej_cnt", "region_rating"]),
        "safest_enquiries": segments.safest_segments(rows),
        "by_score_bin": segments.default_rate_by_bin(rows, "Score_bki", 5),
    }


def segment_risk_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study's one-row summary; every part is also written as Parquet to ``out_dir``
    (default: a new folder below ``reports/segment_risk_report`` in the shared folder)."""
    target = (out_dir or new_output_dir(spark, "reports", "segment_risk_report")).rstrip("/")
    # The parts share one scan and join; keep the rows while the parts are written.
    rows = analysis_table(spark, base_dir).persist()
    for name, df in segment_risk_study(spark, base_dir, rows).items():
        df.write.parquet(f"{target}/{name}")
    rows.unpersist()
    return spark.read.parquet(f"{target}/summary")


# Reference SQL (DuckDB) stating what the jobs above return.

BASE_DEFAULT_RATE_SQL = f"SELECT count(*) AS n_rows, avg(default_flg) AS default_rate FROM ({_ROWS})"

RULE_EVALUATION_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_RULE}) AS n_pass,
       count(*) FILTER (WHERE {_RULE}) / count(*) AS pass_share,
       avg(CASE WHEN {_RULE} THEN default_flg END) AS pass_default_rate,
       avg(default_flg) AS base_default_rate
FROM ({_ROWS})"""

SEGMENT_RISK_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, avg(default_flg) AS base_default_rate, count(*) FILTER (WHERE {_RULE}) AS n_pass,
       count(*) FILTER (WHERE {_RULE}) / count(*) AS pass_share,
       avg(CASE WHEN {_RULE} THEN default_flg END) AS pass_default_rate
FROM ({_ROWS})"""

RULE_APPROVED_SQL = f"""
SELECT id, Score_bki, appl_rej_cnt, out_request_cnt, region_rating, default_flg FROM ({_ROWS}) WHERE {_RULE}"""

DEFAULT_RATE_BY_SEGMENT_SQL = f"""
WITH r AS ({_ROWS}),
g AS (SELECT 'appl_rej_cnt' AS feature, appl_rej_cnt AS value, count(*) AS n, avg(default_flg) AS default_rate FROM r GROUP BY 2
      UNION ALL SELECT 'out_request_cnt', out_request_cnt, count(*), avg(default_flg) FROM r GROUP BY 2
      UNION ALL SELECT 'region_rating', region_rating, count(*), avg(default_flg) FROM r GROUP BY 2)
SELECT feature, value, n, default_rate,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY default_rate, value) AS INTEGER) AS rank FROM g"""

SAFEST_ENQUIRY_SEGMENTS_SQL = f"""
WITH g AS (SELECT out_request_cnt, count(*) AS n, avg(default_flg) AS default_rate FROM ({_ROWS}) GROUP BY 1)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY default_rate, out_request_cnt) AS INTEGER) AS rank FROM g)
WHERE rank <= 10"""

_EDGES = f"""
WITH r AS ({_ROWS}),
e AS (SELECT unnest(quantile_cont(Score_bki, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS edge FROM r),
d AS (SELECT DISTINCT edge FROM e),
b AS (SELECT CAST(row_number() OVER (ORDER BY edge) AS INTEGER) - 1 AS bin, lag(edge) OVER (ORDER BY edge) AS lower,
             edge AS upper FROM d)"""

SCORE_QUINTILE_EDGES_SQL = _EDGES + "\nSELECT bin, lower, upper FROM b WHERE bin >= 1"

DEFAULT_RATE_BY_SCORE_BIN_SQL = _EDGES + f"""
SELECT b.bin, b.lower, b.upper, count(r.default_flg) AS n, avg(r.default_flg) AS default_rate
FROM b LEFT JOIN r ON (r.Score_bki > b.lower OR (b.bin = 1 AND r.Score_bki = b.lower)) AND r.Score_bki <= b.upper
WHERE b.bin >= 1 GROUP BY 1, 2, 3"""

RULE_THRESHOLD_SWEEP_SQL = f"""
WITH r AS ({_ROWS}), t AS (SELECT k / 10.0 AS threshold FROM range(-30, -4) s(k))
SELECT t.threshold, count(r.id) AS n_pass, count(r.id) / (SELECT count(*) FROM r) AS pass_share,
       avg(r.default_flg) AS pass_default_rate
FROM t LEFT JOIN r ON r.Score_bki <= t.threshold AND r.appl_rej_cnt = 0 AND r.out_request_cnt <= 3
                    AND r.region_rating >= 50
GROUP BY 1"""

DEFAULT_RATE_CROSSTAB_SQL = f"""
SELECT appl_rej_cnt, region_rating, count(*) AS n, avg(default_flg) AS default_rate FROM ({_ROWS}) GROUP BY 1, 2"""

DEFAULT_RATE_BY_APPLICATION_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', application_dt) AS DATE) AS month, count(*) AS n, avg(default_flg) AS default_rate
FROM ({_ROWS}) GROUP BY 1"""

SCORE_BKI_AUC_SQL = f"""
WITH r AS ({_ROWS}),
p AS (SELECT Score_bki AS s FROM r WHERE default_flg = 1), n AS (SELECT Score_bki AS s FROM r WHERE default_flg = 0)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg,
       (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM p, n)
         / nullif((SELECT count(*) FROM p) * (SELECT count(*) FROM n), 0) AS auc"""

RULE_F1_SQL = f"""
WITH r AS (SELECT default_flg AS y, CASE WHEN {_RULE} THEN 0 ELSE 1 END AS p FROM ({_ROWS})),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM r)
SELECT tp, fp, fn, tn, coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM c"""

RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH r AS (SELECT default_flg AS y, CASE WHEN {_RULE} THEN 0 ELSE 1 END AS p FROM ({_ROWS})),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM r),
m AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0,
             coalesce((tp + tn) / nullif(n, 0), 0) AS acc FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f1_0 * s0 + f1_1 * s1) / nullif(n, 0), 0), n FROM f"""

APPROVAL_RULE_SEARCH_SQL = f"""
WITH rows AS ({_ROWS}),
rules AS (
  SELECT s AS max_score, j AS max_rejections, q AS max_enquiries, g AS min_region, count(*) AS n_pass,
         avg(CAST(default_flg AS DOUBLE)) AS default_rate
  FROM (SELECT CAST(-i AS DOUBLE) / 10 AS s FROM range(5, 31) t(i)), (SELECT CAST(j AS INTEGER) AS j FROM range(6) t(j)),
       (SELECT CAST(q AS INTEGER) AS q FROM range(6) t(q)), (SELECT CAST(g AS INTEGER) AS g FROM range(20, 81, 10) t(g)), rows
  WHERE Score_bki <= s AND appl_rej_cnt <= j AND out_request_cnt <= q AND region_rating >= g
  GROUP BY ALL)
SELECT max_score, max_rejections, max_enquiries, min_region, n_pass, n_pass / (SELECT count(*) FROM rows) AS pass_share, default_rate
FROM rules r WHERE NOT EXISTS (
  SELECT 1 FROM rules o WHERE o.n_pass >= r.n_pass AND o.default_rate <= r.default_rate
                          AND (o.n_pass > r.n_pass OR o.default_rate < r.default_rate))
"""
