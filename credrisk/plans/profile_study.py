"""Profiling jobs over the joined application and label table and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.operators import profiling
from credrisk.operators.cleaning import MODELLING_COLUMNS, JOINED_COLUMNS, join_labels
from credrisk.operators.cleaning import modelling_table as build_modelling_table
from credrisk.plans.reference_sql import JOINED_CLEAN_SQL, JOINED_SQL, MODELLING_TABLE_SQL
from credrisk.schema import (APPLICATION_COLUMNS, CORRELATION_COLUMNS, FEATURES, JOINED_NUMERIC, LABEL, STRING_FEATURES,
                             UNUSED_COLUMNS, spark_type_name)
from credrisk.session import new_output_dir
from credrisk.sources.tables import read_applications, read_labels


def joined_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of application and label rows with equal id, columns as stored."""
    return join_labels(read_applications(spark, base_dir), read_labels(spark, base_dir))


def join_application_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications inner-joined to their labels on id; a null label is kept."""
    return joined_table(spark, base_dir)


def modelling_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table: id, 15 features, integer label; complete rows only."""
    return build_modelling_table(joined_table(spark, base_dir))


def column_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-null count of every joined column."""
    return profiling.column_info(joined_table(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of every numeric joined column."""
    return profiling.describe_numeric(joined_table(spark, base_dir), JOINED_NUMERIC)


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined rows that repeat an earlier row exactly."""
    return profiling.duplicate_count(joined_table(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per joined column and in total."""
    return profiling.null_counts(joined_table(spark, base_dir))


def missing_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined columns with missing values, most missing first."""
    return profiling.missing_ranking(joined_table(spark, base_dir))


def cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each text feature of the training table, largest first."""
    return profiling.cardinality(modelling_table(spark, base_dir), STRING_FEATURES)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between every pair of numeric training columns, label included."""
    return profiling.correlation_matrix(modelling_table(spark, base_dir), CORRELATION_COLUMNS)


def label_correlation_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features ranked by the strength of their correlation with default."""
    feats = [c for c in CORRELATION_COLUMNS if c != LABEL]
    return profiling.label_correlation_ranking(modelling_table(spark, base_dir), feats, LABEL)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each label value in the training table."""
    return profiling.class_balance(modelling_table(spark, base_dir), LABEL)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five training rows in a stable order."""
    return profiling.preview(modelling_table(spark, base_dir).select(*MODELLING_COLUMNS))


def table_shape_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns after each cleaning step."""
    apps, labels = read_applications(spark, base_dir), read_labels(spark, base_dir)
    joined = join_labels(apps, labels)
    model_cols = len(MODELLING_COLUMNS) - 1
    a = apps.agg(F.lit("applications").alias("step"), F.count(F.lit(1)).alias("n_rows"),
                 F.lit(len(apps.columns)).alias("n_columns"))
    lab = labels.agg(F.lit("labels").alias("step"), F.count(F.lit(1)).alias("n_rows"),
                     F.lit(len(labels.columns)).alias("n_columns"))
    complete = build_modelling_table(joined)
    j = joined.agg(F.count(F.lit(1)).alias("n"))
    c = complete.agg(F.count(F.lit(1)).alias("n"))
    dropped_cols = len(JOINED_COLUMNS) - len(UNUSED_COLUMNS)
    steps = (a.unionByName(lab)
             .unionByName(j.select(F.lit("joined").alias("step"), F.col("n").alias("n_rows"),
                                   F.lit(len(JOINED_COLUMNS)).alias("n_columns")))
             .unionByName(j.select(F.lit("dropped").alias("step"), F.col("n").alias("n_rows"),
                                   F.lit(dropped_cols).alias("n_columns")))
             .unionByName(c.select(F.lit("complete").alias("step"), F.col("n").alias("n_rows"),
                                   F.lit(model_cols).alias("n_columns"))))
    return steps.select("step", F.col("n_rows").cast("long"), F.col("n_columns").cast("int"))


def label_join_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched, repeated, conflicting and missing labels between the two tables."""
    return profiling.label_join_audit(read_applications(spark, base_dir), read_labels(spark, base_dir), LABEL)


def infer_feature_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling role of each training feature from its type."""
    schema = modelling_table(spark, base_dir).schema
    rows = profiling.infer_roles(schema, exclude=["id", LABEL])
    return spark.createDataFrame(rows, "column string, data_type string, role string, position int")


def data_profile(spark: SparkSession, base_dir: str, joined: DataFrame | None = None) -> dict[str, DataFrame]:
    """Profile of the joined table with the cleaning-step shapes, duplicates and missing ranking."""
    joined = joined if joined is not None else joined_table(spark, base_dir)
    return {
        "profile": profiling.profile(joined),
        "shape_by_step": table_shape_by_step(spark, base_dir),
        "duplicates": profiling.duplicate_count(joined),
        "missing_ranking": profiling.missing_ranking(joined),
    }


def data_profile_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per joined column: type, null and non-null counts, distinct count, numeric summary.

    Every part of the profile is written as Parquet to ``out_dir``
    (default: a new folder below ``reports/data_profile_report`` in the shared folder).
    """
    target = (out_dir or new_output_dir(spark, "reports", "data_profile_report")).rstrip("/")
    # The parts share one scan and join; keep the joined rows while the parts are written.
    joined = joined_table(spark, base_dir).persist()
    for name, df in data_profile(spark, base_dir, joined).items():
        df.write.parquet(f"{target}/{name}")
    joined.unpersist()
    return spark.read.parquet(f"{target}/profile")


# Reference SQL (DuckDB) stating what the jobs above return.

JOIN_APPLICATION_LABELS_SQL = JOINED_SQL

MODELLING_TABLE_REFERENCE_SQL = MODELLING_TABLE_SQL

_NULLS = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in JOINED_COLUMNS)

NULL_COUNTS_SQL = f"""
WITH n AS (SELECT {_NULLS} FROM ({JOINED_CLEAN_SQL})),
u AS (UNPIVOT n ON COLUMNS(*) INTO NAME "column" VALUE nulls)
SELECT "column", nulls, sum(nulls) OVER () AS total_nulls FROM u"""

MISSING_RANKING_SQL = f"""
WITH n AS (SELECT {_NULLS} FROM ({JOINED_CLEAN_SQL})),
u AS (UNPIVOT n ON COLUMNS(*) INTO NAME "column" VALUE nulls)
SELECT "column", nulls, nulls / (SELECT count(*) FROM ({JOINED_SQL})) AS share,
       CAST(row_number() OVER (ORDER BY nulls DESC, "column") AS INTEGER) AS rank FROM u WHERE nulls > 0"""

DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({JOINED_CLEAN_SQL}))) AS duplicate_rows
FROM ({JOINED_SQL})"""

_DESCRIBE_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM j"
    for c in JOINED_NUMERIC)

DESCRIBE_NUMERIC_SQL = f"WITH j AS ({JOINED_CLEAN_SQL}) {_DESCRIBE_PARTS}"

CARDINALITY_SQL = f"""
WITH m AS ({MODELLING_TABLE_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS n_distinct FROM m" for c in STRING_FEATURES)})
SELECT "column", n_distinct, CAST(row_number() OVER (ORDER BY n_distinct DESC, "column") AS INTEGER) AS rank FROM c"""

_CORR_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    + (f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END")
    + " AS r FROM m"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

CORRELATION_MATRIX_SQL = f"WITH m AS ({MODELLING_TABLE_SQL}) SELECT a, b, CAST(r AS DOUBLE) AS r FROM ({_CORR_PAIRS})"

LABEL_CORRELATION_RANKING_SQL = f"""
WITH m AS ({MODELLING_TABLE_SQL}), c AS ({_CORR_PAIRS})
SELECT a AS feature, CAST(r AS DOUBLE) AS r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, a) AS INTEGER) AS rank
FROM c WHERE b = 'default_flg' AND a <> 'default_flg'"""

CLASS_BALANCE_SQL = f"""
SELECT default_flg, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM ({MODELLING_TABLE_SQL}) GROUP BY 1"""

_ORDER_ALL = ", ".join(f"{c} NULLS FIRST" for c in ["id", *FEATURES, LABEL])

PREVIEW_ROWS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS INTEGER) AS row_no FROM ({MODELLING_TABLE_SQL})
ORDER BY {_ORDER_ALL} LIMIT 5"""

LABEL_JOIN_AUDIT_SQL = """
WITH a AS (SELECT id, count(*) AS a_rows FROM application_info WHERE id IS NOT NULL GROUP BY id),
l AS (SELECT id, count(*) AS l_rows, count(*) FILTER (WHERE default_flg = 0) AS l_zero,
             count(*) FILTER (WHERE default_flg = 1) AS l_one, count(*) FILTER (WHERE default_flg IS NULL) AS l_null
      FROM default_flg WHERE id IS NOT NULL GROUP BY id),
j AS (SELECT * FROM a FULL OUTER JOIN l USING (id))
SELECT count(*) FILTER (WHERE a_rows IS NOT NULL AND l_rows IS NULL) AS apps_without_label,
       count(*) FILTER (WHERE l_rows IS NOT NULL AND a_rows IS NULL) AS labels_without_app,
       count(*) FILTER (WHERE a_rows > 1) AS apps_repeated,
       count(*) FILTER (WHERE l_rows > 1) AS labels_repeated,
       count(*) FILTER (WHERE l_zero > 0 AND l_one > 0) AS conflicting_labels,
       count(*) FILTER (WHERE l_rows IS NOT NULL AND l_null = l_rows) AS null_labels,
       CAST(coalesce(sum(a_rows * l_rows), 0) AS BIGINT) AS joined_rows
FROM j"""

TABLE_SHAPE_BY_STEP_SQL = f"""
SELECT 'applications' AS step, count(*) AS n_rows, 19 AS n_columns FROM application_info
UNION ALL SELECT 'labels', count(*), 2 FROM default_flg
UNION ALL SELECT 'joined', count(*), 20 FROM ({JOINED_SQL})
UNION ALL SELECT 'dropped', count(*), 16 FROM ({JOINED_SQL})
UNION ALL SELECT 'complete', count(*), 16 FROM ({MODELLING_TABLE_SQL})"""

def _type_of(c: str) -> str:
    types = {n: spark_type_name(t) for n, t in APPLICATION_COLUMNS}
    types[LABEL] = "int"
    return types[c]


COLUMN_INFO_SQL = f"WITH j AS ({JOINED_CLEAN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{_type_of(c)}' AS data_type, count({c}) AS non_null FROM j"
    for i, c in enumerate(JOINED_COLUMNS))

DATA_PROFILE_REPORT_SQL = f"WITH j AS ({JOINED_CLEAN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_type_of(c)}' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct, "
    + (f"avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
       f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max"
       if c in JOINED_NUMERIC else
       "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q25, "
       "CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75, CAST(NULL AS DOUBLE) AS max")
    + " FROM j" for c in JOINED_COLUMNS)
