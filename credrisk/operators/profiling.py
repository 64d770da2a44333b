"""Table profiling: counts, nulls, distinct values, summaries, correlations.

Each profile is one aggregate over the table (Spark combines it map-side),
followed by an ``inline`` of a small array of structs to turn the single
result row into one row per column.  Per-column distinct counts and quantiles
use a stacked (column, value) table grouped on both keys, so a frequent value
is pre-aggregated before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credrisk.functions.columns import with_nan_as_null
from credrisk.operators.ordered import exact_quantiles
from credrisk.schema import spark_type_name
from credrisk.session import partition_count

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def _unpivot_one_row(agg_row: DataFrame, items: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*items)))


def column_info(df: DataFrame) -> DataFrame:
    """column, position, data_type, non_null for every column (NaN counts as null)."""
    clean = with_nan_as_null(df)
    agg = clean.agg(*[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    items = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                      F.lit(spark_type_name(f.dataType)).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
             for i, f in enumerate(df.schema.fields)]
    return _unpivot_one_row(agg, items)


def null_counts(df: DataFrame) -> DataFrame:
    """column, nulls, total_nulls (NaN counts as null)."""
    clean = with_nan_as_null(df)
    agg = clean.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    total = sum((F.col(f"_n{i}") for i in range(len(df.columns))), F.lit(0))
    agg = agg.withColumn("_total", total)
    items = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"), F.col("_total").alias("total_nulls"))
             for i, c in enumerate(df.columns)]
    return _unpivot_one_row(agg, items)


def missing_ranking(df: DataFrame) -> DataFrame:
    """Columns with nulls, most first: column, nulls, share, rank (ties by name)."""
    clean = with_nan_as_null(df)
    agg = clean.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    items = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"), F.col("_rows").alias("rows"))
             for i, c in enumerate(df.columns)]
    long = _unpivot_one_row(agg, items).where(F.col("nulls") > 0)
    w = Window.orderBy(F.col("nulls").desc(), F.col("column").asc())
    # At most one row per column reaches this window.
    return long.select("column", "nulls", (F.col("nulls") / F.col("rows")).alias("share"),
                       F.row_number().over(w).cast("int").alias("rank"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """n_rows and duplicate_rows (copies after the first), nulls and NaN equal to each other."""
    clean = with_nan_as_null(df)
    groups = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
                      (F.coalesce(F.sum("_c"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"))


def stacked(df: DataFrame, columns: Sequence[str], as_double: bool = False) -> DataFrame:
    """A (column, value) table with one row per input cell of ``columns``."""
    cast = "double" if as_double else "string"
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("value"))
                                          for c in columns])).alias("_kv")).select("_kv.column", "_kv.value")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column, n_distinct: exact distinct non-null values, compared as stored."""
    long = stacked(df, columns).where(F.col("value").isNotNull())
    return long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """column, n_distinct estimated with HyperLogLog++ sketches in one pass (relative error ``rsd``)."""
    agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(columns)])
    return _unpivot_one_row(agg, [F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").alias("n_distinct"))
                                  for i, c in enumerate(columns)])


def cardinality(df: DataFrame, columns: Sequence[str], approx_rsd: float | None = None) -> DataFrame:
    """Distinct values per column, largest first: column, n_distinct, rank.

    Exact by default; with ``approx_rsd`` the counts are sketch estimates.
    """
    counts = approx_distinct_counts(df, columns, approx_rsd) if approx_rsd else distinct_counts(df, columns)
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    full = names.join(counts, "column", "left").select("column", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))
    w = Window.orderBy(F.col("n_distinct").desc(), F.col("column").asc())
    return full.withColumn("rank", F.row_number().over(w).cast("int"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per numeric column.

    Moments come from one aggregate; quartiles from the exact distributed
    quantile operator over the stacked values.
    """
    # Each pass would repeat the joins behind df, in as few tasks as its files have pieces.
    clean = with_nan_as_null(df.select(*columns)).repartition(partition_count(df.sparkSession)).checkpoint()
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    moments = clean.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
                      F.col(f"_s{i}").alias("std"), F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
             for i, c in enumerate(columns)]
    base = _unpivot_one_row(moments, items)
    qs = exact_quantiles(stacked(clean, columns, as_double=True), "value", [0.25, 0.5, 0.75], ["column"])
    wide = qs.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("q50"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q75"))
    return (base.join(wide, "column", "left")
            .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b, r).

    Spark ML builds the d x d matrix with a tree aggregate of per-task
    Gramians, so only d x d numbers reach the driver.  r is null when either
    column is constant; the diagonal is exactly 1 otherwise.
    """
    vec = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])).alias("_v"))
    spread = df.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd{i}") for i, c in enumerate(columns)]).first()
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            varies = bool(spread[f"_sd{i}"]) and bool(spread[f"_sd{j}"])
            r = None if not varies else (1.0 if i == j else float(matrix[i, j]))
            if r is not None and math.isnan(r):
                r = None
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def label_correlation_ranking(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """feature, r with the label, rank by |r| descending (null last, ties by name)."""
    corr = correlation_matrix(df, [*features, label]).where((F.col("b") == label) & (F.col("a") != label))
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("a").asc())
    return corr.select(F.col("a").alias("feature"), "r", F.row_number().over(w).cast("int").alias("rank"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """label value, n, share of all rows."""
    counts = df.groupBy(F.col(label)).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def preview(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` first rows ordered by every column in table order, with row_no."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def infer_roles(schema: T.StructType, exclude: Sequence[str] = ()) -> list[tuple[str, str, str, int]]:
    """(column, data_type, role, position): numbers are numeric, strings categorical."""
    out = []
    pos = 0
    for f in schema.fields:
        if f.name in exclude:
            continue
        pos += 1
        if is_numeric(f.dataType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            continue
        out.append((f.name, spark_type_name(f.dataType), role, pos))
    return out


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, exact distinct count and numeric summary.

    Counts and moments of every column come from one aggregate; quartiles
    and distinct counts from the stacked (column, value) table.
    """
    clean = with_nan_as_null(df)
    fields = clean.schema.fields
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
        if f.name in numeric:
            x = F.col(f.name).cast("double")
            aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                     F.max(x).alias(f"_hi{i}")]
    none = F.lit(None).cast("double")
    items = []
    for i, f in enumerate(fields):
        num = f.name in numeric
        items.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(spark_type_name(f.dataType)).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"), (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            (F.col(f"_m{i}") if num else none).alias("mean"), (F.col(f"_s{i}") if num else none).alias("std"),
            (F.col(f"_lo{i}") if num else none).alias("min"), (F.col(f"_hi{i}") if num else none).alias("max")))
    base = _unpivot_one_row(clean.agg(*aggs), items)
    qs = exact_quantiles(stacked(clean, numeric, as_double=True), "value", [0.25, 0.5, 0.75], ["column"])
    wide = qs.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("q50"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q75"))
    distinct = distinct_counts(clean, [f.name for f in fields]).withColumnRenamed("n_distinct", "distinct")
    return (base.join(distinct, "column", "left").join(wide, "column", "left")
            .select("column", "data_type", "non_null", "nulls",
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def label_join_audit(applications: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """How applications and labels match, from one full outer join of per-id counts."""
    a = (applications.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("a_rows")))
    y = F.col(label)
    lab = (labels.where(F.col("id").isNotNull()).groupBy("id")
           .agg(F.count(F.lit(1)).alias("l_rows"), F.count_if(y == 0).alias("l_zero"), F.count_if(y == 1).alias("l_one"),
                F.count_if(y.isNull()).alias("l_null")))
    j = a.join(lab, "id", "full_outer")
    return j.agg(
        F.count_if(F.col("a_rows").isNotNull() & F.col("l_rows").isNull()).alias("apps_without_label"),
        F.count_if(F.col("l_rows").isNotNull() & F.col("a_rows").isNull()).alias("labels_without_app"),
        F.count_if(F.col("a_rows") > 1).alias("apps_repeated"),
        F.count_if(F.col("l_rows") > 1).alias("labels_repeated"),
        F.count_if((F.col("l_zero") > 0) & (F.col("l_one") > 0)).alias("conflicting_labels"),
        F.count_if(F.col("l_rows").isNotNull() & (F.col("l_null") == F.col("l_rows"))).alias("null_labels"),
        F.coalesce(F.sum(F.col("a_rows") * F.col("l_rows")), F.lit(0)).cast("long").alias("joined_rows"),
    )
