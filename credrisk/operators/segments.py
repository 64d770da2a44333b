"""Default rate by segment, by quantile bin, and of the approval rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import approval_rule, count_below
from credrisk.operators.ordered import exact_quantiles
from credrisk.schema import LABEL, RULE_ENQUIRIES_MAX, RULE_REGION_MIN, RULE_REJECTIONS

SEGMENT_FEATURES = ["appl_rej_cnt", "out_request_cnt", "region_rating"]


def base_default_rate(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: n_rows and the mean label (null without rows)."""
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(label).cast("double")).alias("default_rate"))


def rule_evaluation(rows: DataFrame, label: str = LABEL, **rule) -> DataFrame:
    """Share passing the approval rule, their default rate and the base rate, in one scan."""
    passes = approval_rule(**rule)
    y = F.col(label).cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(passes).alias("n_pass"),
        F.avg(F.when(passes, y)).alias("pass_default_rate"),
        F.avg(y).alias("base_default_rate"),
    ).select("n_rows", "n_pass", F.try_divide(F.col("n_pass").cast("double"), F.col("n_rows")).alias("pass_share"),
             "pass_default_rate", "base_default_rate")


def rule_approved(rows: DataFrame, **rule) -> DataFrame:
    """Rows passing the approval rule (copies kept)."""
    return rows.where(approval_rule(**rule)).select(
        "id", "Score_bki", "appl_rej_cnt", "out_request_cnt", "region_rating", LABEL)


def rule_predictions(rows: DataFrame, **rule) -> DataFrame:
    """The rule as a default classifier: prediction 0 (approve) when it passes, else 1."""
    return rows.withColumn("prediction", F.when(approval_rule(**rule), F.lit(0)).otherwise(F.lit(1)))


def default_rate_by(rows: DataFrame, features: Sequence[str] = SEGMENT_FEATURES, label: str = LABEL) -> DataFrame:
    """Default rate per value of each feature, ranked from the lowest rate.

    The features are unpivoted and aggregated in one pass; the aggregate is
    combined map-side, so only (feature, value) partial counts shuffle.
    """
    long = rows.select(F.col(label).cast("double").alias("_y"),
                       F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value"))
                                           for f in features])).alias("_kv"))
    agg = (long.groupBy(F.col("_kv.feature").alias("feature"), F.col("_kv.value").alias("value"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("default_rate")))
    w = Window.partitionBy("feature").orderBy(F.col("default_rate").asc(), F.col("value").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def safest_segments(rows: DataFrame, feature: str = "out_request_cnt", k: int = 10, label: str = LABEL) -> DataFrame:
    """The ``k`` values of ``feature`` with the lowest default rate (ties by value)."""
    agg = rows.groupBy(F.col(feature)).agg(F.count(F.lit(1)).alias("n"),
                                           F.avg(F.col(label).cast("double")).alias("default_rate"))
    order = [F.col("default_rate").asc(), F.col(feature).asc()]
    # A top-k (TakeOrderedAndProject) first, so only k rows reach the ranking window.
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def default_rate_crosstab(rows: DataFrame, a: str = "appl_rej_cnt", b: str = "region_rating",
                          label: str = LABEL) -> DataFrame:
    return rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("default_rate"))


def default_rate_by_month(rows: DataFrame, date_col: str = "application_dt", label: str = LABEL) -> DataFrame:
    return (rows.groupBy(F.trunc(F.col(date_col), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("default_rate")))


def quantile_edges(rows: DataFrame, col: str = "Score_bki", q: int = 5) -> list[float]:
    """Equal-frequency edges at p = i / q, interpolated, with repeated edges kept once.

    Only ``q + 1`` numbers reach the driver.
    """
    probs = [i / q for i in range(q + 1)]
    res = exact_quantiles(rows, col, probs).orderBy("p").collect()
    edges: list[float] = []
    for r in res:
        if r["q"] is not None and (not edges or r["q"] != edges[-1]):
            edges.append(float(r["q"]))
    return edges


def quantile_bins(rows: DataFrame, col: str = "Score_bki", q: int = 5) -> DataFrame:
    """Bins (lower, upper], the first also holding its lower edge: bin, lower, upper."""
    edges = quantile_edges(rows, col, q)
    spark = rows.sparkSession
    data = [(i, edges[i - 1], edges[i]) for i in range(1, len(edges))]
    return spark.createDataFrame(data, "bin int, lower double, upper double")


def assign_bin(col: str, edges: Sequence[float]):
    """Bin number of a value: 1 + the number of inner edges strictly below it."""
    return (F.lit(1) + count_below(F.col(col), [F.lit(float(e)) for e in edges[1:-1]])).cast("int")


def default_rate_by_bin(rows: DataFrame, col: str = "Score_bki", q: int = 5, label: str = LABEL) -> DataFrame:
    """Rows and default rate per right-closed quantile bin, empty bins kept."""
    edges = quantile_edges(rows, col, q)
    spark = rows.sparkSession
    bins = spark.createDataFrame([(i, edges[i - 1], edges[i]) for i in range(1, len(edges))],
                                 "bin int, lower double, upper double")
    if len(edges) < 2:
        return bins.withColumn("n", F.lit(0).cast("long")).withColumn("default_rate", F.lit(None).cast("double"))
    agg = (rows.where(F.col(col).isNotNull()).groupBy(assign_bin(col, edges).alias("bin"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("default_rate")))
    return (bins.join(agg, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "default_rate"))


def approx_quantile_edges(rows: DataFrame, col: str = "Score_bki", probs: Sequence[float] = (0.2, 0.4, 0.6, 0.8),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantile edges in one pass with a fixed-size sketch.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most n / accuracy (1e-4 of the rows by default).
    """
    qs = rows.agg(F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("e"))
    return qs.select(F.posexplode("e").alias("i", "edge")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "edge")


def rule_threshold_sweep(rows: DataFrame, k_from: int = -30, k_to: int = -5, label: str = LABEL) -> DataFrame:
    """Pass share and default rate of the rule as the Score_bki cut-off t = k / 10 moves.

    Each row is counted once, at the smallest cut-off it passes; a running
    sum over the (at most 26) cut-offs then gives every pass count.
    """
    spark = rows.sparkSession
    others = ((F.col("appl_rej_cnt") == RULE_REJECTIONS) & (F.col("out_request_cnt") <= RULE_ENQUIRIES_MAX)
              & (F.col("region_rating") >= RULE_REGION_MIN))
    s = F.col("Score_bki")
    k0 = F.ceil(s * 10)
    # Correct the float product so that k is the smallest integer with s <= k / 10.
    k1 = F.when(s <= (k0 - 1) / F.lit(10.0), k0 - 1).otherwise(F.when(s <= k0 / F.lit(10.0), k0).otherwise(k0 + 1))
    kmin = F.greatest(k1, F.lit(k_from))
    totals = rows.agg(F.count(F.lit(1)).alias("n_rows")).first()["n_rows"]
    first = (rows.where(others & s.isNotNull()).select(kmin.cast("int").alias("k"), F.col(label).cast("double").alias("y"))
             .where(F.col("k") <= k_to).groupBy("k").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("d")))
    grid = spark.range(k_from, k_to + 1).select(F.col("id").cast("int").alias("k"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The grid has k_to - k_from + 1 rows, so this window stays small.
    cum = (grid.join(first, "k", "left")
           .select("k", F.sum(F.coalesce(F.col("c"), F.lit(0))).over(w).alias("n_pass"),
                   F.sum(F.coalesce(F.col("d"), F.lit(0.0))).over(w).alias("n_def")))
    return cum.select((F.col("k") / F.lit(10.0)).alias("threshold"), F.col("n_pass").cast("long").alias("n_pass"),
                      F.try_divide(F.col("n_pass").cast("double"), F.lit(totals)).alias("pass_share"),
                      F.when(F.col("n_pass") > 0, F.col("n_def") / F.col("n_pass")).alias("pass_default_rate"))
