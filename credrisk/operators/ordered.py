"""Order statistics without a hot task: running totals, exact quantiles, ranks.

A global running sum or rank is usually written with a window that has no
``partitionBy``; Spark then moves every row into one task.  Here the rows are
first cut into buckets (by approximate quantile bounds, or by a uniform
hash), the window runs inside each bucket in parallel, and a small table of
bucket totals supplies each bucket's offset.  The offsets table has one row
per (group, bucket), a size fixed by the bucket count and the number of
groups the caller passes, so it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import bucketize, count_below
from credrisk.session import partition_count


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


# Most buckets per group when each group has its own bounds.
GROUPED_BUCKETS_MAX = 64


def _bucketed(df: DataFrame, order_col: str, groups: list[str], buckets: int) -> DataFrame:
    """Add ``_bucket``: the number of approximate quantile bounds below ``order_col`` in its group.

    Without groups the bounds are a few literals brought to the driver; with
    groups they arrive through a join on the group keys, which AQE broadcasts
    when the measured size allows.
    """
    if groups:
        # Per-group bounds are compared one by one, so their number is capped.
        buckets = min(buckets, GROUPED_BUCKETS_MAX)
    probs = [i / buckets for i in range(1, buckets)]
    if not probs:
        return df.withColumn("_bucket", F.lit(0))
    sketch = F.percentile_approx(F.col(order_col), F.array(*[F.lit(p) for p in probs]), 10000).alias("_bounds")
    if not groups:
        bounds = df.agg(sketch).first()["_bounds"] or []
        return bucketize(df, {"_bucket": order_col}, bounds)
    keyed = df.join(df.groupBy(*groups).agg(sketch), groups, "left")
    bucket = count_below(F.col(order_col), [F.col("_bounds")[i] for i in range(len(probs))])
    return keyed.withColumn("_bucket", bucket).drop("_bounds")


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], group_cols: Sequence[str] = (),
                   buckets: int | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``<c>_cum``: the sum of ``c`` over rows ordered before or at this one.

    Rows are ordered by ``order_col`` and then ``tiebreak`` within each group.
    Equal ``order_col`` values always share a bucket, so ``order_col`` plus
    ``tiebreak`` must be unique within a group for the totals to be exact
    (pre-aggregate by the order value first).
    """
    b = buckets or partition_count(df.sparkSession)
    groups = list(group_cols)
    keyed = _bucketed(df, order_col, groups, b)
    w = (Window.partitionBy(*groups, "_bucket").orderBy(F.col(order_col), *_cols(tiebreak))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sum_cols:
        keyed = keyed.withColumn(f"_{c}_local", F.sum(F.col(c)).over(w))
    totals = keyed.groupBy(*groups, "_bucket").agg(*[F.sum(F.col(c)).alias(f"_{c}_bt") for c in sum_cols])
    wo = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket",
                            *[F.coalesce(F.sum(F.col(f"_{c}_bt")).over(wo), F.lit(0)).alias(f"_{c}_off") for c in sum_cols])
    # Without groups the offsets table has one row per bucket, so it is broadcast; with
    # groups it grows with their number and AQE decides from its measured size.
    out = keyed.join(offsets if groups else F.broadcast(offsets), [*groups, "_bucket"], "left")
    for c in sum_cols:
        out = out.withColumn(f"{c}_cum", F.col(f"_{c}_local") + F.col(f"_{c}_off"))
    return out.drop("_bucket", *[f"_{c}_local" for c in sum_cols], *[f"_{c}_off" for c in sum_cols])


def _targets(n: Column, probs: Sequence[float]) -> Column:
    return F.array(*[
        F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (n - 1)).alias("pos"),
                 F.floor(F.lit(float(p)) * (n - 1)).alias("lo"), F.ceil(F.lit(float(p)) * (n - 1)).alias("hi"))
        for p in probs])


#: Approximate quantiles are off by at most one in so many ranks.
SKETCH_ACCURACY = 10_000
#: Groups with fewer values are counted whole.
WHOLE_BELOW = 100_000
#: Most groups whose bounds are sent to every task.
BROADCAST_GROUPS = 10_000


def _quantile_ranges(values: DataFrame, probs: Sequence[float], groups: list[str], whole_below: int) -> DataFrame:
    """Per group: ``n`` values, and arrays ``_low`` and ``_high`` of values that surely enclose each quantile."""
    margin = 3 / SKETCH_ACCURACY
    ends = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    found = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(
        "_v", F.array(*map(F.lit, ends)), SKETCH_ACCURACY).alias("_ends"))
    whole = F.col("n") < whole_below
    k = len(probs)
    # NaN is the largest value of all.
    return found.select(*groups, "n", F.when(whole, F.array_repeat(F.lit(-math.inf), k)).otherwise(F.slice("_ends", 1, k)).alias("_low"),
                        F.when(whole, F.array_repeat(F.lit(math.nan), k)).otherwise(F.slice("_ends", k + 1, k)).alias("_high"))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    whole_below: int = WHOLE_BELOW) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    Null values are ignored.  Returns one row per group and ``p``: the group
    columns, ``p``, ``n`` (non-null values) and ``q`` (null when ``n`` is 0).
    A sketch first tells between which values each quantile lies.  Only these
    few are then counted one by one; the others are counted together, by the
    ranges that they lie between.  So hardly anything is shuffled.
    """
    groups, probs = list(group_cols), sorted({float(p) for p in probs})
    values = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).cast("double").alias("_v"))
    ranges = _quantile_ranges(values, probs, groups, whole_below).checkpoint()
    few = F.broadcast(ranges) if not groups or ranges.count() <= BROADCAST_GROUPS else ranges
    near = values.join(few, groups) if groups else values.crossJoin(few)
    passed = count_below(F.col("_v"), [F.col("_high")[i] for i in range(len(probs))])
    counts = (near.select(*groups, "n", "_v", "_low", passed.alias("_passed"))
              .select(*groups, "n", "_passed", F.when(F.col("_v") >= F.get("_low", F.col("_passed")), F.col("_v")).alias("_v"))
              .groupBy(*groups, "n", "_passed", "_v").agg(F.count(F.lit(1)).alias("_c")))
    # Values between two ranges (null) come before those of the next range.
    order = Window.partitionBy(*groups, "n").orderBy("_passed", F.col("_v").asc_nulls_first())
    ranked = (counts.withColumn("_end", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    # Each distinct value covers ranks [_start, _end); keep those holding a target rank.
    hits = ranked.select(*groups, "_v", "_start", "_end", F.explode(_targets(F.col("n"), probs)).alias("t"))
    lo_hit = (F.col("t.lo") >= F.col("_start")) & (F.col("t.lo") < F.col("_end"))
    hi_hit = (F.col("t.hi") >= F.col("_start")) & (F.col("t.hi") < F.col("_end"))
    value = F.coalesce("_v", F.raise_error(F.lit("a quantile lies outside the range that was found for it")).cast("double"))
    hits = hits.where(lo_hit | hi_hit).select(*groups, "t.p", "t.pos", "t.lo", value.alias("_v"),
                                              lo_hit.alias("_is_lo"), hi_hit.alias("_is_hi"))
    q = hits.groupBy(*groups, "p").agg(
        F.first("pos").alias("pos"), F.first("lo").alias("lo"),
        F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(F.col("_is_hi"), F.col("_v"))).alias("v_hi"))
    q = q.select(*groups, "p", (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    grid = ranges.select(*groups, "n", F.explode(F.array(*map(F.lit, probs))).alias("p"))
    return grid.join(q, [*groups, "p"], "left").select(*groups, "p", "n", "q")


def rank_rows(df: DataFrame, partition_cols: Sequence[str], hash_col: str, tiebreak: Sequence[str],
              buckets: int | None = None) -> DataFrame:
    """Add ``_rank``: a unique 0-based position of each row within its partition.

    The order is pseudo-random: rows are spread over buckets by ``hash_col``
    (a uniform 64-bit hash) and ordered by the hash inside each bucket, with
    ``tiebreak`` settling equal hashes.  Rows that tie on every ordering column
    are identical there, so the result is repeatable as a multiset.
    ``partition_cols`` must have few distinct values (a class label).
    """
    spark = df.sparkSession
    b = buckets or partition_count(spark)
    parts = list(partition_cols)
    keyed = df.withColumn("_bucket", F.pmod(F.col(hash_col), F.lit(b)).cast("int"))
    w = Window.partitionBy(*parts, "_bucket").orderBy(F.col(hash_col), *_cols(tiebreak))
    keyed = keyed.withColumn("_local", F.row_number().over(w) - 1)
    totals = keyed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_bt"))
    wo = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket", F.coalesce(F.sum("_bt").over(wo), F.lit(0)).alias("_off"))
    out = keyed.join(F.broadcast(offsets), [*parts, "_bucket"], "left")
    return out.withColumn("_rank", (F.col("_local") + F.col("_off")).cast("long")).drop("_bucket", "_local", "_off")
