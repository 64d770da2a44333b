"""Search the thresholds of the approval rule by one pass over the applications.

Every application falls into one cell of a four-way table: the strictest threshold of each condition that it still
meets. Running sums along the four dimensions then give, for every combination of thresholds, how many
applications pass and how many of them default. The table's size depends on the thresholds, not on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import count_below
from credrisk.schema import LABEL

MAX_SCORES = [-tenths / 10 for tenths in range(30, 4, -1)]
MAX_REJECTIONS = list(range(6))
MAX_ENQUIRIES = list(range(6))
MIN_REGIONS = list(range(20, 90, 10))


def rule_outcomes(rows: DataFrame, max_scores: Sequence[float] = MAX_SCORES, max_rejections: Sequence[int] = MAX_REJECTIONS,
                  max_enquiries: Sequence[int] = MAX_ENQUIRIES, min_regions: Sequence[int] = MIN_REGIONS, label: str = LABEL) -> DataFrame:
    """n_pass and n_default of every combination of thresholds, combinations that pass no row included.

    Each list of thresholds runs in ascending order. rows must have no nulls in the columns used.
    """
    names = ["max_score", "max_rejections", "max_enquiries", "min_region"]
    limits = [list(max_scores), list(max_rejections), list(max_enquiries), [-r for r in reversed(min_regions)]]
    values = [F.col("Score_bki"), F.col("appl_rej_cnt"), F.col("out_request_cnt"), -F.col("region_rating")]
    cell = [count_below(v, [F.lit(x) for x in own]).alias(name) for name, v, own in zip(names, values, limits)]
    inside = F.lit(True)
    for name, own in zip(names, limits):
        inside = inside & (F.col(name) < len(own))
    cells = (rows.select(*cell, F.col(label).alias("y")).where(inside).groupBy(*names)
             .agg(F.count(F.lit(1)).alias("n_pass"), F.sum("y").cast("long").alias("n_default")))
    # Cells without rows take part too, since a wider rule can end in one.
    grid = rows.sparkSession.range(1).select(*[F.sequence(F.lit(0), F.lit(len(own) - 1)).alias(name) for name, own in zip(names, limits)])
    for name in names:
        grid = grid.withColumn(name, F.explode(name))
    sums = grid.join(F.broadcast(cells), names, "left")
    for name in names:
        along = (Window.partitionBy(*[n for n in names if n != name]).orderBy(name)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        sums = sums.select(*names, *[F.coalesce(F.sum(c).over(along), F.lit(0)).alias(c) for c in ("n_pass", "n_default")])

    def threshold(name: str, own: Sequence) -> Column:
        return F.element_at(F.array(*[F.lit(x) for x in own]), F.col(name) + 1).alias(name)

    return sums.select(*[threshold(name, own) for name, own in zip(names[:3], limits)],
                       threshold("min_region", [-x for x in limits[3]]), "n_pass", "n_default")


def unbeaten(rules: DataFrame) -> DataFrame:
    """The rules that pass some row and that no other beats, with their default_rate.

    One rule beats another if it passes at least as many rows at no higher a default rate and is better in one of
    the two. rules has one row per combination of thresholds, so one task can compare them.
    """
    rated = rules.where("n_pass > 0").withColumn("default_rate", F.col("n_default") / F.col("n_pass"))
    wider = Window.orderBy(F.col("n_pass").desc())
    return (rated.withColumn("_wider", F.min("default_rate").over(wider.rangeBetween(Window.unboundedPreceding, -1)))
            .withColumn("_equal", F.min("default_rate").over(Window.partitionBy("n_pass")))
            .where((F.col("default_rate") == F.col("_equal")) & (F.col("_wider").isNull() | (F.col("_wider") > F.col("default_rate"))))
            .drop("_wider", "_equal"))
