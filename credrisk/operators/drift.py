"""Distances between the distributions of two tables, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credrisk.operators.ordered import running_totals


def _value_counts(before: DataFrame, now: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """How often each value of each column occurs in either table: feature, value, n_before, n_now.

    All columns are counted in one pass per table, so that only one row per value and task is shuffled.
    """
    def stacked(df: DataFrame, side: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns])
        return df.select(F.inline(values)).select("feature", "value", F.lit(1 - side).alias("before"), F.lit(side).alias("now"))

    return (stacked(before, 0).union(stacked(now, 1)).where("value IS NOT NULL").groupBy("feature", "value")
            .agg(F.sum("before").alias("n_before"), F.sum("now").alias("n_now")))


def _of_all(columns: Sequence[str], found: DataFrame) -> DataFrame:
    """One row for every column, null where nothing was found."""
    features = found.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(found, "feature", "left").select("feature", "drift", "unseen_share")


def _shares(counts: DataFrame) -> DataFrame:
    """Rows of counts with the totals of their feature; features that one table lacks altogether are left out."""
    totals = counts.groupBy("feature").agg(F.sum("n_before").alias("all_before"), F.sum("n_now").alias("all_now"))
    return counts.join(F.broadcast(totals.where("all_before > 0 AND all_now > 0")), "feature")  # one row per column


def number_drift(before: DataFrame, now: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Largest difference between the shares of rows up to any value, over all values: feature, drift, unseen_share (null).

    Null values are left out. A column without values in one of the tables has no drift.
    """
    counts = _value_counts(before, now, columns, "double").checkpoint()
    sums = _shares(running_totals(counts, "value", ["n_before", "n_now"], ["feature"]))
    distance = F.abs(F.col("n_before_cum") / F.col("all_before") - F.col("n_now_cum") / F.col("all_now"))
    return _of_all(columns, sums.groupBy("feature").agg(F.max(distance).alias("drift"))
                   .withColumn("unseen_share", F.lit(None).cast("double")))


def category_drift(before: DataFrame, now: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Half the sum of differences between the shares of each value, and the share of new values: feature, drift, unseen_share.

    Text compares as stored. Null values are left out, and a column without values in one of the tables has neither.
    """
    shares = _shares(_value_counts(before, now, columns, "string").checkpoint())
    distance = F.abs(F.col("n_before") / F.col("all_before") - F.col("n_now") / F.col("all_now"))
    unseen = F.sum(F.when(F.col("n_before") == 0, F.col("n_now")).otherwise(0)) / F.first("all_now")
    return _of_all(columns, shares.groupBy("feature").agg((F.sum(distance) / 2).alias("drift"), unseen.alias("unseen_share")))
