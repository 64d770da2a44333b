"""Reusable column expressions: NaN handling, the approval rule, seeded draws."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credrisk.schema import RULE_ENQUIRIES_MAX, RULE_REGION_MIN, RULE_REJECTIONS, RULE_SCORE_MAX


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark counts NaN as a value and lets it satisfy ``>=``."""
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every floating-point column of ``df``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def approval_rule(score_max: float = RULE_SCORE_MAX, rejections: int = RULE_REJECTIONS,
                  enquiries_max: int = RULE_ENQUIRIES_MAX, region_min: int = RULE_REGION_MIN) -> Column:
    """The four-condition approval rule; every bound is inclusive."""
    return ((F.col("Score_bki") <= F.lit(score_max))
            & (F.col("appl_rej_cnt") == F.lit(rejections))
            & (F.col("out_request_cnt") <= F.lit(enquiries_max))
            & (F.col("region_rating") >= F.lit(region_min)))


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` that depends on a seed and a salt, not on partitioning."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])


_TWO_53 = float(2 ** 53)


def seeded_uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) drawn from the seeded hash of ``cols``."""
    return F.pmod(seeded_hash(seed, salt, *cols), F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def seeded_int(seed: int, salt: str, low: int, high: int, *cols: Column | str) -> Column:
    """A uniform integer in ``low..high`` (inclusive) from the seeded hash of ``cols``."""
    return (F.pmod(seeded_hash(seed, salt, *cols), F.lit(high - low + 1)) + F.lit(low)).cast("int")


def sorted_names(flags: dict[str, Column]) -> Column:
    """Sorted array of the names whose flag column is true.

    Built with ``concat_ws`` (which skips nulls) and ``split`` rather than a
    lambda, so the projection stays inside whole-stage code generation.
    """
    items = [F.when(flag, F.lit(name)) for name, flag in sorted(flags.items())]
    joined = F.concat_ws("\u0001", *items)
    return F.when(joined == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(joined, "\u0001"))


def bucketize(df: DataFrame, columns: dict[str, str], bounds: list[float]) -> DataFrame:
    """Add integer bucket columns (output name -> input column): how many ``bounds`` are <= the value.

    Spark ML's Bucketizer finds the bucket by binary search in the JVM, so
    the cost per row grows with log(len(bounds)).  Equal values share a
    bucket and buckets follow the value order.
    """
    inner = sorted(set(float(b) for b in bounds))
    if not inner:
        return df.select("*", *[F.lit(0).alias(out) for out in columns])
    splits = [float("-inf"), *inner, float("inf")]
    ins = [f"_bin_{out}" for out in columns]
    staged = df.select("*", *[F.col(src).cast("double").alias(tmp) for tmp, src in zip(ins, columns.values())])
    tmp_out = [f"_bout_{out}" for out in columns]
    done = Bucketizer(splitsArray=[splits] * len(ins), inputCols=ins, outputCols=tmp_out,
                      handleInvalid="keep").transform(staged)
    return done.select(*df.columns, *[F.col(t).cast("int").alias(out) for t, out in zip(tmp_out, columns)])


def count_below(value: Column, bounds: list[Column]) -> Column:
    """How many of ``bounds`` are strictly below ``value`` (a bucket index), as plain comparisons."""
    total: Column = F.lit(0)
    for b in bounds:
        total = total + F.when(b < value, F.lit(1)).otherwise(F.lit(0))
    return total
