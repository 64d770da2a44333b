"""Stratified train/test splits and cross-validation folds of exact size, and splits by time.

Each row gets a pseudo-random position within its class from a seeded hash
of its row key; the first ``quota`` positions of each class form the test
part, and ``position mod k`` gives the fold.  The position comes from
:func:`rank_rows`, which ranks inside hash buckets and adds bucket offsets,
so no task holds a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_hash
from credrisk.operators.ordered import rank_rows, running_totals


def _row_hash(df: DataFrame, seed: int, salt: str) -> Column:
    if "_rk" in df.columns:
        return seeded_hash(seed, salt, "_rk")
    return seeded_hash(seed, salt, *df.columns)


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value; a small aggregate brought to the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(f * n) in total, floor(f * n_c) each, the rest by largest remainder.

    Ties in the remainder go to the larger label first.
    """
    f = Fraction(str(test_fraction))
    n = sum(counts.values())
    total = math.ceil(f * n)
    quotas = {c: math.floor(f * k) for c, k in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(f * counts[c] - quotas[c]), -c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _ranked(df: DataFrame, label: str, seed: int, salt: str) -> DataFrame:
    tiebreak = [c for c in df.columns if c != "_rk"]
    return rank_rows(df.withColumn("_h", _row_hash(df, seed, salt)), [label], "_h", tiebreak).drop("_h")


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact, stratified test quotas."""
    quotas = holdout_quotas(class_counts(df, label), test_fraction)
    quota = F.element_at(F.create_map(*[F.lit(x) for kv in quotas.items() for x in kv]), F.col(label))
    return (_ranked(df, label, seed, "split")
            .withColumn("split", F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train")))
            .drop("_rank"))


def stratified_folds(df: DataFrame, label: str, k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; each class puts floor or ceil(n_c / k) rows in every fold."""
    return (_ranked(df, label, seed, "fold").withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int"))
            .drop("_rank"))


def _value_at(values: DataFrame, column: str, position: int) -> tuple[int, int]:
    """The value at a 1-based position of the ascending order, and how many rows lie below that value."""
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    reached = running_totals(counts, column, ["n"]).where(F.col("n_cum") >= position)
    row = reached.orderBy(column).first()
    return row[column], row["n_cum"] - row["n"]


def latest_split(df: DataFrame, time: str, key: str, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: the latest ceil(f * n) rows are 'test', all earlier ones 'train'.

    Rows of equal ``time`` are ordered by the integer ``key``, which must be
    unique among them.  Neither column may be null.  The first test row is
    found by its exact position, so nothing is sorted in one task.
    """
    n = df.count()
    if not n:
        return df.withColumn("split", F.lit("train"))
    first = n - math.ceil(Fraction(str(test_fraction)) * n) + 1
    moment = F.unix_micros(time)
    at, below = _value_at(df.select(moment.alias("moment")), "moment", first)
    same, _ = _value_at(df.where(moment == at).select(F.col(key).alias("key")), "key", first - below)
    late = (moment > at) | ((moment == at) & (F.col(key) >= same))
    return df.withColumn("split", F.when(late, F.lit("test")).otherwise(F.lit("train")))
