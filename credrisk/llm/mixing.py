"""Mix sources to target weights by repeating documents.

Each source gets a target number of words by its weight, no more than a ceiling times its size. Its
repetition rate is target over size: a document is emitted floor(rate) times, and once more with a
probability equal to the fraction, drawn from a hash of the seed and its doc_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_uniform
from credrisk.llm.tables import WORD_PATTERN, join_small, read_documents, stored, whole_text

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Largest target of a source as a multiple of its size.
CEILING = 2.0
SEED = 17


def word_count(text: Column | None = None) -> Column:
    return F.regexp_count(whole_text() if text is None else text, F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   ceiling: float = CEILING) -> DataFrame:
    """Target words per source from rows of (source, size).

    The total is shared by weight; a source whose share exceeds its ceiling stops there, and the rest is
    shared again among the others. All sources up to some ratio of ceiling to weight are full, so sorted
    running sums find the level directly. The table has one row per source, null being one of them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("_ratio")  # sources with equal ratios count together
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("_weight", weight)
                  .withColumn("_most", F.col("source_size") * F.lit(float(ceiling)))
                  .withColumn("_ratio", F.col("_most") / F.col("_weight"))
                  .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
                  .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(full)))
    is_full = F.sum("_most").over(full) + F.col("_ratio") * F.col("_open") <= F.col("_total")
    marked = per_source.withColumn("_full", is_full)
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everything), F.lit(0.0))
    weights_left = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    return marked.select("source", "source_size", F.when(F.col("_full"), F.col("_most"))
                         .otherwise(F.least("_most", left * F.col("_weight") / weights_left)).alias("target"))


def copies(doc_id: Column, source_size: Column, target: Column, seed: int = SEED) -> Column:
    """How often a document is emitted."""
    rate = F.when(source_size > 0, target / source_size).otherwise(F.lit(0.0))
    extra = seeded_uniform(seed, "mix", doc_id) < rate - F.floor(rate)
    return F.floor(rate).cast("long") + extra.cast("long")


def plan_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per row of docs: doc_id, size, source_size, target and taken, the words that the mix takes of it.

    Null texts have no words, and rows without a source form a source of their own. The draw depends only
    on seed and doc_id, so runs agree and repeated rows are taken alike. Sources without words have target
    0. An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    mixed = join_small(sizes, stored(source_targets(sizes), "source-targets"), "source")
    doc_id, size, source_size, target = (F.col(c) for c in ("row.doc_id", "row.size", "found.source_size", "found.target"))
    return mixed.select(doc_id, size, source_size, target,
                        (size * copies(doc_id, source_size, target, seed)).alias("taken"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return plan_mix(read_documents(spark, base_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns."""
    targets = stored(source_targets(docs.select("source", word_count().alias("size"))), "source-targets")
    times = copies(F.col("row.doc_id"), F.col("found.source_size"), F.col("found.target"))
    emitted = join_small(docs, targets, "source").select("row", times.cast("int").alias("times"))
    return emitted.select("row", F.explode(F.array_repeat(F.lit(True), F.col("times")))).select("row.*")
