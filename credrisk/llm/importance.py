"""Choose documents like a target set by importance resampling.

Two bag-of-n-grams models, one of the target texts and one of all texts, give each document an importance
weight: the log of how much likelier its words and word pairs are under the first. Gumbel noise on the
weights and a cut at the k largest draw k documents without replacement in proportion to the weights.

The target is described by a bounded number of its texts, whose ids are sent to all tasks, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_hash, seeded_uniform
from credrisk.llm.tables import read_documents, stored, whole_text
from credrisk.llm.target_sample import ascending_keys, key_at_rank
from credrisk.llm.toxicity import is_held_out
from credrisk.llm.words import mix, pieces, runs, word_hashes

#: Words and word pairs are counted in so many hashed buckets.
BUCKETS = 10_000
#: Documents drawn, as a share of all, where the caller names none.
SHARE = 0.5
#: Texts that the target's model is fitted on, at most.
TARGET_ROWS = 20_000
#: Priorities are compared in so many parts of a nat.
PARTS = 1_000_000
SEED = 29
#: Words from all texts that the target's counts start with.
PRIOR = 100.0


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every pair of words that follow each other, and the text it belongs to."""
    words, first = word_hashes(column)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    pairs = runs(words, 2)
    inside = owner[1:] == owner[:-1]
    grams = np.concatenate([mix(words), pairs[inside]]) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def count_grams(texts: DataFrame) -> np.ndarray:
    """Counts per bucket over all rows of text; each task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in pieces(batch):
                counts += np.bincount(_features(part.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[np.asarray(sums["bucket"])] = np.asarray(sums["n"])
    return counts


def importance_weights(docs: DataFrame, target: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """doc_id and log_weight of every row of docs; target holds the doc_id of the texts to resemble.

    At most target_rows of these describe the target, chosen by a hash of their doc_id. All texts count for the other model.
    The target's model leans on the one of all texts as if it had PRIOR more words from them, so without
    target texts all weights are 0. A null or empty text weighs 0.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    chosen = stored(target.select("doc_id").orderBy(seeded_hash(SEED, "target", "doc_id")).limit(target_rows), "target-ids")
    wanted, every = (count_grams(t) for t in (texts.join(F.broadcast(chosen), "doc_id", "left_semi"), texts))
    share = (every + 1) / (every + 1).sum()
    ratios = np.log((wanted + PRIOR * share) / (wanted.sum() + PRIOR)) - np.log(share)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                grams, owner = _features(part.column("text"))
                weights = np.bincount(owner, ratios[grams], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weights)], ["doc_id", "log_weight"])

    return texts.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double")


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Draw a share of docs by importance: doc_id, log_weight, priority and kept, one row per row of docs.

    The noise depends on seed and doc_id alone, so runs agree. Equal priorities go to the smaller doc_id, and a
    missing doc_id comes last. Repeats of the last row drawn are kept with it. An empty table gives an empty result.
    """
    noise = -F.log(-F.log(F.greatest(seeded_uniform(seed, "gumbel", "doc_id"), F.lit(1e-300))))
    rows = stored(importance_weights(docs, target).withColumn("priority", F.col("log_weight") + noise), "importance")
    score, doc = F.floor(-PARTS * F.col("priority")), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    keys = stored(ascending_keys(rows.select(score.alias("score"), doc.alias("doc"))), "importance-keys")
    last = key_at_rank(keys, round(share * rows.count()))
    if last is None:
        return rows.withColumn("kept", F.lit(False))
    return rows.withColumn("kept", (score < last[0]) | ((score == last[0]) & (doc <= last[1])))


def document_quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of every document for resembling those labelled good, and whether it is drawn.

    As large a share is drawn as is good among the labelled documents; without labels all are. Held-out labels,
    marked in the result, have no part in this.
    """
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").where(F.col("quality").isin(0, 1) & ~is_held_out())
    share = labels.agg(F.avg("quality")).first()[0]
    drawn = resample(read_documents(spark, base_dir), labels.where("quality = 1"), 1.0 if share is None else share)
    return drawn.withColumn("held_out", is_held_out())
