"""Draw the documents that are most like a target set of texts, at random but with the likelier ones ahead.

Word runs are counted in hashed buckets over all documents and over the target texts. A bucket's gain says how
much more frequent it is in the target; all gains form one array, from which a document's weight, the mean gain
of its word runs, is read. Gumbel noise on the weights turns the k highest scores into a draw without replacement.

The k-th highest key is found exactly, without sorting all documents. Keys are kept sorted within blocks. In each
round the blocks tell the medians of their keys still in question, and the median of these, weighted by how many
keys each stands for, splits the rest: at least a quarter of them drops out. Only the documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.llm.tables import read_documents, stored, whole_text
from credrisk.llm.words import pieces

#: Word runs of one to so many words count.
LONGEST_RUN = 1
BUCKETS = 10_000
#: Shorter documents are not drawn.
LEAST_WORDS = 20
#: Documents drawn, in percent of those that are long enough.
PERCENT = 10
SEED = 2024
#: Weights and scores count thousandths of a nat.
SCALE = 1000
#: Keys of one block, 16 bytes each.
BLOCK_KEYS = 1 << 20
#: So many keys in question are sorted at once on the driver instead of being split again.
FEW_KEYS = 4096

#: ASCII letters in lower case, digits and all bytes above ASCII stand for themselves; the others separate words.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_KEY = np.dtype([("score", "<i8"), ("doc", "<i8")])


def _buckets(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of one to `longest` words, and the number of words."""
    words = text.translate(_LETTERS).split()
    codes = list(map(zlib.crc32, words))
    for n in range(2, longest + 1):
        codes += [zlib.crc32(b" ".join(words[k:k + n])) for k in range(len(words) - n + 1)]
    return np.array(codes, np.int64) % buckets, len(words)


def count_runs(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all rows of text fall into each bucket; each task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(_buckets(text.as_buffer().to_pybytes(), longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    sums = (texts.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[np.asarray(sums["bucket"])] = np.asarray(sums["n"])
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Log of how much more frequent each bucket is in the target's texts than in those of docs, in 1/SCALE, rounded down.

    Every bucket counts once more on both sides, so empty tables are defined.
    """
    here, there = count_runs(docs, longest, buckets), count_runs(target, longest, buckets)
    ratios = (there + 1) * float(here.sum() + buckets) / ((here + 1) * float(there.sum() + buckets))
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_features (its word runs), weight, and score, the weight with its noise."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                found = []
                for text in part.column("text"):
                    at, words = _buckets(text.as_buffer().to_pybytes(), longest, len(gains))
                    found.append((words, len(at), int(gains[at].sum()) // len(at) if len(at) else 0))
                columns = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(float(1 << 32)))))
    return weighed.withColumn("score", F.col("weight") + noise)


def ascending_keys(rows: DataFrame) -> DataFrame:
    """The keys (score, doc) of all rows in sorted blocks of bytes, so that ascending order is the order of the draw."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.sort(np.concatenate(held)).tobytes()], pa.binary())], ["keys"])

        for batch in batches:
            keys = np.empty(batch.num_rows, _KEY)
            for name in _KEY.names:
                keys[name] = np.asarray(batch.column(name))
            held.append(keys)
            if sum(map(len, held)) >= BLOCK_KEYS:
                yield block()
                held.clear()
        if held:
            yield block()

    return rows.mapInArrow(pack, "keys binary")


def _middle(keys: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """The lower median of keys[low:high], and their number."""
    score, doc = keys[(low + high - 1) // 2].tolist() if high > low else (0, 0)
    return score, doc, high - low


def key_at_rank(blocks: DataFrame, rank: int) -> tuple[int, int] | None:
    """The key with this rank, counted from 1 in ascending order, or None if there are fewer.

    Each round asks all blocks one question: how many keys lie below the present pivot, how many equal it, and the
    medians of what lies on its two sides. One row per block comes back, for up to BLOCK_KEYS keys.
    """

    def ask(low: tuple | None, pivot: tuple | None, high: tuple | None) -> np.ndarray:
        """Rows of median and number of the keys between low and pivot, then between pivot and high."""

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def place(keys: np.ndarray, key: tuple | None, side: str, otherwise: int) -> int:
                return otherwise if key is None else int(np.searchsorted(keys, np.array(key, _KEY), side))

            for batch in batches:
                rows = []
                for packed in batch.column("keys"):
                    keys = np.frombuffer(packed.as_buffer(), _KEY)
                    a, b = place(keys, low, "right", 0), place(keys, high, "left", len(keys))
                    left, right = place(keys, pivot, "left", a), place(keys, pivot, "right", a)
                    rows.append((*_middle(keys, a, left), *_middle(keys, right, b), right - left))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 7).T], list("abcdefg"))

        found = blocks.mapInArrow(answer, ", ".join(f"{c} long" for c in "abcdefg")).toArrow()
        return np.column_stack([np.asarray(c) for c in found.columns]).astype(np.int64).reshape(-1, 7)

    def between(low: tuple | None, high: tuple | None) -> np.ndarray:
        def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.column("keys"):
                    keys = np.frombuffer(packed.as_buffer(), _KEY)
                    a = 0 if low is None else int(np.searchsorted(keys, np.array(low, _KEY), "right"))
                    b = len(keys) if high is None else int(np.searchsorted(keys, np.array(high, _KEY), "left"))
                    yield pa.RecordBatch.from_arrays([pa.array([keys[a:b].tobytes()], pa.binary())], ["keys"])

        return np.sort(np.frombuffer(b"".join(blocks.mapInArrow(take, "keys binary").toArrow()["keys"].to_pylist()), _KEY))

    low = high = None
    rows = ask(None, None, None)[:, 3:6]
    if not 1 <= rank <= rows[:, 2].sum():
        return None
    while rows[:, 2].sum() > FEW_KEYS:
        rows = rows[rows[:, 2] > 0]
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        reached = np.cumsum(rows[:, 2])
        pivot = tuple(rows[np.searchsorted(reached, (reached[-1] + 1) // 2), :2].tolist())
        answers = ask(low, pivot, high)
        below, equal = answers[:, 2].sum(), answers[:, 6].sum()
        if rank <= below:
            high, rows = pivot, answers[:, :3]
        elif rank <= below + equal:
            return pivot
        else:
            low, rows, rank = pivot, answers[:, 3:6], rank - below - equal
    return tuple(between(low, high)[rank - 1].tolist())


def _with_places(ordered: DataFrame) -> DataFrame:
    """Rows of a sorted table with their place in it, counted from 1."""
    placed = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "sorted-draw")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())  # one row per partition
    before, done = {}, 0
    for k, n in sizes:
        before[k], done = done, done + n
    if not before:
        return placed.withColumn("place", F.lit(None).cast("long")).drop("_at")
    offset = F.create_map(*[F.lit(x) for item in before.items() for x in item])[part]
    return placed.withColumn("place", (offset + within + 1).cast("long")).drop("_at")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw documents that resemble the target's texts: doc_id, n_features, weight, score and rank per row of docs.

    docs needs doc_id (an integer) and text, target needs text. Words are runs of ASCII letters and digits and of
    all other characters beyond ASCII, with A-Z as a-z. Of the N documents with at least least_words words, the
    floor(percent * N / 100) highest scores are drawn, and rank numbers them from 1; ties go to the smaller doc_id.
    rank is null for the rest. Null and empty texts have no words and weigh 0. A row without a doc_id comes last
    among equal scores. Repeated rows are ranked one after the other, in any order. Without target texts,
    rarer words weigh more. An empty table gives an empty result.
    """
    rows = stored(score_documents(docs, bucket_gains(docs, target, longest, buckets), longest, seed), "target-scores")
    keyed = rows.withColumn("_score", -F.col("score")).withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))
    long_enough = F.col("n_words") >= least_words
    wanted = percent * rows.where(long_enough).count() // 100
    last = None
    if wanted:
        keys = keyed.where(long_enough).select(F.col("_score").alias("score"), F.col("_doc").alias("doc"))
        last = key_at_rank(stored(ascending_keys(keys), "draw-keys"), wanted)
    result = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return rows.select(*result, F.lit(None).cast("long").alias("rank"))
    ahead = long_enough & ((F.col("_score") < last[0]) | ((F.col("_score") == last[0]) & (F.col("_doc") <= last[1])))
    drawn = _with_places(keyed.where(ahead).orderBy("_score", "_doc"))
    # Repeated rows can share the last key; only as many of them as are wanted have a rank.
    return (drawn.select(*result, F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
            .union(keyed.where(~ahead).select(*result, F.lit(None).cast("long"))))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all documents of some length, drawn for their likeness to the benchmark's texts."""
    target = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return draw_like_target(read_documents(spark, base_dir), target)
