"""Documents with similar sets of word shingles, joined by PartEnum signatures.

Two sets of a size band whose Jaccard similarity reaches the threshold differ in at most k shingles. The
hash domain is cut into groups of three partitions. With k // 2 + 1 groups, k differences leave some group
with no more than one partition touched, so the two sets agree on the other two. Each set therefore emits, for
every group, one signature per pair of its partitions, and any two similar sets share a signature. A few
groups more, and they share as many more signatures, which tells them from sets that agree on a few by chance.

Signatures over few shingles, or over a passage that many texts quote, are common to many sets that aren't similar.
So each set leaves out its most frequent signatures, though fewer than similar sets share. Both sets of a pair order
signatures alike, so the rarest ones that they share stay in both.

Sets that share a signature are compared exactly, but not all with all. First each is compared with the
smallest document of its signature. Documents found connected need no further comparison with each other;
only documents of different components that share a signature are compared in a second round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from credrisk.llm.components import connected_components
from credrisk.llm.tables import read_documents, stored, whole_text, with_decision
from credrisk.llm.words import IN_CACHE, mix, pieces, runs, word_hashes

#: Longs of a set's parity sketch: the bits in which two sketches differ never exceed the differing shingles.
SKETCH_LONGS = 8
#: Sets of more than LONG_SET elements would fill that sketch, so they also have a longer one.
LONG_SET, LONG_SKETCH_LONGS = 800, 16
#: Leading zero bits of a signature, which compress well in a shuffle. Sets that agree on the others by chance are
#: told apart when they are compared.
UNUSED_BITS = np.uint64(24)
#: A size band ends at so many times its first size.
BAND_WIDTH = 1.4
#: One spare group of partitions for so many that similar sets need.
SPARE = 5
#: Largest set size for which bands are laid out.
LARGEST = 1 << 40


def shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of words, sorted, and the index of each text's first one.

    A-Z count as a-z. A text with fewer words is one run; a text without words has none.
    """
    words, first = word_hashes(column, fold_case=True)
    counts = np.diff(first)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    found = np.empty(int(sizes.sum()), np.uint64)
    for n in range(1, length + 1):
        texts = np.flatnonzero(counts >= length if n == length else counts == n)
        if len(texts):
            every = runs(words, n) + np.uint64(n)
            within = np.arange(sizes[texts].sum()) - np.repeat(np.cumsum(sizes[texts]) - sizes[texts], sizes[texts])
            found[np.repeat(ends[texts] - sizes[texts], sizes[texts]) + within] = every[np.repeat(first[texts], sizes[texts]) + within]
    begins = ends - sizes
    for a, b in zip(begins, ends):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[begins[sizes > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[np.concatenate([begins, ends[-1:]])] if len(sizes) else np.zeros(1, int)


def size_bands(percent: int) -> np.ndarray:
    """First size of each band. In the first one, only equal sets are similar."""
    first = (99 + percent) // (2 * (100 - percent)) + 1 if percent < 100 else LARGEST
    starts = [1, first]
    while starts[-1] < LARGEST:
        starts.append(int(starts[-1] * max(BAND_WIDTH, 110 / percent)) + 1)
    return np.array(starts)


def partition_groups(largest: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sets of up to `largest` elements: groups of partitions, how many of its most frequent signatures each set
    leaves out, and how many signatures similar sets share after that."""
    most = 2 * largest * (100 - percent) // (100 + percent)  # elements in which similar sets can differ
    needed = most // 2 + 1
    shared = 1 + needed // SPARE
    left_out = 9 * shared // 10
    return needed + needed // SPARE, left_out, shared - left_out


def signature_limits(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many signatures each set leaves out, and how many it then still shares with each similar set that isn't larger."""
    starts = size_bands(percent)
    return partition_groups(starts[np.searchsorted(starts, sizes, side="right")] - 1, percent)[1:]


def signatures(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of all sets, and the set each belongs to. The lowest bit tells a set's two bands apart."""
    starts = size_bands(percent)
    sizes = np.diff(first)
    band = np.searchsorted(starts, sizes, side="right") - 1
    found, owners = [], []
    for step in (0, 1):  # a set meets larger partners in the next band if it is large enough for them
        at = band + step
        takes = np.flatnonzero((sizes > 0) & (at > 0) & ((step == 0) | (100 * sizes >= percent * starts[at])))
        if not len(takes):
            continue
        parts = 3 * partition_groups(starts[at[takes] + 1] - 1, percent)[0]
        begins = np.cumsum(parts) - parts
        n = sizes[takes]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        own = hashes[np.repeat(first[takes], n) + within]
        place = np.repeat(begins, n) + ((own >> np.uint64(8)) % np.repeat(parts, n).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, place, mix(own))
        pairs = np.repeat(sums.reshape(-1, 3).sum(axis=1, dtype=np.uint64), 3) - sums
        number = np.arange(len(sums)) - np.repeat(begins, parts)
        tag = mix((np.repeat(at[takes], parts) * (1 << 32) + number).astype(np.uint64))
        found.append((mix(pairs + tag) >> UNUSED_BITS & ~np.uint64(1)) | np.repeat(at[takes] & 1, parts).astype(np.uint64))
        owners.append(np.repeat(takes, parts))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def _parity(hashes: np.ndarray, owner: np.ndarray, sets: int, longs: int) -> pa.Array:
    """A sketch for each of `sets` sets: for every bit, whether an odd number of the set's hashes fall on it."""
    bits = 64 * longs
    odd = np.bincount(owner * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=sets * bits) % 2
    return pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64))


def _profile(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per row: doc_id, size of its set, a 128-bit key and parity sketches of the set, and its signatures."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, IN_CACHE):
                hashes, first = shingles(part.column("text"), length)
                sizes = np.diff(first)
                left_out, least_shared = signature_limits(sizes, percent)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                keys = np.zeros((2, len(sizes)), np.uint64)
                for k in (0, 1):
                    np.add.at(keys[k], owner, mix(hashes + np.uint64(k + 1)))
                is_long = sizes > LONG_SET
                of_long = np.repeat(is_long, sizes)
                long_sketch = _parity(hashes[of_long], np.repeat(np.arange(is_long.sum()), sizes[is_long]), is_long.sum(), LONG_SKETCH_LONGS)
                long_ends = np.concatenate([[0], np.cumsum(is_long)]).astype(np.int32) * LONG_SKETCH_LONGS
                found, owners = signatures(hashes, first, percent)
                order = np.argsort(owners, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sizes)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(left_out), pa.array(least_shared),
                     pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH_LONGS),
                                                _parity(hashes, owner, len(sizes), SKETCH_LONGS)),
                     pa.ListArray.from_arrays(pa.array(long_ends), long_sketch),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found[order].view(np.int64)))],
                    ["doc_id", "n_shingles", "left_out", "least_shared", "key0", "key1", "sketch", "long_sketch", "signatures"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        profile, "doc_id long, n_shingles long, left_out long, least_shared long, key0 long, key1 long, sketch array<long>, "
                 "long_sketch array<long>, signatures array<long>")


def _sets(texts: DataFrame, length: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, IN_CACHE):
                hashes, first = shingles(part.column("text"), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["doc_id", "shingles"])

    return texts.mapInArrow(sets, "doc_id long, shingles array<long>")


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a and b leave the threshold within reach."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")

    def in_reach(sketch: str, longs: int) -> Column:
        differing = sum((F.bit_count(F.get(f"a.{sketch}", F.lit(k)).bitwiseXOR(F.get(f"b.{sketch}", F.lit(k)))) for k in range(longs)), F.lit(0))
        return (100 + percent) * differing <= (100 - percent) * (a + b)

    return ((100 * F.least(a, b) >= percent * F.greatest(a, b)) & in_reach("sketch", SKETCH_LONGS)
            & ((F.least(a, b) <= LONG_SET) | in_reach("long_sketch", LONG_SKETCH_LONGS)))


def _similar(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, counted exactly."""
    pairs = stored(pairs, "candidate-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    sets = stored(_sets(texts.join(ids, "doc_id", "left_semi"), length), "candidate-sets")
    left, right = (sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"{end}_set")) for end in ("a", "b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(left, "a").join(right, "b")
            .where((100 + percent) * common >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b"))


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least `percent` % Jaccard similarity: doc_id, n_shingles, component_id.

    docs needs doc_id (an integer) and text. A document's set holds its distinct runs of `length` words,
    with A-Z as a-z; a shorter text is one run. component_id is the smallest doc_id reachable by links, the
    document itself included. Documents without words are linked with none, and neither are rows without a
    doc_id, whose component is null. Repeated rows get the same result. An empty table gives an empty one.
    """
    # The signatures are many times larger than the rest, so they are computed again rather than stored.
    profiles = stored(_profile(docs, length, percent).drop("signatures"), "shingle-profiles")
    some = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets form one class, for which its smallest document stands.
    classes = stored(some.groupBy("key0", "key1").agg(F.min("doc_id").alias("class_id")), "shingle-classes")
    sketches = stored(some.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
                      .select("doc_id", "n_shingles", "least_shared", "sketch", "long_sketch").dropDuplicates(["doc_id"]), "shingle-sketches")

    # Only one document of each class has its signatures dealt out, so many copies don't meet in one task.
    same = Window.partitionBy("signature")
    frequent_first = Window.partitionBy("doc_id", F.col("signature").bitwiseAND(F.lit(1))).orderBy(F.desc("sets"), "signature")
    # Texts are sent to this join, as their signatures would take several times their place.
    dealt = _profile(docs.select("doc_id", "text").join(sketches.select("doc_id"), "doc_id", "left_semi"), length, percent)
    shared = stored(dealt.select("doc_id", "left_out", F.explode("signatures").alias("signature"))
                    .withColumn("pivot", F.min("doc_id").over(same)).withColumn("sets", F.count(F.lit(1)).over(same))
                    .where("sets > 1").withColumn("place", F.row_number().over(frequent_first)).where("place > left_out")
                    .select("signature", "doc_id", "pivot"), "shared-signatures")
    texts = docs.select("doc_id", whole_text().alias("text"))
    near = _may_be_similar(percent)

    def promising(pairs: DataFrame) -> DataFrame:
        """Of pairs (p, q, n) that share n signatures, those that the counts and sketches leave in question."""
        larger = F.when(F.col("a.n_shingles") > F.col("b.n_shingles"), F.col("a.least_shared")).otherwise(F.col("b.least_shared"))
        return (pairs.join(sketches.alias("a"), F.col("p") == F.col("a.doc_id"))
                .join(sketches.alias("b"), (F.col("q") == F.col("b.doc_id")) & near & (F.col("n") >= larger))
                .select(F.col("p").alias("a"), F.col("q").alias("b")))

    stars = (shared.where("doc_id <> pivot").groupBy(F.col("pivot").alias("p"), F.col("doc_id").alias("q"))
             .agg(F.count(F.lit(1)).alias("n")))
    links = stored(_similar(promising(stars), texts, length, percent), "similar-pairs")

    found = connected_components(links)
    labelled = (shared.join(found, F.col("doc_id") == F.col("node"), "left")
                .select("signature", "doc_id", F.coalesce("root", "doc_id").alias("label")))
    split = labelled.groupBy("signature").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    # The whole sketches are compared inside the join, so that hardly any pair leaves it that isn't similar.
    open_rows = stored(labelled.join(split.select("signature"), "signature").join(sketches, "doc_id"), "open-signatures")
    larger = F.when(F.col("a.n_shingles") > F.col("b.n_shingles"), F.col("a.least_shared")).otherwise(F.col("b.least_shared"))
    rest = (open_rows.alias("a").join(open_rows.alias("b"), (F.col("a.signature") == F.col("b.signature"))
                                      & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.label") != F.col("b.label")) & near)
            .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.first(larger).alias("least")).where("n >= least").select("a", "b"))
    found = connected_components(links.union(_similar(rest, texts, length, percent)))

    roots = classes.join(found, F.col("class_id") == F.col("node"), "left").select(
        "key0", "key1", F.coalesce("root", "class_id").alias("component"))
    return (profiles.join(roots, ["key0", "key1"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word runs."""
    return similar_groups(read_documents(spark, base_dir), length=3, percent=90)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, with all its columns."""
    groups = similar_groups(docs)
    return with_decision(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
