"""Remove passages that repeat earlier text, found with a sparse suffix tree over words.

A passage is a window of consecutive words. Its suffix is indexed where its smallest prefix begins: of all
short word runs in the window, the one with the smallest hash. Equal windows choose the same place, so one
suffix stands for several windows, and about one word in eight starts an indexed suffix. The suffixes are
shuffled by prefix. Under each prefix, windows of equal content form an inner node of the tree at window depth,
and all its leaves but the earliest repeat it.

Prefixes vary in length. One with more suffixes than a task should hold at once, such as a common phrase in
ever different surroundings, grows to the whole window: each of its windows is shuffled by its own content.

Each task first settles the repeats among its own texts, so a passage that very many documents share reaches
the shuffle once per task and batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.llm.tables import read_documents, stored, whole_text
from credrisk.llm.words import mix, pieces, runs, word_hashes

#: Words in a window.
WINDOW = 20
#: Words in a prefix. A window holds WINDOW - PREFIX + 1 of them, at most 31.
PREFIX = 6
#: Bytes kept of a window's hash; together with its prefix's hash they identify its content.
HASH_BYTES = 6
#: Suffixes from which a prefix counts as crowded and is lengthened.
CROWDED = 2_000
#: Crowded prefixes are found from one in so many suffixes.
SAMPLED = 16

_SUFFIX = "prefix long, doc_id long, start int, windows int, contents binary"
_REPEAT = ["doc_id", "start", "windows"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in every run of `width` values."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


def _later(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier at another place; rows are in order of doc and start."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(keys), bool)
    later[order] = (doc[order] != doc[earliest]) | (start[order] != start[earliest])
    return later


def _suffixes(texts: pa.RecordBatch, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Indexed suffixes of a batch with the windows they stand for; without contents, windows known to repeat.

    Under a crowded prefix every window is a suffix of its own, and its prefix is the whole window.
    """
    texts = texts.take(pa.array(np.argsort(np.asarray(texts.column("doc_id")), kind="stable")))
    words, first = word_hashes(texts.column("text"))
    counts = np.diff(first)
    windows = runs(words, WINDOW)
    at = np.flatnonzero((np.arange(len(words)) + WINDOW <= np.repeat(first[1:], counts))[:len(windows)])
    if not len(at):
        return
    owner = np.repeat(np.arange(len(counts)), counts)[at]
    doc, start = np.asarray(texts.column("doc_id"))[owner], at - first[owner]
    prefixes = runs(words, PREFIX)
    chosen = _smallest(prefixes, WINDOW - PREFIX + 1)[at]
    later = _later(windows[at], doc, start)
    for repeats in (False, True):
        some = np.flatnonzero(later == repeats)
        if not len(some):
            continue
        begins = np.concatenate([[0], np.flatnonzero(np.diff(chosen[some])) + 1])
        sizes = np.diff(np.concatenate([begins, [len(some)]]))
        split = np.isin(prefixes[chosen[some][begins]], crowded) & (not repeats)
        if split.any():
            single = np.repeat(split, sizes)
            single[begins] = True
            split, begins = np.repeat(split, sizes)[single], np.flatnonzero(single)
            sizes = np.diff(np.concatenate([begins, [len(some)]]))
        offsets = at[some] - np.repeat(at[some][begins], sizes)
        data = b"" if repeats else windows[at[some]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        ends = np.concatenate([begins, [len(some)]]) * (0 if repeats else HASH_BYTES)
        prefix = prefixes[chosen[some][begins]]
        prefix = np.where(split, mix(windows[at[some][begins]] + mix(prefix)), prefix)
        if repeats:  # settled already, so these rows need not meet under their prefix
            prefix = mix(doc[some][begins].astype(np.uint64) + (start[some][begins].astype(np.uint64) << np.uint64(40)))
        contents = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefix.view(np.int64)), pa.array(doc[some][begins]),
             pa.array(start[some][begins].astype(np.int32)),
             pa.array(np.add.reduceat(1 << offsets, begins).astype(np.int32)), contents],
            ["prefix", "doc_id", "start", "windows", "contents"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that repeat an earlier one, from suffixes in order of prefix, doc_id and start.

    Between batches only the earliest window of each content under the last prefix is remembered.
    """
    seen = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        prefix, doc, start, windows = (np.asarray(batch.column(name)) for name in ("prefix", *_REPEAT))
        contents = batch.column("contents").cast(pa.large_binary())
        ends = np.frombuffer(contents.buffers()[1], np.int64)[contents.offset:contents.offset + len(contents) + 1]
        known = np.diff(ends) == 0
        raw = np.frombuffer(contents.buffers()[2], np.uint8)[ends[0]:ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
        wide = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
        wide[:, :HASH_BYTES] = raw.reshape(-1, HASH_BYTES)
        owner, offset = np.nonzero((windows[~known, None] >> np.arange(WINDOW - PREFIX + 1)) & 1)
        owner = np.flatnonzero(~known)[owner]
        keys = mix(wide.view("<u8").reshape(-1) + mix(prefix[owner].astype(np.uint64)))
        places = doc[owner], start[owner] + offset
        carried = len(seen[0])
        keys, docs, starts = (np.concatenate([old, new]) for old, new in zip(seen, (keys, *places)))
        later = _later(keys, docs, starts)
        found = np.where(known, windows, 0)
        np.add.at(found, owner, (later[carried:].astype(np.int64) << offset).astype(found.dtype))
        some = found != 0
        yield pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array(start[some]), pa.array(found[some].astype(np.int32))], _REPEAT)
        if len(prefix):
            last = np.flatnonzero(np.concatenate([np.full(carried, bool(prefix[0] == prefix[-1])), prefix[owner] == prefix[-1]]) & ~later)
            last = last[np.unique(keys[last], return_index=True)[1]]
            seen = keys[last], docs[last], starts[last]


def indexed_suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes of all docs, of which no prefix has many more than CROWDED with differing windows."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                for found in _suffixes(part, np.zeros(0, np.uint64)):
                    place = np.asarray(found.column("doc_id")).astype(np.uint64) + (np.asarray(found.column("start")).astype(np.uint64) << np.uint64(40))
                    some = (mix(place) % np.uint64(SAMPLED) == 0) & (np.asarray(pc.binary_length(found.column("contents"))) > 0)
                    yield pa.RecordBatch.from_arrays([found.column("prefix").filter(pa.array(some))], ["prefix"])

    # At most one prefix for CROWDED suffixes, 8 bytes each.
    many = (texts.mapInArrow(sample, "prefix long").groupBy("prefix").count()
            .where(F.col("count") >= CROWDED / SAMPLED).select("prefix").toArrow())
    crowded = docs.sparkSession.sparkContext.broadcast(np.asarray(many["prefix"]).astype(np.int64).view(np.uint64))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                yield from _suffixes(part, crowded.value)

    return texts.mapInArrow(suffixes, _SUFFIX)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of docs that repeat an earlier one: doc_id, start (a word), windows (bit i: start + i repeats)."""
    return (indexed_suffixes(docs).repartition("prefix").sortWithinPartitions("prefix", "doc_id", "start")
            .mapInArrow(_repeats, "doc_id long, start int, windows int"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_removed, and text, the words that stay, joined by spaces.

    A word goes if it lies in a window whose words also start earlier, in a document with a smaller doc_id or
    before it in the same one; all windows are judged on the text as given. Null texts have no words.
    Rows without a doc_id are left whole and count for no other. Rows that repeat a doc_id are taken for the
    same document, so they don't remove each other's words. An empty table gives an empty result.
    """
    repeats = (stored(repeated_windows(docs), "repeated-windows").groupBy(F.col("doc_id").alias("found_id"))
               .agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                removed, total, kept = [], [], []
                for text, starts, windows in zip(*(part.column(k) for k in ("text", "starts", "windows"))):
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    total.append(len(words))
                    if starts.is_valid and len(words) >= WINDOW:
                        begins, bits = np.asarray(starts.values), np.asarray(windows.values)
                        at, offset = np.nonzero((bits[:, None] >> np.arange(WINDOW - PREFIX + 1)) & 1)
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, begins[at] + offset, 1)
                        np.add.at(change, begins[at] + offset + WINDOW, -1)
                        words = list(compress(words, (np.cumsum(change) == 0).tolist()))
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (docs.select("doc_id", whole_text().alias("text")).join(repeats, F.col("doc_id") == F.col("found_id"), "left")
            .select("doc_id", "text", "starts", "windows")
            .mapInArrow(remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated 20-word passages leaves of every document."""
    return remove_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
