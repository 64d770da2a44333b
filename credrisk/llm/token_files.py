"""Token ids of a corpus as ORC files, in ascending order of document ids.

ORC keeps the ids as run-length encoded integers in stripes that are read in parallel. Its row indexes and
a Bloom filter on doc_id let a reader skip the stripes that hold none of the wanted documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credrisk.llm.tables import read_documents, stored, whole_text
from credrisk.llm.words import pieces
from credrisk.session import new_output_dir, partition_count

TOKENIZER_FILE = "word_bpe_49k.json"
#: Id that ends every document.
END_ID = 2
#: Marks at the end of a word, behind a letter that stays a letter when it is normalised. None starts with a bracket or
#: bar that may close a special token.
MARKS_BEHIND = r"([A-Za-z\p{Ll}])([!-/:-=?@\[\\^-`{}~][!-/:-@\[-`{-~]*)( |$)"
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 500_000


class WordEncoder:
    """Encode texts with a tokenizer that drops white space, remembering the ids of each word.

    Such a tokenizer never joins characters across a space or a line end, so the ids of a text are those
    of its parts between them. It also cuts letters from the marks behind them, so these are parted first and
    a word is encoded once for all marks that follow it. A letter that normalising turns into a letter and an
    accent (as it does with a capital dotted i) would join the marks, and stays with them. Ids are kept as
    little-endian 32-bit integers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.found: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many of them each text has. No text may be null.

        Arrow cuts the texts into words and numbers the different ones, so only these are looked up one by one.
        """
        apart = pc.replace_substring_regex(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), MARKS_BEHIND, r"\1 \2 ")
        words = pc.split_pattern(apart, " ")
        numbered = words.flatten().dictionary_encode()
        known = self._ids(numbered.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool, starts = np.frombuffer(b"".join(known), "<i4"), np.cumsum(sizes) - sizes
        word = np.asarray(numbered.indices)
        sizes = sizes[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.repeat(starts[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.asarray(words.offsets) - words.offsets[0].as_py()])

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of some different words."""
        new = [word for word in words if word not in self.found]
        if len(self.found) + len(new) > REMEMBERED:  # words still in use come back from the older half
            self.older, self.found = self.found, {"": b""}
            new = words
        found, letters = self.found, []
        for word in new:
            if word in self.older:
                found[word] = self.older[word]
            elif word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha()):
                letters.append(word)
            elif word:
                found[word] = self._alone(word)
        self._remember(letters)
        return [found[word] for word in words]

    def _alone(self, word: str) -> bytes:
        return np.asarray(self.tokenizer.encode(word, add_special_tokens=False).ids, "<i4").tobytes()

    def _remember(self, letters: list[str]) -> None:
        """Encode words of letters together, many as one text, and tell them apart by the ids that end a word."""
        for at in range(0, len(letters), 1000):
            some = letters[at:at + 1000]
            ids = np.asarray(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<i4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                self.found.update((word, data[a:b]) for word, a, b in zip(some, [0, *ends], ends))
            else:
                self.found.update((word, self._alone(word)) for word in some)


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write doc_id and ids, ordered by doc_id within and across files.

    docs needs doc_id and text. A null or empty text has the end id alone. Rows without a doc_id come
    first, and repeated rows follow each other. definition is the content of the tokenizer's JSON file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in pieces(batch):
                ids, sizes = encoder.encode(part.column("text"))
                ends = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32)
                flat = pa.array(np.insert(ids, np.cumsum(sizes), end_id))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), flat)], ["doc_id", "ids"])

    ordered = (docs.select("doc_id", whole_text().alias("text"))
               .repartitionByRange(partition_count(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")
     .write.option("compression", "zstd").option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids of the documents in a folder of token files, with the file each comes from."""
    schema = spark.read.orc(path).schema
    return spark.read.schema(schema).orc(path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))


def document_positions(tokens: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Running sums stay within a file; the files' own totals, one row each, give the offsets between them.
    """

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = np.asarray(ids.offsets)
            flat = np.asarray(ids.values).astype("<u4", copy=False)
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(crc, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    rows = stored(tokens.select("file", "doc_id", "ids").mapInArrow(
        checksum, f"file string, doc_id {kind}, n_tokens long, ids_crc32 long"), "token-counts")
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    # Spark numbers the files in the order of their rows, with five digits or more.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("_all"))
             .select("file", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(files), "file")
            .select("doc_id", (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32"))


def read_definition(folder: str | None = None) -> str:
    """The tokenizer file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and tell where each document lies in them."""
    path = new_output_dir(spark, "corpus", "token-files")
    write_token_files(read_documents(spark, base_dir), read_definition(), path)
    return document_positions(read_token_files(spark, path))
