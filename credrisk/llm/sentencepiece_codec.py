"""Encode texts exactly as a SentencePiece model of the merge type does, and decode them again.

Instead of merging pairs over a whole text, the encoder walks over it once (backtracking): at each place
it takes the longest piece that an Aho-Corasick automaton finds there and that may follow the piece
before it. Two pieces may be neighbours if merging their joined text gives the same two pieces back. If
no piece fits, the last one is taken back, and a bitfield remembers that no encoding passes this place.

No piece of such a vocabulary holds a space after another character, so a text splits before its
spaces into segments that never merge with each other. Each worker encodes a segment once and keeps the result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from credrisk.llm.tables import read_documents, whole_text
from credrisk.llm.words import IN_CACHE, pieces

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Segments and piece pairs that a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Longer segments, which seldom come again, are encoded anew; so the memory has a bound in bytes.
LONGEST_REMEMBERED = 64


class MergeEncoder:
    """Encoder of one SentencePiece model of the merge (BPE) type with byte fallback."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        self.pieces: dict[str, int] = {}
        self.bytes = [0] * 256
        for i in range(len(sp)):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i)):
                self.pieces[piece] = i
        self.characters = {piece for piece in self.pieces if len(piece) == 1}
        self.scores = {piece: sp.get_score(i) for piece, i in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the model has pieces that reach over a space")
        # A piece that its own merges don't reach never occurs in an encoding.
        reached = [piece for piece in self.pieces if self._merge(piece) == [piece]]
        self.automaton = ahocorasick.Automaton()
        for piece in reached:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        known = set(reached)
        self.shorter = {piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in known), None)
                        for piece in reached}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.segments: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        # A character that only byte pieces can express, such as a line end, also separates segments.
        line_end = "" if any("\n" in piece for piece in self.pieces) else "\n"
        self.split = re.compile(f"{SPACE}*[^{SPACE}{line_end}]+|{SPACE}+" + f"|{line_end}" * bool(line_end)).findall

    def _merge(self, text: str) -> list[str]:
        """Merge by priority: always the neighbours whose joined piece scores highest, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = fits = self._merge(left + right) == [left, right]
        return fits

    def _backtrack(self, text: str) -> list[str]:
        """Encode a run of characters that are all in the vocabulary."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, (size, piece) in self.automaton.iter(text):
            longest[end - size] = piece  # matches come by their end, so the longest one of a place comes last
        is_open = bytearray(b"\1") * (len(text) + 1)
        taken: list[str] = []
        at, piece = 0, longest[0]
        pairs, shorter = self.pairs, self.shorter
        while piece is not None:
            last = taken[-1] if taken else None
            while piece is not None:
                if is_open[at + len(piece)]:
                    fits = last is None or pairs.get((last, piece))
                    if fits or fits is None and self._may_follow(last, piece):
                        break
                piece = shorter[piece]
            if piece is not None:
                taken.append(piece)
                at += len(piece)
                piece = longest[at]
            else:
                is_open[at] = 0
                at -= len(taken.pop())
                piece = last
        return taken

    def _segment(self, text: str) -> tuple[int, ...]:
        if self.characters.issuperset(text):
            return tuple([self.pieces[piece] for piece in self._backtrack(text)])
        ids: list[int] = []
        run = 0
        for k in range(len(text) + 1):
            if k == len(text) or text[k] not in self.pieces:
                if run < k:
                    ids.extend(self.pieces[piece] for piece in self._backtrack(text[run:k]))
                if k < len(text):
                    ids.extend(self.bytes[b] for b in text[k].encode())
                run = k + 1
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text, without begin or end ids."""
        if not text:
            return []
        segments = self.split(SPACE + text.replace(" ", SPACE))
        found = self.segments
        try:
            return list(chain.from_iterable([found[s] for s in segments]))
        except KeyError:
            if len(found) >= REMEMBERED:  # segments still in use come back from the older half
                self.older, self.segments = found, {}
                found = self.segments
            ids: list[int] = []
            for s in segments:
                own = found.get(s) or self.older.get(s) or self._segment(s)
                if len(s) <= LONGEST_REMEMBERED:
                    found[s] = own
                ids.extend(own)
            return ids

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids) if ids else ""


_encoders: dict[int, MergeEncoder] = {}


def _encoder(model: bytes) -> MergeEncoder:
    """One encoder per Python worker, kept between tasks."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = MergeEncoder(model)
    return _encoders[key]


def encode_and_decode(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row of docs: the columns to keep, ids (array of int) and decoded, the text that the ids give back.

    docs needs text and the columns to keep. A null or empty text has no ids and decodes to an empty text. Every
    row is encoded by itself, repeated ones too; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in pieces(batch, IN_CACHE, column="_text"):
                ids = [encoder.encode(text) for text in part.column("_text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in keep], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(map(encoder.decode, ids), pa.string())], [*keep, "ids", "decoded"])

    kept = docs.select(*keep)
    schema = StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return docs.select(*keep, whole_text().alias("_text")).mapInArrow(encode, schema)


def read_model(folder: str | None = None) -> bytes:
    """The model file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids to train on: doc_id, source, n_tokens and ids of every row of docs.

    Documents that a mix repeats stay repeated. Null and empty texts have no ids. Other columns are left out.
    """
    return encode_and_decode(docs, read_model(), ["doc_id", "source"]).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to.

    Null and empty texts have no tokens. Repeated rows have equal results, and an empty table has none.
    """
    return encode_and_decode(read_documents(spark, base_dir), read_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
