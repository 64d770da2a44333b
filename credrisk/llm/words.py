"""Words of a column of texts as 64-bit hashes, computed for a whole Arrow batch at once.

A word is a maximal run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. Nulls count as
empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a slice whose temporary arrays stay in the processor's cache.
IN_CACHE = 1 << 19
#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 64

#: 1 for every byte of a word, 0 for white space.
_IS_WORD = bytes(int(b != 0x20 and not 0x09 <= b <= 0x0D) for b in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; one-to-one."""
    h = values.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


#: Every byte with A-Z as a-z.
_FOLDED = bytes(range(256)).lower()
#: Masks of the lowest 0 to 8 bytes.
_LOWEST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and the offset at which each begins."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end, and the index of each text's first word."""
    inside = np.frombuffer(raw.tobytes().translate(_IS_WORD), bool)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    limits = offsets[(offsets > 0) & (offsets < len(raw))]  # a word never runs on into the next text
    starts[limits] = inside[limits]
    ends[limits - 1] = inside[limits - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each text's first word (one more entry than texts).

    With fold_case, A-Z count as a-z; other letters stay as they are. Words are read eight bytes at a time.
    """
    raw, offsets = text_bytes(column)
    starts, ends, first = word_spans(raw, offsets)
    data = raw.tobytes().translate(_FOLDED if fold_case else None) + bytes(8)
    eights = np.ndarray(len(raw) + 1, "<u8", data, strides=(1,))  # the eight bytes from every place on
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    some = np.flatnonzero(lengths <= LONG_WORD)
    at, left = starts[some], lengths[some]
    while len(some):
        hashes[some] = mix(hashes[some] * _MULTIPLIER + (eights[at] & _LOWEST[np.minimum(left, 8)]))
        more = left > 8
        some, at, left = some[more], at[more] + 8, left[more] - 8
    for k in np.flatnonzero(lengths > LONG_WORD):
        hashes[k] = int.from_bytes(blake2b(data[starts[k]:ends[k]], digest_size=8).digest(), "little")
    return hashes, first


def word_beginnings(column: pa.Array) -> np.ndarray:
    """The first four bytes of every word as one number, with A-Z as a-z; a shorter word ends in zeros."""
    raw, offsets = text_bytes(column)
    starts, ends, _ = word_spans(raw, offsets)
    folded = np.frombuffer(raw.tobytes().translate(_FOLDED), np.uint8)
    found = np.zeros(len(starts), np.uint32)
    for k in range(4):
        letters = folded[np.minimum(starts + k, len(raw) - 1)]
        found = (found << np.uint32(8)) | np.where(starts + k < ends, letters, 0).astype(np.uint32)
    return found.view(np.int32)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of every run of `length` consecutive words, runs across texts included."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = total * _MULTIPLIER + hashes[k:k + len(total)]
    return mix(total)


def pieces(batch: pa.RecordBatch, most_bytes: int = 8 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about most_bytes of text; a longer text forms a slice of its own."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    ends = np.cumsum(lengths)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
