"""Find and collapse periodic runs: stretches of a text in which the same words come round again and again.

At scale B, the text is cut into blocks of B words. A run whose period lies between B and 2 B holds a whole
block that occurs again one period later, so it is enough to look for each block in the 2 B words after it. An
integer convolution gives the sum of squared differences of block and text at all distances at once; where it
is zero, the block recurs. These distances are seeds, which are compared word by word and extended to both sides.

All texts of a batch form one sequence, with a word of its own after each text that nothing can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credrisk.llm.tables import whole_text
from credrisk.llm.words import IN_CACHE, pieces, word_hashes

#: A run is at least so many words long, and at least so many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Block size of the first scale, which also finds all shorter periods. A run of LEAST_WORDS words holds such a
#: block and its next occurrence for each of these periods.
FIRST_BLOCK = 8
#: The convolutions calculate modulo this prime, whose ROOT generates transforms of up to 2^27 numbers.
PRIME, ROOT = 15 * 2**27 + 1, 31
#: Numbers transformed at once; a single longer block is transformed alone.
TRANSFORMED = 1 << 19


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of this order."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    found = np.ones(1, np.int64)
    while len(found) < size // 2:
        found = np.concatenate([found, found * pow(root, len(found), PRIME) % PRIME])
    return found


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, whose length is a power of two; results come in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(first + second) % PRIME, (first - second) % PRIME * _powers(2 * half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * _powers(2 * half, True) % PRIME
        rows = np.stack([(first + second) % PRIME, (first - second) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Sum of squared differences of each block and its row of following numbers at every distance, modulo PRIME.

    blocks has rows of B numbers and following rows of 3 B - 1; entry d of the result compares a block with the
    B numbers from place d, for d below 2 B.
    """
    count, size = blocks.shape
    padded = np.zeros((2, count, 4 * size), np.int64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, :3 * size - 1] = following
    both = _transform(padded.reshape(2 * count, -1)).reshape(padded.shape)
    products = _transform_back(both[0] * both[1] % PRIME)[:, size - 1:3 * size - 1]
    sums = np.zeros((count, 3 * size), np.int64)
    np.cumsum(following * following % PRIME, axis=1, out=sums[:, 1:])
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + sums[:, size:] - sums[:, :2 * size] - 2 * products) % PRIME


def _agreeing(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree from places a and b on, going forward or back (step -1)."""
    most = min(a, b) + 1 if step < 0 else len(words) - max(a, b)
    done, width = 0, 32
    while done < most:
        width = min(width, most - done)
        if step > 0:
            differ = words[a + done:a + done + width] != words[b + done:b + done + width]
        else:
            differ = (words[a - done - width + 1:a - done + 1] != words[b - done - width + 1:b - done + 1])[::-1]
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done, width = done + width, 2 * width
    return done


def _seeds(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances at which the blocks from these starts recur, and the start of each, in order of distance and start."""
    distances, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at_once = max(1, TRANSFORMED // (8 * size))
    for k in range(0, len(starts), at_once):
        some = starts[k:k + at_once, None]
        reach = some + np.arange(3 * size - 1)
        following = np.where(reach < len(words), words[np.minimum(reach, len(words) - 1)], -1)
        zero = squared_differences(following[:, :size], following) == 0
        zero[:, :1 if size == FIRST_BLOCK else size] = False
        row, distance = np.nonzero(zero)
        distances.append(distance)
        places.append(some[row, 0])
    distance, place = np.concatenate(distances), np.concatenate(places)
    order = np.lexsort((place, distance))
    return distance[order], place[order]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All periodic runs of a sequence of numbers below 2^31: rows of start, length and period, by start and period.

    longest is the length of the longest text in the sequence, if it holds several.
    """
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), np.iinfo(np.int64).max)  # from each word to its next occurrence
    again = words[order][1:] == words[order][:-1]
    gaps[order[:-1][again]] = np.diff(order)[again]
    runs: dict[tuple[int, int], int] = {}
    # For each word a run that holds it, to pass over blocks and seeds that would lead to the same run.
    ends, periods = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    size = FIRST_BLOCK
    while LEAST_PERIODS * size <= max(longest or len(words), LEAST_WORDS):
        # A block with a word that doesn't come again within reach can't recur. One that lies in a run of a smaller
        # period with all that follows recurs at multiples of this period only.
        whole = len(words) // size
        starts = np.flatnonzero(gaps[:whole * size].reshape(whole, size).max(axis=1) < 2 * size) * size
        distance, place = _seeds(words, starts[starts + 3 * size > ends[starts]], size)
        limits = [*np.flatnonzero(np.diff(distance, prepend=-1)).tolist(), len(distance)]
        for a, b in zip(limits[:-1], limits[1:]):
            d, places = int(distance[a]), place[a:b]
            places = places[(places + size + d > ends[places]) | (d % periods[places] != 0)]
            at = 0
            while at < len(places):
                x = int(places[at])
                after = _agreeing(words, x, x + d, 1)
                if after < size:  # a sum that only PRIME divides
                    at += 1
                    continue
                start = x - (_agreeing(words, x - 1, x + d - 1, -1) if x else 0)
                end = x + after + d
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * d) and (start, end) not in runs:
                    runs[start, end] = d  # distances rise, so the first one found for a stretch is its period
                    ends[start:end], periods[start:end] = end, d
                # The stretch on which this distance holds has no more to tell.
                at += int(np.searchsorted(places[at:], x + after - size, side="right"))
        size *= 2
    found = sorted((start, period, end - start) for (start, end), period in runs.items())
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, with one of its own after each text, and where the texts start."""
    hashes, first = word_hashes(column)
    distinct, codes = np.unique(hashes, return_inverse=True)
    own = len(distinct) + np.arange(len(column))
    return np.insert(codes.astype(np.int64), first[1:], own), first + np.arange(len(first))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, n_words, runs, and text with only the first period of each run.

    A run is a stretch of words in which words one period apart are identical, with the smallest such period,
    at least LEAST_PERIODS periods and LEAST_WORDS words long, and as long as its period holds. runs lists all of
    them as (start, length, period) in words, by start and period. A word goes from the text if some run holds
    it after the run's first period; the others are joined by one space.

    docs needs doc_id and text; other columns are ignored. Null and empty texts have no words and no runs.
    Each row is treated on its own, so repeated rows get equal results, and an empty table gives an empty one.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, IN_CACHE):
                sequence, first = _sequence(part.column("text"))
                found = find_runs(sequence, int(np.diff(first).max()) - 1)
                change = np.zeros(len(sequence) + 1, np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                stays = np.cumsum(change)[:-1] == 0
                held = np.searchsorted(found[:, 0], first)
                texts = []
                for k, text in enumerate(part.column("text")):
                    words = text.as_buffer().to_pybytes().split()
                    if held[k] < held[k + 1]:
                        words = compress(words, stays[first[k]:first[k + 1] - 1].tolist())
                    texts.append(b" ".join(words))
                owner = np.repeat(np.arange(part.num_rows), np.diff(held))
                runs = pa.StructArray.from_arrays([pa.array(found[:, 0] - first[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first) - 1), pa.ListArray.from_arrays(pa.array(held.astype(np.int32)), runs),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                  "runs array<struct<start:long,length:long,period:long>>, text string")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Per row of collapse_runs: number of runs, the one with the most periods, and digests of runs and text.

    Of several runs with equally many periods, the first counts, then the one with the shortest period. Without
    runs its columns are null.
    """
    # Quotients of two numbers below 2^26 are equal as doubles only if they are equal.
    order = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"),
                                                   (-r["period"]).alias("period"), r["length"].alias("length")))
    printed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return (collapsed.withColumn("best", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"), best["length"].alias("length"),
        (-best["period"]).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(printed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
