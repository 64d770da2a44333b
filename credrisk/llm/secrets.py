"""Find secrets in texts: known forms by pattern, and random strings by two character Markov models.

One model learns the character pairs of secrets, the other those of ordinary identifiers and words. A
string whose log-likelihood is higher by a margin under the first is reported as random.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.llm.tables import read_documents, whole_text
from credrisk.llm.words import pieces

#: Name, pattern, the group whose length counts, and its least length. The order breaks ties of spans.
KNOWN_FORMS = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Strings of at least 16 characters that the models judge; a line of marks alone is none.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{16,}"
#: Strings that teach what is ordinary: words, numbers and identifiers.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,}"
#: Log-likelihood ratio in favour of a random string, in nats, from which one is reported.
MARGIN = 25.0
#: Share of characters that may follow any other, in both models.
ANY_CHARACTER = 0.01

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Letters and digits, base64 and its form for addresses, base32, lower-case letters and digits, and hex digits.
SECRET_ALPHABETS = (ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "_-", ALPHABET[:26] + "234567", ALPHABET[26:62], "0123456789abcdef",
                    "0123456789ABCDEF")
#: Random strings drawn from each of them.
SAMPLES = 2000
_CODE = np.full(129, len(ALPHABET), dtype=np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
#: Characters outside the alphabet share one state; the last state stands before a string's first character.
STATES = len(ALPHABET) + 2

_known = [(name, re.compile(pattern), group, least) for name, pattern, group, least in KNOWN_FORMS]
_hex = re.compile(r"[0-9a-f]{16,}")  # the same matches as [0-9a-f]+ with 16 characters or more
_candidate = re.compile(CANDIDATE)
_ordinary = re.compile(ORDINARY)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the known forms, in order; kind is a place in KNOWN_FORMS."""
    spans = []
    low = text.lower()
    if any(word in low for word in _ASSIGNED):
        _, pattern, group, least = _known[0]
        spans += [(m.start(), 0, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _known[1][1].finditer(text) if m.end() - m.start() >= _known[1][3]]
    spans += [(m.start(), 2, m.end()) for m in _hex.finditer(text)]
    return sorted(spans)


def _pairs(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character pairs of all strings as state * STATES + next state, and the string each belongs to."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    states = _CODE[np.minimum(codes, 128)]
    before = np.roll(states, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = STATES - 1
    return before * STATES + states, np.repeat(np.arange(len(strings)), lengths)


def random_strings(number: int = SAMPLES, length: int = 32, seed: int = 11) -> list[str]:
    """Random strings over each alphabet that keys and passwords are commonly written in, number of each."""
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=length)) for letters in SECRET_ALPHABETS for _ in range(number)]


def as_identifiers(words: list[str]) -> list[str]:
    """The words of a text, a sixth of them as they are and the others joined in the ways that identifiers are.

    Prose holds few identifiers, but those that it will meet are made of words like its own.
    """
    plain, snake, kebab, path, camel, constant = (words[k::6] for k in range(6))
    return [*plain, "_".join(snake), "-".join(kebab), "/".join(path), "".join(map(str.capitalize, camel)), "_".join(constant).upper()]


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training samples: random strings as secrets, and the words of every text, also joined as identifiers, as ordinary ones.

    Strings that touch a known form of secret are in neither class: most are hex digits, which would teach the
    model that all secrets are.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 4 << 20):
                strings = []
                for text in part.column("text").to_pylist():
                    spans = known_spans(text)
                    words = _ordinary.findall(text) if not spans else [
                        m.group() for m in _ordinary.finditer(text) if not any(m.start() < end and start < m.end() for start, _, end in spans)]
                    strings += as_identifiers(words)
                yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string())], ["sample"])

    ordinary = docs.select(whole_text().alias("text")).mapInArrow(sample, "sample string").withColumn("is_secret", F.lit(False))
    secrets = docs.sparkSession.createDataFrame([(s, True) for s in random_strings()], "sample string, is_secret boolean")
    return ordinary.union(secrets)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, secrets over ordinary strings, from labelled samples.

    samples needs sample and is_secret. Each task sends its pair counts, so at most two counts for each
    pair of states reach the driver. A pair's probability leans on how often its second character occurs at
    all, and every character counts half a time more, so unseen pairs and a class without samples are defined.
    A small share goes to all characters alike, so that a joint that the texts never show, as in snake_case or
    camelCase, doesn't make an identifier of ordinary words look random.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            pairs, owner = _pairs(batch.column("sample").fill_null("").to_pylist())
            secret = np.asarray(batch.column("is_secret").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
            for k in (0, 1):
                totals[k] += np.bincount(pairs[secret[owner] == k], minlength=STATES * STATES)
        kind, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(totals[kind, pair])],
                                         ["kind", "pair", "n"])

    counts = np.zeros((2, STATES, STATES))
    sums = samples.select("sample", "is_secret").mapInArrow(count, "kind long, pair long, n long")
    for kind, pair, n in sums.groupBy("kind", "pair").agg(F.sum("n")).collect():
        counts[kind, pair // STATES, pair % STATES] += n
    characters = counts.sum(axis=1, keepdims=True) + 0.5
    characters /= characters.sum(axis=2, keepdims=True)
    pairs = (counts + characters) / (counts.sum(axis=2, keepdims=True) + 1)
    ordinary, secret = np.log((1 - ANY_CHARACTER) * pairs + ANY_CHARACTER / STATES)
    return (secret - ordinary).reshape(-1)


def find_secrets(docs: DataFrame, ratios: np.ndarray, margin: float = MARGIN) -> DataFrame:
    """Per row of docs: doc_id and spans, an array of (kind, start, end) by start.

    docs needs doc_id and text; a null text counts as empty and has no spans. Offsets count code points,
    the end is exclusive. Spans of the known forms are all reported. A string that the models find random
    is added as kind `random` where it touches none of them. Repeated rows are searched alike, and an
    empty table gives an empty result.
    """
    names = [name for name, *_ in KNOWN_FORMS] + ["random"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, owners, strings = [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                spans.append(known_spans(text))
                for m in _candidate.finditer(text):
                    owners.append((k, m.start(), m.end()))
                    strings.append(m.group())
            pairs, owner = _pairs(strings)
            scores = np.bincount(owner, ratios[pairs], minlength=len(strings))
            for at in np.flatnonzero(scores >= margin):
                k, start, end = owners[at]
                if not any(a < end and start < b for a, _, b in spans[k]):
                    spans[k] = sorted([*spans[k], (start, len(names) - 1, end)])
            found = [[{"kind": names[kind], "start": start, "end": end} for start, kind, end in each] for each in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              "spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per known form, a digest of the known spans, and all spans."""
    docs = read_documents(spark, base_dir)
    found = find_secrets(docs, train(labelled_samples(docs)))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def printed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(name) for name, *_ in KNOWN_FORMS],
                        F.sha2(printed(known), 256).alias("base_sha256"), printed(F.col("spans")).alias("spans"))
