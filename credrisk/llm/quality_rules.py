"""Tell poor texts from good ones by a learned list of readable rules.

A rule is a conjunction of thresholds on a text's statistics, such as "at least 0.4 symbols a word and at most 4.2
characters a word". Rules are learned one after the other from labelled texts. Each grows by the threshold that
best separates poor texts from good ones, until no good ones are left, and is then pruned on texts that it has not
seen. The texts it covers are set aside before the next rule. The list becomes one Spark expression, in which the
first rule that holds decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_hash
from credrisk.llm.tables import read_documents, stored, whole_text
from credrisk.llm.words import IN_CACHE, mix, pieces, runs, word_hashes

#: Labelled texts from which the rules are learned, at most.
LABELLED_ROWS = 20_000
#: Share of poor texts among those that a rule covers, on texts it was not grown on, from which it is taken.
LEAST_PRECISION = 0.9
#: Poor texts that a rule covers there at least.
LEAST_COVERED = 2
MOST_RULES = 20
#: Shorter texts, and texts with a larger share of repeated words, are dropped by fixed rules.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks")
#: The statistics that rules compare, as expressions over COUNTS.
STATISTICS = {
    "words": "CAST(n_words AS double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}


#: Bytes of each class of characters. All but the first byte of a character beyond ASCII are left out of its length.
_SYMBOLS, _CAPITALS, _DIGITS, _MARKS, _UNCOUNTED = (
    SYMBOLS.encode(), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"'()+,-./:;=?@[\\]^_`{}~", b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)))


def _repeated_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in a window that the text holds more than once."""
    words, first = word_hashes(column)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(owner[:-WINDOW + 1] == owner[WINDOW - 1:])
    keys = mix(runs(words, WINDOW)[inside] + mix(owner[inside]))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    at = inside[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[at + k] = True
    return counts, np.bincount(owner[covered], minlength=len(counts))


def count_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of every row of docs.

    n_dup_lines are lines with a word that equal an earlier line, n_lines those with a word, n_repeat_words the
    words in windows of WINDOW words that the text holds twice or more. Null texts count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, IN_CACHE):
                n_words, n_repeat_words = _repeated_words(part.column("text"))
                found = []
                for text in part.column("text"):
                    own = text.as_buffer().to_pybytes()
                    lines = [line for line in own.split(b"\n") if line.strip()]
                    symbols, capitals, digits, marks, uncounted = (
                        len(own) - len(own.translate(None, some)) for some in (_SYMBOLS, _CAPITALS, _DIGITS, _MARKS, _UNCOUNTED))
                    found.append((len(own) - uncounted, symbols, len(lines) - len(set(lines)), len(lines), capitals, digits, marks))
                chars, symbols, dup_lines, *others = np.array(found, np.int64).reshape(-1, 7).T
                columns = [n_words, chars, symbols, dup_lines, n_repeat_words, *others]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Threshold:
    """A statistic that reaches a limit, or one that doesn't exceed it."""

    statistic: str
    at_least: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        own = values[self.statistic]
        return own >= self.limit if self.at_least else own <= self.limit

    def column(self) -> Column:
        own = F.expr(STATISTICS[self.statistic])
        return own >= F.lit(self.limit) if self.at_least else own <= F.lit(self.limit)

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<='} {self.limit:g}"


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], count: int) -> np.ndarray:
    covered = np.ones(count, bool)
    for threshold in rule:
        covered &= threshold.holds(values)
    return covered


def _best_threshold(values: dict[str, np.ndarray], poor: np.ndarray) -> Threshold | None:
    """The threshold that gains most information about poor texts, weighted by how many of them it keeps."""
    everywhere = np.log2(max(poor.sum(), 1) / len(poor))
    best, found = 1e-9, None
    for name, own in values.items():
        order = np.argsort(own, kind="stable")
        ranked, poor_until = own[order], np.cumsum(poor[order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])  # between this value and the next
        for at_least in (False, True):
            kept = poor_until[-1] - poor_until[cuts] if at_least else poor_until[cuts]
            size = len(own) - cuts - 1 if at_least else cuts + 1
            gain = kept * (np.log2(np.maximum(kept, 1e-9) / size) - everywhere)
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), cuts[gain.argmax()]
                found = Threshold(name, at_least, float((ranked[cut] + ranked[cut + 1]) / 2))
    return found


def _grow(values: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    rule: list[Threshold] = []
    while 0 < poor.sum() < len(poor) and (threshold := _best_threshold(values, poor)):
        rule.append(threshold)
        inside = threshold.holds(values)
        values, poor = {k: v[inside] for k, v in values.items()}, poor[inside]
    return tuple(rule)


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = LEAST_PRECISION, seed: int = 0) -> list[Rule]:
    """Ordered rules for poor texts from their statistics. No rule is found if all texts are alike or of one class."""
    rules: list[Rule] = []
    rng = np.random.default_rng(seed)
    while len(rules) < MOST_RULES and 0 < poor.sum() < len(poor):
        unseen = rng.permutation(len(poor)) % 3 == 0
        rule = _grow({k: v[~unseen] for k, v in values.items()}, poor[~unseen])
        others, truth = {k: v[unseen] for k, v in values.items()}, poor[unseen]
        # Of all beginnings of the rule, the one that separates the unseen texts best; the shorter if equally good.
        worth = []
        for length in range(1, len(rule) + 1):
            covered = _covers(rule[:length], others, len(truth))
            hit = int((covered & truth).sum())
            if hit >= LEAST_COVERED and hit >= least_precision * covered.sum():
                worth.append((2 * hit - int(covered.sum()), -length))
        if not worth:
            break
        rules.append(rule[:-max(worth)[1]])
        left = ~_covers(rules[-1], values, len(poor))
        values, poor = {k: v[left] for k, v in values.items()}, poor[left]
    return rules


def is_good(rules: Sequence[Rule]) -> Column:
    """The rules as one conditional expression over COUNTS: false from the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        holds = rule[0].column()
        for threshold in rule[1:]:
            holds = holds & threshold.column()
        verdict = F.when(holds, F.lit(False)) if verdict is None else verdict.when(holds, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def rules_from_labels(counted: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from counted texts and labels (doc_id, quality as 0 or 1; other rows are left out).

    At most `rows` labelled texts, chosen by a hash of their doc_id, are fetched with their statistics.
    """
    known = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(seeded_hash(11, "quality", "doc_id")).limit(rows))
    sample = (counted.join(F.broadcast(stored(known, "quality-labels")), "doc_id")
              .select("doc_id", *[F.expr(e).alias(name) for name, e in STATISTICS.items()], (F.col("quality") == 0).alias("poor"))
              .orderBy("doc_id", *STATISTICS).limit(2 * rows).toArrow())
    return learn_rules({name: np.asarray(sample[name]) for name in STATISTICS}, np.asarray(sample["poor"]).astype(bool))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of docs: doc_id, the COUNTS, base_failed and kept.

    docs needs doc_id and text; other columns are ignored. base_failed marks texts of fewer than LEAST_WORDS words,
    null and empty ones included, and those whose repeated words exceed the share MOST_REPEATED. The rules are
    learned from the other labelled texts and judge the rest. Without labels of both kinds, only base_failed counts.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = stored(count_statistics(docs).withColumn("base_failed", failed), "quality-statistics")
    rules = rules_from_labels(counted.where("NOT base_failed"), labels)
    return counted.withColumn("kept", ~F.col("base_failed") & is_good(rules))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep, by rules learned from the labels table."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    counts = [c for c in COUNTS if c not in ("n_lines", "n_capitals", "n_digits", "n_marks")]
    return judge_quality(read_documents(spark, base_dir), labels).select("doc_id", *counts, "base_failed", "kept")
