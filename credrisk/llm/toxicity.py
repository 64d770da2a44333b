"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary texts.

Each model estimates a word from the word before it by absolute discounting. What the discount frees goes to
the word alone, then to its leading letters, and there to counts that both classes share: after how many
different words a word occurs, and in how many words a beginning. So a phrase of ordinary words can be toxic,
an unseen form of a toxic word still speaks for its class, and a word that is merely rare speaks for neither.
A text's score comes from the length-normalised difference of its two log-likelihoods, over the whole text and
over its most toxic word, each with the words in context and alone.

A word's log-likelihood ratio is a sum of what is known of the pair, the word before, the word and its
beginning. N-grams that no class has seen more often than the discount add exactly nothing, so the terms are far
fewer than the words counted. The models are fitted on a bounded number of labelled texts, so their terms fit into
one table that every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_hash
from credrisk.llm.tables import read_documents, stored, whole_text
from credrisk.llm.words import IN_CACHE, pieces, word_beginnings, word_hashes

#: Taken off every count: an n-gram seen once or twice in one class says nothing yet.
DISCOUNT = 2.0
#: Labelled texts that the models are fitted on, at most.
LABELLED_ROWS = 20_000
#: Score from which a text is predicted toxic.
THRESHOLD = 0.3

#: Tell apart the keys of beginnings, of words as context, and of pairs.
_BEGINNING, _CONTEXT, _PAIR = 0x2545F4914F6CDD1D, 0x1B03738712FAD5C9, 0x5851F42D4C957F2D


@dataclass
class ToxicityModel:
    """Terms of the log-likelihood ratio by sorted key, its value without any term, and the score's weights."""

    keys: np.ndarray
    values: np.ndarray
    base: float
    weights: np.ndarray

    def __post_init__(self) -> None:
        # Most keys have no term; a look at their low bits tells, without a search.
        self.present = np.zeros(1 << max(10, (8 * len(self.keys)).bit_length()), bool)
        self.present[self.keys & (len(self.present) - 1)] = True

    def ratios(self, keys: np.ndarray) -> np.ndarray:
        """The log-likelihood ratio of every word alone, and what its context adds, from the four keys of each."""
        total = np.zeros((keys.shape[1], 2))
        total[:, 0] = self.base
        for k, own in enumerate(keys):
            some = np.flatnonzero(self.present[own & (len(self.present) - 1)])
            at = np.minimum(np.searchsorted(self.keys, own[some]), len(self.keys) - 1)
            total[some, k // 2] += np.where(self.keys[at] == own[some], self.values[at], 0)
        return total


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word, the word before it (0 for a text's first), and the index of each text's first word."""
    words, first = word_hashes(column, fold_case=True)
    words = words.view(np.int64)
    before = np.concatenate([np.zeros(1, np.int64), words])[:len(words)]
    before[first[:-1][np.diff(first) > 0]] = 0
    return words, before, first


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The four keys of every word's terms, and the index of each text's first word."""
    words, before, first = _ngrams(column)
    turned = before.view(np.uint64)
    turned = ((turned << np.uint64(21)) | (turned >> np.uint64(43))).view(np.int64)
    return np.stack([words, word_beginnings(column).astype(np.int64) ^ _BEGINNING, before ^ _CONTEXT, turned ^ words ^ _PAIR]), first


def _features(ratios: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and largest log-likelihood ratio of each text's words, in context and then alone; 0 without words."""
    lengths = np.diff(first)
    found = np.zeros((len(lengths), 4))
    some = lengths > 0
    if some.any():
        begins = first[:-1][some]
        for k, of in enumerate((ratios.sum(axis=1), ratios[:, 0])):
            found[some, 2 * k] = np.add.reduceat(of, begins) / lengths[some]
            found[some, 2 * k + 1] = np.maximum.reduceat(of, begins)
    return found


def count_ngrams(samples: DataFrame) -> DataFrame:
    """Counts over rows of (text, toxic): before, word, beginning, ordinary, toxic, and after_ordinary and after_toxic.

    Rows without before count a word alone; the last two say after how many different words it occurs. Pairs are
    listed if a class has more of them than the discount takes off.
    """

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, IN_CACHE):
                words, before, first = _ngrams(part.column("text"))
                toxic = np.repeat(np.asarray(part.column("toxic")), np.diff(first))
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(words), pa.array(word_beginnings(part.column("text"))),
                                                  pa.array(toxic.astype(np.int32))], ["before", "word", "beginning", "toxic"])

    pairs = (samples.select("text", F.col("toxic").cast("int").alias("toxic"))
             .mapInArrow(ngrams, "before long, word long, beginning int, toxic int")
             .groupBy("before", "word").agg(F.max("beginning").alias("beginning"), F.sum(1 - F.col("toxic")).alias("ordinary"),
                                            F.sum("toxic").alias("toxic")))
    return (pairs.selectExpr(f"""inline(array_compact(array(
                named_struct('before', CAST(NULL AS long), 'word', word, 'beginning', beginning, 'ordinary', ordinary, 'toxic', toxic, 'after_ordinary', least(ordinary, 1L), 'after_toxic', least(toxic, 1L)),
                IF(before <> 0 AND greatest(ordinary, toxic) > {DISCOUNT},
                   named_struct('before', before, 'word', word, 'beginning', beginning, 'ordinary', ordinary, 'toxic', toxic, 'after_ordinary', least(ordinary, 1L), 'after_toxic', least(toxic, 1L)), NULL))))""")
            .groupBy("before", "word").agg(F.max("beginning").alias("beginning"), *[F.sum(c).alias(c) for c in ("ordinary", "toxic", "after_ordinary", "after_toxic")]))


def _kept(count: str) -> Column:
    return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))


def _estimate(counts: DataFrame) -> tuple[DataFrame, float]:
    """The terms of the log-likelihood ratio, and its value for a word of which nothing is known."""
    classes = ("ordinary", "toxic")
    # A word alone counts once for each word that it follows, so copied passages don't weigh more than their text.
    words = counts.where("before IS NULL").select("word", "beginning", *[F.col(c).alias(f"seen_{c}") for c in classes],
                                                  *[F.col(f"after_{c}").alias(c) for c in classes])
    begun = stored(words.groupBy("beginning").agg(*[F.sum(c).alias(f"begun_{c}") for c in classes], F.count(F.lit(1)).alias("forms")),
                   "word-beginnings")

    def sums(df: DataFrame, prefix: str) -> dict:
        row = df.agg(*[F.sum(prefix + c).alias(f"total_{c}") for c in classes],
                     *[F.sum(F.least(F.col(prefix + c), F.lit(DISCOUNT))).alias(f"freed_{c}") for c in classes], F.count(F.lit(1)).alias("n")).first()
        return {k: float(v or 0) for k, v in row.asDict().items()}

    of_words, of_begun = sums(words, ""), sums(begun, "begun_")
    total = {c: max(1.0, of_words[f"total_{c}"]) for c in classes}
    freed, freed_begun = ({c: max(1.0, of[f"freed_{c}"]) / total[c] for c in classes} for of in (of_words, of_begun))
    forms = of_words["n"] + 0.5 * (of_begun["n"] + 1)
    base = float(np.log(freed["toxic"] * freed_begun["toxic"] / freed["ordinary"] / freed_begun["ordinary"]))

    begun = begun.select("*", *[(freed[c] * (_kept(f"begun_{c}") / total[c] + freed_begun[c] * (F.col("forms") + 0.5) / forms)).alias(f"start_{c}")
                                for c in classes]).withColumn("start", F.log(F.col("start_toxic") / F.col("start_ordinary")))
    share = (F.col("ordinary") + F.col("toxic") + 0.5) / (F.col("begun_ordinary") + F.col("begun_toxic") + 1)
    # Only words and beginnings that a class has seen more often than the discount have terms of their own.
    known = (words.where(F.greatest("seen_ordinary", "seen_toxic") > DISCOUNT).join(begun, "beginning")
             .select("word", "start", "seen_ordinary", "seen_toxic", *[(_kept(c) / total[c] + F.col(f"start_{c}") * share).alias(f"p_{c}") for c in classes]))
    known = stored(known.withColumn("alone", F.log(F.col("p_toxic") / F.col("p_ordinary"))), "word-estimates")
    pairs = counts.where("before IS NOT NULL").select("before", "word", *[F.col(c).alias(f"pair_{c}") for c in classes])
    # What a word leaves to words that it seldom precedes; the end of a text counts among these.
    left = [(1 - F.col(f"followed_{c}") / F.greatest(F.col(f"seen_{c}"), F.lit(1))).alias(f"left_{c}") for c in classes]
    contexts = stored(pairs.groupBy("before").agg(*[F.sum(_kept(f"pair_{c}")).alias(f"followed_{c}") for c in classes])
                      .join(known.select(F.col("word").alias("before"), "seen_ordinary", "seen_toxic"), "before")
                      .select("before", *[F.col(f"seen_{c}").alias(f"before_{c}") for c in classes], *left)
                      .withColumn("context", F.log(F.col("left_toxic") / F.col("left_ordinary"))), "word-contexts")
    after = [_kept(f"pair_{c}") / F.greatest(F.col(f"before_{c}"), F.lit(1)) + F.col(f"left_{c}") * F.col(f"p_{c}") for c in classes]
    turned = F.shiftleft("before", 21).bitwiseOR(F.shiftrightunsigned("before", 43))

    def terms(df: DataFrame, key: Column, value: Column) -> DataFrame:
        return df.select(key.alias("key"), value.cast("float").alias("value"))

    return (terms(known, F.col("word"), F.col("alone") - F.col("start"))
            .union(terms(begun.where(F.greatest("begun_ordinary", "begun_toxic") > DISCOUNT),
                         F.col("beginning").cast("long").bitwiseXOR(F.lit(_BEGINNING)), F.col("start") - base))
            .union(terms(contexts, F.col("before").bitwiseXOR(F.lit(_CONTEXT)), F.col("context")))
            .union(terms(pairs.join(known, "word").join(contexts, "before"), turned.bitwiseXOR(F.col("word")).bitwiseXOR(F.lit(_PAIR)),
                         F.log(after[1] / after[0]) - F.col("context") - F.col("alone")))), base


def _fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a slight ridge; a single class gives its constant score."""
    if not 0 < toxic.sum() < len(toxic):
        return np.array([30.0 if toxic.any() else -30.0, 0, 0, 0, 0])
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(5), np.diag([1e-6, 0.1, 0.1, 0.1, 0.1])
    for _ in range(50):
        p = _logistic(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns row (the columns of docs), features (four numbers computed from text) and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        found = [np.zeros((0, 4))]
        for part in pieces(pa.RecordBatch.from_arrays([text], ["text"]), IN_CACHE):
            keys, first = _keys(part.column("text"))
            found.append(_features(shared.value.ratios(keys), first))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * 4), pa.array(np.concatenate(found).reshape(-1)))

    z = sum((float(w) * F.col("features")[k] for k, w in enumerate(model.weights[1:])), F.lit(float(model.weights[0])))
    return (docs.select(F.struct("*").alias("row"), features(whole_text()).alias("features"))
            .withColumn("score", 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))))))


def train(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic as 0 or 1; other rows are left out).

    At most `rows` labels take part, chosen by a hash of their doc_id. They are sent to the texts, so no text is
    shuffled. Without toxic labels, every text scores 0.
    """
    known = stored(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                   .orderBy(seeded_hash(5, "toxicity", "doc_id")).limit(rows), "toxicity-labels")
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(known), "doc_id").select("text", "toxic")
    terms, base = _estimate(stored(count_ngrams(texts), "ngram-counts"))
    table = terms.select("key", "value").toArrow()
    keys, values = np.asarray(table["key"]).astype(np.int64), np.asarray(table["value"]).astype(np.float32)
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], values[order], base, np.zeros(5))
    # One row of four numbers for each labelled text.
    fitted = _scored(texts, model).select(*[F.col("features")[k].alias(f"x{k}") for k in range(4)], F.col("row.toxic").alias("toxic")).toArrow()
    model.weights = _fit_weights(np.column_stack([np.asarray(fitted[f"x{k}"]) for k in range(4)]), np.asarray(fitted["toxic"]))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """docs with the score of the column text, 0 to 1; a null or empty text scores as one without any evidence.

    An existing column of this name is replaced.
    """
    return _scored(docs, model).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != name], F.col("score").alias(name))


def is_held_out() -> Column:
    """Whether a document is set apart for evaluation; its label is never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def _train_on(docs: DataFrame, base_dir: str) -> ToxicityModel:
    labels = docs.sparkSession.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return train(docs, labels.where(~is_held_out()))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and prediction for every document, learned from the labelled ones that aren't held out.

    A table without toxic labels scores 0 throughout. Repeated rows score alike.
    """
    docs = read_documents(spark, base_dir)
    scored = with_toxicity(docs, _train_on(docs, base_dir), "score").select("doc_id", is_held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that aren't predicted toxic, with all their columns, whatever these are called.

    Null and empty texts stay unless most labelled texts are toxic. Repeated rows share their fate, and an empty
    table gives an empty result.
    """
    return _scored(docs, _train_on(docs, base_dir)).where(F.col("score") < THRESHOLD).select("row.*")
