"""Text statistics against plain counts, and rules learned from made-up labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_statistics_match_plain_counts(spark, docs, rows):
    more = ["a a a a", "a b c\na b c\n\n \na b c \x0b", "#x# <é> 5%", "\U0001f600 " * 4]
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(-k, t) for k, t in enumerate(more, 1)], "doc_id long, text string"))
    texts = {i: text for i, text, _ in rows} | {-k: t for k, t in enumerate(more, 1)}
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality_rules.count_statistics(df).collect()}
    assert got == {i: plain_counts(text) for i, text in texts.items()}


def test_rules_are_pruned_conjunctions_that_the_expression_applies(spark):
    rng = np.random.default_rng(1)
    n = 3000
    values = {name: rng.uniform(0, 1, n) for name in quality_rules.STATISTICS}
    poor = ((values["capital_share"] > 0.7) & (values["digit_share"] < 0.4)) | (values["words"] > 0.9)
    rules = quality_rules.learn_rules(values, poor)
    found = np.any([quality_rules._covers(rule, values, n) for rule in rules], axis=0)
    assert (found == poor).mean() > 0.98
    assert all({t.statistic for t in rule} <= {"capital_share", "digit_share", "words"} for rule in rules)
    # Labels that no statistic explains give no rules.
    assert quality_rules.learn_rules(values, rng.random(n) < 0.2) == []
    assert quality_rules.learn_rules(values, np.ones(n, bool)) == []


def _labelled(spark, n):
    """Made-up texts; those marked poor carry symbols behind their words."""
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeilnorst"), 5)) for _ in range(500)]
    data = [(i, " ".join(w + "#" * int(i % 4 == 0) for w in rng.choice(words, 80)), int(i % 4 != 0)) for i in range(n)]
    return spark.createDataFrame(data, "doc_id long, text string, quality int")


def test_rules_learned_from_labels_hold_for_other_texts(spark):
    df = _labelled(spark, 800)
    judged = quality_rules.judge_quality(df, df.where("doc_id < 400").select("doc_id", "quality"))
    assert [tuple(r) for r in judged.select((F.col("doc_id") % 4 != 0).alias("good"), "kept").distinct().orderBy("good").collect()] == [
        (False, False), (True, True)]


@pytest.mark.parametrize("quality", [None, 1])
def test_odd_rows_and_missing_labels_are_defined(spark, docs, no_docs, quality):
    labels = docs.select("doc_id", F.lit(quality).cast("int").alias("quality"))
    judged = quality_rules.judge_quality(docs, labels)
    assert judged.where("kept = base_failed").count() == 0 and judged.count() == docs.count()
    assert judged.where("base_failed <> (n_words < 50 OR 100 * n_repeat_words > 50 * n_words)").count() == 0
    assert quality_rules.judge_quality(no_docs, labels).count() == 0
