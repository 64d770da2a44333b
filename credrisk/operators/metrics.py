"""Classifier quality from a table of labels, predictions and scores.

Everything is computed from aggregated counts, so the cost is one scan and a
tiny result whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credrisk.operators.ordered import running_totals


def _div(a: Column, b: Column) -> Column:
    """a / b with 0/0 (and x/0) giving 0, as the classification report wants."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """One row: tp, fp, fn, tn with class 1 as positive."""
    y, p = F.col(label_col), F.col(prediction_col)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def f1_from_counts(counts: DataFrame) -> DataFrame:
    """Append f1 = 2tp / (2tp + fp + fn), 0 when the denominator is 0."""
    return counts.withColumn("f1", _div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))


def classification_report(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and averages.

    Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'; any 0/0 is 0.
    """
    c = confusion_counts(df, label_col, prediction_col)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1 = _div(2 * p1 * r1, p1 + r1)
    f1_0 = _div(2 * p0 * r0, p0 + r0)
    s1, s0 = (tp + fn), (tn + fp)
    acc = _div(tp + tn, n)
    w1, w0 = _div(s1, n), _div(s0, n)

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    )
    return c.select(F.inline(rows))


def roc_auc(df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, of all rows or per group; a tied score counts one half.

    One row (per group that has a scored row of a known class): n_pos, n_neg, auc (null when a class is
    absent).  Scores are counted per distinct value, then the negatives below each score come from
    bucketed running totals, so no task ever holds the whole score range.
    """
    groups = list(group_cols)
    s, y = F.col(score_col).cast("double"), F.col(label_col)
    per_score = (df.where(s.isNotNull() & y.isin(0, 1)).groupBy(*groups, s.alias("_s"))
                 .agg(F.count_if(y == 1).cast("double").alias("_pos"), F.count_if(y == 0).cast("double").alias("_neg")))
    rt = running_totals(per_score, "_s", ["_neg"], groups)
    won = F.col("_pos") * (F.col("_neg_cum") - F.col("_neg")) + F.lit(0.5) * F.col("_pos") * F.col("_neg")
    agg = rt.groupBy(*groups).agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("q"), F.sum(won).alias("w"))
    return agg.select(
        *groups,
        F.coalesce(F.col("p"), F.lit(0.0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("q"), F.lit(0.0)).cast("long").alias("n_neg"),
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("w") / (F.col("p") * F.col("q"))).alias("auc"),
    )
