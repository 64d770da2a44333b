"""Classifiers on encoded rows, on Spark ML.

The logistic model minimises ``C * sum(log-loss) + 0.5 * |w|^2`` with a free
intercept.  Spark ML minimises ``mean(log-loss) + regParam * 0.5 * |w|^2``,
so ``regParam = 1 / (C * n)`` with n the number of fitted rows, and
``standardization=False`` keeps the penalty on the given feature scale.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credrisk.operators import metrics

VECTOR = "_vec"
#: Most rows that a task of a tree fit holds.
TREE_ROWS_PER_TASK = 250_000


def with_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def logistic(c: float, n_rows: int, label: str = "default_flg", max_iter: int = 100, tol: float = 1e-4) -> LogisticRegression:
    """L2 logistic regression with inverse strength ``c`` over ``n_rows`` rows."""
    return LogisticRegression(featuresCol=VECTOR, labelCol=label, regParam=1.0 / (c * n_rows), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")


def boosted_trees(depth: int, rate: float, trees: int, bins: int = 32, label: str = "default_flg",
                  seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees with binary log-loss."""
    return GBTClassifier(featuresCol=VECTOR, labelCol=label, maxDepth=depth, stepSize=rate, maxIter=trees,
                         maxBins=bins, lossType="logistic", seed=seed)


def random_forest(trees: int, depth: int, min_leaf: int = 1, features: str = "sqrt", bootstrap: bool = True,
                  weight: str | None = None, label: str = "default_flg", seed: int = 42) -> RandomForestClassifier:
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol=label, numTrees=trees, maxDepth=depth,
                                minInstancesPerNode=min_leaf, featureSubsetStrategy=features, bootstrap=bootstrap,
                                seed=seed)
    if weight:
        rf.setWeightCol(weight)
    return rf


def dealt_for_trees(df: DataFrame, rows: int) -> DataFrame:
    """Deal rows evenly over as few tasks as keep all cores busy.

    A tree fit passes over the rows once per level, and every task sends statistics of all open nodes each time.
    So the time of a pass follows the largest task, and what it shuffles follows their number.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TREE_ROWS_PER_TASK)))


def class_weights(df: DataFrame, label: str = "default_flg", out: str = "_w") -> DataFrame:
    """Add ``n / (2 * n_class)`` weights; the class counts are a two-row aggregate."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.create_map(*[F.lit(x) for c, k in counts.items() for x in (c, n / (len(counts) * k))])
    return df.withColumn(out, F.element_at(w, F.col(label)).cast("double"))


def default_probability(scored: DataFrame) -> DataFrame:
    """Add ``probability_default`` (class 1 probability) from Spark ML's probability vector."""
    return scored.withColumn("probability_default", vector_to_array(F.col("probability"))[1])


def score(model, df: DataFrame) -> DataFrame:
    """Transform and keep the class-1 probability and the 0.5-threshold prediction."""
    out = default_probability(model.transform(df))
    return out.withColumn("predicted", (F.col("probability_default") > 0.5).cast("int"))


def holdout_quality(scored: DataFrame, label: str = "default_flg") -> tuple[float, float | None]:
    """(class-1 F1, exact AUC) of scored rows."""
    f1 = metrics.f1_from_counts(metrics.confusion_counts(scored, label, "predicted")).first()["f1"]
    auc = metrics.roc_auc(scored, "probability_default", label).first()["auc"]
    return float(f1), auc


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing directory raises."""
    return PipelineModel.load(path)
