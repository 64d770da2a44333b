"""Calibrated probabilities: the rising step function that fits the observed outcomes best."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credrisk.schema import LABEL


def fit_calibration(scored: DataFrame, probability: str = "probability_default", label: str = LABEL) -> tuple[IsotonicRegressionModel, DataFrame]:
    """Fit calibrated default rates to scored rows; returns the curve and its steps.

    Rows are counted per distinct probability first, so copies and ties cost nothing. Spark ML then pools
    neighbours that break the order, within partitions and across them. Each step is a run of observed
    probabilities with one calibrated value: step, p_from, p_to, n, n_default, calibrated.
    """
    y = F.col(label)
    counts = (scored.where(F.col(probability).isNotNull() & y.isin(0, 1)).groupBy(F.col(probability).alias("p"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(y).cast("long").alias("n_default"))
              .withColumn("rate", F.col("n_default") / F.col("n")).withColumn("weight", F.col("n").cast("double")).checkpoint())
    if counts.isEmpty():
        raise ValueError("no scored row has a known outcome")
    curve = IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="weight", predictionCol="fitted").fit(counts)

    def merged(df: DataFrame, by: str) -> DataFrame:
        return (df.groupBy(by).agg(F.min("p_from").alias("p_from"), F.max("p_to").alias("p_to"), F.sum("n").alias("n"),
                                   F.sum("n_default").alias("n_default"))
                .drop(by).withColumn("calibrated", F.col("n_default") / F.col("n")))

    # Rounding can leave two neighbouring steps of equal rate apart; their exact counts bring them together.
    steps = merged(curve.transform(counts).select("fitted", F.col("p").alias("p_from"), F.col("p").alias("p_to"), "n", "n_default"), "fitted")
    steps = merged(steps.withColumnRenamed("calibrated", "rate"), "rate")
    # One row per step: their number grows far slower than the table, so one task can number them.
    return curve, steps.select(F.row_number().over(Window.orderBy("p_from")).cast("int").alias("step"),
                               "p_from", "p_to", "n", "n_default", "calibrated")


def with_calibration(scored: DataFrame, curve: IsotonicRegressionModel, probability: str = "probability_default",
                     name: str = "calibrated") -> DataFrame:
    """Add the calibrated default rate of each scored row."""
    fitted = curve.copy()
    fitted.setFeaturesCol(probability)
    fitted.setPredictionCol(name)
    return fitted.transform(scored)
