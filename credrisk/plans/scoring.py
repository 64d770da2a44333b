"""Batch scoring with the saved served model: requests, the application book, form answers.

Scoring is a narrow projection: the saved pipeline is encoder expressions
plus a logistic model, so each row is scored alone with no shuffle, and the
same plan serves a table or a stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.functions.columns import with_nan_as_null
from credrisk.operators import models
from credrisk.operators.segments import assign_bin, quantile_edges
from credrisk.plans.intake import DEFAULT_SEED, stored_requests
from credrisk.plans.training import served_model
from credrisk.schema import BUREAU_FIELDS
from credrisk.session import new_output_dir
from credrisk.sources import forms, requests
from credrisk.sources.tables import read_applications, read_table


def decide(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of default) and ``approved`` (probability <= 0.5)."""
    scored = models.default_probability(model.transform(df))
    return (scored.withColumn("probability", F.col("probability_default"))
            .withColumn("approved", F.col("probability") <= F.lit(0.5)))


def score_parsed_requests(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Decisions for the valid rows of a parsed request table."""
    valid = requests.valid_requests(parsed)
    return decide(model, valid).select("request_id", "received_at", "caller", "probability", "approved")


def score_requests_batch(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score every received request with the saved served model.

    Bodies are parsed and validated; valid requests (redeliveries included)
    get a decision, written to ``out_dir``/decisions, and invalid ones go with
    their errors to ``out_dir``/rejects (default: a new folder below
    ``scoring/score_requests`` in the shared folder).  Returns the written decisions.
    """
    model = served_model(spark, base_dir, model_dir)
    target = out_dir or new_output_dir(spark, "scoring", "score_requests")
    parsed = stored_requests(spark, base_dir)
    (requests.invalid_requests(parsed).select("request_id", "received_at", "caller", "body", "errors")
     .write.parquet(f"{target}/rejects"))
    score_parsed_requests(model, parsed).write.parquet(f"{target}/decisions")
    return spark.read.parquet(f"{target}/decisions")


def approval_rate_by_caller(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Share of each caller's scored requests that the served model approves."""
    decisions = score_requests_batch(spark, base_dir, model_dir)
    return (decisions.groupBy("caller")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("approved")).alias("n_approved"))
            .withColumn("approval_rate", F.col("n_approved") / F.col("n_scored")))


def score_application_table(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Rescore every application with the served model; missing fields take the model's fill values.

    Decisions are written to ``out_dir`` (default: a new folder below
    ``scoring/applications`` in the shared folder) and returned from there.
    """
    model = served_model(spark, base_dir, model_dir)
    target = out_dir or new_output_dir(spark, "scoring", "applications")
    scored = decide(model, read_applications(spark, base_dir)).select("id", "probability", "approved")
    scored.write.parquet(target)
    return spark.read.parquet(target)


def bureau_struct():
    return F.struct(*[F.col(n).cast(t).alias(n) for n, t in BUREAU_FIELDS]).alias("bureau")


def score_form_requests(model: PipelineModel, built: DataFrame) -> DataFrame:
    """Decisions for form-built requests with every field set, with the bureau values used."""
    ok = built.where(F.col("ok"))
    return decide(model, ok).select("answer_id", "approved", "generated", bureau_struct())


def score_form_answers(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                       out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score form answers end to end and record each decision with the bureau attributes used.

    Answers with unmapped labels or missing fields are set aside in
    ``out_dir``/set_aside; decisions go to ``out_dir``/decisions (default: a
    new folder below ``scoring/form_answers`` in the shared folder).
    """
    model = served_model(spark, base_dir, model_dir)
    target = out_dir or new_output_dir(spark, "scoring", "form_answers")
    built = forms.answers_to_requests(read_table(spark, base_dir, "form_answers"), seed)
    built.where(~F.col("ok")).write.parquet(f"{target}/set_aside")
    score_form_requests(model, built).write.parquet(f"{target}/decisions")
    return spark.read.parquet(f"{target}/decisions")



def approval_rate_by_score_bin(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """The served model's approvals across Score_bki quintiles of the application book.

    Bins are the right-closed Score_bki quintiles of all applications with a
    score (NaN counts as missing); per bin: bin, lower, upper, n, n_approved,
    approval_rate and mean_probability.  Set beside the default rate per bin,
    it shows how far the model follows the bureau score alone.
    """
    model = served_model(spark, base_dir, model_dir)
    apps = with_nan_as_null(read_applications(spark, base_dir)).where(F.col("Score_bki").isNotNull())
    edges = quantile_edges(apps, "Score_bki", 5)
    bins = spark.createDataFrame([(i, edges[i - 1], edges[i]) for i in range(1, len(edges))],
                                 "bin int, lower double, upper double")
    if len(edges) < 2:
        return bins.select("bin", "lower", "upper", F.lit(0).cast("long").alias("n"),
                           F.lit(0).cast("long").alias("n_approved"), F.lit(None).cast("double").alias("approval_rate"),
                           F.lit(None).cast("double").alias("mean_probability"))
    scored = decide(model, apps).select(assign_bin("Score_bki", edges).alias("bin"), "probability", "approved")
    agg = scored.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("approved")).alias("n_approved"),
                                    F.avg("probability").alias("mean_probability"))
    return (bins.join(agg, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.col("n_approved"), F.lit(0)).cast("long").alias("n_approved"),
                    F.try_divide(F.col("n_approved").cast("double"), F.col("n")).alias("approval_rate"),
                    "mean_probability"))
