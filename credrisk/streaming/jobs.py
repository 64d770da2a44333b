"""Structured Streaming versions of the request and form jobs.

Each job reads its table as a file stream and applies the same row-wise
functions as the batch job.  Every input row is handled once per micro-batch
and written, with a ``kind`` column saying which output it belongs to, to a
Parquet file sink partitioned by that kind.  The file sink commits each batch
in its own log, so a restart from the checkpoint neither loses nor repeats
rows, and readers of the folder see committed batches only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.operators.requests_volume import hourly_volume
from credrisk.plans.intake import DEFAULT_SEED, first_deliveries
from credrisk.plans.scoring import bureau_struct, decide
from credrisk.plans.training import served_model
from credrisk.schema import BUREAU_FIELDS, FEATURES, TABLE_SCHEMAS
from credrisk.session import path_key, work_path
from credrisk.sources import forms, requests


#: New files read per micro-batch, so a backlog is worked off in steps.
FILES_PER_BATCH = 500

BUREAU_NAMES = {n for n, _ in BUREAU_FIELDS}


def stream_source(spark: SparkSession, base_dir: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The table ``name`` under ``base_dir`` as a Parquet file stream.

    The path is given as a glob matching exactly ``<name>.parquet``, which
    works both for a folder of arriving files and for a single file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def run_to_files(stream: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Append everything available now to the Parquet sink ``folder``/data, then stop."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/data").option("checkpointLocation", f"{folder}/checkpoint")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.start().awaitTermination()


def read_kind(spark: SparkSession, folder: str, kind: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{folder}/data").where(F.col("kind") == kind).select(*columns)


def score_requests_stream(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Score requests as they arrive; decisions and rejects go to one append-only sink.

    Returns every decision committed so far; rejects are the rows of kind 'reject'.
    """
    model: PipelineModel = served_model(spark, base_dir, model_dir)
    target = out_dir or work_path(spark, "streams", "score_requests", path_key(base_dir))
    parsed = requests.parse_request_bodies(stream_source(spark, base_dir, "score_requests", max_files), "body",
                                           keep=["request_id", "received_at", "caller", "body"])
    valid = F.size("errors") == 0
    scored = decide(model, parsed).select(
        F.when(valid, F.lit("decision")).otherwise(F.lit("reject")).alias("kind"),
        "request_id", "received_at", "caller",
        F.when(valid, F.col("probability")).alias("probability"), F.when(valid, F.col("approved")).alias("approved"),
        F.when(~valid, F.col("body")).alias("body"), "errors")
    run_to_files(scored, target, "kind")
    return read_kind(spark, target, "decision", ["request_id", "received_at", "caller", "probability", "approved"])


def request_validation_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Validate requests as they arrive: typed valid rows and a quarantine of invalid ones with reasons.

    Returns the valid rows; the quarantine is the rows of kind 'quarantine'.
    """
    target = out_dir or work_path(spark, "streams", "request_validation", path_key(base_dir))
    parsed = requests.parse_request_bodies(stream_source(spark, base_dir, "score_requests", max_files), "body",
                                           keep=["request_id", "received_at", "caller", "body"])
    valid = F.size("errors") == 0
    out = parsed.select(F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("kind"),
                        "request_id", "received_at", *FEATURES, "errors",
                        F.when(~valid, F.col("caller")).alias("caller"), F.when(~valid, F.col("body")).alias("body"))
    run_to_files(out, target, "kind")
    return read_kind(spark, target, "valid", ["request_id", "received_at", *FEATURES, "errors"])


def run_to_batches(stream: DataFrame, folder: str, reduce) -> DataFrame:
    """Append ``reduce(batch)`` of every micro-batch available now, with its ``batch_id``, and read all of them.

    A batch that runs again after a failure appends the same rows again, so
    readers must count the rows of one batch and key once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{folder}/batches")

    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return stream.sparkSession.read.parquet(f"{folder}/batches")


def request_volume_by_caller_hour(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly request, invalid and late counts per caller, kept up to date as requests arrive.

    Each micro-batch is counted by itself and its counts are kept; reading
    adds them up.  So a request counts however late it arrives, and no state
    has to be held for hours that may still get one.
    """
    target = out_dir or work_path(spark, "streams", "request_volume", path_key(base_dir))
    parsed = requests.parse_request_bodies(stream_source(spark, base_dir, "score_requests", max_files), "body",
                                           keep=["request_id", "received_at", "caller", "sent_at"])
    key, counts = ["window_start", "caller"], ["n_requests", "n_invalid", "n_late"]
    batches = run_to_batches(parsed, target, hourly_volume)
    once = batches.groupBy("batch_id", *key).agg(*[F.max(c).alias(c) for c in counts])
    return once.groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts])


def score_form_answers_stream(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                              out_dir: str | None = None, seed: int = DEFAULT_SEED,
                              max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Score form submissions as they arrive, as the batch form scoring does.

    Answers with unmapped labels or missing fields are kept as kind 'set_aside'.
    """
    model = served_model(spark, base_dir, model_dir)
    target = out_dir or work_path(spark, "streams", "form_answers", path_key(base_dir))
    built = forms.answers_to_requests(stream_source(spark, base_dir, "form_answers", max_files), seed)
    out = decide(model, built).select(
        F.when(F.col("ok"), F.lit("decision")).otherwise(F.lit("set_aside")).alias("kind"),
        "answer_id", F.when(F.col("ok"), F.col("approved")).alias("approved"), "generated", bureau_struct(),
        *[F.col(c) for c in FEATURES if c not in BUREAU_NAMES])
    run_to_files(out, target, "kind")
    return read_kind(spark, target, "decision", ["answer_id", "approved", "generated", "bureau"])


def first_delivery_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Keep one delivery per request id, the earliest received, as requests arrive.

    Every micro-batch keeps its earliest delivery per id, and reading keeps
    the earliest of those.  An original that arrives after its redelivery
    still wins, however much later it comes.
    """
    target = out_dir or work_path(spark, "streams", "first_delivery", path_key(base_dir))
    batches = run_to_batches(stream_source(spark, base_dir, "score_requests", max_files), target, first_deliveries)
    return first_deliveries(batches.drop("batch_id"))
