"""Uploaded application files through to decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.plans.scoring import decide
from credrisk.plans.training import served_model
from credrisk.session import new_output_dir
from credrisk.sources import csv_lines
from credrisk.sources.tables import read_table


def score_application_uploads(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Score every accepted line of the uploaded files, and account for each file.

    One pass over the lines writes a row per line to ``out_dir`` (default: a new folder below ``scoring/uploads`` in
    the shared folder), partitioned by kind: a ``decision`` has id, probability and approved, a ``reject`` its reason.
    Returns file_name, n_accepted, n_rejected, n_approved and approval_rate, also for files without an accepted line.
    """
    model = served_model(spark, base_dir, model_dir)
    target = out_dir or new_output_dir(spark, "scoring", "uploads")
    lines = read_table(spark, base_dir, "application_lines")
    accepted = F.col("reason").isNull()
    (decide(model, csv_lines.parse_application_lines(lines))
     .select(F.when(accepted, F.lit("decision")).otherwise(F.lit("reject")).alias("kind"), "file_name", "line_no",
             *[F.when(accepted, F.col(c)).alias(c) for c in ("id", "probability", "approved")], "reason")
     .write.partitionBy("kind").parquet(target))
    return file_summary(spark.read.schema("file_name string, approved boolean, reason string, kind string").parquet(target), lines)


def file_summary(scored: DataFrame, lines: DataFrame) -> DataFrame:
    """Counts per file of ``lines``; ``scored`` holds its accepted and rejected lines, by ``kind``."""
    kind = F.col("kind")
    counts = scored.groupBy("file_name").agg(F.count_if(kind == "decision").alias("n_accepted"), F.count_if(kind == "reject").alias("n_rejected"),
                                             F.count_if("approved").alias("n_approved"))
    # A file with nothing but a header adds a row of zeros.
    names = lines.select("file_name").distinct().select("file_name", *[F.lit(0).cast("long").alias(c) for c in counts.columns[1:]])
    return (counts.union(names).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
            .withColumn("approval_rate", F.try_divide(F.col("n_approved").cast("double"), F.col("n_accepted"))))
