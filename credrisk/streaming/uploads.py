"""Load uploaded application files into the application table as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.functions.columns import with_nan_as_null
from credrisk.schema import APPLICATION_COLUMNS, APPLICATION_SCHEMA
from credrisk.session import path_exists, path_key, work_path
from credrisk.sources import csv_lines
from credrisk.sources.tables import read_applications
from credrisk.streaming.jobs import FILES_PER_BATCH, stream_source

COLUMNS = [name for name, _ in APPLICATION_COLUMNS]


def _matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of applications that agree in all columns; null equals null."""
    same = reduce(lambda a, b: a & b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in COLUMNS])
    return rows.alias("a").join(others.alias("b"), same, how)


def new_applications(arrived: DataFrame, *tables: DataFrame) -> DataFrame:
    """Distinct applications of ``arrived`` that none of ``tables`` holds; NaN counts as null.

    Each table is first reduced to the rows that arrived.  While these are few, Spark sends them to the table's
    tasks, so that a large table is read but not shuffled.
    """
    fresh = with_nan_as_null(arrived.select(*COLUMNS)).distinct()
    for table in tables:
        held = _matching(with_nan_as_null(table.select(*COLUMNS)), fresh, "left_semi")
        fresh = _matching(fresh, held, "left_anti")
    return fresh


def load_uploaded_applications(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Add each uploaded application to the table once, however often its file or line is sent.

    Every micro-batch appends the applications that neither the table nor an earlier batch holds to
    ``out_dir``/added, and its rejected lines, with a reason and the batch's number, to ``out_dir``/rejects.  A
    correction of a known id is a new application; no older row changes.  Progress is kept in ``out_dir``, so a
    later run goes on where this one ended.  A batch that is repeated after a failure adds nothing twice, but may
    repeat its rejects under the same number.  Returns all added applications.
    """
    target = out_dir or work_path(spark, "streams", "uploaded_applications", path_key(base_dir))
    added = f"{target}/added"
    if not path_exists(spark, added):
        spark.createDataFrame([], APPLICATION_SCHEMA).write.parquet(added)

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_lines.parse_application_lines(batch).persist()
        csv_lines.rejected_lines(parsed).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{target}/rejects")
        session = batch.sparkSession
        earlier = session.read.schema(APPLICATION_SCHEMA).parquet(added)
        fresh = new_applications(csv_lines.accepted_applications(parsed), read_applications(session, base_dir), earlier)
        fresh.write.mode("append").parquet(added)
        parsed.unpersist()

    (stream_source(spark, base_dir, "application_lines", max_files).writeStream.foreachBatch(load)
     .option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(APPLICATION_SCHEMA).parquet(added)
