"""Typed readers for the Parquet tables.

Every table is read with its declared schema, so a file written with other
types fails at once instead of silently changing the plan.  A missing input
raises Spark's path-not-found error, which stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, row_key: bool = False) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema.

    With ``row_key`` the result carries ``_rk``, a 64-bit key built from the
    file path and row position that the scan exposes as metadata.  It tells
    exact copies apart, so that sampling and ranking can spread a group of
    identical rows over many tasks and still be repeatable.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    if row_key:
        df = df.select(*schema.fieldNames(),
                       F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_rk"))
    return df


def read_applications(spark: SparkSession, base_dir: str, row_key: bool = False) -> DataFrame:
    return read_table(spark, base_dir, "application_info", row_key)


def read_labels(spark: SparkSession, base_dir: str, row_key: bool = False) -> DataFrame:
    return read_table(spark, base_dir, "default_flg", row_key)
