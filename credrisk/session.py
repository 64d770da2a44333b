"""Session helpers: the shared work folder and partition sizing."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Base folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Models, decision tables and streaming checkpoints are written below it.
    The folder must be visible to every node (HDFS, object store, NFS), which
    is why a machine-local temporary folder is never chosen here.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_dir`."""
    return "/".join([shared_dir(spark), *parts])


def new_output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below :func:`work_path` that no earlier run has used.

    Batch jobs write their tables into a fresh folder per call instead of
    replacing an earlier run's output, so DataFrames read from earlier runs
    stay valid and nothing made by another run is removed.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return work_path(spark, *parts, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is gone over several times into a fresh shared folder, and read it back.

    Like a checkpoint this cuts the lineage and survives executor loss.  But the files are compressed, and each
    pass reads only the columns it needs.
    """
    path = new_output_dir(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_key(base_dir: str) -> str:
    """A short stable key for an input folder, used to keep its models and checkpoints apart."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage error is raised, not taken for an absent file."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def files_key(spark: SparkSession, paths: list[str]) -> str:
    """A short key of the files' names, sizes and times, which changes when their data do."""
    parts = []
    for path in sorted(paths):
        file = spark._jvm.org.apache.hadoop.fs.Path(path)
        status = file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file)
        parts.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:12]


def partition_count(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size bucketed steps."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200
