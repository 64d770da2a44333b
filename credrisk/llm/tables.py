"""Readers of the corpus tables, and intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.session import new_output_dir

#: Java pattern of a word: a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def whole_text(name: str = "text"):
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a fresh shared folder and read it back.

    Later steps then start from files that every executor can read, so the loss of an executor
    repeats none of the work before them.
    """
    path = new_output_dir(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_decision(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of docs whose doc_id occurs in decisions; null matches null, and repeated rows all stay."""
    ids = decisions.select(F.col("doc_id").alias("_decided"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_decided"]), "left_semi")


#: Most rows of a table that is sent whole to every executor.
BROADCAST_ROWS = 100_000


def join_small(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join by one key, where null matches null: columns row (of df) and found (of lookup).

    The lookup table is counted first. Up to BROADCAST_ROWS rows it goes to every executor, so df isn't
    shuffled; a larger one is joined by key, where Spark splits keys with many rows.
    """
    found = lookup.select(F.struct("*").alias("found"))
    if lookup.count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    return df.select(F.struct("*").alias("row")).join(found, F.col(f"row.{key}").eqNullSafe(F.col(f"found.{key}")))
