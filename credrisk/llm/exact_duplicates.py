"""Exact duplicates by a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are matched with it by a
sort-merge anti-join that moves no row of the index, and digests it does not hold yet are appended.
Two texts are equal when they are identical after every run of ASCII white space became one space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.llm.tables import read_documents, stored, whole_text, with_decision
from credrisk.session import new_output_dir, partition_count, path_key


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Name of the index table at path, created empty when there is none.

    An index keeps the number of buckets it was created with; pass the same number when opening it again.
    """
    name = f"text_digests_{path_key(path)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """Match documents with the index, add their new texts to it, and tell which rows stay.

    docs needs doc_id and text; a null text counts as empty. Returns one row per row of docs: doc_id,
    keep_id (the smallest doc_id among the equal texts of the delivery that first brought the text),
    group_size (rows of this delivery with the text), kept, text_sha256. A row stays when it is the one
    keep_id names. Rows without a doc_id stay only if no equal text has one, and repeated rows with one
    doc_id share their fate. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    normal = F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", " ")
    rows = stored(docs.select("doc_id", F.unhex(F.sha2(normal, 256)).alias("digest")), "text-digests")
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    known = spark.table(index).hint("merge")
    fresh = groups.join(known, "digest", "left_anti").select("digest", "keep_id")
    fresh.repartition(buckets, "digest").write.insertInto(index)

    decided = groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    # Joined on the printed digest: both sides are then shuffled alike, and Spark can split the rows of
    # one very common text over several tasks.
    printed = F.lower(F.hex("digest")).alias("text_sha256")
    return (rows.select("doc_id", printed).join(decided.select(printed, "keep_id", "group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def _against_new_index(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    buckets = partition_count(spark)
    return deduplicate(docs, open_index(spark, new_output_dir(spark, "corpus", "digest-index"), buckets), buckets)


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the equal text that stays in its place, from an index built for this table."""
    return _against_new_index(read_documents(spark, base_dir))


def drop_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text, with all its columns."""
    return with_decision(docs, _against_new_index(docs).where("kept"))


#: Reference for document_duplicates.
DOCUMENT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
