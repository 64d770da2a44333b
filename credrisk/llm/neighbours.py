"""Nearest vectors by a block matrix join with 8-bit products.

Vectors are packed into blocks of bounded size, and every block of queries meets every block of candidates
once. Such a tile is multiplied in 8-bit codes first. The codes' known rounding errors bound each true inner
product, so only pairs that may still be among a query's nearest are computed again from the original
vectors. Each tile keeps its best pairs, and a query's tiles are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_hash
from credrisk.llm.tables import stored

#: Vectors in a block, about.
BLOCK_ROWS = 8192
#: Queries of a tile that are compared at a time.
QUERY_ROWS = 256

_BLOCK = "dimension int, block long, ids binary, vectors binary"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared: neither null, and finite with some value not 0."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _pack(rows: DataFrame, blocks: int) -> DataFrame:
    """One row per block: the ids, and the vectors one after the other."""

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = table["embedding"].combine_chunks().flatten()
        return pa.table({"dimension": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                         "ids": pa.array([np.asarray(table["vec_id"], np.int64).tobytes()], pa.binary()),
                         "vectors": pa.array([np.asarray(vectors, np.float32).tobytes()], pa.binary())})

    return (rows.withColumn("dimension", F.size("embedding"))
            .withColumn("block", F.pmod(seeded_hash(3, "block", "vec_id"), F.lit(blocks)))
            .groupBy("dimension", "block").applyInArrow(pack, _BLOCK))


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the step of each vector's codes, and the lengths of the coded vector and of its error."""
    exact = vectors.astype(np.float64)
    step = np.abs(exact).max(axis=1) / 127
    codes = np.rint(exact / step[:, None]).astype(np.int8)
    coded = codes * step[:, None]
    return codes, step, np.linalg.norm(coded, axis=1), np.linalg.norm(exact - coded, axis=1)


def _tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """The k nearest candidates of each query in one tile: query ids, candidate ids and inner products."""
    # Products of 8-bit codes are whole numbers, exact in single precision up to this dimension.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    q_codes, q_step, q_length, q_error = _codes(queries)
    codes, step, length, error = _codes(vectors)
    codes = codes.astype(kind).T
    for at in range(0, len(queries), QUERY_ROWS):
        part = slice(at, at + QUERY_ROWS)
        near = (q_codes[part].astype(kind) @ codes) * (q_step[part, None] * step)
        slack = (q_length[part, None] * error + q_error[part, None] * (length + error)) * (1 + 1e-9) + 1e-300
        near[query_ids[part, None] == ids] = -np.inf
        low = near - slack
        least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        q, c = np.nonzero((near + slack >= least[:, None]) & (near > -np.inf))
        scores = (queries[part][q].astype(np.float64) * vectors[c]).sum(axis=1)
        order = np.lexsort((ids[c], -scores, q))
        q, c, scores = q[order], c[order], scores[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        yield query_ids[part][q[best]], ids[c[best]], scores[best]


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k largest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    vectors needs vec_id and embedding. Equal scores rank by vec_id. Vectors that are null or zero, or hold
    a null or a value that isn't finite, take no part; vectors of different dimensions aren't compared. A
    query with fewer than k candidates gets them all, and rows with its own vec_id are no candidates.
    """
    rows = stored(usable(vectors), "vectors")
    # Equal vectors tie with every query, so only the first k + 1 of them can be among the k nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    queries = rows.where(is_query)
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    left = _pack(queries, query_blocks).select("dimension", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                arrays = [np.frombuffer(tile[name], kind).reshape(shape) for name, kind, shape in (
                    ("query_ids", np.int64, -1), ("queries", np.float32, (-1, tile["dimension"])),
                    ("ids", np.int64, -1), ("vectors", np.float32, (-1, tile["dimension"])))]
                for found in _tile(*arrays, k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    pairs = (left.join(_pack(candidates, blocks), ["dimension", "block"])
             .select("dimension", "query_ids", "queries", "ids", "vectors")
             .mapInArrow(multiply, "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20)
