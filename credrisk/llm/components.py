"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credrisk.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected with, for every node that isn't itself the smallest.

    links has columns a and b; null ends and links of a node with itself are left out. In each round, all
    larger neighbours of a node are linked to its smallest one, and then all smaller neighbours. The links
    form stars after few rounds, as their number grows with the logarithm of a component's width.
    """
    def tidy(a, b) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    edges = stored(links.select(*tidy(F.col("a"), F.col("b"))).where("a < b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
                  .distinct())
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(least, "b").select(F.explode(F.array(F.struct("m", F.col("b").alias("n")),
                                                                   F.struct("m", F.col("a").alias("n")))).alias("e"))
        edges = stored(smaller.select(F.col("e.m").alias("a"), F.col("e.n").alias("b")).where("a < b").distinct(), "links")
