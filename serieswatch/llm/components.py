"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieswatch.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node reached.

    Each pass links all neighbours of a node, itself included, to the smallest
    of them, first towards larger and then towards smaller nodes.  Stars stay as
    they are, so the passes end when nothing changes, after a number of passes
    that grows with the logarithm of the longest chain.  Nulls take no part.
    """
    edges = links.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        small = large.join(least, F.col("a") == F.col("node")).select(
            F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b")
        )
        edges = saved(small.where("a <> b").distinct(), "links")
        # Equal sums over the sorted pairs of two passes mean that the links no longer change.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
