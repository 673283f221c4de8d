"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.sinks.scratch import save_table


def contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours (larger ones, or smaller ones and itself) to its smallest neighbour.

    Links are (a, b) with a > b.
    """
    if larger_only:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    else:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    joined = near.join(least, "node")
    if larger_only:
        tied = joined.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        tied = joined.select(F.col("other").alias("a"), F.col("root").alias("b")).union(least.select("node", "root"))
    return tied.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node of its component.

    Each round stores the links it leaves, so a lost executor repeats one round at most. The number
    of rounds grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = save_table(links, "links")
    mark = None
    while True:
        # Every component is a star around its smallest node when a round changes nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        links = save_table(contract(contract(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
