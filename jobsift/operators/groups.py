"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked nodes: (node, root) for every node of ``links`` (a, b), where root is the
    smallest node of its group. Nodes are of any type that can be ordered.

    Links are turned into stars, from large nodes to small and back, until nothing changes. Each
    round is a few joins and aggregations over the links, and the number of rounds grows with the
    logarithm of a group's width. A group is never held in one place."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
