"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hook the larger (or the smaller) neighbours of every node to its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    rows = both.join(least, "a")
    if larger:
        moved = rows.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = rows.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and component, its smallest reachable node, for every node with a link.

    Each pass hooks neighbours to the smallest node they see, so the number of
    passes grows with the logarithm of the longest path. A pass is checkpointed;
    nothing but a count and a checksum reaches Spark's driver.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
