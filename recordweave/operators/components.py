"""Connected components of a link table that may be far larger than memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each linked node but the roots: the smallest node it can reach.

    Alternates two steps until nothing changes. First, every node's larger
    neighbours are linked to its smallest neighbour; then its smaller ones. Both keep
    components whole, and the links shrink to stars around the roots in about log²
    of the longest chain. A node's neighbours are joined, never gathered in one row,
    so a node with very many links is split like any skewed join. Self-links are
    ignored, and so are links with a NULL.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b and b is not null")
    now = now.distinct().checkpoint()
    before = None
    while (state := _summary(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _summary(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see whether a step changed them."""
    mark = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.pmod(mark, F.lit(1 << 31))), F.bit_xor(mark)).first())
