"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.llm.gathering import store


def _measure(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                           F.sum(F.hash("b", "a").cast("long"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links``.

    ``links`` has the long columns ``a`` and ``b``. Links are rewired towards
    the smallest neighbour, in turns for larger and for smaller neighbours,
    until each node hangs on its component's smallest one; the number of
    turns grows with the logarithm of the component's size. A node with very
    many links is only ever aggregated or joined, never gathered. Links with a
    null end or from a node to itself are ignored.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    before = None
    while (now := _measure(links)) != before:
        before = now
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = store(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b"))))
        links = store(small.distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
