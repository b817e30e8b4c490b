"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.staging import stored


def are_stars(links: DataFrame) -> bool:
    """Whether every node is a centre or linked to one centre only; ``a`` is the larger end of each link."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre")).unionAll(
        links.select(F.col("b"), F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg((F.sum("links") + F.max("centre")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) < 2


def components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``links`` has long columns ``a`` and ``b``, in any order and repeated as they
    come. Returns ``node`` and ``component`` for each node that has a link.

    Two steps alternate until only stars are left: every node links its larger
    neighbours to the smallest node it knows, then itself and its smaller
    neighbours. The stars' centres are the labels. Each step
    keeps at most as many links as it had, and no node's neighbours are ever
    gathered in one place.
    """
    ordered = lambda frame: frame.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(ordered(links), "links")
    while not are_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").unionAll(least.select(F.col("a").alias("b"), "m"))
        links = stored(ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b"))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
