"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    """For each node ``a`` the smallest neighbour; built up in the tasks before the shuffle."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) of every ``node`` that has links.

    ``links`` has node pairs ``a``, ``b`` of type bigint, in any direction.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    rounds grows with the logarithm of the longest chain, and each round's
    links are stored, so a lost executor repeats one round at most.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links"
    )
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(_lowest(both).withColumn("low", F.least("a", "low")), "neighbours")
        # A node's larger neighbours b move to its smallest neighbour.
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a")
        down = stored(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = stored(_lowest(down), "neighbours")
        moved = down.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = stored(moved.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        if not up.join(links, ["a", "b"], "left_anti").limit(1).count() and up.count() == links.count():
            return up.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                up.select("b", "b").distinct()
            )
        links = up
