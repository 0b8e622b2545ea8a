"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.common import stored

MAX_ROUNDS = 60


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or the node itself, stored so that a join can split hubs."""
    return stored(links.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "components")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has long columns a and b in either order; a node linked only with
    itself isn't returned. Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node around it. The number
    of links never grows, and rounds grow with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).where("u > v").distinct())
        large = stored(large, "components")
        small = large.join(_smallest(large), "u")
        edges = stored(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .unionByName(small.select("u", F.col("least").alias("v")))
                       .where("u > v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
    raise RuntimeError(f"components not found after {MAX_ROUNDS} rounds")
