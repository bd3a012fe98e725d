"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the links (a, b).

    Returns ``node`` and ``root``. Each round points neighbours at the smallest
    node near them, first those above a node, then those below it, until only
    stars around the smallest nodes are left. That takes a number of rounds
    logarithmic in the graph's size. Every round is stored.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars = stored(stars, "components")
    before = None
    while (now := _content(stars)) != before:
        stars = stored(_point_lower(_point_higher(stars)), "components")
        before = now
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _content(stars: DataFrame) -> tuple:
    """Order-free digest of the links, equal only when nothing changed."""
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count("*"), digest).first())


def _point_higher(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = stars.select(F.col("node").alias("at"), F.col("root").alias("near")).unionByName(
        stars.select(F.col("root").alias("at"), F.col("node").alias("near"))
    )
    lowest = both.groupBy("at").agg(F.least("at", F.min("near")).alias("lowest"))
    return both.where("near > at").join(lowest, "at").select(F.col("near").alias("node"), F.col("lowest").alias("root")).distinct()


def _point_lower(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = stars.join(lowest, "node").where("root <> lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
    return moved.unionByName(lowest.select("node", F.col("lowest").alias("root"))).distinct()
