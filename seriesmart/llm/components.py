"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.storage import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    """Tells whether two rounds left the same links."""
    mixed = F.xxhash64("node", "other").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest among them.

    With larger_only just the larger neighbours move; without it, the node's smaller neighbours do.
    """
    if larger_only:
        seen = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        moving = seen.where(F.col("other") > F.col("node"))
    else:
        seen = moving = links
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    neighbours = moving.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select("node", F.col("least").alias("other"))
    return neighbours.unionByName(own).where("node > other").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node that reaches a smaller one.

    `links` holds pairs (node, other) in either direction. Alternating rounds hang neighbours on the
    smallest node near them until every component is a star around its smallest node; the number of
    rounds grows with the logarithm of the longest chain. Links stay distributed throughout.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    links = cut_lineage(links.distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = cut_lineage(_to_smallest(_to_smallest(links, larger_only=True), larger_only=False))
    return links.withColumnRenamed("other", "component")
