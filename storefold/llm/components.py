"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.llm.common import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))


def _attach_lowest(pairs: DataFrame) -> DataFrame:
    """Add to each (a, b) the lowest of a and all its partners."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(lowest, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; nulls and self-links are
    ignored. Returns (node, root) without the roots themselves. Each round
    hangs the larger partners of a node, then the smaller ones, below the
    lowest node near them; the links end as one star per component. A node
    with very many links only ever gives one row per link.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        large = (_attach_lowest(_both_ways(links)).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        near = _attach_lowest(large)
        small = near.select("a", F.col("low").alias("b")).union(
            near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = saved(small.distinct(), "links")
