"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import saved


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """One round on links (a < b): every node's larger neighbours, then the node and its
    smaller neighbours, are attached to the smallest node around it.

    Components stay connected while their links turn into stars around their smallest nodes.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = (links.join(low, "a").where("low < b").select(F.col("low").alias("a"), "b").distinct())

    low = large.groupBy("b").agg(F.min("a").alias("low"))
    small = large.join(low, "b")
    return (small.where("low < a").select(F.col("low").alias("a"), F.col("a").alias("b"))
            .union(small.select(F.col("low").alias("a"), "b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id in reach) of every node of the links a - b.

    Rounds end when they change nothing; their number grows with the logarithm of the
    component's size.  Only the number and hash of the links reach the driver.
    """
    links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state, links = now, saved(_attach_to_smallest(links))
    return (links.select(F.col("b").alias("id"), F.col("a").alias("component"))
            .union(links.select("a", "a")).distinct())
