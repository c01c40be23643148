"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every node of
    ``links`` (``a``, ``b``) that is not the smallest of its component.

    Each round hangs the larger neighbours of a node, then the smaller ones,
    under the smallest of them, until nothing moves. Neighbours are never
    gathered: a node with very many is a key of an aggregate and a join."""
    edges = stored(_falling(links.select("a", "b")))
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _falling(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = stored(_falling(small.select("b", "least").union(least.select("a", "least")).toDF("a", "b")))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = now


def _falling(links: DataFrame) -> DataFrame:
    """Different links, each from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
