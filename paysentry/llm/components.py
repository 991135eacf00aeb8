"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``, both longs).

    The root is the component's smallest node. Alternating star contraction:
    each round links a node's larger neighbours, then its smaller ones, to the
    smallest neighbour. Rounds grow with the logarithm of a component's size, and
    a node with very many links is only ever reduced to a minimum or joined on.
    Links to NULL or to the node itself are ignored.
    """
    links = _downward(links.select("a", "b"))
    seen = None
    while True:
        links = stored(_towards_smallest_below(_towards_smallest_around(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _towards_smallest_around(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    return _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")))


def _towards_smallest_below(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("smallest"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return _downward(moved.union(least))
