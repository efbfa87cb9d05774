"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _towards_lowest(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Ties the neighbours ``b`` of each ``a``, as in ``among``, to the lowest of them and ``a``."""
    lowest = among.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``, in any direction; loops, repeats
    and nulls do no harm. Returns ``node`` and ``component`` for every node that
    has a link, including the smallest ones themselves.

    Each round first ties every node's larger neighbours to its lowest
    neighbour, then its smaller ones, until every component is a star around its
    smallest node. Minima combine before the shuffle, and joins on a node with
    very many links are split by adaptive execution.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_lowest(both.where("b > a"), both).where("a != b").distinct()
        small = _towards_lowest(large, large).unionByName(
            large.groupBy("a").agg(F.min("b").alias("b")))
        edges = small.where("a != b").distinct().checkpoint()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
