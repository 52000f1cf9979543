"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) for every node on an edge (a, b); root is the component's smallest node.

    Each round first points every larger neighbour of a node at the node's
    smallest neighbour, then does the same among smaller neighbours. Both steps
    are grouped minima and joins, so a node with very many edges is never
    gathered in one place, and the number of rounds grows with the logarithm of
    the graph's size. Null ends and self-links are ignored. ``stored`` keeps a
    step's links, so that no later one computes them again.
    """
    links = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = stored(large.distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and a digest that changes with any row."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
