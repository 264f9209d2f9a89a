"""Connected components of an edge table, each named after its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them. Edges have a < b."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), F.col("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of `links` (two id columns) that has a smaller one in its component.

    Nodes that are the smallest of their component, or have no links, are left out. Edges are turned
    into stars by two steps that alternate until nothing moves, in a number of rounds that grows with
    the logarithm of the number of nodes. No node's neighbours are ever gathered in one row.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct().checkpoint()
    state = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
        state = now
