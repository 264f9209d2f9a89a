"""Connected components of a table of links, each named after its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.work import written


def _parents(edges: DataFrame, graph: list[str]) -> DataFrame:
    """Smallest and greatest smaller neighbour of every node that has one.

    Written out, so that joins with it have plain tables on both sides, of which Spark splits the hot keys.
    """
    return written(edges.groupBy(*graph, "b").agg(F.min("a").alias("least"), F.max("a").alias("most")), "parents")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of `links` that has a smaller one in its component.

    The last two columns of `links` are the ends of a link; columns before them, if any, name the graph that it belongs to,
    and come first in the result. Nodes that are the smallest of their component, or have no links, are left out; links with
    a null end count for nothing. Links are turned into stars by two steps that alternate, in a number of rounds that grows
    with the logarithm of the number of nodes. No node's neighbours are ever gathered in one row.
    """
    *graph, a, b = links.columns
    edges = links.dropna(subset=[a, b]).select(*graph, F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    while True:
        edges = written(edges, "links")
        parents = _parents(edges, graph)
        above = parents.select(*graph, F.col("b").alias("a"), "least")
        if parents.where("least < most").isEmpty() and edges.join(above, [*graph, "a"], "left_semi").isEmpty():
            return parents.select(*graph, F.col("b").alias("id"), F.col("least").alias("component"))
        # larger neighbours of a node go to the node's own smallest neighbour, if that is smaller than the node
        edges = edges.join(above, [*graph, "a"], "left").select(*graph, F.coalesce("least", "a").alias("a"), "b").distinct()
        # a node and all its smaller neighbours go to the smallest of them
        ends = F.explode(F.array("a", "b")).alias("b")
        edges = edges.join(_parents(edges, graph), [*graph, "b"]).select(*graph, F.col("least").alias("a"), ends).where("a < b").distinct()
