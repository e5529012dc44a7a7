"""Connected components of an undirected graph kept as a Spark table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node with an edge: (node, component), the component's smallest node.

    ``edges`` has columns a and b of one orderable type. Each step links the neighbours of every
    node to the smallest node they can see, first the larger ones, then the smaller ones, until
    each component is a star around its smallest node. Each step is written out, so a lost
    executor costs no earlier step; the number of steps grows with the logarithm of the longest
    path. Tables of nodes grow with the graph, so joins shuffle them and never broadcast them.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        edges = materialize(_star(materialize(_star(edges, larger=True)), larger=False))
        after = _state(edges)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Reconnect every node's larger (or smaller) neighbours to the smallest node in its view."""
    if larger:
        seen = edges.select(F.col("a").alias("node"), F.col("b").alias("next")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("next"))
        )
    else:
        seen = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    smallest = seen.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = seen.join(smallest.hint("merge"), "node")
    if larger:
        moved = moved.where("next > node")
        links = moved.select(F.col("next").alias("a"), F.col("low").alias("b"))
    else:
        links = moved.select(F.col("next").alias("a"), F.col("low").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return links.where("a != b").distinct()
