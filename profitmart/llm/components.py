"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node next to it (or to the node itself if that is smaller).

    ``edges`` lead from ``node`` to ``other``. With ``larger`` only neighbours
    above the node move, else all of them and the node too. The smallest
    neighbour is aggregated before it is joined, so a node with very many
    neighbours needs no task of its own.
    """
    smallest = edges.groupBy("node").agg(F.min("other").alias("low"))
    low = F.least("node", "low")
    met = edges.join(smallest, "node")
    moved = met.filter(F.col("other") > F.col("node")) if larger else met
    out = moved.select(F.col("other").alias("node"), low.alias("other"))
    if not larger:
        out = out.union(smallest.select("node", F.col("low").alias("other")))
    return out.filter("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that is not the smallest of its component.

    Takes links as two columns of one orderable type, in any direction. Each
    round turns stars around nodes into stars around smaller ones, which needs
    few rounds even for long chains, and its result is checkpointed. Ends when
    a round changes nothing: each node is then linked to its root only.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node != other")
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("root"))
        both_ways = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges, before = _to_smallest(_to_smallest(both_ways, larger=True), larger=False).checkpoint(), state
