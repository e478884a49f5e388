"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.operators.joins import join_facts


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) of integer or text nodes to (node, component), the smallest node reachable.

    Only nodes with an edge to another node appear, and no component's own
    smallest node.  Texts are compared by code points.  Each round points
    every node to the smallest neighbour of its neighbours and then joins all
    smaller neighbours of a node to the smallest, so paths halve.  Nodes with
    many edges are reduced by partial minima, and what is known of them goes
    to all tasks instead of all their edges to one.  Rounds are written to the
    shared checkpoint folder and end when all that is left are stars: every
    node that has a smaller neighbour has no other edge.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while True:
        near = (edges.select("u", "v").union(edges.select("v", "u")).groupBy("u")
                .agg(F.min("v").alias("m"), F.count("*").alias("n")).checkpoint())
        if near.where("m < u and n > 1").isEmpty():
            break
        lower = near.select(F.col("u").alias("v"), F.least("u", "m").alias("m"), "n")
        edges = join_facts(edges, lower, ["v"], "n").select("u", F.col("m").alias("v")).distinct().checkpoint()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).checkpoint()
        joined = join_facts(edges, lowest, ["u"], "n").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = joined.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
