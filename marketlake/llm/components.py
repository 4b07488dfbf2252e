"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours on the smallest node next to each node: larger ones, or smaller ones."""
    near = edges
    if both_ways:
        near = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = near.groupBy("node").agg(F.min("low").alias("least"))
    joined = near.join(least.withColumn("least", F.least("least", "node")), "node")
    if both_ways:
        moved = joined.where("low > node").select(F.col("low").alias("node"), "least")
    else:
        moved = joined.select("low", "least").union(least.select("node", "least"))
    return moved.toDF("node", "low").where("node > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of a graph, for nodes that are not it themselves.

    ``edges`` has two columns of one sortable type; direction, repeats and loops don't matter.
    Returns (node, component).  Large-star and small-star steps take turns until the graph is a
    set of stars.  Each step is a grouped minimum and an equality join, whose hot keys adaptive
    execution can split, and is written to the checkpoint folder, so lost executors cost one step.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = edges.where("node > low").distinct().checkpoint()
    digest = [F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))]
    state = edges.agg(*digest).first()
    while state[0]:
        edges = _stars(_stars(edges, True), False).checkpoint()
        before, state = state, edges.agg(*digest).first()
        if state == before:
            break
    return edges.toDF("node", "component")
