"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, the edge count never grows, and
adjacency lists are never collected: each step is a per-node minimum followed by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` pairs, where `root` is the smallest node in the connected component.

    Edges must be `(high, low)` with `high > low`. Root nodes have no row of their own in the result.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    leaf_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = lookup_join(edges, _get_min_neighbours(edges), ["high"])
    return edges_with_min.select(
        leaf_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf connected only to a root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
