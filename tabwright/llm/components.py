"""Connected components by star contraction.

Based on Kiveris et al. (2014), "Connected components in MapReduce and beyond". No step increases the edge count,
and each node's minimum neighbour is found by aggregation, so no task collects a high-degree node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.scratch import ScratchStore


def connected_components(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    Nodes may be of any orderable type. The smallest node of each component has no output row.
    """
    edges = scratch.store(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        large_star_edges = _large_star(edges, scratch)
        scratch.release(edges)
        edges = scratch.store(_small_star(large_star_edges))
        scratch.release(large_star_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.where((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour."""
    # Spark's skew join optimisation splits a hot key across tasks only if neither join side is an aggregation.
    min_roots = scratch.store(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    new_edges = scratch.store(
        edges.join(min_roots, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
    )
    scratch.release(min_roots)
    return new_edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_roots, "node")
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )
