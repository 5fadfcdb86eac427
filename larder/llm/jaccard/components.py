"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.folders import materialized


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of the ``node, other`` edges.

    The component ID is its smallest node. Each iteration links both endpoints of every edge to
    the smallest neighbour of either, until the graph is a star forest (Liu and Tarjan, 2019).
    The iteration count is logarithmic in component size, and no task collects a node's
    adjacency list. Self-loops are ignored.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("parent")
    edges = materialized(edges.filter("node != other").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        min_parents = materialized(
            edges.groupBy("node").agg(F.min("parent").alias("own"))
        )
        joined_df = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        candidate_parents = F.col("own"), F.coalesce("above", "parent")
        node_col = F.explode(F.array("node", F.greatest(*candidate_parents))).alias(
            "node"
        )
        new_edges = joined_df.select(
            node_col, F.least(*candidate_parents).alias("parent")
        )
        edges = materialized(new_edges.filter("node != parent").distinct())
    roots = (
        edges.select("parent")
        .distinct()
        .select(F.col("parent").alias("node"), "parent")
    )
    return edges.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("is_child") == 1) & (F.count("*") > 1)).alias("is")
    )
    return violation_flags.filter(F.col("is")).count() == 0
