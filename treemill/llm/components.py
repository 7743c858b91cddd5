"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill.llm.corpus import join_stored_table
from treemill.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, map each node to its component's minimum.

    The minimum node has no row of its own. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the edge count never
    grows, and even long chains converge in few iterations. A node's neighbours are aggregated,
    never collected into a list.
    """
    edges = stage(edges.select("node", "parent").filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges


def min_component_labels(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the minimum node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    nodes = endpoints.groupBy("id").agg(
        (F.bool_or("has_parent") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_stored_table(edges, grandparents, "parent", "node", "left")
    return stage(joined.select("node", F.coalesce("least", "parent").alias("parent")))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = join_stored_table(edges, _min_parents(edges), "node", "parent")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return stage(
        joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()
    )
