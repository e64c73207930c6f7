"""Cluster near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmarts.operators.graphs import connected_components
from appmarts.operators.joins import join_null_safe


class UnionFind:
    """Task-local union-find that lets a task emit one edge per row instead of every edge."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing rows ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if unmatched."""
    joined_df = join_null_safe(df, components, ["node"], "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` and ``component_id``, the component's minimum ``first_id``."""
    labeled_nodes = with_components(nodes, connected_components(edges))
    min_ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_null_safe(labeled_nodes, min_ids, ["component"])
