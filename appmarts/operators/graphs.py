"""Graph algorithms on edge tables with the columns ``node`` and ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmarts.operators.joins import join_null_safe
from appmarts.scratch import materialize_to_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting that minimum node.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until the graph is a star forest. The edge count never grows, and
    each iteration roughly halves the length of a chain. No task holds all neighbours of a node.
    """
    oriented_edges = edges.filter(F.col("node") != F.col("target")).select(
        F.greatest("node", "target").alias("node"),
        F.least("node", "target").alias("target"),
    )
    edges = materialize_to_table(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("target", "component")


def compute_transitive_closure(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each of ``nodes`` with itself and every other one reachable through directed edges.

    Each iteration doubles the maximum path length. Cycles are safe because they stop adding rows.
    """
    internal_edges = edges.join(nodes.toDF("target"), "target", "left_semi")
    paths = materialize_to_table(
        nodes.withColumn("target", F.col("node")).unionByName(internal_edges).distinct()
    )
    previous_count, current_count = 0, paths.count()
    while current_count > previous_count:
        joined = paths.toDF("node", "via").join(paths.toDF("via", "target"), "via")
        paths = materialize_to_table(joined.select("node", "target").distinct())
        previous_count = current_count
        current_count = paths.count()
    return paths


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "target")
    joined = join_null_safe(edges, min_neighbours, ["target"], "left")
    return joined.select(
        "node", F.coalesce("least", "target").alias("target")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("target") == F.col("least"), F.col("node")).otherwise(
        F.col("target")
    )
    joined = join_null_safe(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("target")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "target")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
