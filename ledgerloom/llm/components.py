"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import checkpoint_and_coalesce
from ledgerloom.operators.joins import join_per_key_aggregate


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest ID in its component.

    Root nodes have no output row. The iteration count is logarithmic in component size, and the edge count never
    increases. Neighbours are reduced with aggregations, so no task holds all edges of a high-degree node.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges = checkpoint_and_coalesce(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint_and_coalesce(
            _small_star(checkpoint_and_coalesce(_large_star(edges))).distinct()
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    root_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_per_key_aggregate(edges, root_minimums, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_per_key_aggregate(edges, _min_neighbours(edges), ["node"]).select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.bool_or("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
