"""Connected components by alternating large-star and small-star passes.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes converges in about log n iterations rather than n. The minimum
neighbour is aggregated map-side, so no single task receives all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from wearmart.operators.skew import lookup_join
from wearmart.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the minimum node in its connected component.

    Each edge connects ``node`` and ``other``. Root nodes have no row of their own in the result.
    """
    oriented_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    # Materialize each iteration to truncate the lineage and tolerate executor loss.
    edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(
        neighbour_stats := _aggregate_neighbours(_symmetrize_edges(edges))
    ):
        edges = materialize(_small_star(_large_star(edges, neighbour_stats)), "links")
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute the out-degree and minimum neighbour of each node."""
    neighbour_stats = edges.groupBy("node").agg(
        count("*").alias("degree"), F.min("other").alias("least")
    )
    return materialize(neighbour_stats, "neighbours")


def _is_star_forest(neighbour_stats: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return neighbour_stats.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("other")
    )
    return lookup_join(reversed_edges, neighbour_stats, ["node"], "inner").select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        lookup_join(edges, _aggregate_neighbours(edges), ["node"], "inner")
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )
