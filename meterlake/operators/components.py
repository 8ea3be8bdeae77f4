"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a path graph converges in a logarithmic number of iterations. Each step is a min
aggregation, combined map-side, and a join, so no node's adjacency list is ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import left_join_null_safe
from meterlake.sources.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = left_join_null_safe(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return with_min.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min = left_join_null_safe(edges, _min_neighbours(edges), "high")
    return with_min.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (one outgoing edge only) or a root (incoming only)."""
    endpoints = edges.select(
        F.posexplode(F.array("high", "low")).alias("is_low", "node")
    )
    role_count = F.count_if(F.col("is_low") == 0) + F.max("is_low")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``input_edges`` holds undirected edges as ``left`` and ``right`` columns of any orderable type.
    Self-loops and edges with a null endpoint are ignored, and nodes with no other edges are omitted.
    """
    edges = input_edges.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")
