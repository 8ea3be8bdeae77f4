"""Clustering of buildings by daily load shape, independent of building size."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.models.shapes import compute_load_shapes, mean_shape, squared_distance
from meterlake.sources.scratch import materialize
from meterlake.sources.store import Store

CLUSTERS_TABLE = "load_shape_clusters"

_HOURS = 24
_SHAPES_PER_TASK = 50_000
_MAX_ITERATIONS = 2000


def _assign_clusters(shapes: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    row_count = shapes.count()
    if not row_count:
        return shapes.withColumn("cluster", F.lit(0))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    # K-means samples initial centroids by row position, so partitioning and row order must depend
    # only on the data.
    num_partitions = ceil(row_count / _SHAPES_PER_TASK)
    ordered_df = features_df.repartition(
        num_partitions, "building_id"
    ).sortWithinPartitions("building_id")
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
    )
    model = kmeans.fit(ordered_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"K-means did not converge in {_MAX_ITERATIONS} iterations")
    return model.transform(features_df)


def cluster_load_shapes(
    readings: DataFrame, store: Store, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster buildings by their 24-hour electricity profile, running k-means to convergence.

    Stores each cluster's centroid and size. Returns each building's ``cluster`` and its
    ``distance`` from the centroid, which is large for unusual usage patterns. Buildings with a
    missing hour of the day or zero consumption have no complete shape and are excluded.
    """
    complete_df = compute_load_shapes(readings, F.hour("ts"), _HOURS).filter(
        "is_complete"
    )
    assignments_df = _assign_clusters(
        materialize(complete_df, "load-shapes"), num_clusters, seed
    )
    centroids_df = assignments_df.groupBy("cluster").agg(
        F.count("*").alias("buildings"), mean_shape(_HOURS).alias("mean_shape")
    )
    with store.transaction() as txn:
        txn.replace(CLUSTERS_TABLE, centroids_df)
    distance = F.sqrt(squared_distance("shape", "mean_shape"))
    return assignments_df.join(store.read(CLUSTERS_TABLE), "cluster", "left").select(
        "building_id", "cluster", distance.alias("distance")
    )
