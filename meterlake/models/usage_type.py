"""Infer a building's usage type from its weekly electricity load shape.

Uses a nearest-centroid classifier weighted towards frequent classes. A building's contribution to
a centroid can be removed in closed form, so every building gets a leave-one-out prediction from a
single aggregation.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import is_weekend
from meterlake.functions.numeric import settled
from meterlake.models.evaluation import accuracy_by_label, write_and_log_report
from meterlake.models.shapes import compute_load_shapes, mean_shape, squared_distance
from meterlake.operators.buildings import with_building_attributes
from meterlake.sources.scratch import materialize
from meterlake.sources.store import Store

USAGE_SHAPES_TABLE = "usage_shapes"
PREDICTIONS_TABLE = "predicted_usage"
ACCURACY = "usage_accuracy"

# Target number of centroids sent to the tasks at once. Larger label sets take multiple passes.
USAGES_PER_PASS = 10_000

_LABEL_COLUMN = "primaryspaceusage"
# Eight three-hour slots for weekdays and eight for weekends.
_SLOTS = 16
# Squared distance expected even between similar buildings; stops a chance match from winning.
_NOISE_FLOOR = 0.1
# A class that is 16 times as frequent offsets twice the squared distance.
_CLASS_PRIOR_EXPONENT = 0.25


def _best_usage(centroids: Column) -> Column:
    """Return the lowest ``cost`` and its ``usage``, excluding the row from its own centroid."""

    def score_centroid(centroid: Column) -> Column:
        class_size = centroid["buildings"]
        num_others = class_size - centroid[_LABEL_COLUMN].eqNullSafe(
            F.col(_LABEL_COLUMN)
        ).cast("int")
        # Excluding a member scales its distance to the centroid by class_size / num_others.
        scale = F.try_divide(class_size, num_others)
        distance = squared_distance("shape", centroid["mean_shape"]) * scale * scale
        cost = settled(
            F.try_divide(
                distance + _NOISE_FLOOR, F.pow(num_others, _CLASS_PRIOR_EXPONENT)
            )
        )
        return F.when(
            num_others > 0,
            F.struct(cost.alias("cost"), centroid[_LABEL_COLUMN].alias("usage")),
        )

    return F.array_min(F.transform(centroids, score_centroid))


def _predict(shapes: DataFrame, centroids: DataFrame, passes: int) -> DataFrame:
    scored = shapes.withColumn(
        "best", F.lit(None).cast("struct<cost: double, usage: string>")
    )
    for pass_index in range(passes):
        if pass_index:
            scored = materialize(scored, "usage-pass")
        batch = centroids.filter(
            F.pmod(F.xxhash64(_LABEL_COLUMN), passes) == pass_index
        )
        scored = (
            scored.withColumn(
                "usages", batch.agg(F.collect_list(F.struct("*"))).scalar()
            )
            .withColumn("best", F.least("best", _best_usage(F.col("usages"))))
            .drop("usages")
        )
    return scored.select(
        "building_id", _LABEL_COLUMN, F.col("best.usage").alias("predicted_usage")
    )


def infer_usage(readings: DataFrame, buildings: DataFrame, store: Store) -> DataFrame:
    """Predict the usage type of every building with electricity readings.

    Includes buildings missing from ``buildings``. Persists the class centroids, the predictions
    and the per-class accuracy.
    """
    slot = is_weekend("ts").cast("int") * 8 + F.floor(F.hour("ts") / 3)
    shapes = with_building_attributes(
        compute_load_shapes(readings, slot, _SLOTS), buildings, _LABEL_COLUMN
    )
    shapes = materialize(shapes, "weekly-shapes")
    centroids = (
        shapes.filter(F.isnotnull(_LABEL_COLUMN))
        .groupBy(_LABEL_COLUMN)
        .agg(F.count("*").alias("buildings"), mean_shape(_SLOTS).alias("mean_shape"))
    )
    with store.transaction() as txn:
        passes = ceil(txn.replace(USAGE_SHAPES_TABLE, centroids) / USAGES_PER_PASS)
        txn.replace(
            PREDICTIONS_TABLE, _predict(shapes, txn.read(USAGE_SHAPES_TABLE), passes)
        )
        accuracy = accuracy_by_label(
            txn.read(PREDICTIONS_TABLE), _LABEL_COLUMN, "predicted_usage"
        )
        write_and_log_report(txn, ACCURACY, accuracy)
    return store.read(PREDICTIONS_TABLE)
