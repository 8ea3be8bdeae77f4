"""Electricity load shapes, normalized to be independent of building size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import array_sum, is_finite
from meterlake.operators.buildings import finite_readings, filter_by_meter_type
from meterlake.rules import ELECTRICITY


def compute_load_shapes(readings: DataFrame, slot: Column, num_slots: int) -> DataFrame:
    """Compute each building's mean load per time slot, divided by the mean across slots.

    Slots run from 0 to ``num_slots - 1``. Where the ratio is undefined, ``shape`` holds the neutral
    value 1 and ``is_complete`` is false. Values are rounded so that floating-point summation error
    does not change the result between runs.
    """
    slot_means = (
        F.expr(f"avg(kwh) FILTER (WHERE slot = {i})") for i in range(num_slots)
    )
    non_null_means = F.array_compact("means")
    overall_mean = F.col("level")
    has_valid_mean = (overall_mean > 0) & is_finite(overall_mean)

    def normalize_load(mean: Column) -> Column:
        return F.coalesce(
            F.when(has_valid_mean, F.round(mean / overall_mean, 9)), F.lit(1.0)
        )

    return (
        finite_readings(filter_by_meter_type(readings, ELECTRICITY))
        .withColumn("slot", slot)
        .groupBy("building_id")
        .agg(F.array(*slot_means).alias("means"))
        .withColumn("level", array_sum(non_null_means) / F.size(non_null_means))
        .select(
            "building_id",
            F.transform("means", normalize_load).alias("shape"),
            (has_valid_mean & (F.size(non_null_means) == num_slots)).alias(
                "is_complete"
            ),
        )
    )


def mean_shape(num_slots: int) -> Column:
    """Return an aggregate expression for the element-wise mean of the ``shape`` column."""
    return F.array(*(F.expr(f"avg(shape[{i}])") for i in range(num_slots)))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two shapes."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))
