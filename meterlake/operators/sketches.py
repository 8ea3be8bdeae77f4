"""Approximate aggregations that shuffle small, mergeable sketches instead of raw readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import is_finite
from meterlake.operators.buildings import (
    finite_readings,
    valid_readings,
    with_building_attributes,
)


def _approx_quantiles(
    value: Column | str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def load_percentiles(
    readings: DataFrame, buildings: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of hourly kWh per square foot by primary space usage and meter type.

    The rank error is at most about ``1 / accuracy`` of the group size.
    """
    sqft = F.col("sqft")
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        with_building_attributes(
            finite_readings(readings), buildings, "primaryspaceusage", "sqft"
        )
        .filter((sqft > 0) & is_finite(sqft))
        .groupBy("primaryspaceusage", "meter_type")
        .agg(
            F.count("*").alias("readings_count"),
            *_approx_quantiles(F.col("kwh") / sqft, quantiles, accuracy),
        )
    )


def breaker_sizing(staged: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Return each household's peak current and approximate percentiles for main breaker sizing.

    The rank error is at most about ``1 / accuracy`` of the household's reading count.
    """
    quantiles = {"p50_current_a": 0.5, "p95_current_a": 0.95, "p99_current_a": 0.99}
    return (
        staged.groupBy("household_id")
        .agg(
            F.count("current_intensity_a").alias("readings_count"),
            *_approx_quantiles("current_intensity_a", quantiles, accuracy),
            F.max("current_intensity_a").alias("max_current_a"),
        )
        .filter(F.col("readings_count") > 0)
    )


def count_reporting_buildings(readings: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct buildings and building-hours per meter type and month.

    Rows with a null month are yearly totals. A theta sketch keeps the ``2 ** log2_entries``
    smallest hashes. It is exact up to that cardinality; above it, the standard error is 0.8% at the
    default size. Yearly totals merge the monthly sketches, so the readings are scanned once.
    """
    hashes = {
        "approx_buildings": F.xxhash64("building_id"),
        "approx_building_hours": F.xxhash64("building_id", "ts"),
    }
    monthly_sketches = (
        valid_readings(readings)
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month_start"), "meter_type")
        .agg(
            F.count("*").alias("readings_count"),
            *(
                F.theta_sketch_agg(key, log2_entries).alias(name)
                for name, key in hashes.items()
            ),
        )
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
    )
    year_key = ["meter_type", "year"]
    return monthly_sketches.groupingSets(
        [[*year_key, "month"], year_key], *year_key, "month"
    ).agg(
        F.sum("readings_count").alias("readings_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, log2_entries)).alias(name)
            for name in hashes
        ),
    )
