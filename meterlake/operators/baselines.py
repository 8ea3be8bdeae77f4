"""Iterative analyses of a meter's daily history: sigma clipping and change point detection.

Spark aggregates the readings to one value per meter and day, then collects each meter's values
into an array whose size is bounded by the date range. The iteration runs in NumPy on the
executors, so it costs one shuffle in total instead of one per iteration.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.buildings import (
    METER_KEY,
    finite_readings,
    meter_days,
    filter_by_meter_type,
)
from meterlake.operators.diagnostics import MIN_DEVIATION_KWH
from meterlake.rules import ELECTRICITY

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents floating-point summation error from deciding a comparison between equal values.
_TOLERANCE_FACTOR = 1 + 1e-11


def _sigma_clip(
    values: np.ndarray, num_stddevs: float
) -> tuple[int, int, float, float | None]:
    """Drop outliers until convergence and return (retained count, iterations, mean, stddev)."""
    iterations = 0
    while len(values) > 1:
        mean, stddev = values.mean(), values.std(ddof=1)
        if stddev < MIN_DEVIATION_KWH:
            return len(values), iterations, mean, 0.0
        is_outlier = np.abs(values - mean) > num_stddevs * stddev * _TOLERANCE_FACTOR
        if not is_outlier.any():
            return len(values), iterations, mean, stddev
        values = values[~is_outlier]
        iterations += 1
    return 1, iterations, values[0], None


def robust_daily_baseline(readings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each meter's baseline as its mean daily consumption after iterative sigma clipping.

    A large spike inflates the standard deviation and masks smaller ones, which later iterations
    then remove.
    """
    if num_stddevs < 1:
        raise ValueError("A limit under one deviation could remove every day")

    @F.pandas_udf(
        "days_kept bigint, rounds int, baseline_kwh double, stddev_kwh double"
    )
    def sigma_clip_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(values, num_stddevs) for values in histories])

    return (
        meter_days(finite_readings(readings))
        .groupBy(*METER_KEY)
        .agg(
            F.count("*").alias("days_with_data"),
            F.sort_array(F.collect_list("total_kwh")).alias("history"),
        )
        .withColumn("baseline", sigma_clip_udf("history"))
        .select(*METER_KEY, "days_with_data", "baseline.*")
    )


def _find_change_point(
    values: np.ndarray, min_days: int, min_shift: float
) -> int | None:
    """Return the earliest least-squares split index, or None if no split meets the thresholds."""
    left_days = np.arange(min_days, len(values) - min_days + 1)
    if not len(left_days):
        return None
    right_days = len(values) - left_days
    left_mean = np.cumsum(values)[left_days - 1] / left_days
    right_mean = np.cumsum(values[::-1])[right_days - 1] / right_days
    shift = np.abs(left_mean - right_mean)
    # A split reduces the sum of squared errors in proportion to the square of this gain.
    gain = shift * np.sqrt(left_days * right_days)
    best_index = np.argmax(gain * _TOLERANCE_FACTOR >= gain.max())
    threshold = min_shift * max(left_mean[best_index], right_mean[best_index])
    return (
        int(left_days[best_index])
        if shift[best_index] > threshold * _TOLERANCE_FACTOR
        else None
    )


def _binary_segmentation(
    values: np.ndarray, min_days: int, min_shift: float
) -> list[dict]:
    """Split a series repeatedly at change points; return each segment's start, length and mean."""
    segments, stack = [], [(0, values)]
    while stack:
        start, segment = stack.pop()
        split = _find_change_point(segment, min_days, min_shift)
        if split is None:
            segments.append(
                {"start": start, "days": len(segment), "mean": segment.mean()}
            )
        else:
            stack += [(start + split, segment[split:]), (start, segment[:split])]
    return segments


def consumption_level_shifts(
    readings: DataFrame,
    min_days: int = 14,
    min_shift: float = 0.15,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Split each building's history into periods of stable mean load using binary segmentation.

    A split requires at least ``min_days`` on each side, and the two means must differ by more than
    ``min_shift`` times the larger one. Period boundaries show when faults or retrofits changed
    the load.
    """
    if min_days < 1:
        raise ValueError("A period must have at least one day")

    @F.pandas_udf("array<struct<start: int, days: int, mean: double>>")
    def segment_udf(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda values: _binary_segmentation(values, min_days, min_shift)
        )

    start, history = F.col("start"), F.col("history")
    return (
        meter_days(finite_readings(filter_by_meter_type(readings, meter_type)))
        .groupBy("building_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "avg_hourly_kwh"))).alias(
                "history"
            )
        )
        .select("*", F.inline(segment_udf(history["avg_hourly_kwh"])))
        .select(
            "building_id",
            history[start]["date"].alias("start_date"),
            history[start + F.col("days") - 1]["date"].alias("end_date"),
            F.col("days").cast("bigint").alias("days_with_data"),
            F.col("mean").alias("avg_hourly_kwh"),
        )
    )
