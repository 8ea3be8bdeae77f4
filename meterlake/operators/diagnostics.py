"""Detect meter data faults: daily outliers, missing hours and stuck values.

Readings are aggregated before any window function is applied, so window partition size is bounded
by the date range regardless of how many rows a meter has sent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.dates import hour_start, whole_hours_between
from meterlake.functions.numeric import exceeds
from meterlake.operators.buildings import (
    METER_KEY,
    finite_readings,
    meter_days,
    valid_readings,
)
from meterlake.operators.day_rows import (
    HOURS_PER_DAY,
    hours_of_day,
    truncate_to_hour,
    pack_days,
)

# A series with a standard deviation below this threshold is treated as constant.
MIN_DEVIATION_KWH = 1e-6


def consumption_spikes(readings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return days more than ``num_stddevs`` sample standard deviations from the meter's mean."""
    meter_window = Window.partitionBy(*METER_KEY)
    z_score = F.try_divide(F.col("total_kwh") - F.col("mean_kwh"), "stddev_kwh")
    return (
        meter_days(finite_readings(readings))
        .select(
            *METER_KEY,
            "date",
            "total_kwh",
            F.avg("total_kwh").over(meter_window).alias("mean_kwh"),
            F.stddev_samp("total_kwh").over(meter_window).alias("stddev_kwh"),
        )
        .filter(
            (F.col("stddev_kwh") >= MIN_DEVIATION_KWH)
            & exceeds(F.abs(z_score), num_stddevs)
        )
        .withColumn("z_score", z_score)
    )


def _coverage_end(hour_mask: Column) -> Column:
    """Return the end of the last hour of ``date`` set in the bitmask, or null if none is set."""
    return F.when(hour_mask > 0, hour_start(F.col("date"), F.length(F.bin(hour_mask))))


def meter_outages(readings: DataFrame) -> DataFrame:
    """Find the gaps of one or more missing hours between a meter's valid readings.

    Each day is aggregated to a bitmask of its covered hours. The start of each covered interval is
    then compared with the end of the previous one.
    """
    meter_window = Window.partitionBy(*METER_KEY).orderBy("date")
    daily_coverage = (
        valid_readings(readings)
        .groupBy(F.to_date("ts").alias("date"), *METER_KEY)
        .agg(F.expr("bit_or(shiftleft(1, hour(ts)))").alias("covered"))
        .withColumn(
            "earlier_days_end",
            F.lag(_coverage_end(F.col("covered"))).over(meter_window),
        )
    )
    interval_starts = daily_coverage.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).filter("getbit(covered & ~shiftleft(covered, 1), hour) = 1")
    earlier_hours_mask = F.expr("covered & (shiftleft(1, hour) - 1)")
    gap_start = F.coalesce(_coverage_end(earlier_hours_mask), "earlier_days_end")
    gap_end = hour_start(F.col("date"), F.col("hour") - 1)
    return (
        interval_starts.select(
            *METER_KEY, gap_start.alias("gap_start"), gap_end.alias("gap_end")
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn(
            "missing_hours",
            whole_hours_between(F.col("gap_start"), F.col("gap_end")) + 1,
        )
    )


def _constant_value_runs(readings: DataFrame, min_hours: int) -> DataFrame:
    """Find intraday runs of a constant positive value that could be part of a stuck period.

    A run shorter than ``min_hours`` is kept only if it starts or ends at midnight, where it may
    extend into an adjacent day. A healthy meter therefore produces two rows per day.
    """
    hourly = truncate_to_hour(finite_readings(readings))
    packed_days = pack_days(hourly, METER_KEY, lowest="min(kwh)", highest="max(kwh)")
    constant_values = F.zip_with(
        "lowest", "highest", lambda low, high: F.when(low == high, low)
    )

    def is_value_change(hour: Column) -> Column:
        return ~F.get("steady", hour).eqNullSafe(F.get("steady", hour - 1))

    start = F.col("start")
    end = F.coalesce(F.get("changes", F.col("position") + 1), F.lit(HOURS_PER_DAY))
    return (
        packed_days.withColumn("steady", constant_values)
        .withColumn("changes", F.filter(hours_of_day(), is_value_change))
        .select("*", F.posexplode_outer("changes").alias("position", "start"))
        .filter((start == 0) | (end == HOURS_PER_DAY) | (end - start >= min_hours))
        .select(
            *METER_KEY,
            F.get("steady", start).alias("stuck_kwh"),
            F.timestamp_add("HOUR", start, "day_start").alias("start_ts"),
            (end - start).alias("hours"),
        )
        .filter(F.col("stuck_kwh") > 0)
    )


def stuck_meter_runs(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of at least ``min_hours`` clock hours in which a meter repeated a positive value.

    This indicates a frozen data logger. An hour with no reading, or with conflicting readings, ends
    a run. Zero is excluded because many meters are legitimately idle for months.
    """
    partition_cols = [*METER_KEY, "stuck_kwh"]
    value_window = Window.partitionBy(*partition_cols).orderBy("start_ts")
    # Gaps and islands: end time minus cumulative hours is the same for contiguous runs.
    cumulative_hours = F.sum("hours").over(
        value_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _constant_value_runs(readings, min_hours)
        .withColumn("so_far", cumulative_hours)
        .withColumn("end_ts", F.timestamp_add("HOUR", F.col("hours") - 1, "start_ts"))
        .withColumn("run", F.timestamp_add("HOUR", -F.col("so_far"), "end_ts"))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("hours").alias("stuck_hours"),
        )
        .filter(F.col("stuck_hours") >= min_hours)
        .drop("run")
    )
