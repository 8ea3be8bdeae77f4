"""Restate reported monthly energy use intensity (EUI) for late-arriving and corrected readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.energy import annualized_eui
from meterlake.operators.buildings import (
    filter_by_meter_type,
    valid_readings,
    with_building_attributes,
)
from meterlake.operators.day_rows import pack_current_days, pack_days, unpack_days
from meterlake.rules import ELECTRICITY

_VERSIONS = ("reported", "current")


def report_date(date_col: Column | str) -> Column:
    """Return the report date for a date's month: the first Monday of the following month."""
    return F.next_day(F.last_day(date_col), "Mon")


def _aggregate_building_months(
    current_readings: DataFrame, feed: DataFrame
) -> DataFrame:
    on_time_readings = valid_readings(feed).filter(
        F.to_date("received_at") <= report_date("ts")
    )
    reported_days = pack_current_days(
        on_time_readings, ["building_id"]
    ).withColumnRenamed("kwh", "reported")
    current_days = pack_days(current_readings, ["building_id"], current="max(kwh)")
    hourly = unpack_days(
        current_days.join(reported_days, ["day_start", "building_id"], "full")
    )
    day_bit = F.expr("shiftleft(1L, dayofmonth(ts))")
    return hourly.groupBy("building_id", F.trunc("ts", "month").alias("first_day")).agg(
        *(F.sum(version).alias(version) for version in _VERSIONS),
        *(
            F.bit_count(F.bit_or(F.when(F.isnotnull(version), day_bit))).alias(
                f"{version}_days"
            )
            for version in _VERSIONS
        ),
        F.count_if(F.isnotnull("current") & F.isnull("reported")).alias("late"),
        F.count_if(F.col("current") != F.col("reported")).alias("corrected"),
    )


def monthly_eui_restatement(
    current_readings: DataFrame, feed: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compare each site's monthly electricity usage and EUI as of the report date with current data.

    ``current_readings`` has one row per meter and hour. Reported values are rebuilt from the
    ``feed`` rows received by the report date. Only buildings with a site and a positive area are
    included.
    """

    def compute_eui(version: str) -> Column:
        sqft_days = F.sum(F.col("sqft") * F.col(f"{version}_days"))
        return annualized_eui(F.sum(version), sqft_days).alias(f"{version}_eui")

    building_months = _aggregate_building_months(
        filter_by_meter_type(current_readings, ELECTRICITY),
        filter_by_meter_type(feed, ELECTRICITY),
    )
    return (
        with_building_attributes(building_months, buildings, "site_id", "sqft")
        .filter(F.isnotnull("site_id") & (F.col("sqft") > 0))
        .groupBy(
            "site_id",
            F.year("first_day").alias("year"),
            F.month("first_day").alias("month"),
            report_date("first_day").alias("report_date"),
        )
        .agg(
            *(F.sum(version).alias(f"{version}_kwh") for version in _VERSIONS),
            *map(compute_eui, _VERSIONS),
            F.sum("late").alias("late_readings"),
            F.sum("corrected").alias("corrected_readings"),
        )
        .filter(F.isnotnull("current_kwh"))
    )
