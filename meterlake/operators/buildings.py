"""Dimensions and metrics at each grain for building meter readings.

Readings are aggregated to days or months before joining the building dimension, so the joins
process few rows per building. The dimension grows with the portfolio and so has no broadcast hint:
Spark broadcasts it while it is under the size threshold, and otherwise shuffles and splits skewed
partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.energy import energy_intensity
from meterlake.functions.numeric import is_finite
from meterlake.functions.parsing import parse_whole_number, parse_yes_no
from meterlake.rules import DEFAULT_RULES, Rules

METER_KEY = ["building_id", "meter_type"]

# ts comes first because Spark sorts by the first key's prefix, which building ids often share.
READING_KEY = ["ts", *METER_KEY]

# Meter types with a has_* flag in the building dimension.
FLAGGED_METERS = ("electricity", "gas", "hotwater", "chilledwater", "steam", "solar")

# Metadata columns used to create the building dimension.
METADATA_FIELDS = (
    "building_id",
    "site_id",
    "primaryspaceusage",
    "sub_primaryspaceusage",
    "sqm",
    "sqft",
    "lat",
    "lng",
    "timezone",
    "industry",
    "yearbuilt",
    "numberoffloors",
    *FLAGGED_METERS,
)


def year_and_month(df: DataFrame, time_col: str = "ts") -> list[Column]:
    """Return the ``year`` and ``month`` columns, deriving them from ``time_col`` if absent.

    Stored readings are partitioned by these columns, so reusing them enables partition pruning.
    """
    extractors = {"year": F.year, "month": F.month}
    return [
        F.col(name) if name in df.columns else extract(time_col).alias(name)
        for name, extract in extractors.items()
    ]


def has_valid_kwh() -> Column:
    """Return whether ``kwh`` is non-negative or NaN.

    NaN is checked explicitly because Parquet statistics omit it, so predicate pushdown could
    otherwise skip those rows.
    """
    return (F.col("kwh") >= 0) | F.isnan("kwh")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a timestamp and a valid ``kwh``. Duplicates are retained."""
    return readings.filter(F.isnotnull("ts") & has_valid_kwh())


def finite_readings(readings: DataFrame) -> DataFrame:
    """Return `valid_readings` without NaN and infinity, which would corrupt statistics or models."""
    return readings.filter(F.isnotnull("ts") & (F.col("kwh") >= 0) & is_finite("kwh"))


def filter_by_meter_type(df: DataFrame, meter_type: str) -> DataFrame:
    """Filter to one meter type. Spark pushes this predicate down to the scan from any grain."""
    return df.filter(F.col("meter_type") == meter_type)


def filter_by_site(df: DataFrame, buildings: DataFrame, site_id: str) -> DataFrame:
    """Filter to rows whose building belongs to the given site."""
    return df.join(
        buildings.filter(F.col("site_id") == site_id), "building_id", "left_semi"
    )


def with_building_attributes(
    df: DataFrame, buildings: DataFrame, *attributes: str, listed_only: bool = False
) -> DataFrame:
    """Join building attributes. Unmatched rows get nulls, or are dropped if ``listed_only``."""
    join_type = "inner" if listed_only else "left"
    return df.join(
        buildings.select("building_id", *attributes), "building_id", join_type
    )


def building_dimension(metadata: DataFrame) -> DataFrame:
    """Cast the building metadata to typed columns. ``has_*`` flags are null unless yes or no."""
    typed_cols = {
        **{
            name: F.col(name).try_cast("double")
            for name in ("sqm", "sqft", "lat", "lng")
        },
        **{
            name: parse_whole_number(F.col(name))
            for name in ("yearbuilt", "numberoffloors")
        },
        **{name: parse_yes_no(F.col(name)) for name in FLAGGED_METERS},
    }
    flag_renames = {name: f"has_{name}" for name in FLAGGED_METERS}
    return (
        metadata.select(*METADATA_FIELDS)
        .withColumns(typed_cols)
        .withColumnsRenamed(flag_renames)
    )


def time_dimension(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive calendar and business-hours attributes per reading timestamp; gaps are not filled."""
    timestamps = valid_readings(readings).select("ts").distinct()
    return timestamps.select(
        "ts",
        F.to_date("ts").alias("date"),
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"),
        dates.weekday_number("ts").alias("weekday_num"),
        dates.weekday_name("ts").alias("weekday_name"),
        dates.weekday_type("ts").alias("weekday_type"),
        dates.season("ts").alias("season"),
        dates.is_business_hours("ts", rules).alias("is_business_hours"),
    )


def hourly_metrics(
    readings: DataFrame, buildings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich valid readings with building attributes, energy intensity and time attributes.

    Time attributes are computed inline to avoid a join with the time dimension.
    """
    attributes = ("site_id", "primaryspaceusage", "sqm", "sqft")
    return with_building_attributes(
        valid_readings(readings), buildings, *attributes
    ).select(
        *READING_KEY,
        "kwh",
        *attributes,
        energy_intensity(F.col("kwh"), F.col("sqft")).alias("kwh_per_sqft"),
        F.to_date("ts").alias("date"),
        *year_and_month(readings),
        F.hour("ts").alias("hour"),
        dates.weekday_type("ts").alias("weekday_type"),
        dates.season("ts").alias("season"),
        dates.is_business_hours("ts", rules).alias("is_business_hours"),
    )


def meter_days(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings by meter and date. ``hours_with_data`` includes duplicates."""
    partition_cols = [name for name in ("year", "month") if name in readings.columns]
    return (
        valid_readings(readings)
        .groupBy(F.to_date("ts").alias("date"), *METER_KEY, *partition_cols)
        .agg(
            F.sum("kwh").alias("total_kwh"),
            F.count("*").alias("hours_with_data"),
            F.avg("kwh").alias("avg_hourly_kwh"),
            F.max("kwh").alias("peak_hourly_kwh"),
        )
    )


def meter_months(readings: DataFrame) -> DataFrame:
    """Compute ``total_kwh`` and ``days_with_data`` by meter, ``year`` and ``month``.

    A bitmask gives an exact count of distinct days without a shuffle at the daily grain.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(ts))")
    return (
        valid_readings(readings)
        .groupBy(*METER_KEY, *year_and_month(readings))
        .agg(
            F.sum("kwh").alias("total_kwh"),
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("days_with_data"),
        )
    )


def sqft_days() -> Column:
    """Return a building's floor area multiplied by its number of days with data."""
    return F.col("sqft") * F.col("days_with_data")


def daily_metrics(daily: DataFrame, buildings: DataFrame) -> DataFrame:
    """Enrich `meter_days` with building attributes, daily intensity and calendar attributes."""
    return with_building_attributes(
        daily, buildings, "site_id", "primaryspaceusage", "sqft", "sqm"
    ).select(
        "date",
        "building_id",
        "site_id",
        "primaryspaceusage",
        "meter_type",
        "total_kwh",
        "hours_with_data",
        "avg_hourly_kwh",
        "peak_hourly_kwh",
        "sqft",
        "sqm",
        energy_intensity(F.col("total_kwh"), F.col("sqft")).alias("daily_kwh_per_sqft"),
        *year_and_month(daily, "date"),
        dates.season("date").alias("season"),
        dates.weekday_type("date").alias("weekday_type"),
    )


def site_monthly_metrics(monthly: DataFrame, buildings: DataFrame) -> DataFrame:
    """Roll up `meter_months` by site, grouping buildings with no site under a null ``site_id``.

    Despite their names, ``avg_building_kwh`` and ``monthly_kwh_per_sqft`` are per day. A building
    with no floor area contributes to the kWh total but not to the area.
    """
    total_kwh = F.sum("total_kwh")
    return (
        with_building_attributes(monthly, buildings, "site_id", "sqft")
        .groupBy("year", "month", "site_id", "meter_type")
        .agg(
            total_kwh.alias("total_kwh"),
            (total_kwh / F.sum("days_with_data")).alias("avg_building_kwh"),
            F.count("*").alias("building_count"),
            energy_intensity(total_kwh, F.sum(sqft_days())).alias(
                "monthly_kwh_per_sqft"
            ),
        )
    )
