"""Reports on building meters.

Each report takes its input at the coarsest sufficient grain: ``readings``, ``daily`` from
`meter_days`, ``monthly`` from `meter_months` or ``site_monthly`` from `site_monthly_metrics`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.numeric import exceeds, percent_change, round_half_up, settled
from meterlake.operators.buildings import (
    finite_readings,
    filter_by_meter_type,
    sqft_days,
    valid_readings,
    with_building_attributes,
)
from meterlake.operators.day_rows import pack_current_days, per_hour, unpack_days
from meterlake.rules import DEFAULT_RULES, ELECTRICITY, Rules

# The hours in which an overnight setback schedule should lower the load.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)


def hourly_profile(
    readings: DataFrame,
    buildings: DataFrame,
    meter_type: str = ELECTRICITY,
    usage: str | None = None,
) -> DataFrame:
    """Compute the mean reading by hour of day and usage type, optionally for a single ``usage``.

    Buildings missing from ``buildings`` are excluded.
    """
    if usage is not None:
        buildings = buildings.filter(F.col("primaryspaceusage") == usage)
    building_hours = (
        valid_readings(filter_by_meter_type(readings, meter_type))
        .groupBy("building_id", F.hour("ts").alias("hour"))
        .agg(F.sum("kwh").alias("kwh"), F.count("*").alias("readings"))
    )
    return (
        with_building_attributes(
            building_hours, buildings, "primaryspaceusage", listed_only=True
        )
        .groupBy("hour", "primaryspaceusage")
        .agg(
            (F.sum("kwh") / F.sum("readings")).alias("avg_kwh"),
            F.sum("readings").alias("sample_count"),
        )
        .orderBy(F.asc_nulls_last("primaryspaceusage"), "hour")
    )


def business_hours_split(
    readings: DataFrame,
    buildings: DataFrame,
    group_cols: Sequence[str] = ("site_id", "primaryspaceusage"),
    meter_type: str = ELECTRICITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate consumption inside and outside business hours by the given building attributes."""
    per_building = (
        valid_readings(filter_by_meter_type(readings, meter_type))
        .groupBy(
            "building_id",
            dates.is_business_hours("ts", rules).alias("is_business_hours"),
        )
        .agg(F.sum("kwh").alias("kwh"), F.count("*").alias("readings"))
    )
    return (
        with_building_attributes(per_building, buildings, *group_cols)
        .groupBy(*group_cols, "is_business_hours")
        .agg(
            F.sum("kwh").alias("total_kwh"),
            (F.sum("kwh") / F.sum("readings")).alias("avg_kwh"),
            F.sum("readings").alias("readings_count"),
        )
    )


def overnight_setback_candidates(
    readings: DataFrame,
    buildings: DataFrame,
    threshold: float = 0.8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag buildings whose ratio of night load to business-hours load exceeds ``threshold``.

    A high ratio suggests that little equipment is switched off overnight.
    """
    kwh = F.col("kwh")
    loads = (
        finite_readings(filter_by_meter_type(readings, ELECTRICITY))
        .groupBy("building_id")
        .agg(
            F.avg(F.when(F.hour("ts").isin(*NIGHT_HOURS), kwh)).alias("night_kwh"),
            F.avg(F.when(dates.is_business_hours("ts", rules), kwh)).alias(
                "business_kwh"
            ),
        )
        .filter(F.isnotnull("night_kwh") & (F.col("business_kwh") > 0))
    )
    night_ratio = F.col("night_kwh") / F.col("business_kwh")
    return with_building_attributes(
        loads, buildings, "site_id", "primaryspaceusage"
    ).select(
        "building_id",
        "site_id",
        "primaryspaceusage",
        "night_kwh",
        "business_kwh",
        night_ratio.alias("night_ratio"),
        exceeds(night_ratio, threshold).alias("is_candidate"),
    )


def site_peak_demand(
    readings: DataFrame, buildings: DataFrame, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Compute each site's monthly peak hour and the sum of its buildings' individual peaks.

    Readings are deduplicated to their latest version, since a resent row would double a peak.
    """
    latest_days = pack_current_days(
        finite_readings(filter_by_meter_type(readings, meter_type)), ["building_id"]
    )
    with_site = with_building_attributes(latest_days, buildings, "site_id").filter(
        F.isnotnull("site_id")
    )
    site_month_key = ["site_id", "year", "month"]
    # Grouping sets compute both grains in one pass; the per-building rows have a null timestamp.
    day_key = [*site_month_key, "day_start"]
    building_key = [*site_month_key, "building_id"]
    loads = (
        with_site.withColumns(
            {"year": F.year("day_start"), "month": F.month("day_start")}
        )
        .groupingSets([day_key, building_key], *day_key, "building_id")
        .agg(
            per_hour("sum(kwh[{hour}])").alias("load"),
            F.max(F.array_max("kwh")).alias("highest"),
        )
    )
    load = F.col("load")
    building_peak = F.when(F.isnull("ts") & (F.col("hour") == 0), F.col("highest"))
    return (
        unpack_days(loads)
        .withColumn("load", F.when(F.isnotnull("ts"), F.round(load, 6)))
        .groupBy(*site_month_key)
        .agg(
            F.min(F.when(load.isNotNull(), F.struct(-load, "ts")))["ts"].alias(
                "peak_ts"
            ),
            F.max(load).alias("peak_kwh"),
            F.sum(building_peak).alias("separate_peaks_kwh"),
            F.try_divide(F.avg(load), F.max(load)).alias("load_factor"),
        )
    )


def weekday_load(daily: DataFrame, meter_type: str = ELECTRICITY) -> DataFrame:
    """Compute the mean hourly load for weekdays and weekends, weighting building-days equally."""
    return (
        filter_by_meter_type(daily, meter_type)
        .groupBy(dates.weekday_type("date").alias("weekday_type"))
        .agg(F.avg("avg_hourly_kwh").alias("avg_hourly_kwh"))
    )


def _building_totals(readings: DataFrame, meter_type: str) -> DataFrame:
    valid_df = valid_readings(filter_by_meter_type(readings, meter_type))
    return valid_df.groupBy("building_id").agg(F.sum("kwh").alias("total_kwh"))


def _top_n(df: DataFrame, metric_col: str, n: int) -> DataFrame:
    with_sort_key = df.withColumn("sort_key", settled(metric_col))
    return (
        with_sort_key.orderBy(F.desc("sort_key"), "building_id")
        .limit(n)
        .drop("sort_key")
    )


def top_buildings(
    readings: DataFrame, meter_type: str = ELECTRICITY, n: int = 10
) -> DataFrame:
    """Return the top ``n`` buildings by consumption, breaking ties by ascending id.

    Includes buildings missing from the building dimension.
    """
    return _top_n(_building_totals(readings, meter_type), "total_kwh", n)


def building_eui_ranking(
    readings: DataFrame, buildings: DataFrame, years: float = 2, n: int = 20
) -> DataFrame:
    """Return the top ``n`` buildings by electricity consumption per square foot.

    The total is divided by ``years`` regardless of data coverage, so gaps understate a building's
    intensity. `goals.annual_eui` adjusts for gaps.
    """
    attributes = ("site_id", "primaryspaceusage", "sqft")
    kwh_per_sqft = F.col("total_kwh") / F.col("sqft")
    intensities = (
        with_building_attributes(
            _building_totals(readings, ELECTRICITY), buildings, *attributes
        )
        .filter(F.col("sqft") > 0)
        .select(
            "building_id",
            *attributes,
            "total_kwh",
            kwh_per_sqft.alias("total_kwh_per_sqft"),
            (kwh_per_sqft / years).alias("annual_kwh_per_sqft"),
        )
    )
    return _top_n(intensities, "annual_kwh_per_sqft", n)


def meter_mix(
    monthly: DataFrame, buildings: DataFrame, meter_types: Sequence[str] | None = None
) -> DataFrame:
    """Break down each site's consumption by meter type, as totals and percentages, largest first.

    Water, irrigation and solar count towards the total unless ``meter_types`` excludes them.
    """
    if meter_types is not None:
        monthly = monthly.filter(F.col("meter_type").isin(list(meter_types)))
    site_total = F.sum("total_kwh").over(Window.partitionBy("site_id"))
    pct_of_total = F.try_divide(100 * F.col("total_kwh"), site_total)
    return (
        with_building_attributes(monthly, buildings, "site_id")
        .groupBy("site_id", "meter_type")
        .agg(F.sum("total_kwh").alias("total_kwh"))
        .withColumn("pct_of_site_total", round_half_up(pct_of_total, 1))
        .orderBy(F.asc_nulls_last("site_id"), F.desc("total_kwh"), "meter_type")
    )


def site_eui_ranking(
    monthly: DataFrame, buildings: DataFrame, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Rank all sites by kWh per square foot per day, highest first."""
    return (
        with_building_attributes(
            filter_by_meter_type(monthly, meter_type), buildings, "site_id", "sqft"
        )
        .groupBy("site_id")
        .agg(F.try_divide(F.sum("total_kwh"), F.sum(sqft_days())).alias("eui"))
        .orderBy(F.desc("eui"), F.asc_nulls_last("site_id"))
    )


def consumption_by(
    monthly: DataFrame,
    buildings: DataFrame,
    dimensions: Sequence[str] = ("site_id", "primaryspaceusage", "season"),
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Compute total and mean daily consumption separately for each dimension.

    A dimension is either ``season`` or a building attribute.
    """
    attributes = [name for name in dimensions if name != "season"]
    dimension_members = [
        F.struct(
            F.lit(name).alias("dimension"), F.col(name).cast("string").alias("member")
        )
        for name in dimensions
    ]
    return (
        with_building_attributes(
            filter_by_meter_type(monthly, meter_type), buildings, *attributes
        )
        .withColumn("season", dates.season(F.make_date("year", "month", F.lit(1))))
        .select(F.inline(F.array(*dimension_members)), "total_kwh", "days_with_data")
        .groupBy("dimension", "member")
        .agg(
            F.sum("total_kwh").alias("total_kwh"),
            F.sum("days_with_data").alias("building_days"),
        )
        .withColumn("avg_daily_kwh", F.col("total_kwh") / F.col("building_days"))
    )


def site_monthly_trend(
    site_monthly: DataFrame, meter_type: str = ELECTRICITY, site_id: str | None = None
) -> DataFrame:
    """Return each site's monthly consumption, building count and daily intensity in time order.

    Pass ``site_id`` to restrict the result to one site.
    """
    if site_id is not None:
        site_monthly = site_monthly.filter(F.col("site_id") == site_id)
    return (
        filter_by_meter_type(site_monthly, meter_type)
        .drop("avg_building_kwh")
        .withColumns(
            {
                "total_kwh": round_half_up("total_kwh", 0),
                "monthly_kwh_per_sqft": round_half_up("monthly_kwh_per_sqft", 4),
            }
        )
        .orderBy(F.asc_nulls_last("site_id"), "year", "month")
    )


def site_year_over_year(site_monthly: DataFrame) -> DataFrame:
    """Compare each site's monthly total with the same month of the prior year, where available."""
    same_month_window = Window.partitionBy("site_id", "meter_type", "month").orderBy(
        "year"
    )
    total = F.col("total_kwh")
    prior = F.col("prior_kwh")
    return site_monthly.select(
        "site_id",
        "meter_type",
        "year",
        "month",
        total,
        F.max(total).over(same_month_window.rangeBetween(-1, -1)).alias("prior_kwh"),
    ).withColumns(
        {"change_kwh": total - prior, "change_pct": percent_change(total, prior)}
    )
