"""Household minute readings: staging, the time dimension and the metrics at each grain.

All metrics derive from `hourly_sums`, the only step that aggregates minute rows. Its sums and
counts are partially aggregated before the shuffle, so very large accounts do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.energy import estimated_cost, unmetered_wh
from meterlake.functions.parsing import (
    parse_day_first_timestamp,
    parse_decimal,
    prevent_filter_pushdown,
)
from meterlake.rules import DEFAULT_RULES, Rules

# Maps each staged measure to its raw source field.
MEASURES = {
    "global_active_power_kw": "global_active_power",
    "global_reactive_power_kw": "global_reactive_power",
    "voltage_v": "voltage",
    "current_intensity_a": "global_intensity",
    "sub_metering_1_wh": "sub_metering_1",
    "sub_metering_2_wh": "sub_metering_2",
    "sub_metering_3_wh": "sub_metering_3",
}

# Maps each household zone to the staged column with its consumption in Wh.
SUBMETERS = {
    "kitchen": "sub_metering_1_wh",
    "laundry": "sub_metering_2_wh",
    "climate": "sub_metering_3_wh",
}
ZONES = {**SUBMETERS, "unmetered": "sub_metering_unmetered_wh"}

STAGED_COLUMNS = ["household_id", "reading_ts", *MEASURES, ZONES["unmetered"]]
DAY_KEY = ["household_id", "date_day"]
HOUR_KEY = [*DAY_KEY, "hour_of_day"]

_ZONE_SUM_COLUMNS = [f"{zone}_wh" for zone in ZONES]
_ADDITIVE_DAILY_COLUMNS = [
    *(f"{zone}_kwh" for zone in ZONES),
    "total_consumption_kwh",
    "estimated_cost_eur",
    "peak_kwh",
    "offpeak_kwh",
]


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add typed columns to the raw rows, plus a ``reject_reason`` that is null for valid rows."""
    reading_ts = parse_day_first_timestamp(F.col("reading_date"), F.col("reading_time"))
    measures = {name: parse_decimal(F.col(field)) for name, field in MEASURES.items()}
    parsed = (
        raw.withColumn("reading_ts", prevent_filter_pushdown(reading_ts))
        .withColumn(
            "global_active_power_kw",
            prevent_filter_pushdown(measures.pop("global_active_power_kw")),
        )
        .withColumns(measures)
    )
    power = F.col("global_active_power_kw")
    reject_reason = (
        F.when(F.isnull("household_id"), "missing_household")
        .when(F.isnull("reading_ts"), "invalid_timestamp")
        .when(F.isnull(power), "missing_active_power")
    )
    unmetered = unmetered_wh(power, *map(F.col, SUBMETERS.values()))
    return parsed.withColumns(
        {ZONES["unmetered"]: unmetered, "reject_reason": reject_reason}
    )


def stage_readings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed rows that pass validation, including the raw columns in ``keep``.

    Rows are not deduplicated: an account can have several meters that report the same minute.
    """
    return (
        parse_readings(raw)
        .filter(F.isnull("reject_reason"))
        .select(*STAGED_COLUMNS, *keep)
    )


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `stage_readings` drops, each with its ``reject_reason``."""
    rejected = parse_readings(raw).filter(F.isnotnull("reject_reason"))
    return rejected.select(*raw.columns, "reject_reason")


def stage_readings_with_rejects(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage all rows in one pass, populating ``raw`` and ``reject_reason`` for rejected rows."""
    raw_record = F.when(F.isnotnull("reject_reason"), F.struct(*raw.columns)).alias(
        "raw"
    )
    return parse_readings(raw).select(
        *STAGED_COLUMNS, *keep, raw_record, "reject_reason"
    )


def hourly_sums(staged: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Compute sums and counts per household and clock hour, plus the aggregates in ``also``.

    The results are independent of business rules, and `combine_hourly_sums` can merge late-arriving
    readings into them.
    """
    return staged.groupBy(
        "household_id",
        F.to_date("reading_ts").alias("date_day"),
        F.hour("reading_ts").cast("bigint").alias("hour_of_day"),
    ).agg(
        *(F.sum(column).alias(f"{zone}_wh") for zone, column in ZONES.items()),
        F.sum("voltage_v").alias("voltage_sum"),
        F.count("voltage_v").alias("voltage_count"),
        F.sum("global_active_power_kw").alias("power_sum"),
        F.count("*").alias("readings_count"),
        F.max("current_intensity_a").alias("max_current_a"),
        *also,
    )


def combine_hourly_sums(sums: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Merge rows of `hourly_sums` that belong to the same household and hour."""
    additive_cols = [
        *_ZONE_SUM_COLUMNS,
        "voltage_sum",
        "voltage_count",
        "power_sum",
        "readings_count",
    ]
    return sums.groupBy(*HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in additive_cols),
        F.max("max_current_a").alias("max_current_a"),
        *also,
    )


def time_attributes(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the time dimension columns as expressions over ``date_day`` and ``hour_of_day``."""
    day = F.col("date_day")
    hour = F.col("hour_of_day")
    return {
        "date_day": day,
        "year": F.year(day).cast("bigint"),
        "month_num": F.month(day).cast("bigint"),
        "month_name": dates.month_name(day),
        "day_of_week_num": dates.weekday_number(day).cast("bigint"),
        "day_of_week_name": dates.weekday_name(day),
        "hour_of_day": hour,
        "peak_period": dates.peak_period(hour, rules),
        "season": dates.season(day),
        "weekday_type": dates.weekday_type(day),
    }


def time_dimension(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build calendar and peak attributes for each row of `hourly_sums`; gaps are not filled."""
    attributes = (expr.alias(name) for name, expr in time_attributes(rules).items())
    return sums.select("household_id", *attributes)


def hourly_metrics(
    sums: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive consumption, cost and power quality from `hourly_sums`, plus the columns in ``keep``.

    The total is null if a submeter has no readings for the whole hour, to avoid understating it.
    """
    kitchen, laundry, climate, unmetered = map(F.col, _ZONE_SUM_COLUMNS)
    total_wh = kitchen + laundry + climate + unmetered
    return sums.select(
        "household_id",
        dates.hour_start(F.col("date_day"), F.col("hour_of_day")).alias("hour_ts"),
        "date_day",
        "hour_of_day",
        *_ZONE_SUM_COLUMNS,
        total_wh.alias("total_consumption_wh"),
        estimated_cost(total_wh, rules).alias("estimated_cost_eur"),
        F.try_divide("voltage_sum", "voltage_count").alias("avg_voltage"),
        "max_current_a",
        F.try_divide("power_sum", "readings_count").alias("avg_active_power_kw"),
        "readings_count",
        *keep,
    )


def daily_metrics(
    hourly: DataFrame, rules: Rules = DEFAULT_RULES, also: Sequence[Column] = ()
) -> DataFrame:
    """Roll `hourly_metrics` up to days in kWh, plus the aggregates in ``also``.

    ``avg_voltage`` is the mean of the hourly means, so all hours are weighted equally.
    """
    total_wh = F.col("total_consumption_wh")
    is_peak = dates.is_peak_hour(F.col("hour_of_day"), rules)
    return hourly.groupBy(*DAY_KEY).agg(
        *((F.sum(f"{zone}_wh") / 1000).alias(f"{zone}_kwh") for zone in ZONES),
        (F.sum(total_wh) / 1000).alias("total_consumption_kwh"),
        F.sum("estimated_cost_eur").alias("estimated_cost_eur"),
        (F.sum(F.when(is_peak, total_wh).otherwise(0.0)) / 1000).alias("peak_kwh"),
        (F.sum(F.when(is_peak, 0.0).otherwise(total_wh)) / 1000).alias("offpeak_kwh"),
        F.avg("avg_voltage").alias("avg_voltage"),
        F.max("max_current_a").alias("max_current_a"),
        F.sum("readings_count").alias("readings_count"),
        *also,
    )


def _roll_up_days(daily: DataFrame, *period_cols: Column) -> DataFrame:
    return daily.groupBy("household_id", *period_cols).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_DAILY_COLUMNS),
        F.avg("avg_voltage").alias("avg_voltage"),
        F.count("*").alias("days_with_data"),
    )


def weekly_metrics(daily: DataFrame) -> DataFrame:
    """Roll `daily_metrics` up to weeks that start on Monday."""
    return _roll_up_days(daily, F.trunc("date_day", "week").alias("week_start"))


def monthly_metrics(daily: DataFrame) -> DataFrame:
    """Roll `daily_metrics` up to calendar months."""
    return _roll_up_days(
        daily,
        F.trunc("date_day", "month").cast("timestamp_ntz").alias("month_start"),
        F.year("date_day").cast("bigint").alias("year"),
        dates.month_name("date_day").alias("month_name"),
    )
