"""Reports on the household metrics. DataFrame parameters are named after their expected grain.

All reports are per household. Output is sorted, except for reports that only flag input rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.numeric import exceeds, falls_below, round_half_up, settled
from meterlake.operators.household import DAY_KEY, ZONES, daily_metrics
from meterlake.operators.ranking import top_n_per_group
from meterlake.rules import DEFAULT_RULES, HIGH_USAGE_KWH, VOLTAGE_BAND, Rules


def _round_columns(decimals: int, columns: Mapping[str, Column | str]) -> list[Column]:
    return [
        round_half_up(column, decimals).alias(name) for name, column in columns.items()
    ]


def monthly_zone_consumption(monthly: DataFrame, n: int | None = 12) -> DataFrame:
    """Return kWh by zone for the earliest ``n`` months with data."""
    metrics = {
        **{zone: f"{zone}_kwh" for zone in ZONES},
        "total": "total_consumption_kwh",
    }
    return (
        top_n_per_group(monthly, ["household_id"], ["month_start"], n)
        .orderBy("household_id", "month_start")
        .select("household_id", "year", "month_name", *_round_columns(1, metrics))
    )


def monthly_cost_breakdown(monthly: DataFrame, year: int | None = None) -> DataFrame:
    """Return monthly cost and kWh by zone, optionally filtered to one year."""
    if year is not None:
        monthly = monthly.filter(F.col("year") == year)
    metrics = {
        **{f"{zone}_kwh": f"{zone}_kwh" for zone in ZONES},
        "total_kwh": "total_consumption_kwh",
        "cost_eur": "estimated_cost_eur",
    }
    return monthly.orderBy("household_id", "month_start").select(
        "household_id", "year", "month_name", *_round_columns(2, metrics)
    )


def _aggregate_daily_averages(
    hourly: DataFrame,
    group_col: Column,
    metrics: Mapping[str, str],
    rules: Rules,
    weighting: str,
) -> DataFrame:
    weights = {"hour": F.count("*"), "day": F.lit(1)}
    if weighting not in weights:
        raise ValueError(f"The weighting must be 'hour' or 'day', not {weighting!r}")
    daily = daily_metrics(hourly, rules, also=[weights[weighting].alias("weight")])
    weight = F.col("weight")
    weighted_means = {
        name: F.sum(F.col(source) * weight) / F.sum(F.when(F.isnotnull(source), weight))
        for name, source in metrics.items()
    }
    return daily.groupBy("household_id", group_col).agg(
        *_round_columns(2, weighted_means), F.sum(weight).alias("days_sampled")
    )


def seasonal_comparison(
    hourly: DataFrame, rules: Rules = DEFAULT_RULES, weighting: str = "hour"
) -> DataFrame:
    """Return daily averages per season, highest consumption first.

    By default each day is weighted by its number of hours with readings, and ``days_sampled``
    counts those hours. With ``weighting="day"``, days are weighted equally and it counts days.
    """
    metrics = {
        "avg_daily_kwh": "total_consumption_kwh",
        "avg_daily_cost_eur": "estimated_cost_eur",
        "avg_kitchen_kwh": "kitchen_kwh",
        "avg_laundry_kwh": "laundry_kwh",
        "avg_climate_kwh": "climate_kwh",
        "avg_peak_kwh": "peak_kwh",
        "avg_offpeak_kwh": "offpeak_kwh",
    }
    group_col = dates.season("date_day").alias("season")
    averages = _aggregate_daily_averages(hourly, group_col, metrics, rules, weighting)
    return averages.orderBy("household_id", F.desc("avg_daily_kwh"), "season")


def seasonal_averages(
    hourly: DataFrame, rules: Rules = DEFAULT_RULES, weighting: str = "hour"
) -> DataFrame:
    """Return `seasonal_comparison` with only consumption, cost and the peak/off-peak split."""
    return seasonal_comparison(hourly, rules, weighting).drop(
        "avg_kitchen_kwh", "avg_laundry_kwh", "avg_climate_kwh", "days_sampled"
    )


def weekday_vs_weekend(hourly: DataFrame, weighting: str = "hour") -> DataFrame:
    """Return daily averages for weekdays and weekends, weighted as in `seasonal_comparison`."""
    metrics = {
        "avg_daily_kwh": "total_consumption_kwh",
        "avg_kitchen_kwh": "kitchen_kwh",
        "avg_climate_kwh": "climate_kwh",
    }
    group_col = dates.weekday_type("date_day").alias("weekday_type")
    averages = _aggregate_daily_averages(
        hourly, group_col, metrics, DEFAULT_RULES, weighting
    )
    return averages.orderBy("household_id", "weekday_type")


def hourly_load_profile(hourly: DataFrame) -> DataFrame:
    """Return mean power, Wh by zone and cost for each hour of the day."""
    return (
        hourly.groupBy("household_id", "hour_of_day")
        .agg(
            round_half_up(F.avg("avg_active_power_kw"), 3).alias("avg_power_kw"),
            *_round_columns(
                1, {f"avg_{zone}_wh": F.avg(f"{zone}_wh") for zone in ZONES}
            ),
            round_half_up(F.avg("estimated_cost_eur"), 4).alias("avg_cost_eur"),
        )
        .orderBy("household_id", "hour_of_day")
    )


def hourly_cost_profile(hourly: DataFrame) -> DataFrame:
    """Return a subset of the `hourly_load_profile` columns for comparing cost by hour."""
    return hourly_load_profile(hourly).select(
        "household_id",
        "hour_of_day",
        F.col("avg_power_kw").alias("avg_kw"),
        "avg_cost_eur",
        "avg_kitchen_wh",
        "avg_climate_wh",
    )


def high_consumption_days(
    daily: DataFrame, n: int | None = 10, kwh_decimals: int = 2
) -> DataFrame:
    """Return the top ``n`` days by consumption; ties go to the earlier day.

    ``readings_count`` shows whether a day is complete.
    """
    order_by = [F.desc(settled("total_consumption_kwh")), "date_day"]
    return (
        top_n_per_group(daily, ["household_id"], order_by, n)
        .orderBy("household_id", "rank")
        .select(
            *DAY_KEY,
            round_half_up("total_consumption_kwh", kwh_decimals).alias("total_kwh"),
            round_half_up("estimated_cost_eur", 2).alias("cost_eur"),
            *_round_columns(
                kwh_decimals, {"peak_kwh": "peak_kwh", "offpeak_kwh": "offpeak_kwh"}
            ),
            "readings_count",
        )
    )


def top_consumption_days(daily: DataFrame, n: int | None = 10) -> DataFrame:
    """Return `high_consumption_days` with kWh rounded to one decimal and no reading count."""
    return high_consumption_days(daily, n, kwh_decimals=1).drop("readings_count")


def voltage_anomaly_days(
    daily: DataFrame, band: tuple[float, float] = VOLTAGE_BAND, n: int | None = 10
) -> DataFrame:
    """Return up to ``n`` days with a mean voltage outside ``band``, lowest voltage first.

    The limit drops the highest voltages first; pass ``n=None`` to return all anomalous days.
    """
    low, high = band
    voltage = F.col("avg_voltage")
    anomalies = daily.filter(falls_below(voltage, low) | exceeds(voltage, high)).select(
        *DAY_KEY,
        *_round_columns(
            1, {"avg_voltage": voltage, "total_kwh": "total_consumption_kwh"}
        ),
    )
    ranked = top_n_per_group(
        anomalies, ["household_id"], ["avg_voltage", "date_day"], n
    )
    return ranked.orderBy("household_id", "rank").drop("rank")


def power_factor(staged: DataFrame, min_power_factor: float = 0.9) -> DataFrame:
    """Compute the monthly power factor (active / apparent energy) and count low-factor readings.

    Reactive power is taken as an absolute value. Readings with null reactive power or negative
    active power (grid export) are excluded.
    """
    kw = F.col("global_active_power_kw")
    kvar = F.abs("global_reactive_power_kw")
    apparent_kvah = F.hypot("active_kwh", "reactive_kvarh")
    return (
        staged.filter((kw >= 0) & kvar.isNotNull())
        .groupBy(
            "household_id",
            F.trunc(F.to_date("reading_ts"), "month").alias("month_start"),
        )
        .agg(
            (F.sum(kw) / 60).alias("active_kwh"),
            (F.sum(kvar) / 60).alias("reactive_kvarh"),
            F.count("*").alias("readings_count"),
            F.count_if(kw < min_power_factor * F.hypot(kw, kvar)).alias(
                "poor_readings"
            ),
        )
        .withColumn("power_factor", F.try_divide("active_kwh", apparent_kvah))
        .orderBy("household_id", "month_start")
    )


def yearly_totals(daily: DataFrame) -> DataFrame:
    """Return consumption, cost and days with data per calendar year."""
    return (
        daily.groupBy("household_id", F.year("date_day").cast("bigint").alias("year"))
        .agg(
            round_half_up(F.sum("total_consumption_kwh"), 0).alias("total_kwh"),
            round_half_up(F.sum("estimated_cost_eur"), 2).alias("total_cost_eur"),
            F.count("*").alias("days_with_data"),
        )
        .orderBy("household_id", "year")
    )


def most_expensive_periods(
    daily: DataFrame, n_days: int = 10, n_months: int = 1
) -> DataFrame:
    """Return the top ``n_days`` days and ``n_months`` months by cost; ties go to the earlier one."""
    group_cols = ["household_id", "grain"]
    period_starts = F.create_map(
        F.lit("day"), "date_day", F.lit("month"), F.trunc("date_day", "month")
    )
    periods = (
        daily.filter(F.isnotnull("total_consumption_kwh"))
        .select("*", F.explode(period_starts).alias("grain", "period_start"))
        .groupBy(*group_cols, "period_start")
        .agg(
            F.sum("estimated_cost_eur").alias("cost_eur"),
            F.sum("total_consumption_kwh").alias("total_kwh"),
        )
    )
    order_by = [F.desc(settled("cost_eur")), "period_start"]
    rank = F.col("rank")
    return (
        top_n_per_group(periods, group_cols, order_by, max(n_days, n_months))
        .filter(rank <= F.when(F.col("grain") == "day", n_days).otherwise(n_months))
        .select(
            *group_cols,
            rank.alias("cost_rank"),
            "period_start",
            "cost_eur",
            "total_kwh",
        )
        .orderBy(*group_cols, "cost_rank")
    )


def high_usage_flag(daily: DataFrame, limit_kwh: float = HIGH_USAGE_KWH) -> DataFrame:
    """Flag whether each day exceeds ``limit_kwh``. Incomplete days are not extrapolated."""
    is_high = exceeds(F.col("total_consumption_kwh"), limit_kwh)
    return daily.select(
        *DAY_KEY,
        "total_consumption_kwh",
        "readings_count",
        is_high.alias("is_high_usage"),
    )


def high_usage_alerts(
    hourly: DataFrame, limit_kwh: float = HIGH_USAGE_KWH
) -> DataFrame:
    """Return the days above ``limit_kwh``, unsorted, with the hour it was first exceeded."""
    day_window = Window.partitionBy(*DAY_KEY).orderBy("hour_of_day")
    running_kwh = F.sum("total_consumption_wh").over(day_window) / 1000
    hour_over_limit = F.when(
        exceeds(F.col("running_kwh"), limit_kwh), F.col("hour_of_day")
    )
    return (
        hourly.withColumn("running_kwh", running_kwh)
        .groupBy(*DAY_KEY)
        .agg(
            (F.sum("total_consumption_wh") / 1000).alias("total_consumption_kwh"),
            F.min(hour_over_limit).cast("int").alias("crossed_hour"),
        )
        .filter(exceeds(F.col("total_consumption_kwh"), limit_kwh))
    )


def compare_monthly(old_monthly: DataFrame, new_monthly: DataFrame) -> DataFrame:
    """Compare monthly cost and peak consumption under two sets of rules."""
    join_keys = ["household_id", "month_start"]
    return (
        old_monthly.alias("old")
        .join(new_monthly.alias("new"), join_keys)
        .select(
            *join_keys,
            F.col("new.total_consumption_kwh").alias("total_kwh"),
            F.col("old.estimated_cost_eur").alias("old_cost_eur"),
            F.col("new.estimated_cost_eur").alias("new_cost_eur"),
            F.col("old.peak_kwh").alias("old_peak_kwh"),
            F.col("new.peak_kwh").alias("new_peak_kwh"),
        )
        .orderBy(*join_keys)
    )
