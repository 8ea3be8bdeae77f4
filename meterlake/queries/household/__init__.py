"""Household queries: consumption, cost and power quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import household, metric_slices, sketches
from meterlake.operators import household_reports as reports
from meterlake.queries.inputs import open_inputs
from meterlake.rules import HIGH_USAGE_KWH


def household_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw minute-level rows into typed readings and add consumption not submetered."""
    return open_inputs(spark, data_dir).household_staged()


def household_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid raw minute-level rows, each with its rejection reason."""
    return household.rejected_readings(
        open_inputs(spark, data_dir).raw("household_readings")
    )


def household_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar, peak, season and weekend labels for each observed household hour."""
    inputs = open_inputs(spark, data_dir)
    hourly_sums = household.hourly_sums(inputs.household_staged())
    return household.time_dimension(hourly_sums, inputs.household_rules())


def household_metric_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's hourly consumption by zone, cost and power quality."""
    return open_inputs(spark, data_dir).household_hourly()


def household_metric_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's daily consumption and cost, with the peak and off-peak split."""
    return open_inputs(spark, data_dir).household_daily()


def household_metric_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's consumption and cost per week (Monday to Sunday)."""
    return household.weekly_metrics(open_inputs(spark, data_dir).household_daily())


def household_metric_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's consumption and cost per month."""
    return open_inputs(spark, data_dir).household_monthly()


def metric_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] | None = None,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate the ten named metrics by each dimension and by (season, day type, peak period)."""
    default_slices = [[name] for name in metric_slices.DIMENSIONS]
    default_slices.append(["season", "weekday_type", "peak_period"])
    inputs = open_inputs(spark, data_dir)
    selected_slices = [dimensions] if dimensions else default_slices
    rules = inputs.household_rules()
    return metric_slices.stack_metric_slices(
        inputs.household_staged(), selected_slices, metrics, rules
    )


def high_usage_flag(
    spark: SparkSession, data_dir: str, *, limit_kwh: float = HIGH_USAGE_KWH
) -> DataFrame:
    """Return every household-day, flagged if its consumption exceeds 30 kWh."""
    return reports.high_usage_flag(
        open_inputs(spark, data_dir).household_daily(), limit_kwh
    )


def most_expensive_periods(
    spark: SparkSession, data_dir: str, *, days: int = 10, months: int = 1
) -> DataFrame:
    """Return each household's most expensive month and its 10 most expensive days."""
    daily_df = open_inputs(spark, data_dir).household_daily()
    return reports.most_expensive_periods(daily_df, days, months)


def monthly_zone_consumption(
    spark: SparkSession, data_dir: str, *, n: int | None = 12
) -> DataFrame:
    """Return consumption by zone for each household's first 12 months with data."""
    return reports.monthly_zone_consumption(
        open_inputs(spark, data_dir).household_monthly(), n
    )


def monthly_cost_breakdown(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Return each household's monthly cost and its consumption by zone."""
    return reports.monthly_cost_breakdown(
        open_inputs(spark, data_dir).household_monthly(), year
    )


def seasonal_comparison(
    spark: SparkSession, data_dir: str, *, weighting: str = "hour"
) -> DataFrame:
    """Compute each household's average daily consumption, cost and zone usage per season."""
    inputs = open_inputs(spark, data_dir)
    return reports.seasonal_comparison(
        inputs.household_hourly(), inputs.household_rules(), weighting
    )


def seasonal_averages(
    spark: SparkSession, data_dir: str, *, weighting: str = "hour"
) -> DataFrame:
    """Compute each household's average daily consumption, cost and peak split per season."""
    inputs = open_inputs(spark, data_dir)
    return reports.seasonal_averages(
        inputs.household_hourly(), inputs.household_rules(), weighting
    )


def weekday_vs_weekend(
    spark: SparkSession, data_dir: str, *, weighting: str = "hour"
) -> DataFrame:
    """Compare each household's average daily consumption on weekdays and weekends."""
    hourly_df = open_inputs(spark, data_dir).household_hourly()
    return reports.weekday_vs_weekend(hourly_df, weighting=weighting)


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's average power, zone usage and cost by hour of day."""
    return reports.hourly_load_profile(open_inputs(spark, data_dir).household_hourly())


def hourly_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's cost by hour of day, with the two zones that drive it."""
    return reports.hourly_cost_profile(open_inputs(spark, data_dir).household_hourly())


def high_consumption_days(
    spark: SparkSession, data_dir: str, *, n: int | None = 10
) -> DataFrame:
    """Return each household's top 10 days by consumption, with their reading counts."""
    return reports.high_consumption_days(
        open_inputs(spark, data_dir).household_daily(), n
    )


def top_consumption_days(
    spark: SparkSession, data_dir: str, *, n: int | None = 10
) -> DataFrame:
    """Return each household's top 10 days by consumption, rounded to 0.1 kWh."""
    return reports.top_consumption_days(
        open_inputs(spark, data_dir).household_daily(), n
    )


def voltage_anomaly_days(
    spark: SparkSession, data_dir: str, *, n: int | None = 10
) -> DataFrame:
    """Return each household's 10 lowest-voltage days among those averaging outside 220-240 V."""
    return reports.voltage_anomaly_days(
        open_inputs(spark, data_dir).household_daily(), n=n
    )


def household_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's monthly power factor and count its low-power-factor readings."""
    return reports.power_factor(open_inputs(spark, data_dir).household_staged())


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's consumption, cost and number of days with data per year."""
    return reports.yearly_totals(open_inputs(spark, data_dir).household_daily())


def approx_breaker_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's maximum current and approximate upper percentiles of current."""
    return sketches.breaker_sizing(open_inputs(spark, data_dir).household_staged())
