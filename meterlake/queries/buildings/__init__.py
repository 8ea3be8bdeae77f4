"""Building meter queries: staging, metrics, comparisons and diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import baselines, buildings, diagnostics, gap_filling, sketches
from meterlake.operators import building_reports as reports
from meterlake.operators.wide_files import stage_meter_files
from meterlake.plans import reporting
from meterlake.queries.inputs import (
    BASELINE_YEAR,
    REPORT_YEAR,
    open_inputs,
    create_scratch_store,
)
from meterlake.rules import ELECTRICITY
from meterlake.sources.meter_files import from_numbered_lines
from meterlake.sources.store import Store


def meter_file_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide meter files, each with its own building columns, into one readings table."""
    lines = open_inputs(spark, data_dir).raw("meter_file_lines")
    return stage_meter_files(from_numbered_lines(lines))


def dim_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed building dimension with its six meter flags."""
    return open_inputs(spark, data_dir).dimension()


def buildings_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar, season and business-hours labels for each observed meter timestamp."""
    return buildings.time_dimension(open_inputs(spark, data_dir).readings())


def metric_building_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid reading with building attributes, energy use intensity and time labels."""
    inputs = open_inputs(spark, data_dir)
    return buildings.hourly_metrics(inputs.readings(), inputs.buildings())


def metric_building_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption, peak load and intensity per building, meter type and day."""
    inputs = open_inputs(spark, data_dir)
    return buildings.daily_metrics(inputs.meter_days(), inputs.buildings())


def metric_site_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption per site, meter type and month for portfolio benchmarking."""
    return open_inputs(spark, data_dir).site_months()


def building_hourly_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    meter_type: str = ELECTRICITY,
    usage: str | None = None,
) -> DataFrame:
    """Compute the average electricity load by hour of day for each building type."""
    inputs = open_inputs(spark, data_dir)
    return reports.hourly_profile(
        inputs.readings(), inputs.buildings(), meter_type, usage
    )


def building_weekday_load(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Compute the portfolio's average hourly electricity load for weekdays and weekends."""
    return reports.weekday_load(open_inputs(spark, data_dir).meter_days(), meter_type)


def meter_mix(
    spark: SparkSession, data_dir: str, *, meter_types: Sequence[str] | None = None
) -> DataFrame:
    """Break down each site's consumption by meter type, as totals and shares."""
    inputs = open_inputs(spark, data_dir)
    return reports.meter_mix(inputs.meter_months(), inputs.buildings(), meter_types)


def building_eui_ranking(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the top 20 buildings by electricity use per square foot."""
    inputs = open_inputs(spark, data_dir)
    num_years = REPORT_YEAR - BASELINE_YEAR + 1
    ranking = reports.building_eui_ranking(
        inputs.readings(), inputs.buildings(), num_years, n
    )
    return ranking.withColumnRenamed(
        "total_kwh", f"total_kwh_{BASELINE_YEAR}_{REPORT_YEAR}"
    )


def top_buildings(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY, n: int = 10
) -> DataFrame:
    """The ten buildings that use the most electricity."""
    return reports.top_buildings(open_inputs(spark, data_dir).readings(), meter_type, n)


def site_eui_ranking(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Rank all sites by daily electricity use per square foot."""
    inputs = open_inputs(spark, data_dir)
    return reports.site_eui_ranking(
        inputs.meter_months(), inputs.buildings(), meter_type
    )


def site_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    meter_type: str = ELECTRICITY,
    site_id: str | None = None,
) -> DataFrame:
    """Return each site's monthly electricity use, building count and intensity."""
    monthly_df = open_inputs(spark, data_dir).site_months()
    return reports.site_monthly_trend(monthly_df, meter_type, site_id)


def site_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly consumption with the same month of the previous year."""
    return reports.site_year_over_year(open_inputs(spark, data_dir).site_months())


def site_peak_demand(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Compare each site's monthly peak electricity hour with its buildings' individual peaks."""
    inputs = open_inputs(spark, data_dir)
    return reports.site_peak_demand(inputs.readings(), inputs.buildings(), meter_type)


def business_hours_split(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Split electricity use into business and non-business hours per site and building type."""
    inputs = open_inputs(spark, data_dir)
    return reports.business_hours_split(
        inputs.readings(), inputs.buildings(), meter_type=meter_type
    )


def building_consumption_by(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Compute total and average daily electricity use by site, by building type and by season."""
    inputs = open_inputs(spark, data_dir)
    return reports.consumption_by(
        inputs.meter_months(), inputs.buildings(), meter_type=meter_type
    )


def overnight_setback_candidates(
    spark: SparkSession, data_dir: str, *, ratio: float = 0.8
) -> DataFrame:
    """Compare each building's overnight and workday load to find missing setback schedules."""
    inputs = open_inputs(spark, data_dir)
    return reports.overnight_setback_candidates(
        inputs.readings(), inputs.buildings(), ratio
    )


def consumption_spikes(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Find days on which a meter is more than three standard deviations from its own mean."""
    return diagnostics.consumption_spikes(
        open_inputs(spark, data_dir).readings(), deviations
    )


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of missing hours in each building meter's time series."""
    return diagnostics.meter_outages(open_inputs(spark, data_dir).readings())


def meter_gap_fill(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Publish each meter's hourly series with missing hours imputed and flagged."""
    series = gap_filling.fill_gaps(open_inputs(spark, data_dir).readings())
    return reporting.publish_filled_series(
        store or create_scratch_store(spark, "filled-series"), series
    )


def stuck_meter_runs(
    spark: SparkSession, data_dir: str, *, min_hours: int = 12
) -> DataFrame:
    """Find runs of at least 12 hours in which a meter reported the same positive value."""
    return diagnostics.stuck_meter_runs(
        open_inputs(spark, data_dir).readings(), min_hours
    )


def robust_daily_baseline(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each meter's baseline daily consumption, excluding all spike days."""
    return baselines.robust_daily_baseline(
        open_inputs(spark, data_dir).readings(), deviations
    )


def consumption_level_shifts(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Segment each building's electricity history into periods of steady load."""
    return baselines.consumption_level_shifts(
        open_inputs(spark, data_dir).readings(), meter_type=meter_type
    )


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of hourly intensity per building type and meter type."""
    inputs = open_inputs(spark, data_dir)
    return sketches.load_percentiles(inputs.readings(), inputs.buildings())


def approx_reporting_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buildings and building-hours per meter type, by month and by year."""
    return sketches.count_reporting_buildings(open_inputs(spark, data_dir).readings())
