"""Layer-level jobs: standard reports, rule changes, quality checks, profiling and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import quality
from meterlake.operators.household import daily_metrics
from meterlake.operators.wide_files import stage_meter_files
from meterlake.plans import adhoc, household_layer, reporting
from meterlake.plans.buildings_layer import (
    define_buildings_layer,
    store_buildings_layer,
)
from meterlake.plans.context_layer import define_context_layer, store_context_layer
from meterlake.queries.inputs import (
    AS_OF,
    REPORT_YEAR,
    REPORT_YEARS,
    open_inputs,
    create_scratch_store,
)
from meterlake.rules import Rules
from meterlake.sources.meter_files import from_numbered_lines
from meterlake.sources.scratch import materialize, new_scratch_location
from meterlake.sources.store import Store

REVISED_RULES = Rules(tariff_eur_per_kwh=0.25, peak_first_hour=7, peak_last_hour=22)

# Ad hoc query across all three layers. For each site, it reports actual and target EUI, electricity
# use in household-years, and the number of efficiency measures that apply to its ticket backlog.
SITE_OVERVIEW_SQL = """
WITH site_use AS (
    SELECT b.site_id,
           sum(m.total_kwh) AS electricity_kwh,
           365 * sum(m.total_kwh) / sum(b.sqft * m.days_with_data) AS eui
    FROM buildings_metric_building_monthly m
    JOIN buildings_dim_building b USING (building_id)
    WHERE m.meter_type = 'electricity' AND m.year = :year AND b.sqft > 0 AND b.site_id IS NOT NULL
    GROUP BY b.site_id
), backlog AS (
    SELECT b.site_id, w.category, count(*) AS tickets
    FROM context_work_orders w
    JOIN buildings_dim_building b USING (building_id)
    WHERE w.status <> 'Closed'
    GROUP BY b.site_id, w.category
), help AS (
    SELECT site_id, sum(tickets) AS tickets, sum(measures) AS measures
    FROM backlog
    LEFT JOIN (SELECT category, count(*) AS measures FROM context_measures GROUP BY category)
        USING (category)
    GROUP BY site_id
)
SELECT site_id, electricity_kwh, eui, target_eui,
       try_divide(
           electricity_kwh, 8760 * (SELECT avg(avg_active_power_kw) FROM household_metric_hourly)
       ) AS household_years,
       coalesce(tickets, 0) AS unresolved_tickets,
       coalesce(measures, 0) AS applicable_measures
FROM site_use
LEFT JOIN context_site_targets USING (site_id)
LEFT JOIN help USING (site_id)
"""


def _build_scratch_household_layer(spark: SparkSession, data_dir: str) -> str:
    location = new_scratch_location(spark, "household-layer")
    raw_df = open_inputs(spark, data_dir).raw("household_readings")
    household_layer.store_household_layer(raw_df, location)
    return location


def household_stock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the household layer and return its seven standard reports in long format."""
    location = _build_scratch_household_layer(spark, data_dir)
    return reporting.unpivot_standard_reports(
        household_layer.stock_reports(spark, location)
    )


def tariff_change_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the household layer with a new tariff and peak hours, and compare each month."""
    location = _build_scratch_household_layer(spark, data_dir)
    return household_layer.republish_with_rules(spark, location, REVISED_RULES)


def household_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the household layer and count violations of its key, formula and rollup constraints."""
    layer = household_layer.open_household_layer(
        spark, _build_scratch_household_layer(spark, data_dir)
    )
    return household_layer.check_household_layer(layer)


def buildings_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys, values, day lengths and metadata of both file and feed readings."""
    inputs = open_inputs(spark, data_dir)
    building_dim = inputs.dimension()

    def run_checks(source: str, readings: DataFrame) -> DataFrame:
        report = quality.building_checks(readings, building_dim)
        return report.select(F.lit(source).alias("source"), "*")

    file_readings = stage_meter_files(
        from_numbered_lines(inputs.raw("meter_file_lines"))
    )
    return run_checks("files", file_readings).unionByName(
        run_checks("feed", inputs.readings())
    )


def context_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ticket IDs, labels, dates and consistency with the building metadata."""
    inputs = open_inputs(spark, data_dir)
    return quality.ticket_checks(inputs.tickets(), inputs.buildings())


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data completeness for each household and building meter."""
    inputs = open_inputs(spark, data_dir)
    household_df = quality.household_completeness(inputs.household_staged())
    return household_df.unionByName(quality.building_completeness(inputs.readings()))


def layer_profile(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Profile every column of the main published relations and write the catalogue."""
    inputs = open_inputs(spark, data_dir)
    hourly_df = materialize(inputs.household_hourly(), "household-hours")
    layer = define_buildings_layer(inputs.readings(), inputs.dimension())
    relations = {
        "household_metric_hourly": hourly_df,
        "household_metric_daily": daily_metrics(hourly_df, inputs.household_rules()),
        "dim_building": layer["dim_building"],
        "metric_building_hourly": layer["metric_building_hourly"],
        "metric_building_daily": layer["metric_building_daily"],
        "metric_site_monthly": layer["metric_site_monthly"],
    }
    store = store or create_scratch_store(spark, "catalogue")
    return reporting.publish_catalogue(store, relations)


def adhoc_layer_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = SITE_OVERVIEW_SQL,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish all three layers and run a read-only query, by default the site overview."""
    inputs = open_inputs(spark, data_dir)
    household_layer.define_household_layer(inputs.raw("household_readings")).publish()
    define_buildings_layer(inputs.readings(), inputs.dimension()).publish()
    define_context_layer(
        inputs.tickets(), inputs.measures(), inputs.targets()
    ).publish()
    return adhoc.run_read_only(spark, statement, year=year)
