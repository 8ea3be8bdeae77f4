"""Queries on maintenance tickets and efficiency measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import (
    maintenance,
    measures,
    site_changes,
    ticket_reports,
    work_orders,
)
from meterlake.operators.buildings import filter_by_site
from meterlake.operators.diagnostics import consumption_spikes
from meterlake.queries.inputs import AS_OF, open_inputs
from meterlake.rules import ELECTRICITY, STEAM, URGENT_PRIORITIES

SEARCH_TERM = "chiller"


def work_order_table(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the exported tickets with typed dates and areas, and the number of days open."""
    return open_inputs(spark, data_dir).tickets(as_of)


def measure_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency measure catalogue with business column names."""
    return open_inputs(spark, data_dir).measures()


def search_work_orders(
    spark: SparkSession, data_dir: str, *, term: str = SEARCH_TERM
) -> DataFrame:
    """Find tickets whose description or resolution notes mention a term, by default "chiller"."""
    return work_orders.search_work_orders(open_inputs(spark, data_dir).tickets(), term)


def open_work_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    priorities: Sequence[str] = URGENT_PRIORITIES,
    category: str | None = None,
) -> DataFrame:
    """Count unresolved High or Critical tickets per building, with the oldest ticket's date."""
    tickets = open_inputs(spark, data_dir).tickets()
    return work_orders.open_work_orders(tickets, priorities, category)


def overdue_work_orders(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return unresolved Critical HVAC tickets that exceed the 30-day resolution target."""
    return work_orders.overdue_work_orders(open_inputs(spark, data_dir).tickets(as_of))


def duplicate_work_orders(
    spark: SparkSession, data_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Find duplicate tickets for a building's fault within a week, with the original ticket."""
    return ticket_reports.duplicate_work_orders(
        open_inputs(spark, data_dir).tickets(), within_days
    )


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ticket resolution time in days by category and priority."""
    return ticket_reports.resolution_times(open_inputs(spark, data_dir).tickets())


def work_order_period_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    meter_type: str = ELECTRICITY,
    priorities: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the electricity that each ticket's building used while the ticket was open."""
    inputs = open_inputs(spark, data_dir)
    return maintenance.work_order_period_consumption(
        inputs.tickets(), inputs.meter_days(), as_of, meter_type, priorities
    )


def work_order_month_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = SEARCH_TERM,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Join chiller tickets to their building's electricity use in the month they were raised."""
    inputs = open_inputs(spark, data_dir)
    monthly_df = inputs.meter_months()
    return maintenance.work_order_month_consumption(
        inputs.tickets(), monthly_df, term, meter_type
    )


def maintenance_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 30,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Compare daily electricity use before each ticket was raised and after it was closed."""
    inputs = open_inputs(spark, data_dir)
    return maintenance.maintenance_impact(
        inputs.tickets(), inputs.meter_days(), window_days, meter_type
    )


def claimed_savings_check(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 30,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Compare the savings claimed in a ticket's notes with the metered change in consumption."""
    inputs = open_inputs(spark, data_dir)
    return maintenance.claimed_savings_check(
        inputs.tickets(), inputs.meter_days(), window_days, meter_type
    )


def spike_ticket_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match consumption spikes and drops to tickets open at the time or raised soon after."""
    inputs = open_inputs(spark, data_dir)
    return maintenance.spike_ticket_attribution(
        consumption_spikes(inputs.readings()), inputs.tickets()
    )


def site_change_attribution(
    spark: SparkSession, data_dir: str, *, meter_type: str = ELECTRICITY
) -> DataFrame:
    """Report year-over-year change per site and month, with the top contributor and its tickets."""
    inputs = open_inputs(spark, data_dir)
    monthly_df = inputs.meter_months()
    tickets = inputs.tickets()
    return site_changes.site_change_attribution(
        monthly_df, inputs.buildings(), tickets, meter_type
    )


def recommend_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    meter_type: str = STEAM,
    categories: Sequence[str] = ("HVAC",),
    terms: Sequence[str] = ("steam", "boiler"),
    n: int = 10,
    site_id: str | None = None,
) -> DataFrame:
    """Recommend HVAC, steam and boiler measures for the top ten buildings by steam consumption."""
    inputs = open_inputs(spark, data_dir)
    readings = inputs.readings()
    if site_id is not None:
        readings = filter_by_site(readings, inputs.buildings(), site_id)
    return measures.recommend_measures(
        readings, inputs.measures(), meter_type, categories, terms, n
    )


def ticket_measure_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unresolved ticket to the top three measures in its category by text similarity."""
    inputs = open_inputs(spark, data_dir)
    return measures.ticket_measure_match(inputs.tickets(), inputs.measures())
