"""Queries that track the portfolio's sustainability goals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import restatement, ticket_reports
from meterlake.operators.buildings import filter_by_meter_type
from meterlake.plans import meter_table, reporting
from meterlake.queries.inputs import (
    BASELINE_YEAR,
    REPORT_YEAR,
    open_inputs,
    create_scratch_store,
)
from meterlake.queries.settings import Month
from meterlake.rules import ELECTRICITY
from meterlake.sources.store import Store

LED_DEADLINE = date(2017, 6, 30)
HVAC_DEADLINE = date(2017, 6, 30)


def monthly_eui_restatement(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    *,
    meter_store: str | None = None,
) -> DataFrame:
    """Publish how late-arriving and corrected readings changed each site's reported monthly EUI."""
    inputs = open_inputs(spark, data_dir)
    feed = inputs.raw("meter_readings")
    if meter_store is None:
        readings_store = create_scratch_store(spark, "meter-table")
        meter_table.upsert_readings(
            readings_store, filter_by_meter_type(feed, ELECTRICITY), "whole feed"
        )
    else:
        readings_store = Store(spark, meter_store)
    current_readings = meter_table.stored_readings(readings_store)
    report = restatement.monthly_eui_restatement(
        current_readings, feed, inputs.buildings()
    )
    return reporting.publish_restatement(
        store or create_scratch_store(spark, "restatement"), report
    )


def urgent_hvac_progress(
    spark: SparkSession, data_dir: str, *, deadline: date = HVAC_DEADLINE
) -> DataFrame:
    """Report each site's progress on closing all High and Critical HVAC tickets by mid-2017."""
    inputs = open_inputs(spark, data_dir)
    return ticket_reports.urgent_hvac_progress(
        inputs.tickets(), inputs.buildings(), deadline
    )
