"""Streaming jobs that run until all available files of an input table have been processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.household_refresh import read_stored_hourly_metrics
from meterlake.queries.inputs import AS_OF, create_scratch_store
from meterlake.sources.store import Store
from meterlake.sources.tables import read_table, stream_table
from meterlake.streaming import household, meter_feed, meter_files, tickets

FILES_PER_BATCH = 1000


def stream_household_hourly(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally update hourly household consumption, cost and power quality metrics."""
    store = store or create_scratch_store(spark, "household-hours")
    raw_stream = stream_table(spark, data_dir, "household_readings", FILES_PER_BATCH)
    household.start_hourly_metrics(raw_stream, store).awaitTermination()
    return read_stored_hourly_metrics(store)


def stream_high_usage_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Emit one alert per household and day once daily consumption exceeds 30 kWh."""
    store = store or create_scratch_store(spark, "usage-alerts")
    raw_stream = stream_table(spark, data_dir, "household_readings", FILES_PER_BATCH)
    household.start_high_usage_alerts(raw_stream, store).awaitTermination()
    return household.read_stored_alerts(store)


def stream_voltage_excursions(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Track periods when a household's voltage is outside the 220 to 240 V band."""
    store = store or create_scratch_store(spark, "voltage")
    raw_stream = stream_table(spark, data_dir, "household_readings", FILES_PER_BATCH)
    household.start_voltage_excursions(raw_stream, store).awaitTermination()
    return household.read_stored_excursions(store)


def stream_meter_file_ingest(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Stage wide meter files as they arrive and record them in the ingestion ledger."""
    store = store or create_scratch_store(spark, "file-ingest")
    # No micro-batch size limit, since one meter file's lines may span several Parquet files.
    lines_stream = stream_table(spark, data_dir, "meter_file_lines")
    meter_files.start_line_ingest(lines_stream, store).awaitTermination()
    return meter_files.read_stored_ledger(store)


def stream_site_daily(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Update daily consumption per site, deduplicating resent rows and counting late arrivals."""
    store = store or create_scratch_store(spark, "site-days")
    readings_stream = stream_table(spark, data_dir, "meter_readings", FILES_PER_BATCH)
    buildings = read_table(spark, data_dir, "building_metadata")
    meter_feed.start_site_daily(readings_stream, buildings, store).awaitTermination()
    return meter_feed.read_stored_site_daily(store)


def stream_silent_meters(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Track each meter's latest reading and flag meters that stop reporting at an active site."""
    store = store or create_scratch_store(spark, "meter-status")
    readings_stream = stream_table(spark, data_dir, "meter_readings", FILES_PER_BATCH)
    meter_feed.start_silent_meters(readings_stream, store).awaitTermination()
    return meter_feed.read_stored_meter_status(store)


def stream_urgent_backlog(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update each building's backlog of unresolved High or Critical tickets."""
    store = store or create_scratch_store(spark, "backlog")
    updates_stream = stream_table(
        spark, data_dir, "work_order_updates", FILES_PER_BATCH
    )
    exported_tickets = read_table(spark, data_dir, "work_orders")
    tickets.start_urgent_backlog(
        updates_stream, exported_tickets, store, as_of
    ).awaitTermination()
    return tickets.stored_backlog(store)
