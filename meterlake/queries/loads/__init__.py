"""Incremental load jobs. Each processes only the input files not yet loaded into the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import household_refresh, meter_table, ticket_table
from meterlake.plans.loads import load_new_files
from meterlake.queries.inputs import AS_OF, Inputs, create_scratch_store
from meterlake.sources.store import Store


def meter_readings_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert the feed in three batches, keeping the latest reading per meter and hour."""
    store = store or create_scratch_store(spark, "meter-table")
    load_new_files(
        store,
        data_dir,
        "meter_readings",
        "received_at",
        meter_table.upsert_readings,
        loads=3,
    )
    return meter_table.stored_readings(store).drop("source")


def meter_backfill_merge(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill gaps in the stored feed from file exports and count conflicting readings."""
    store = store or create_scratch_store(spark, "meter-table")
    inputs = Inputs(spark, data_dir)
    load_new_files(
        store, data_dir, "meter_readings", "received_at", meter_table.upsert_readings
    )
    return meter_table.backfill_from_files(store, inputs.raw("meter_file_lines"))


def household_daily_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally refresh the stored daily household metrics from three batches of readings."""
    store = store or create_scratch_store(spark, "household-days")
    refresh_fn = household_refresh.refresh_daily
    load_new_files(
        store, data_dir, "household_readings", "received_at", refresh_fn, loads=3
    )
    return household_refresh.stored_days(store)


def work_orders_merge(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Merge ticket updates and new tickets into the ticket table in two batches."""
    store = store or create_scratch_store(spark, "tickets")
    inputs = Inputs(spark, data_dir)
    ticket_table.seed_tickets(store, inputs.raw("work_orders"))
    merge_fn = ticket_table.apply_updates
    load_new_files(
        store, data_dir, "work_order_updates", "update_id", merge_fn, loads=2
    )
    return ticket_table.read_stored_tickets(store, as_of)
