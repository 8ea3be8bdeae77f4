"""Streaming jobs over the hourly building meter feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.dates import whole_hours_between
from meterlake.operators.buildings import (
    METER_KEY,
    READING_KEY,
    finite_readings,
    with_building_attributes,
)
from meterlake.operators.joins import prefilter_by_keys
from meterlake.operators.task_sizes import estimate_task_count
from meterlake.sources.store import PERIOD_COLUMN, Store, Transaction
from meterlake.streaming.sink import start_stream

SEEN_READINGS_TABLE = "seen_readings"
SITE_DAILY_TABLE = "site_daily"
METER_STATUS_TABLE = "meter_status"
CHANGED_METERS_TABLE = "changed_meters"
SITE_CLOCKS_TABLE = "site_clocks"

_SITE_DAILY_SUM_COLUMNS = ("total_kwh", "readings_count", "late_readings")
_SITE_METER_KEY = ["source_site", *METER_KEY]
_READINGS_PER_TASK = 1_000_000


def _read_seen_readings(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Read stored readings for the batch's meter days, or their full periods for a large batch."""
    meter_day_key = ["date", *METER_KEY]
    meter_days_df = txn.hold(
        batch_df.withColumn("date", F.to_date("ts")).select(*meter_day_key).distinct()
    )
    seen_df = txn.read(
        SEEN_READINGS_TABLE,
        txn.touched_periods(SEEN_READINGS_TABLE, meter_days_df, "date"),
    )
    return prefilter_by_keys(seen_df.withColumn("date", F.to_date("ts")), meter_days_df)


def _find_new_or_changed_readings(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Return the batch's readings that are new or whose status changed from late to on time.

    A single range shuffle both co-locates duplicates and clusters rows by period for the write. It
    also keeps each meter's hours together, which helps compression and partial daily aggregation.
    """
    readings_df = batch_df.withColumn("was_late", F.lit(None).cast("boolean"))
    if SEEN_READINGS_TABLE in txn:
        seen_df = _read_seen_readings(txn, batch_df).withColumn(
            "was_late", F.col("is_late")
        )
        readings_df = readings_df.unionByName(seen_df.select(*readings_df.columns))
    num_partitions = estimate_task_count(
        txn.spark, readings_df.count(), _READINGS_PER_TASK
    )
    return (
        readings_df.withColumn(PERIOD_COLUMN, txn.period("ts"))
        .repartitionByRange(num_partitions, PERIOD_COLUMN, *METER_KEY, "ts")
        .groupBy(*READING_KEY, "kwh", PERIOD_COLUMN)
        .agg(
            F.bool_and("is_late").alias("is_late"),
            F.bool_and("was_late").alias("was_late"),
        )
        .filter(~F.col("is_late").eqNullSafe(F.col("was_late")))
    )


def _update_site_daily(
    txn: Transaction, changes_df: DataFrame, buildings_df: DataFrame
) -> None:
    periods = txn.touched_periods(SITE_DAILY_TABLE, changes_df, "ts")
    is_new = F.isnull("was_late")
    meter_deltas_df = changes_df.groupBy(F.to_date("ts").alias("date"), *METER_KEY).agg(
        F.sum(F.when(is_new, F.col("kwh"))).alias("total_kwh"),
        F.count_if(is_new).alias("readings_count"),
        (F.count_if("is_late") - F.count_if("was_late")).alias("late_readings"),
    )
    partial_sums_df = with_building_attributes(
        meter_deltas_df, buildings_df, "site_id"
    ).drop("building_id")
    if SITE_DAILY_TABLE in txn:
        partial_sums_df = partial_sums_df.unionByName(
            txn.read(SITE_DAILY_TABLE, periods).drop(PERIOD_COLUMN)
        )
    site_daily_df = (
        partial_sums_df.groupBy("site_id", "meter_type", "date")
        .agg(*(F.sum(name).alias(name) for name in _SITE_DAILY_SUM_COLUMNS))
        .withColumn(PERIOD_COLUMN, txn.period("date"))
    )
    txn.replace_periods(SITE_DAILY_TABLE, site_daily_df, periods)


def start_site_daily(
    feed_df: DataFrame,
    buildings_df: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(hours=48),
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update daily consumption and late-reading counts per site and meter type.

    Rows are deduplicated on meter, timestamp and kWh; a reading is late only if all its duplicates
    are late. An append-only table of previously seen readings detects duplicates across batches.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            SEEN_READINGS_TABLE,
            _find_new_or_changed_readings(txn, batch_df),
            partition_by=PERIOD_COLUMN,
            gathered=True,
        )
        _update_site_daily(txn, txn.last_written(SEEN_READINGS_TABLE), buildings_df)

    is_late = F.col("received_at") > F.col("ts") + late_after
    readings_df = finite_readings(feed_df).select(
        *READING_KEY, "kwh", is_late.alias("is_late")
    )
    return start_stream(readings_df, store, SITE_DAILY_TABLE, apply_batch, interval)


def read_stored_site_daily(store: Store) -> DataFrame:
    """Read the daily site totals; buildings without a site are grouped under a null site."""
    return store.read(SITE_DAILY_TABLE).drop(PERIOD_COLUMN)


def start_silent_meters(
    feed_df: DataFrame,
    store: Store,
    silent_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each meter's latest reading, and flag meters that lag behind their site's latest.

    Spark's state store holds one reading per meter and emits the meters updated in each batch.
    All statuses are then recomputed, since a meter absent from the batch can become silent.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Writing and rereading the batch also re-enables AQE, which stateful streams disable.
        txn.replace(CHANGED_METERS_TABLE, batch_df)
        meters_df = txn.read(CHANGED_METERS_TABLE)
        if METER_STATUS_TABLE in txn:
            unchanged_df = txn.read(METER_STATUS_TABLE).join(
                meters_df, _SITE_METER_KEY, "left_anti"
            )
            meters_df = meters_df.unionByName(unchanged_df.select(*meters_df.columns))
        site_max_ts_df = meters_df.groupBy("source_site").agg(
            F.max("last_ts").alias("site_ts")
        )
        txn.replace(SITE_CLOCKS_TABLE, site_max_ts_df)
        hours_behind = whole_hours_between(F.col("last_ts"), F.col("site_ts"))
        status_df = meters_df.join(
            txn.read(SITE_CLOCKS_TABLE), "source_site", "left"
        ).select(*meters_df.columns, hours_behind.alias("hours_behind"))
        is_silent = F.col("hours_behind") > silent_hours
        txn.replace(METER_STATUS_TABLE, status_df.withColumn("is_silent", is_silent))

    latest_reading = F.max(F.struct("ts", "received_at", "kwh"))
    changes_df = (
        finite_readings(feed_df)
        .groupBy(*METER_KEY, "source_site")
        .agg(
            latest_reading["ts"].alias("last_ts"),
            latest_reading["kwh"].alias("last_kwh"),
        )
        .select(*_SITE_METER_KEY, "last_ts", "last_kwh")
    )
    return start_stream(
        changes_df,
        store,
        METER_STATUS_TABLE,
        apply_batch,
        interval,
        output_mode="update",
    )


def read_stored_meter_status(store: Store) -> DataFrame:
    """Read each meter's latest reading, its lag behind its site, and its ``is_silent`` flag."""
    return store.read(METER_STATUS_TABLE)
