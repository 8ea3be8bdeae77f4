"""Stored table holding the current reading per building, meter type and hour."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.operators.buildings import (
    METER_KEY,
    READING_KEY,
    finite_readings,
    valid_readings,
)
from meterlake.operators.day_rows import (
    merge_deliveries,
    pack_current_days,
    pack_days,
    pack_deliveries,
    per_hour,
    unpack_days,
)
from meterlake.operators.joins import prefilter_by_keys
from meterlake.operators.task_sizes import estimate_task_count
from meterlake.operators.wide_files import stage_meter_files
from meterlake.plans.loads import Counts, Writable, apply_once
from meterlake.sources.meter_files import from_numbered_lines
from meterlake.sources.scratch import materialize
from meterlake.sources.store import (
    PERIOD_COLUMN,
    Store,
    Transaction,
    rebalance_by_period,
)

READINGS_TABLE = "current_readings"
REJECTED_TABLE = "rejected_meter_readings"
CONFLICTS_TABLE = "backfill_conflicts"

# Two values for the same hour conflict if they differ by more than this tolerance.
CONFLICT_TOLERANCE_KWH = 1e-6

# Each meter-day takes about 2 KB while its versions are merged.
_DAYS_PER_TASK = 50_000


def stored_readings(store: Store) -> DataFrame:
    """Read the current readings.

    ``source`` is ``feed`` or ``file``; only feed rows have an arrival time.
    """
    return store.read(READINGS_TABLE).drop(PERIOD_COLUMN)


def read_readings_with_year_month(store: Store) -> DataFrame:
    """Return `stored_readings` with ``year`` and ``month`` columns for partition pruning."""
    return (
        store.read(READINGS_TABLE)
        .select("*", *store.year_and_month())
        .drop(PERIOD_COLUMN)
    )


def _get_rejected_readings(feed: DataFrame) -> DataFrame:
    reason = (
        F.when(F.isnull("ts"), "missing_timestamp")
        .when(F.isnull("kwh"), "missing_kwh")
        .when(F.col("kwh") < 0, "negative_kwh")
        .when(F.isnull("received_at"), "missing_arrival_time")
    )
    return feed.withColumn("reject_reason", reason).filter(F.isnotnull("reject_reason"))


def _pair_incoming_with_stored(
    txn: Transaction, valid_df: DataFrame, periods: list[int]
) -> DataFrame:
    """Pair the incoming (``offered``) and ``stored`` versions of each reading.

    A missing version has null fields. A single range shuffle by day both co-locates the versions
    and clusters the rows by period for the write. Ranges are sized by row count, so a larger load
    or table only increases the number of tasks.
    """
    existing_df = (
        txn.read(READINGS_TABLE, periods)
        if READINGS_TABLE in txn
        else valid_df.limit(0)
    )
    incoming_days = pack_deliveries(valid_df, METER_KEY)
    stored_days = pack_days(
        existing_df, METER_KEY, old_kwh="max(kwh)", old_received_at="max(received_at)"
    )
    versions_df = incoming_days.unionByName(stored_days, allowMissingColumns=True)
    num_partitions = estimate_task_count(txn.spark, versions_df.count(), _DAYS_PER_TASK)
    merged_days = merge_deliveries(
        versions_df.repartitionByRange(num_partitions, "day_start", *METER_KEY),
        METER_KEY,
        also=[
            per_hour("max(old_kwh[{hour}])").alias("old_kwh"),
            per_hour("max(old_received_at[{hour}])").alias("old_received_at"),
        ],
    )
    hourly_df = unpack_days(
        merged_days.withColumn(PERIOD_COLUMN, txn.period("day_start"))
    )
    return hourly_df.filter(F.isnotnull("kwh") | F.isnotnull("old_kwh")).select(
        *READING_KEY,
        PERIOD_COLUMN,
        F.struct("received_at", "kwh").alias("offered"),
        F.expr("struct(old_received_at AS received_at, old_kwh AS kwh)").alias(
            "stored"
        ),
    )


def _merge_feed(txn: Transaction, valid_df: DataFrame) -> Counts:
    periods = txn.touched_periods(READINGS_TABLE, valid_df, "ts")
    observation = Observation()
    is_new = F.isnull("stored.kwh")
    merged_df = (
        _pair_incoming_with_stored(txn, valid_df, periods)
        .observe(
            observation,
            F.count_if(is_new).alias("inserted"),
            F.count_if(~is_new & (F.col("offered") > F.col("stored"))).alias("updated"),
        )
        .withColumn("winner", F.greatest("offered", "stored"))
        .select(
            *METER_KEY,
            "ts",
            "winner.kwh",
            "winner.received_at",
            F.when(F.isnull("winner.received_at"), "file")
            .otherwise("feed")
            .alias("source"),
            PERIOD_COLUMN,
        )
    )
    txn.replace_periods(READINGS_TABLE, merged_df, periods, gathered=True)
    return dict(observation.get)


def upsert_readings(store: Writable, feed: DataFrame, load_id: str) -> Counts:
    """Upsert one feed load and return the inserted, updated and rejected counts.

    The most recently received reading is kept, with ties broken by the highest value, so loads can
    be applied in any order. Rows with a missing timestamp or arrival time, or an invalid kWh value,
    go to the rejected table with a reason and never overwrite stored readings.
    """

    def merge_load(txn: Transaction) -> Counts:
        rejected_count = txn.append(
            REJECTED_TABLE,
            _get_rejected_readings(feed).withColumn("load_id", F.lit(load_id)),
        )
        return {**_merge_feed(txn, valid_readings(feed)), "rejected": rejected_count}

    return apply_once(store, READINGS_TABLE, load_id, merge_load)


def _pack_file_readings(file_lines: DataFrame) -> DataFrame:
    """Pack file readings by day, taking each hour's ``file_kwh`` from the latest export and line."""
    staged_df = stage_meter_files(
        from_numbered_lines(file_lines), keep=["export_id", "line_no"]
    )
    # This key preserves line order within an hour and is constant across a day's consecutive lines.
    version_key = F.struct(
        "export_id", (F.col("line_no") - F.hour("ts")).alias("midnight_line")
    )
    packed_days = pack_current_days(
        finite_readings(staged_df).withColumn("received_at", version_key), METER_KEY
    )
    return packed_days.select("day_start", *METER_KEY, F.col("kwh").alias("file_kwh"))


def _with_stored_kwh(store: Store, incoming_days: DataFrame) -> DataFrame:
    """Add each hour's ``stored_kwh`` to packed days, with null where no reading is stored."""
    existing_df = store.read(
        READINGS_TABLE,
        store.touched_periods(READINGS_TABLE, incoming_days, "day_start"),
    )
    meter_day_keys = incoming_days.select(
        F.to_date("day_start").alias("date"), *METER_KEY
    )
    existing_df = prefilter_by_keys(
        existing_df.withColumn("date", F.to_date("ts")), meter_day_keys
    )
    stored_days = pack_days(existing_df, METER_KEY, stored_kwh="max(kwh)")
    # Use a sort-merge join, not a broadcast: packed days are far larger in memory than on disk.
    return incoming_days.join(
        stored_days.hint("merge"), ["day_start", *METER_KEY], "left"
    )


def _count_per_meter(**named_dfs: DataFrame) -> DataFrame:
    """Count each named DataFrame's rows per meter, and sum ``kwh`` over those that have it."""
    tagged_dfs = (df.withColumn("kind", F.lit(name)) for name, df in named_dfs.items())
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .groupBy(*METER_KEY)
        .agg(
            *(F.count_if(F.col("kind") == name).alias(name) for name in named_dfs),
            F.sum("kwh").alias("total_kwh"),
        )
    )


def backfill_from_files(store: Store, file_lines: DataFrame) -> DataFrame:
    """Backfill missing readings from the numbered lines of wide exports and summarize per meter.

    File values for the same hour are deduplicated to the latest export and line. Stored readings
    are never updated, so new readings are appended and no file is rewritten. Hours whose file and
    stored values differ are written to the conflicts table with both values.
    """
    incoming_days = materialize(_pack_file_readings(file_lines), "file-days")
    compared_days = materialize(_with_stored_kwh(store, incoming_days), "compared-days")
    existing_df = store.read(READINGS_TABLE)
    in_file = F.isnotnull("file_kwh")
    is_stored = F.isnotnull("stored_kwh")
    hourly_df = unpack_days(compared_days).select(
        *READING_KEY, "stored_kwh", "file_kwh"
    )
    matched_df = hourly_df.filter(in_file & is_stored)
    # Round so that floating-point error cannot push a difference equal to the tolerance above it.
    abs_diff = F.round(F.abs(F.col("file_kwh") - F.col("stored_kwh")), 10)
    conflicts_df = matched_df.filter(abs_diff > CONFLICT_TOLERANCE_KWH)
    inserts_df = (
        unpack_days(
            rebalance_by_period(
                compared_days.withColumn(PERIOD_COLUMN, store.period("day_start"))
            )
        )
        .filter(in_file & ~is_stored)
        .select(*READING_KEY, F.col("file_kwh").alias("kwh"), PERIOD_COLUMN)
        .withColumns(
            {"received_at": F.lit(None).cast("timestamp_ntz"), "source": F.lit("file")}
        )
    )
    with store.transaction() as txn:
        txn.append(
            READINGS_TABLE, inserts_df, partition_by=PERIOD_COLUMN, gathered=True
        )
        txn.replace(CONFLICTS_TABLE, conflicts_df)
    return _count_per_meter(
        feed_rows=existing_df,
        inserted_rows=store.last_written(READINGS_TABLE),
        matched_rows=matched_df,
        conflicting_rows=store.read(CONFLICTS_TABLE),
    )
