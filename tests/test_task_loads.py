"""Tests that optimizations reduce per-task sorting, shuffling and caching with correct results."""

import re
from datetime import timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterlake.models import anomalies
from meterlake.operators import diagnostics, gap_filling, joins
from meterlake.plans import meter_table
from meterlake.queries import goals, loads, streams
from meterlake.sources.store import Transaction
from meterlake.streaming import meter_feed, meter_files
from tests.builders import (
    parse_timestamp,
    make_building,
    make_file_lines,
    make_input_df,
    minute,
    reading,
    values,
)

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def hour(offset):
    return parse_timestamp("2017-01-02") + timedelta(hours=offset)


def make_hourly_readings_df(spark, kwh_by_hour):
    return make_input_df(
        spark,
        "meter_readings",
        [reading(hour(n), kwh) for n, kwh in kwh_by_hour.items()],
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_gaps_are_filled_across_midnight_without_sorting_hourly_rows(spark, plan_of):
    readings_df = make_hourly_readings_df(
        spark, {22: 22.0, 25: 25.0, 47: 47.0, 73: 73.0}
    )
    filled_df = gap_filling.fill_gaps(readings_df, short_gap_hours=25)
    assert dict(values(filled_df, "ts", "kwh")) == pytest.approx(
        {hour(n): n for n in range(22, 74)}
    )
    imputed_df = gap_filling.fill_gaps(readings_df).filter("origin != 'measured'")
    assert sorted(values(imputed_df, "ts")) == [(hour(23),), (hour(24),)]
    plan_after_explode, *_ = re.split(r"Generate explode.*\[hour#", plan_of(filled_df))
    assert "Sort" not in plan_after_explode


@pytest.mark.parametrize("min_hours", [1, 2, 12, 27])
def test_stuck_runs_are_merged_from_intervals_without_exploding_hours(
    spark, plan_of, min_hours
):
    runs = [
        (1.0, 0, 0),
        (2.0, 1, 12),
        (3.0, 13, 13),
        (2.0, 14, 22),
        (4.0, 23, 48),
        (4.0, 50, 51),
    ]
    readings_df = make_hourly_readings_df(
        spark, {n: kwh for kwh, start, end in runs for n in range(start, end + 1)}
    )
    stuck_runs_df = diagnostics.stuck_meter_runs(readings_df, min_hours)
    assert values(
        stuck_runs_df.orderBy("start_ts"),
        "stuck_kwh",
        "start_ts",
        "end_ts",
        "stuck_hours",
    ) == [
        (kwh, hour(start), hour(end), end - start + 1)
        for kwh, start, end in runs
        if end - start + 1 >= min_hours
    ]
    assert not re.search(r"Generate explode.*\[hour#", plan_of(stuck_runs_df))


def test_baseline_fitting_distributes_short_history_meters_across_tasks(spark, store):
    readings_df = make_input_df(
        spark, "meter_readings", [reading(hour(0), 1.0, str(n)) for n in range(500)]
    )
    anomalies.fit_load_baselines(
        readings_df, make_input_df(spark, "building_metadata", []), store
    )
    meters_df = store.read(anomalies.BASELINES_TABLE).filter("slot = 0")
    meters_per_task_df = (
        meters_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    counts = [count for (count,) in values(meters_per_task_df, "count")]
    assert sum(counts) == 500 and max(counts) <= 250


class WriteStats(NamedTuple):
    table: str
    plan: str
    open_files: int


@pytest.fixture
def writes(spark, configure, monkeypatch, plan_of):
    """Record a test's Parquet writes, with the concurrent writer limit reset to Spark's default."""
    configure({MAX_OPEN_FILES_KEY: "0"})
    spark.conf.unset(MAX_OPEN_FILES_KEY)
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        max_open_files = int(writer._df.sparkSession.conf.get(MAX_OPEN_FILES_KEY))
        recorded_writes.append(
            WriteStats(path.split("/")[-2], plan_of(writer._df), max_open_files)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_backfill_shuffles_by_day_not_timestamp(
    land, resume, writes, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    # Synthetic file contents. Building A has two columns.
    newer_lines = [
        "timestamp,A,A",
        f"{hour(1)},64,",
        f"{hour(0)},32,",
        f"{hour(1)},1,2",
    ]
    older_lines = ["timestamp,A", f"{hour(1.5)},4", "", "", f"{hour(1)},128"]
    land(
        "meter_file_lines",
        *make_file_lines(newer_lines, export=2),
        *make_file_lines(older_lines, export=1),
    )
    land(
        "meter_readings",
        reading(hour(0), 1.0, meter="gas"),
        reading(hour(30), 8.0, meter="gas"),
    )
    assert values(resume(loads.meter_backfill_merge)) == [("A", "gas", 2, 2, 1, 1, 15)]
    assert not any("hashpartitioning(ts#" in write.plan for write in writes)


def test_large_micro_batch_is_shuffled_once(land, resume, writes, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    land("building_metadata", make_building("A"), make_building("B"))
    land(
        "meter_readings",
        reading(hour(0), 1.0, received=hour(99)),
        reading(hour(0), 2.0, "B"),
    )
    resume(streams.stream_site_daily)
    land(
        "meter_readings",
        reading(hour(0), 1.0),
        *[reading(hour(0), 4.0, received=hour(99))] * 2,
    )
    site_daily_df = resume(streams.stream_site_daily)
    assert values(site_daily_df, "total_kwh", "readings_count", "late_readings") == [
        (7, 3, 1)
    ]
    plans = [
        write.plan for write in writes if write.table == meter_feed.SEEN_READINGS_TABLE
    ]
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_household_stream_caches_only_hourly_aggregates(land, resume, monkeypatch):
    cached_row_counts = []
    original_hold = Transaction.hold

    def count_and_cache(txn, df):
        cached_row_counts.append(df.count())
        return original_hold(txn, df)

    monkeypatch.setattr(Transaction, "hold", count_and_cache)
    land(
        "household_readings",
        *(minute(f"2007-01-01 08:{offset:02}") for offset in range(60)),
    )
    assert values(resume(streams.stream_household_hourly), "readings_count") == [(60,)]
    assert cached_row_counts == [1]


def open_files(writes, table):
    """Return the concurrent writer limit for each write to a table.

    This is the number of partitions a task can write without sorting its rows.
    """
    return [write.open_files for write in writes if write.table == table]


def test_restatement_writes_readings_without_sorting(spark, land, resume, writes):
    land("building_metadata", make_building("A"))
    land("meter_readings", reading("2017-01-02", 1.0), reading("2017-02-02", 2.0))
    assert sorted(values(resume(goals.monthly_eui_restatement), "current_kwh")) == [
        (1,),
        (2,),
    ]
    assert open_files(writes, meter_table.READINGS_TABLE) == [40]
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) is None


@pytest.mark.parametrize(("chosen", "used"), [(None, 40), ("2", 2)])
def test_upsert_uses_concurrent_writers_within_session_limit(
    spark, land, resume, writes, configure, chosen, used
):
    configure({MAX_OPEN_FILES_KEY: chosen} if chosen else {})
    land("meter_readings", *(reading(hour(24 * day), 1.0) for day in range(9)))
    assert resume(loads.meter_readings_upsert).count() == 9
    assert open_files(writes, meter_table.READINGS_TABLE) == [used] * 3
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) == chosen


def test_upsert_splits_large_batches_and_large_partitions_across_tasks(
    spark, store, writes, configure
):
    def upsert_and_check_file_sizes(load_id, readings_df):
        counts = meter_table.upsert_readings(store, readings_df, load_id)
        files_df = meter_table.stored_readings(store).select(
            F.input_file_name().alias("file")
        )
        assert max(values(files_df.groupBy("file").count(), "count")) < (60_000,)
        return counts

    configure({"spark.sql.shuffle.partitions": "1"})
    meters_df = spark.range(110_000).select(
        F.col("id").cast("string").alias("building_id")
    )
    large_batch_df = meters_df.crossJoin(
        make_hourly_readings_df(spark, {0: 1.0}).drop("building_id")
    )
    assert upsert_and_check_file_sizes("fleet", large_batch_df) == {
        "inserted": 110_000,
        "updated": 0,
        "rejected": 0,
    }
    late_readings = [
        reading(hour(0), 0.5, "7", received=hour(99)),
        reading(hour(0), 9.0, "8", received=hour(1)),
        reading(hour(1), 2.0, "8"),
    ]
    counts = upsert_and_check_file_sizes(
        "late", make_input_df(spark, "meter_readings", late_readings)
    )
    assert counts == {"inserted": 1, "updated": 1, "rejected": 0}
    kwh_counts_df = meter_table.stored_readings(store).groupBy("kwh").count()
    assert dict(values(kwh_counts_df)) == {0.5: 1, 1.0: 109_999, 2.0: 1}
    plans = [
        write.plan for write in writes if write.table == meter_table.READINGS_TABLE
    ]
    assert ["Sort" in plan for plan in plans] == [False, False]


def test_wide_files_are_staged_without_sorting(land, resume, writes):
    # Synthetic file contents.
    lines = ["timestamp,A,B", "2016-01-01 00:00:00,1,2"]
    land(
        "meter_file_lines",
        *make_file_lines(lines),
        *make_file_lines(lines, name="steam_cleaned.csv"),
    )
    assert values(resume(streams.stream_meter_file_ingest), "staged_rows") == [
        (2,),
        (2,),
    ]
    assert open_files(writes, meter_files.STAGING_TABLE) == [40]
