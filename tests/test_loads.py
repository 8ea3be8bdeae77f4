"""Incremental loads: their counts, their laws and what a stop leaves behind."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.operators import joins
from meterlake.plans import household_refresh, meter_table, ticket_table
from meterlake.plans.loads import LOADED_FILES_TABLE, get_completed_loads
from meterlake.queries import loads, streams
from meterlake.queries.catalog import load_expected_sql
from meterlake.rules import Rules
from meterlake.sources import filesystem
from meterlake.sources.scratch import new_scratch_location
from meterlake.sources.store import Store
from meterlake.sources.tables import read_table
from tests.builders import (
    make_building,
    make_file_lines,
    make_input_df,
    minute,
    reading,
    make_ticket,
    update,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.odd_tables import generate_edge_case_tables

AS_OF = date(2018, 3, 1)


def upsert(store, load_id, *rows):
    return meter_table.upsert_readings(
        store, make_input_df(store.spark, "meter_readings", rows), load_id
    )


def test_upsert_counts_its_changes_and_sets_rejects_aside(store):
    upsert(store, "first", reading("2016-01-01", 1.0), reading("2016-02-01", 2.0))
    january = store.folders(meter_table.READINGS_TABLE, [20160101])
    second = [
        reading("2016-02-01", 0.5, received="2016-03-01"),
        reading("2016-02-01", -999.0, received="2016-04-01"),
        reading("2016-02-01", None),
        reading(None, 4.0),
        *[reading("2016-02-02", 3.0)] * 2,
    ]
    for _ in range(2):
        assert upsert(store, "second", *second) == {
            "inserted": 1,
            "updated": 1,
            "rejected": 3,
        }

    assert values(meter_table.stored_readings(store).orderBy("ts"), "kwh") == [
        (1,),
        (0.5,),
        (3,),
    ]
    assert store.folders(meter_table.READINGS_TABLE, [20160101]) == january != []
    reasons = values(store.read(meter_table.REJECTED_TABLE), "reject_reason")
    assert sorted(reasons) == [
        ("missing_kwh",),
        ("missing_timestamp",),
        ("negative_kwh",),
    ]
    assert upsert(store, "resent", *second) == {
        "inserted": 0,
        "updated": 0,
        "rejected": 3,
    }


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_backfill_fills_holes_but_yields_to_the_feed(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    upsert(store, "feed", reading("2016-01-01 00:00", 1.0, meter="gas"))
    lines = make_file_lines(
        ["timestamp,A", "2016-01-01 00:00:00,7", "2016-01-01 01:00:00,8"], export=1
    )
    lines += make_file_lines(["timestamp,A", "2016-01-01 01:00:00,2"], export=2)
    exports = make_input_df(spark, "meter_file_lines", lines)

    assert values(meter_table.backfill_from_files(store, exports)) == [
        ("A", "gas", 1, 1, 1, 1, 3)
    ]
    merged = meter_table.stored_readings(store).orderBy("ts")
    assert values(merged, "kwh", "source") == [(1, "feed"), (2, "file")]
    assert values(
        store.read(meter_table.CONFLICTS_TABLE), "stored_kwh", "file_kwh"
    ) == [(1, 7)]

    meter_table.backfill_from_files(store, exports)
    upsert(store, "resent", reading("2016-01-01 00:00", 1.0, meter="gas"))
    assert_same_rows(meter_table.stored_readings(store), merged)
    upsert(store, "late", reading("2016-01-01 01:00", 0.0, meter="gas"))
    after = meter_table.stored_readings(store).orderBy("ts")
    assert values(after, "kwh", "source") == [(1, "feed"), (0, "feed")]


@pytest.mark.parametrize(("cell", "conflicts"), [("5.000001", 0), ("5.000002", 1)])
def test_values_conflict_only_beyond_the_tolerance_of_a_backfill(
    spark, store, cell, conflicts
):
    upsert(store, "feed", reading("2016-01-01 00:00", 5.0, meter="gas"))
    lines = make_file_lines(["timestamp,A", f"2016-01-01 00:00:00,{cell}"])
    summary = meter_table.backfill_from_files(
        store, make_input_df(spark, "meter_file_lines", lines)
    )
    assert values(summary, "matched_rows", "conflicting_rows") == [(1, conflicts)]


def test_refresh_adds_late_readings_to_their_day_and_leaves_other_periods_alone(
    spark, store
):
    def refresh(load_id, *rows, rules=Rules()):
        raw = make_input_df(spark, "household_readings", rows)
        return household_refresh.refresh_daily(store, raw, load_id, rules)

    refresh(
        "first",
        minute("2007-01-01 08:00"),
        minute("2007-02-01 08:00"),
        minute("2007-02-02"),
    )
    january = store.folders(household_refresh.DAILY_TABLE, [20070101])
    late = minute("2007-02-01 08:00", volts=210), minute("2007-02-01 09:00", volts=250)
    for _ in range(2):
        assert refresh("late", *late) == {"days": 1}

    days = household_refresh.stored_days(store).orderBy("date_day")
    assert values(days, "readings_count", "avg_voltage") == [
        (1, 230),
        (3, 235),
        (1, 230),
    ]
    assert store.folders(household_refresh.DAILY_TABLE, [20070101]) == january != []
    with pytest.raises(ValueError, match="different rules"):
        refresh("dearer", minute("2007-03-01"), rules=Rules(0.3))


def test_a_store_is_refused_to_a_second_job(spark, store):
    upsert(store, "first", reading("2016-01-01", 1.0))
    raw = make_input_df(spark, "household_readings", [minute("2007-01-01")])
    with pytest.raises(ValueError, match="belongs to the current_readings job"):
        household_refresh.refresh_daily(Store(spark, store.location), raw, "first")


def test_an_older_change_delivered_later_never_wins(spark, store):
    def apply(load_id, *rows):
        return ticket_table.apply_updates(
            store, make_input_df(spark, "work_order_updates", rows), load_id
        )

    ticket_table.seed_tickets(
        store, make_input_df(spark, "work_orders", [make_ticket("1"), make_ticket("2")])
    )
    moved = update(10, "2018-02-20", "1", created="2016-05-05", priority="Low")
    new = update(11, "2018-02-20", "3", created="2018-02-20")
    assert apply("a", moved, moved, new) == {"inserted": 1, "updated": 1}
    assert apply("b", moved, update(12, "2018-02-19", "1")) == {
        "inserted": 0,
        "updated": 0,
    }
    tickets = ticket_table.read_stored_tickets(store, AS_OF).orderBy("work_order_id")
    assert values(tickets, "work_order_id", "priority", "last_update_id") == [
        ("1", "Low", 10),
        ("2", "Critical", None),
        ("3", "Critical", 11),
    ]


@pytest.mark.parametrize(
    "job",
    [
        loads.meter_readings_upsert,
        loads.household_daily_refresh,
        loads.work_orders_merge,
    ],
)
def test_a_restart_continues_with_the_unfinished_load(
    spark, odd_dir, store, monkeypatch, job
):
    publish = filesystem.publish_text

    def stop_before_the_third_commit(*args):
        if store.version == 2:
            raise KeyboardInterrupt
        publish(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "publish_text", stop_before_the_third_commit)
        job(spark, odd_dir, store)

    restarted = Store(spark, store.location)
    assert len(get_completed_loads(restarted)) == 2
    assert_matches_sql(
        job(spark, odd_dir, restarted),
        connect_duckdb(odd_dir),
        load_expected_sql(job.__name__),
    )
    job(spark, odd_dir, restarted)
    assert restarted.version == len(get_completed_loads(restarted)) == 3


@pytest.mark.parametrize(
    ("job", "loaded"),
    [
        (loads.meter_readings_upsert, "meter_readings"),
        (loads.meter_backfill_merge, "meter_readings"),
        (loads.household_daily_refresh, "household_readings"),
        (loads.work_orders_merge, "work_order_updates"),
    ],
)
def test_files_with_equal_and_earlier_arrivals_are_loaded_once_across_a_stop(
    odd_dir, land, resume, monkeypatch, job, loaded
):
    tables = generate_edge_case_tables(seed=1)
    publish = filesystem.publish_text
    rows = tables.pop(loaded)
    for table, content in {**tables, loaded: rows[0::3]}.items():
        land(table, *content)

    def stop_after_the_first_load(spark, path, text):
        publish(spark, path, text)
        if LOADED_FILES_TABLE in text:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "publish_text", stop_after_the_first_load)
        resume(job)
    land(loaded, *rows[1::3])
    land(loaded, *rows[2::3])
    assert_matches_sql(
        resume(job), connect_duckdb(odd_dir), load_expected_sql(job.__name__)
    )


def test_a_resumed_job_opens_only_new_files(tmp_path, land, resume, monkeypatch):
    monkeypatch.setattr("meterlake.plans.loads.FILES_PER_DELIVERY", 2)
    (tmp_path / "meter_readings.parquet").mkdir()
    assert resume(loads.meter_readings_upsert).count() == 0
    land("meter_readings", reading("2016-01-01", 1.0, received="2016-02-02"))
    resume(loads.meter_readings_upsert)
    # The loaded file is corrupted on purpose, so that opening it would fail the test.
    (first,) = (tmp_path / "meter_readings.parquet").iterdir()
    first.write_bytes(bytes(first.stat().st_size))
    for day in (1, 2, 3):
        land(
            "meter_readings",
            reading(f"2016-01-1{day}", 1.0, received=f"2016-02-0{day}"),
        )
    assert resume(loads.meter_readings_upsert).count() == 4

    first.write_bytes(b"other content")
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        resume(loads.meter_readings_upsert)


def test_a_store_that_was_kept_by_arrival_time_is_not_loaded_again(store, odd_dir):
    upsert(store, "received_at up to 2016-01-02 00:00:00", reading("2016-01-01", 1.0))
    with pytest.raises(ValueError, match="no record of its input files"):
        loads.meter_readings_upsert(store.spark, odd_dir, store)


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (loads.meter_readings_upsert, "meter_readings", partial(reading, kwh=1.0)),
        (streams.stream_site_daily, "meter_readings", partial(reading, kwh=1.0)),
        (loads.household_daily_refresh, "household_readings", minute),
        (streams.stream_household_hourly, "household_readings", minute),
        (streams.stream_high_usage_alerts, "household_readings", minute),
    ],
)
def test_a_late_row_rewrites_only_its_day_and_leaves_nothing_behind(
    spark, store, land, resume, job, table, row
):
    def periods():
        return set(Path(store.location).glob("*/*/period=*"))

    def leftovers():
        scratch = Path(new_scratch_location(spark, "any").removeprefix("file:")).parent
        return set(scratch.glob("*")), len(spark.sparkContext._jsc.getPersistentRDDs())

    land("building_metadata", make_building("A"))
    land(table, *(row(f"2017-01-0{day} 08:00") for day in (1, 2, 3)))
    resume(job)
    written, left = periods(), leftovers()
    land(table, row("2017-01-02 09:00"))
    resume(job)
    assert {folder.name for folder in periods() - written} == {"period=20170102"}
    assert leftovers() == left


@pytest.mark.parametrize(
    ("table", "apply_load", "read_back", "query"),
    [
        (
            "meter_readings",
            meter_table.upsert_readings,
            meter_table.stored_readings,
            "meter_readings_upsert",
        ),
        (
            "household_readings",
            household_refresh.refresh_daily,
            household_refresh.stored_days,
            "household_daily_refresh",
        ),
    ],
    ids=["meter table", "household days"],
)
def test_cuts_order_and_grain_do_not_matter(
    spark, odd_dir, tmp_path, table, apply_load, read_back, query
):
    store = Store(spark, str(tmp_path), grain="day")
    rows = read_table(spark, odd_dir, table)
    for part in (2, 0, 1):
        apply_load(
            store, rows.filter(F.pmod(F.hash(*rows.columns), 3) == part), f"part {part}"
        )
    assert_matches_sql(
        read_back(store).drop("source"),
        connect_duckdb(odd_dir),
        load_expected_sql(query),
    )


def test_after_late_loads_every_file_is_either_in_use_or_listed_as_unused(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), grain="month")
    upsert(store, "first", *(reading(f"2017-0{month}-01", 1.0) for month in (1, 2, 3)))
    upsert(store, "late", reading("2017-01-02", 2.0), reading("2017-02-02", 2.0))
    upsert(store, "later", reading("2017-02-03", 3.0), reading(None, 1.0))
    used = [folder for table in store.tables for folder in store.folders(table)]

    def files_in(folders):
        return sorted(
            file for folder in folders for file in Path(folder).rglob("*.parquet")
        )

    assert len(store.unused_folders()) == 3
    assert files_in(used + store.unused_folders()) == files_in([store.location])
