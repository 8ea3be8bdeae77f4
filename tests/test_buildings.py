"""Tests for the buildings layer, its reports and diagnostics. File contents are synthetic."""

import math
from datetime import timedelta

import pytest
from pytest import approx

from meterlake.operators import building_reports as reports
from meterlake.operators import buildings, diagnostics
from meterlake.operators.profiling import profile_table
from meterlake.operators.wide_files import stage_meter_files
from meterlake.plans.buildings_layer import build_buildings_layer
from meterlake.sources import meter_files
from meterlake.sources.tables import read_table
from tests.builders import (
    parse_timestamp,
    make_building,
    make_file_lines,
    make_input_df,
    reading,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.sample_files import METADATA_CSV, write_export


def make_readings_df(spark, rows):
    return make_input_df(spark, "meter_readings", rows)


def test_layer_builds_from_files_and_rebuild_is_idempotent(spark, tmp_path, caplog):
    source_dir = write_export(tmp_path / "input")
    layer_dir = str(tmp_path / "layer")
    first_build = build_buildings_layer(spark, source_dir, layer_dir)
    second_build = build_buildings_layer(spark, source_dir, layer_dir)

    assert second_build.row_counts == {"stg_meter_readings": 6, "dim_building": 2}
    assert "Skipping steam" in caplog.text and "Skipping gas" not in caplog.text
    for name, df in first_build.relations.items():
        assert_same_rows(spark.table(f"buildings_{name}"), df)
    dim_building_df = second_build["dim_building"].orderBy("building_id")
    assert values(dim_building_df, "primaryspaceusage", "yearbuilt", "has_gas") == [
        ("Office, small", 1989, None),
        ("Education", None, False),
    ]
    assert values(second_build["metric_site_monthly"].orderBy("meter_type")) == [
        (2016, 1, "North", "electricity", 80, 20, 2, approx(0.1)),
        (2016, 1, None, "gas", 0, 0, 1, None),
    ]


def test_build_fails_without_any_meter_file(spark, tmp_path):
    (tmp_path / "metadata.csv").write_text(METADATA_CSV)
    with pytest.raises(FileNotFoundError, match="_cleaned.csv"):
        build_buildings_layer(spark, str(tmp_path), str(tmp_path / "layer"))
    assert not (tmp_path / "layer").exists()


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_header_applies_to_every_file_split(
    spark, tmp_path, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(meter_files, "MAX_BROADCAST_HEADER_BYTES", broadcast_bytes)
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    hours = [
        parse_timestamp("2016-01-01 00:00") + timedelta(hours=n) for n in range(300)
    ]
    lines = ["timestamp,7,8", *(f"{hour},1,2" for hour in hours)]
    (tmp_path / "gas_cleaned.csv").write_text("\n".join(lines))
    staged_df = stage_meter_files(meter_files.read_meter_files(spark, [str(tmp_path)]))
    assert dict(values(staged_df.groupBy("building_id").sum("kwh"))) == {
        "7": 300,
        "8": 600,
    }


def test_staging_is_independent_of_column_order(spark):
    def stage_lines(lines):
        lines_df = make_input_df(spark, "meter_file_lines", make_file_lines(lines))
        return stage_meter_files(meter_files.from_numbered_lines(lines_df))

    assert_same_rows(
        stage_lines(["timestamp,A,B", "2016-01-01 00:00:00,1,2,99"]),
        stage_lines(["timestamp,B,A,C", "2016-01-01 00:00:00,2,1"]),
    )


def test_nan_is_kept_when_all_other_values_in_file_are_negative(spark, tmp_path):
    rows = [reading("2016-01-01 00:00", kwh) for kwh in (-999.0, math.nan)]
    readings_df = read_table(
        spark, write_tables(tmp_path, {"meter_readings": rows}), "meter_readings"
    )
    assert buildings.valid_readings(readings_df).count() == 1


def test_equal_totals_tie_despite_floating_point_error(spark):
    rows = [reading("2016-01-01 00:00", kwh, "B") for kwh in (0.1, 0.2)]
    rows += [
        reading("2016-01-01 00:00", 0.3, "A"),
        reading("2016-01-01 00:00", 5.0, "C"),
    ]
    top_df = reports.top_buildings(make_readings_df(spark, rows), n=2)
    assert values(top_df, "building_id") == [("C",), ("A",)]


def test_site_reports_are_sorted_and_support_filters(spark):
    usage = [
        ("A", "electricity", 1),
        ("A", "gas", 3),
        ("A", "water", 6),
        ("B", "electricity", 9),
    ]
    rows = [
        reading("2016-01-01 00:00", float(kwh), building_id, meter_type)
        for building_id, meter_type, kwh in usage
    ]
    monthly_df = buildings.meter_months(
        make_readings_df(spark, [*rows, reading("2016-01-01", 0.0, "X")])
    )
    metadata_df = make_input_df(
        spark,
        "building_metadata",
        [make_building("A"), make_building("B", site="South")],
    )

    ranking_df = reports.site_eui_ranking(monthly_df, metadata_df)
    assert values(ranking_df) == [("South", 0.009), ("North", 0.001), (None, None)]
    mix_df = reports.meter_mix(
        monthly_df, metadata_df, meter_types=["electricity", "gas"]
    )
    assert values(mix_df, "site_id", "pct_of_site_total") == [
        ("North", 75),
        ("North", 25),
        ("South", 100),
        (None, None),
    ]
    site_monthly_df = buildings.site_monthly_metrics(monthly_df, metadata_df)
    assert values(
        reports.site_monthly_trend(site_monthly_df, site_id="South"), "total_kwh"
    ) == [(9,)]


def test_site_peak_uses_latest_deduplicated_readings(spark):
    rows = [
        reading("2016-01-01 08:00", 99.0, "A"),
        reading("2016-01-01 08:00", 6.0, "A", received="2016-02-01"),
        *[reading("2016-01-01 08:00", 1.0, "B")] * 2,
        reading("2016-01-01 09:00", 7.0, "B"),
    ]
    metadata_df = make_input_df(
        spark, "building_metadata", [make_building("A"), make_building("B")]
    )
    peaks_df = reports.site_peak_demand(make_readings_df(spark, rows), metadata_df)
    assert values(peaks_df) == [
        ("North", 2016, 1, parse_timestamp("2016-01-01 08:00"), 7, 13, 1)
    ]


@pytest.mark.parametrize(("bump", "spikes"), [(1e-7, 0), (1e-3, 1)])
def test_spike_detection_ignores_negligible_variance(spark, bump, spikes):
    rows = [
        reading(f"2016-01-{day:02}", 5.0 + bump * (day == 9)) for day in range(1, 21)
    ]
    assert (
        diagnostics.consumption_spikes(make_readings_df(spark, rows)).count() == spikes
    )


def test_outages_span_day_boundaries_and_dst_changes(spark):
    timestamps = [
        "2016-03-26 22:00",
        "2016-03-26 23:30",
        "2016-03-27 04:00",
        "2016-03-27 06:00",
    ]
    rows = [reading(ts, 1.0) for ts in timestamps] + [
        reading("2016-03-27 05:00", -999.0)
    ]
    gaps_df = diagnostics.meter_outages(make_readings_df(spark, rows * 2)).orderBy(
        "gap_start"
    )
    assert values(gaps_df, "gap_start", "gap_end", "missing_hours") == [
        (parse_timestamp("2016-03-27 00:00"), parse_timestamp("2016-03-27 03:00"), 4),
        (parse_timestamp("2016-03-27 05:00"), parse_timestamp("2016-03-27 05:00"), 1),
    ]


def test_stuck_run_ends_when_value_changes(spark):
    rows = [
        reading(f"2016-01-0{day} {hour:02}:00", kwh)
        for day, kwh in enumerate([4.0, 4.0, 5.0, 0.0, 4.0], start=1)
        for hour in range(24)
    ]
    runs_df = diagnostics.stuck_meter_runs(
        make_readings_df(spark, [*rows, reading("2016-01-03", 6.0)])
    )
    assert sorted(values(runs_df, "start_ts", "end_ts", "stuck_hours")) == [
        (parse_timestamp("2016-01-01 00:00"), parse_timestamp("2016-01-02 23:00"), 48),
        (parse_timestamp("2016-01-03 01:00"), parse_timestamp("2016-01-03 23:00"), 23),
        (parse_timestamp("2016-01-05 00:00"), parse_timestamp("2016-01-05 23:00"), 24),
    ]


def test_stuck_run_spans_midnight_and_ends_at_missing_hour(spark):
    hours = [*range(20), *range(21, 32)]
    rows = [
        reading(parse_timestamp("2016-03-26 14:00") + timedelta(hours=n), 4.0)
        for n in hours
    ]
    assert values(diagnostics.stuck_meter_runs(make_readings_df(spark, rows * 2))) == [
        (
            "A",
            "electricity",
            4,
            parse_timestamp("2016-03-26 14:00"),
            parse_timestamp("2016-03-27 09:00"),
            20,
        )
    ]


def test_repeated_header_line_is_treated_as_data(spark, tmp_path):
    lines = ["timestamp,7", "2016-01-01 00:00:00,1", "timestamp,7", "", "timestamp,7"]
    (tmp_path / "gas_cleaned.csv").write_text("\n".join(lines))
    files = meter_files.read_meter_files(spark, [str(tmp_path)])
    staged_df = stage_meter_files(files).orderBy("kwh")
    assert values(staged_df, "ts", "kwh") == [
        (parse_timestamp("2016-01-01"), 1),
        (None, 7),
        (None, 7),
    ]
    assert values(files.listing, "data_lines") == [(4,)]


def test_profile_is_exact_regardless_of_column_groups(spark):
    df = spark.createDataFrame(
        [(9, "", 0.5, None), (10, "a", None, None), (9, None, -2.0, None)],
        "n int, value string, amount double, flag boolean",
    )
    assert sorted(values(profile_table(df))) == [
        ("amount", "double", 3, 1, None, -2, 0.5, None, None),
        ("flag", "boolean", 3, 3, 0, None, None, None, None),
        ("n", "int", 3, 0, 2, 9, 10, None, None),
        ("value", "string", 3, 1, 2, None, None, "", "a"),
    ]
    assert_same_rows(profile_table(df, [["n", "value"]]), profile_table(df))
    assert profile_table(df.select("amount")).first().null_count == 1
