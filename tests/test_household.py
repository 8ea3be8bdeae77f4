"""Tests for the household layer and its reports against hand-calculated values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from meterlake.operators import household_reports as reports
from meterlake.operators.metric_slices import metric_slice
from meterlake.operators.quality import household_completeness
from meterlake.plans.household_layer import (
    build_household_layer,
    republish_with_rules,
    check_household_layer,
    define_household_layer,
    open_household_layer,
    stock_reports,
)
from meterlake.plans.layer import Layer, LayerNotBuiltError
from meterlake.rules import Rules
from tests.builders import make_input_df, minute, values
from tests.sample_files import MINUTE_READINGS_CSV


def build_layer_from_text(spark, base_dir, text=MINUTE_READINGS_CSV):
    (base_dir / "minutes.txt").write_text(text)
    return build_household_layer(
        spark, str(base_dir / "minutes.txt"), str(base_dir / "layer")
    )


def make_household_layer(spark, rows):
    return define_household_layer(make_input_df(spark, "household_readings", rows))


def column(df, name):
    return [value for (value,) in values(df, name)]


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    return build_layer_from_text(spark, tmp_path_factory.mktemp("household"))


def test_every_input_row_is_staged_or_rejected(layer):
    assert layer.row_counts == {"stg_readings": 8, "rejected_readings": 2}
    assert sorted(
        values(layer["rejected_readings"], "reading_time", "reject_reason")
    ) == [
        ("14:01:00", "missing_active_power"),
        ("14:02:00", "invalid_timestamp"),
    ]


def test_unmetered_energy_is_non_negative_remainder(layer):
    unmetered = column(
        layer["stg_readings"].orderBy("reading_ts"), "sub_metering_unmetered_wh"
    )
    assert unmetered == approx([0, 0, 14, 14, 4 / 3, 4 / 3, 0, 8])


def test_time_dimension_labels_each_observed_hour(layer):
    time_df = layer["dim_time"].orderBy("date_day", "hour_of_day")
    assert values(time_df, "hour_of_day", "peak_period", "season", "weekday_type") == [
        (2, "Off-Peak", "Winter", "Weekday"),
        (8, "Peak", "Winter", "Weekday"),
        (10, "Peak", "Winter", "Weekend"),
        (6, "Peak", "Winter", "Weekend"),
        (14, "Peak", "Summer", "Weekend"),
    ]


def test_hourly_metrics(layer):
    hour = layer["metric_hourly"].filter("hour_of_day = 8").first()
    assert (hour.kitchen_wh, hour.readings_count, hour.avg_voltage) == (36, 2, 232.5)
    assert (hour.total_consumption_wh, hour.estimated_cost_eur) == approx((100, 0.018))


def test_daily_metrics(layer):
    daily_df = (
        layer["metric_daily"].orderBy("date_day").drop("household_id", "date_day")
    )
    assert values(daily_df) == [
        approx((0.036, 0.002, 0.068, 0.028, 0.134, 0.02412, 0.1, 0.034, 231.5, 13, 4)),
        approx((0.02, 0.01, 0.034, 0.008 / 3, 1 / 15, 0.012, 1 / 15, 0, 228.5, 9, 2)),
        approx((0, 0, 0.017, 0, 0.017, 0.00306, 0.017, 0, 215, 4.4, 1)),
        approx((0.005, 0.002, 0.01, 0.008, 0.025, 0.0045, 0.025, 0, 235, 6.5, 1)),
    ]


def test_monthly_metrics(layer):
    january, july = layer["metric_monthly"].orderBy("month_start").collect()
    assert (january.month_name, january.days_with_data, july.days_with_data) == (
        "January",
        3,
        1,
    )
    assert (january.estimated_cost_eur, january.avg_voltage) == approx((0.03918, 225))


def test_metric_slice_averages_voltage_over_readings_not_days(layer):
    monthly_df = metric_slice(layer["stg_readings"], ["month_name"], ["avg_voltage"])
    assert dict(values(monthly_df)) == approx({"January": 1598 / 7, "July": 235})


def test_metric_slice_rejects_unknown_metrics_and_dimensions(layer):
    with pytest.raises(ValueError, match="Unknown dimension 'colour'"):
        metric_slice(layer["stg_readings"], ["colour"])
    with pytest.raises(ValueError, match="Unknown metric 'profit'"):
        metric_slice(layer["stg_readings"], ["year"], ["profit"])


@pytest.mark.parametrize(("weighting", "sampled"), [("hour", [4, 1]), ("day", [3, 1])])
def test_seasonal_comparison_weights_by_hour_or_day(layer, weighting, sampled):
    seasonal_df = reports.seasonal_comparison(
        layer["metric_hourly"], weighting=weighting
    )
    assert values(seasonal_df, "season", "days_sampled") == list(
        zip(["Winter", "Summer"], sampled)
    )


def test_cost_breakdown_sorts_by_month_and_filters_by_year(layer):
    monthly_df = layer["metric_monthly"]
    assert column(reports.monthly_cost_breakdown(monthly_df, 2007), "month_name") == [
        "January",
        "July",
    ]
    assert reports.monthly_cost_breakdown(monthly_df, 2008).isEmpty()


def test_null_submeter_excludes_hour_from_total_but_not_other_submeters(spark):
    rows = [
        minute("2007-01-01 08:00", submeters=(None, 2, 3)),
        minute("2007-01-01 23:00"),
    ]
    day = make_household_layer(spark, rows)["metric_daily"].first()
    assert (day.laundry_kwh, day.total_consumption_kwh, day.peak_kwh) == approx(
        (0.004, 0.02, 0)
    )


def test_top_days_break_ties_by_date_and_sort_nulls_last(spark):
    rows = [minute("2007-01-01 08:00", submeters=(None, 2, 3))]
    rows += [
        minute(f"2007-01-0{day} 08:00", kw) for day, kw in [(2, 1.2), (3, 6), (4, 1.2)]
    ]
    daily_df = make_household_layer(spark, rows)["metric_daily"]
    assert [
        d.day for d in column(reports.high_consumption_days(daily_df), "date_day")
    ] == [3, 2, 4, 1]
    assert [
        d.day for d in column(reports.top_consumption_days(daily_df, 2), "date_day")
    ] == [3, 2]


def test_voltage_range_is_inclusive_and_limit_keeps_lowest_voltages(spark):
    volts = [250, 240, 220, 219.9, 210]
    rows = [
        minute(f"2007-01-0{day} 08:00", volts=v) for day, v in enumerate(volts, start=1)
    ]
    daily_df = make_household_layer(spark, rows)["metric_daily"]
    assert column(reports.voltage_anomaly_days(daily_df, n=None), "avg_voltage") == [
        210,
        219.9,
        250,
    ]
    assert column(reports.voltage_anomaly_days(daily_df, n=2), "avg_voltage") == [
        210,
        219.9,
    ]


def test_high_usage_threshold_is_exclusive(spark):
    rows = [minute("2007-01-01 08:00", kw=1.0)] * 1800 + [
        minute("2007-01-02 08:00", kw=1801)
    ]
    flags_df = reports.high_usage_flag(
        make_household_layer(spark, rows)["metric_daily"]
    ).orderBy("date_day")
    assert column(flags_df, "is_high_usage") == [False, True]


def test_day_is_complete_at_90_percent_coverage(spark):
    rows = [minute("2007-01-01")] * 1295 + [minute("2007-01-02")] * 1296
    daily_df = household_completeness(
        make_household_layer(spark, rows)["stg_readings"]
    ).orderBy("date")
    assert column(daily_df, "is_complete") == [False, True]


def test_quality_checks_detect_corrupted_layer(layer):
    daily_df = layer["metric_daily"].withColumns(
        {"peak_kwh": F.lit(None).cast("double"), "estimated_cost_eur": F.lit(9.0)}
    )
    corrupted_layer = Layer("household", {**layer.relations, "metric_daily": daily_df})
    failed_checks_df = check_household_layer(corrupted_layer).filter("violations > 0")
    assert sorted(values(failed_checks_df)) == [
        ("cost_tariff", 4, 4),
        ("month_sum", 2, 2),
        ("peak_split", 4, 4),
        ("row_accepted", 10, 2),
    ]


def test_rebuild_overwrites_rows_and_missing_input_preserves_layer(spark, tmp_path):
    build_layer_from_text(spark, tmp_path)
    build_layer_from_text(
        spark, tmp_path, "".join(MINUTE_READINGS_CSV.splitlines(keepends=True)[:3])
    )
    assert spark.table("household_stg_readings").count() == 2
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        build_household_layer(
            spark, str(tmp_path / "absent.txt"), str(tmp_path / "layer")
        )
    assert (
        open_household_layer(spark, str(tmp_path / "layer"))["stg_readings"].count()
        == 2
    )


def test_republish_applies_rules_to_all_views_and_persists_them(spark, tmp_path):
    build_layer_from_text(spark, tmp_path)
    location = str(tmp_path / "layer")
    rules = Rules(0.5, peak_first_hour=0, peak_last_hour=5)
    january = republish_with_rules(spark, location, rules).first()
    assert (january.old_cost_eur, january.new_peak_kwh) == approx((0.03918, 0.034))
    assert spark.table("household_dim_time").filter("peak_period = 'Peak'").count() == 1
    for grain in ("hourly", "daily", "weekly", "monthly"):
        costs = column(spark.table(f"household_metric_{grain}"), "estimated_cost_eur")
        assert sum(costs) == approx(0.5 * (0.176 + 1 / 15))
    assert open_household_layer(spark, location).rules == rules


def test_stock_reports_are_sorted_and_read_only(spark, tmp_path):
    with pytest.raises(LayerNotBuiltError, match="household layer has not been built"):
        stock_reports(spark, str(tmp_path / "layer"))
    build_layer_from_text(spark, tmp_path)
    files_before = sorted(tmp_path.rglob("*"))
    tables = stock_reports(spark, str(tmp_path / "layer"))
    assert [table.count() for table in tables.values()] == [2, 2, 2, 5, 4, 1, 1]
    assert column(tables["hourly_cost_profile"], "hour_of_day") == [2, 6, 8, 10, 14]
    assert column(tables["top_consumption_days"], "date_day")[0] == date(2007, 1, 1)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_power_factor_is_computed_from_monthly_energy_totals(spark):
    powers = [(3, "1"), (1, "-2"), (0, "0"), (50, "?"), (-1, "9")]
    rows = [
        minute("2007-01-31 23:59", kw, global_reactive_power=kvar)
        for kw, kvar in powers
    ]
    monthly_df = reports.power_factor(make_household_layer(spark, rows)["stg_readings"])
    assert values(
        monthly_df, "month_start", "readings_count", "poor_readings", "power_factor"
    ) == [(date(2007, 1, 1), 3, 1, approx(0.8))]
