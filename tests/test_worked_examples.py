"""Tests for saved queries against hand-calculated results, covering nulls, ties and boundaries."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from meterlake.plans import reporting
from meterlake.queries import buildings, goals, household, layers, maintenance
from tests.builders import (
    parse_timestamp,
    make_building,
    make_file_lines,
    minute,
    reading,
    make_ticket,
    values,
    write_tables,
)

# 6 January 2017 was a Friday.
METER_READINGS = [
    reading("2017-01-06 07:00", 1.0),
    *[reading("2017-01-06 08:00", 2.0)] * 2,
    reading("2017-01-06 17:00", 4.0),
    reading("2017-01-06 18:00", 0.0),
    reading("2017-01-07 08:00", 8.0),
    reading("2017-03-01 08:00", 16.0, "No area"),
    reading("2017-03-01 08:00", 32.0, "a"),
    reading("2017-01-06 08:00", 64.0, meter="gas"),
    reading("2017-01-06 09:00", -999.0),
    reading("2017-01-06 10:00", None),
    reading(None, 128.0),
]
BUILDING_METADATA = [
    make_building("A", sqft=100.0),
    make_building("No area", sqft=0.0, site=None, usage=None),
]


def make_kitchen_reading(timestamp, kwh, **overrides):
    """Build a minute reading with all of its consumption on the kitchen submeter."""
    return minute(timestamp, **{"kw": 0, "submeters": (1000 * kwh, 0, 0), **overrides})


def make_incomplete_reading(timestamp):
    """Build a minute reading with 1 kWh in the kitchen and null laundry, so its total is null."""
    return minute(timestamp, submeters=(1000, None, 0))


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, *columns, **tables):
        df = query(spark, write_tables(tmp_path, tables))
        return values(df.orderBy(*(columns or df.columns)), *columns)

    return run_query


@pytest.fixture
def of_the_feed(result):
    return lambda *args: result(
        *args, meter_readings=METER_READINGS, building_metadata=BUILDING_METADATA
    )


def test_weeks_start_on_monday_across_year_boundary(result):
    rows = [
        make_kitchen_reading("2007-12-30 23:59", 1),
        make_kitchen_reading("2007-12-31 06:00", 2, volts=220),
    ]
    rows += [make_kitchen_reading("2008-01-06 22:00", 2, volts=240)] * 2 + [
        make_incomplete_reading("2008-01-07")
    ]
    columns = "week_start total_consumption_kwh kitchen_kwh avg_voltage days_with_data".split()
    assert result(
        household.household_metric_weekly, *columns, household_readings=rows
    ) == [
        (date(2007, 12, 24), 1, 1, 230, 1),
        (date(2007, 12, 31), 6, 6, 230, 2),
        (date(2008, 1, 7), None, 1, 230, 1),
    ]


def test_most_expensive_periods_breaks_ties_by_earliest_date(result):
    rows = [make_kitchen_reading(f"2007-01-{day:02}", 1) for day in range(1, 12)]
    rows += [
        make_kitchen_reading("2007-02-01", 11),
        make_incomplete_reading("2007-03-01"),
    ]
    assert result(household.most_expensive_periods, household_readings=rows) == [
        (1, "day", 1, date(2007, 2, 1), approx(1.98), 11),
        *((1, "day", day + 1, date(2007, 1, day), 0.18, 1) for day in range(1, 10)),
        (1, "month", 1, date(2007, 1, 1), approx(1.98), 11),
    ]


def test_yearly_cost_is_computed_before_rounding(result):
    rows = [
        make_kitchen_reading("2007-01-01", 2.5),
        make_incomplete_reading("2007-12-31 23:59"),
        make_incomplete_reading("2008-01-01"),
    ]
    assert result(household.yearly_totals, household_readings=rows) == [
        (1, 2007, 3, 0.45, 2),
        (1, 2008, None, None, 1),
    ]


def test_weekday_vs_weekend_weights_days_by_hour_count(result):
    rows = [
        make_kitchen_reading("2007-01-04 08:00", 1),
        make_kitchen_reading("2007-01-04 09:00", 1),
        make_kitchen_reading("2007-01-05", 6),
    ]
    rows += [
        make_incomplete_reading("2007-01-06"),
        make_kitchen_reading("2007-01-07", 3),
    ]
    assert result(household.weekday_vs_weekend, household_readings=rows) == [
        (1, "Weekday", 3.33, 3.33, 0, 3),
        (1, "Weekend", 3, 2, 0, 2),
    ]


def test_hourly_metrics_keep_duplicates_zeros_and_unmatched_buildings(of_the_feed):
    columns = "kwh site_id kwh_per_sqft season is_business_hours".split()
    assert of_the_feed(buildings.metric_building_hourly, *columns) == [
        (0, "North", 0, "Winter", False),
        (1, "North", 0.01, "Winter", False),
        *[(2, "North", 0.02, "Winter", True)] * 2,
        (4, "North", 0.04, "Winter", True),
        (8, "North", 0.08, "Winter", False),
        (16, None, None, "Spring", True),
        (32, None, None, "Spring", True),
        (64, "North", 0.64, "Winter", True),
    ]


def test_daily_metrics_count_duplicates_as_separate_hours(of_the_feed):
    columns = "total_kwh hours_with_data avg_hourly_kwh peak_hourly_kwh sqft daily_kwh_per_sqft"
    assert of_the_feed(
        buildings.metric_building_daily, *columns.split(), "weekday_type"
    ) == [
        (8, 1, 8, 8, 100, 0.08, "Weekend"),
        (9, 5, 1.8, 4, 100, 0.09, "Weekday"),
        (16, 1, 16, 16, 0, None, "Weekday"),
        (32, 1, 32, 32, None, None, "Weekday"),
        (64, 1, 64, 64, 100, 0.64, "Weekday"),
    ]


def test_hourly_profile_keeps_null_usage_and_drops_unmatched_buildings(of_the_feed):
    assert of_the_feed(buildings.building_hourly_profile) == [
        (7, "Office", 1, 1),
        (8, None, 16, 1),
        (8, "Office", 4, 3),
        (17, "Office", 4, 1),
        (18, "Office", 0, 1),
    ]


def test_weekday_load_weights_building_days_equally(of_the_feed):
    expected = [("Weekday", approx(16.6)), ("Weekend", 8)]
    assert of_the_feed(buildings.building_weekday_load) == expected


def test_business_hours_are_8am_to_6pm_on_weekdays(of_the_feed):
    assert of_the_feed(buildings.business_hours_split) == [
        (None, None, True, 48, 24, 2),
        ("North", "Office", False, 9, 3, 3),
        ("North", "Office", True, 8, 8 / 3, 3),
    ]


def test_consumption_totals_match_across_dimensions(of_the_feed):
    assert of_the_feed(buildings.building_consumption_by) == [
        ("primaryspaceusage", None, 48, 2, 24),
        ("primaryspaceusage", "Office", 17, 2, 8.5),
        ("season", "Spring", 48, 2, 24),
        ("season", "Winter", 17, 2, 8.5),
        ("site_id", None, 48, 2, 24),
        ("site_id", "North", 17, 2, 8.5),
    ]


def test_eui_ranking_always_annualizes_over_two_years_and_breaks_ties_by_id(result):
    building_ids = [f"B{i:02}" for i in range(21)]
    readings = [
        reading("2010-01-01", 8.0, building_id)
        for building_id in [*building_ids, "No area", "Unlisted"]
    ]
    metadata = [
        *BUILDING_METADATA,
        *(make_building(building_id, sqft=2.0) for building_id in building_ids),
    ]
    ranking = result(
        buildings.building_eui_ranking,
        meter_readings=readings,
        building_metadata=metadata,
    )
    assert ranking == [
        (building_id, "North", "Office", 2, 8, 4, 2)
        for building_id in building_ids[:20]
    ]


def test_top_buildings_ranks_large_totals_without_precision_loss(spark, tmp_path):
    readings = [
        reading("2017-01-01", 1e12 + 1, "A"),
        reading("2017-01-01", 1e12 + 4, "B"),
    ]
    top_df = buildings.top_buildings(
        spark, write_tables(tmp_path, {"meter_readings": readings}), n=1
    )
    assert values(top_df) == [("B", 1e12 + 4)]


def test_year_over_year_compares_only_consecutive_years(result):
    kwh_by_year = {2014: 0.0, 2015: 4.0, 2016: 5.0, 2018: 9.0}
    readings = [reading(f"{year}-02-01", kwh) for year, kwh in kwh_by_year.items()]
    columns = "year site_id prior_kwh change_kwh change_pct".split()
    assert result(buildings.site_year_over_year, *columns, meter_readings=readings) == [
        (2014, None, None, None, None),
        (2015, None, 0, 4, None),
        (2016, None, 4, 1, 25),
        (2018, None, None, None, None),
    ]


def test_setback_candidate_requires_night_load_above_80_percent(result):
    loads_by_building = {
        "above": (4.5, 5.0),
        "at": (4.0, 5.0),
        "idle": (1.0, 0.0),
        "broken": (math.inf, 5.0),
    }
    readings = []
    for building_id, (night_kwh, day_kwh) in loads_by_building.items():
        readings += [
            reading(f"2017-01-07 {hour}:00", night_kwh, building_id)
            for hour in ("05", "22")
        ]
        readings += [
            reading(f"2017-01-07 {hour}:00", 99.0, building_id)
            for hour in ("06", "12", "21")
        ]
        readings += [reading("2017-01-06 17:00", day_kwh, building_id)]
    assert result(buildings.overnight_setback_candidates, meter_readings=readings) == [
        ("above", None, None, 4.5, 5, 0.9, True),
        ("at", None, None, 4, 5, 0.8, False),
    ]


def test_chiller_tickets_are_left_joined_to_monthly_consumption(result):
    tickets = [
        make_ticket("1", "2017-01-31", description="Two CHILLERs"),
        make_ticket("2", "2017-02-01", description="chiller"),
        make_ticket("3", "soon", description="chiller"),
        make_ticket("4", resolution_notes="chiller"),
    ]
    query = maintenance.work_order_month_consumption
    assert result(query, meter_readings=METER_READINGS, work_orders=tickets) == [
        ("1", "A", date(2017, 1, 31), 17, 2),
        ("2", "A", date(2017, 2, 1), None, 0),
        ("3", "A", None, None, 0),
    ]


def test_building_quality_checks_each_count_at_their_own_grain(result):
    # Synthetic file with 25 rows for the same hour.
    lines = make_file_lines(["timestamp,A", *["2017-01-01 00:00:00,inf"] * 25])
    tables = {
        "meter_readings": METER_READINGS,
        "building_metadata": BUILDING_METADATA,
        "meter_file_lines": lines,
    }
    check_results = result(layers.buildings_layer_checks, **tables)
    expected_feed_and_file_counts = {
        "area_positive": [(2, 1), (1, 0)],
        "building_listed": [(3, 1), (1, 0)],
        "day_length": [(5, 0), (1, 1)],
        "finite_kwh": [(10, 0), (25, 25)],
        "meter_flagged": [(3, 3), (1, 1)],
        "ts_present": [(10, 1), (25, 0)],
        "unique_reading": [(8, 1), (1, 1)],
    }
    for check, expected in expected_feed_and_file_counts.items():
        assert [row[2:] for row in check_results if row[1] == check] == expected


def test_month_is_restated_by_readings_received_after_first_monday(result):
    readings = [
        reading("2017-07-01", 2.0, received="2017-08-07 23:59"),
        reading("2017-07-01", 3.0, received="2017-08-08"),
        reading("2017-07-02", 5.0, received="2017-08-08"),
        reading("2017-08-01", 7.0, received="2017-09-05"),
        reading("2017-07-01", 9.0, "Unlisted"),
    ]
    tables = {
        "meter_readings": readings * 2,
        "building_metadata": [make_building("A", sqft=365.0)],
    }
    assert result(goals.monthly_eui_restatement, **tables) == [
        ("North", 2017, 7, date(2017, 8, 7), 2, 8, 2, 4, 1, 1),
        ("North", 2017, 8, date(2017, 9, 4), None, 7, None, 7, 1, 0),
    ]


def test_short_gaps_are_interpolated_and_long_gaps_require_a_week_on_each_side(
    spark, tmp_path, store
):
    def get_timestamp(hour_offset):
        return parse_timestamp("2017-01-02") + timedelta(hours=hour_offset)

    hours_per_week = 168
    kwh_by_hour = {0: 3.0, 3: 9.0, 7: 1.0, 6 * hours_per_week: 5.0}
    readings = [
        reading(get_timestamp(hour_offset), kwh)
        for hour_offset, kwh in kwh_by_hour.items()
    ]
    readings += [
        reading(get_timestamp(0.5), 99.0, received="2017-01-01"),
        reading(get_timestamp(1), math.inf),
    ]
    input_dir = write_tables(tmp_path, {"meter_readings": readings})
    filled_df = buildings.meter_gap_fill(spark, input_dir, store).orderBy("ts")
    assert values(filled_df, "ts", "kwh", "origin") == [
        (get_timestamp(0), 3, "measured"),
        (get_timestamp(1), 5, "interpolated"),
        (get_timestamp(2), 7, "interpolated"),
        (get_timestamp(3), 9, "measured"),
        (get_timestamp(7), 1, "measured"),
        *((get_timestamp(weeks * hours_per_week), 4, "profile") for weeks in (2, 3, 4)),
        (get_timestamp(6 * hours_per_week), 5, "measured"),
    ]
    assert values(store.read(reporting.FILLED_HOURS_TABLE)) == [
        ("A", "electricity", 4, 5, 1000)
    ]
