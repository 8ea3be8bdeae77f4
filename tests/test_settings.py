"""Tests for parsing saved query settings and overriding their defaults."""

from datetime import date

import pytest

from meterlake.queries.catalog import load_expected_sql, get_saved_queries
from meterlake.queries.settings import (
    format_default_settings,
    parse_settings,
    get_query_settings,
)
from tests.comparison import assert_matches_sql, connect_duckdb

QUERIES = get_saved_queries()


def test_default_settings_round_trip_through_strings():
    for query in QUERIES.values():
        defaults = {
            name: setting.default for name, setting in get_query_settings(query).items()
        }
        assert parse_settings(query, format_default_settings(query)) == defaults


def test_values_are_parsed_to_setting_type():
    assert parse_settings(QUERIES["voltage_anomaly_days"], ["n=3"]) == {"n": 3}
    assert parse_settings(QUERIES["voltage_anomaly_days"], ["n="]) == {"n": None}
    assert parse_settings(QUERIES["search_work_orders"], ["term=a=b,c"]) == {
        "term": "a=b,c"
    }
    leap_day_settings = parse_settings(
        QUERIES["next_day_load_forecast"], ["day=2020-02-29"]
    )
    assert leap_day_settings == {"day": date(2020, 2, 29)}


@pytest.mark.parametrize(
    ("name", "assignment", "default_sql", "changed_sql"),
    [
        ("top_buildings", "meter_type=steam", "'electricity'", "'steam'"),
        ("maintenance_impact", "meter_type=steam", "'electricity'", "'steam'"),
        ("search_work_orders", "term=valve", "chiller", "valve"),
        ("open_work_orders", "priorities=Low", "'High', 'Critical'", "'Low'"),
        ("overdue_work_orders", "as_of=2017-04-20", "2018-03-01", "2017-04-20"),
        ("urgent_hvac_progress", "deadline=2016-04-01", "2017-06-30", "2016-04-01"),
        ("next_day_load_forecast", "day=2017-04-03", "2018-01-01", "2017-04-03"),
    ],
)
def test_setting_override_matches_equivalent_sql(
    spark, odd_dir, name, assignment, default_sql, changed_sql
):
    query = QUERIES[name]
    expected_sql = load_expected_sql(name)
    assert default_sql in expected_sql
    result_df = query(spark, odd_dir, **parse_settings(query, [assignment]))
    assert_matches_sql(
        result_df,
        connect_duckdb(odd_dir),
        expected_sql.replace(default_sql, changed_sql),
    )


def test_recommend_measures_filters_by_site(spark, odd_dir):
    connection = connect_duckdb(odd_dir)
    connection.execute("""DELETE FROM meter_readings WHERE building_id NOT IN (
            SELECT building_id FROM building_metadata WHERE site_id = 'North')""")
    result_df = QUERIES["recommend_measures"](spark, odd_dir, site_id="North")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, connection, load_expected_sql("recommend_measures"))
