"""Boundary-value tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.functions import dates, energy, numeric, parsing, text
from meterlake.rules import Rules
from tests.builders import parse_timestamp


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, data_type="string"):
        df = spark.createDataFrame([(case,) for case in cases], f"value {data_type}")
        results = [row[0] for row in df.select(expression(F.col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_parse_decimal_is_strict(check):
    valid_cases = {" 1.5 ": 1.5, "+2": 2.0, "-.5": -0.5, "3.": 3.0, "1E2": 100.0}
    invalid_inputs = [
        None,
        "",
        "?",
        "1,5",
        "1.5d",
        "0x1p3",
        "NaN",
        "inf",
        "1 2",
        "\t1",
        "1\n",
        "e",
    ]
    check(parsing.parse_decimal, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_double_accepts_infinity_and_nan(check):
    cases = {
        "nAn": "NaN",
        " INF ": "Infinity",
        "-infinity": "-Infinity",
        "infinite": None,
    }
    check(lambda value: parsing.parse_double(value).cast("string"), cases)


def test_parse_whole_number_rounds_half_to_even(check):
    cases = {
        "1974.0": 1974,
        "2.5": 2,
        "3.5": 4,
        "2.7": 3,
        "1e10": None,
        "c. 1920": None,
    }
    check(parsing.parse_whole_number, cases)


def test_parse_yes_no_returns_boolean_or_null(check):
    check(
        parsing.parse_yes_no,
        {"Yes": True, " yES ": True, "no": False, "": None, "y": None},
    )


def test_parse_iso_date_rejects_invalid_and_malformed_dates(check):
    invalid_inputs = [
        "2017-02-29",
        "2016",
        "2016-2-9",
        "2016-02-29 00:00:00",
        "0000-01-01",
    ]
    check(
        parsing.parse_iso_date,
        {" 2016-02-29 ": date(2016, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_day_first_timestamp_ignores_dst(check):
    def parse(date_time):
        return parsing.parse_day_first_timestamp(
            F.split(date_time, ";")[0], F.split(date_time, ";")[1]
        )

    valid_cases = {
        "25/3/2007;2:30:00": parse_timestamp("2007-03-25 02:30"),
        " 01/02/2007 ; 23:59:59": parse_timestamp("2007-02-01 23:59:59"),
    }
    invalid_inputs = [
        "29/2/2007;1:00:00",
        "1/1/07;1:00:00",
        "1/1/2007;24:00:00",
        "1/1/2007;1:0:00",
    ]
    check(parse, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_peak_hour_bounds_are_inclusive(check):
    check(
        dates.peak_period, {5: "Off-Peak", 6: "Peak", 21: "Peak", 22: "Off-Peak"}, "int"
    )


def test_business_hours_end_at_6pm_and_exclude_weekends(check):
    friday_cases = {"07:59": False, "08:00": True, "17:59": True, "18:00": False}
    cases = {
        parse_timestamp(f"2016-01-15 {time}"): expected
        for time, expected in friday_cases.items()
    }
    cases.update({parse_timestamp("2016-01-16 12:00"): False, None: False})
    check(dates.is_business_hours, cases, "timestamp_ntz")


def test_season_is_derived_from_month(check):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    check(
        dates.season,
        {date(2016, month, 1): season for month, season in enumerate(seasons, start=1)},
        "date",
    )


def test_weekday_numbering_starts_on_sunday(check):
    check(dates.weekday_number, {date(2007, 1, 7): 0, date(2007, 1, 6): 6}, "date")
    check(
        dates.weekday_name,
        {date(2007, 1, 7): "Sunday", date(2007, 1, 3): "Wednesday"},
        "date",
    )


def test_energy_intensity_requires_positive_area(check):
    cases = {4.0: 2.5, 0.0: None, -4.0: None, None: None}
    check(lambda sqft: energy.energy_intensity(F.lit(10.0), sqft), cases, "double")


def test_round_half_up_tolerates_floating_point_error(check):
    just_below_midpoint = math.nextafter(2.675, 0)
    cases = {
        1.005: 1.01,
        just_below_midpoint: 2.68,
        1.00499999: 1.0,
        math.inf: math.inf,
        None: None,
    }
    check(lambda value: numeric.round_half_up(value, 2), cases, "double")


def test_round_half_up_preserves_precision_of_large_values(check):
    cases = {
        100000000.4996: 100000000,
        1234567890123.4: 1234567890123,
        1e12 + 0.5: 1e12 + 1,
    }
    check(
        lambda value: numeric.round_half_up(value, 0),
        {**cases, -2.5: -3, 0.0: 0},
        "double",
    )


def test_sort_keys_remove_floating_point_error_but_preserve_real_differences(check):
    unchanged_values = [
        0.0,
        1e12 + 1,
        1e12 + 4,
        100000000.4996,
        -1.5e-9,
        1e308,
        math.inf,
        None,
    ]
    inexact_cases = {0.1 + 0.2: 0.3, math.nextafter(1000, 0): 1000}
    check(
        numeric.settled,
        {**inexact_cases, **dict(zip(unchanged_values, unchanged_values))},
        "double",
    )
    check(
        lambda value: numeric.exceeds(value, 1e15),
        {1e15: False, 1e15 + 1: True},
        "double",
    )


def test_threshold_comparisons_ignore_floating_point_error(check):
    cases = {0.1 + 0.2: False, 0.3000001: True, math.inf: True, None: None}
    check(lambda value: numeric.exceeds(value, 0.3), cases, "double")
    check(
        lambda value: numeric.falls_below(value, 0.2),
        {1 - 0.8: False, 0.19: True},
        "double",
    )


def test_contains_term_matches_literally_and_ignores_only_ascii_case(check):
    cases = {"x\nA.K (É)": True, "abk (É)": False, "a.k (é)": False, "a.K (É)": False}
    check(lambda value: text.contains_term(value, "a.k (É)"), {**cases, None: False})


def test_distinct_words_lowercases_and_deduplicates(check):
    cases = {"Pump, PUMP;valve": ["pump", "valve"], "": [], None: []}
    check(lambda value: text.distinct_words(value, "[A-Za-z]+"), cases)


@pytest.mark.parametrize(
    "settings",
    [{"tariff_eur_per_kwh": -1}, {"peak_first_hour": 22}, {"business_last_hour": 24}],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
