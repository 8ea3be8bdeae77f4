"""Test the iterative baseline and level-shift analyses against naive reference implementations."""

from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate
from statistics import mean, stdev

import pytest
from pytest import approx

from meterlake.operators.baselines import (
    consumption_level_shifts,
    robust_daily_baseline,
)
from meterlake.queries import buildings
from meterlake.queries.catalog import expand_sql
from tests.builders import parse_timestamp, make_input_df, reading, values
from tests.comparison import connect_duckdb

HISTORIES_SQL = """
SELECT building_id, meter_type, list(date ORDER BY date), list(total ORDER BY date),
    list(average ORDER BY date)
FROM (
    SELECT building_id, meter_type, date, sum(kwh) AS total, avg(kwh) AS average
    FROM {{finite_feed}}
    GROUP BY ALL
)
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def histories(data_dir):
    with connect_duckdb(data_dir) as connection:
        return sorted(connection.sql(expand_sql(HISTORIES_SQL)).fetchall())


def reference_sigma_clip(totals):
    iterations = 0
    while len(totals) > 1 and (stddev := stdev(totals)) >= 1e-6:
        mean_total = mean(totals)
        inliers = [total for total in totals if abs(total - mean_total) <= 3 * stddev]
        if inliers == totals:
            return len(totals), iterations, mean_total, stddev
        totals, iterations = inliers, iterations + 1
    return len(totals), iterations, mean(totals), 0 if len(totals) > 1 else None


def reference_binary_segmentation(days, loads):
    """Run binary segmentation with exact fractions, choosing splits that minimise squared error."""
    count = len(loads)
    prefix_sums = [0, *accumulate(loads)]
    prefix_squares = [0, *accumulate(load * load for load in loads)]

    def squared_error(start, end):
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
        )

    if count >= 28:
        split = min(
            range(14, count - 13),
            key=lambda i: squared_error(0, i) + squared_error(i, count),
        )
        left_mean = mean(loads[:split])
        right_mean = mean(loads[split:])
        if abs(left_mean - right_mean) > Fraction(15, 100) * max(left_mean, right_mean):
            left_segments = reference_binary_segmentation(days[:split], loads[:split])
            return left_segments + reference_binary_segmentation(
                days[split:], loads[split:]
            )
    return [(days[0], days[-1], count, approx(float(mean(loads))))]


def make_daily_readings_df(spark, daily_kwh):
    start = parse_timestamp("2016-01-01")
    rows = [
        reading(start + timedelta(days=day), float(kwh))
        for day, kwh in enumerate(daily_kwh)
    ]
    return make_input_df(spark, "meter_readings", rows)


def test_baselines_match_reference_implementation(spark, data_dir, histories):
    baselines = sorted(values(buildings.robust_daily_baseline(spark, data_dir)))
    assert [(row[:3], row[3:]) for row in baselines] == [
        (
            (building_id, meter_type, len(totals)),
            approx(reference_sigma_clip(totals), rel=1e-9),
        )
        for building_id, meter_type, _, totals, _ in histories
    ]


def test_level_shifts_match_reference_implementation(spark, data_dir, histories):
    assert sorted(values(buildings.consumption_level_shifts(spark, data_dir))) == [
        (building_id, *segment)
        for building_id, meter_type, days, _, loads in histories
        if meter_type == "electricity"
        for segment in reference_binary_segmentation(
            days, [Fraction(f"{load:.12g}") for load in loads]
        )
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([7], (1, 0, 7, None)),
        ([7, 7], (2, 0, 7, 0)),
        ([7] * 20 + [50, 9000], (20, 2, 7, 0)),
    ],
)
def test_masked_outliers_are_removed_in_later_iterations(spark, amounts, expected):
    baseline_df = robust_daily_baseline(make_daily_readings_df(spark, amounts))
    assert tuple(baseline_df.first())[3:] == expected


@pytest.mark.parametrize(
    ("amounts", "start_days"),
    [
        ([100] * 14 + [85] * 14, [1]),
        ([100] * 14 + [84] * 14, [1, 15]),
        ([100] * 13 + [10] * 14, [1]),
        ([30] * 14 + [20] + [10] * 14, [1, 15]),
    ],
    ids=["shift at the limit", "shift over the limit", "too short", "tie"],
)
def test_change_point_detection_boundary_cases(spark, amounts, start_days):
    start_dates = sorted(
        values(
            consumption_level_shifts(make_daily_readings_df(spark, amounts)),
            "start_date",
        )
    )
    assert start_dates == [(date(2016, 1, day),) for day in start_days]
