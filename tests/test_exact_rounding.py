"""Test that rounded household reports match exact rational arithmetic to the last digit."""

from collections import defaultdict
from fractions import Fraction
from math import floor

import pytest

from meterlake.operators.household import SUBMETERS
from meterlake.queries import household
from tests.builders import values

TARIFF = Fraction("0.18")


def total(numbers):
    non_null = [number for number in numbers if number is not None]
    return sum(non_null) if non_null else None


def mean(numbers):
    non_null = [number for number in numbers if number is not None]
    return Fraction(sum(non_null), len(non_null)) if non_null else None


def round_half_up(number, decimals, factor=1):
    if number is None:
        return None
    return floor(number * factor * 10**decimals + Fraction(1, 2)) / 10**decimals


def group_columns_by_key(rows, key_fn):
    """Group rows by household and ``key_fn(ts)``, transposing each group's values into columns."""
    groups = defaultdict(list)
    for household_id, ts, measures in rows:
        groups[household_id, key_fn(ts)].append(measures)
    return {
        group_key: list(zip(*group_rows)) for group_key, group_rows in groups.items()
    }


@pytest.fixture(scope="module")
def exact_hours(spark, data_dir):
    """Return exact mean kW, Wh for each of the four zones and total Wh per household and hour."""
    minute_rows = []
    columns = [
        "household_id",
        "reading_ts",
        "global_active_power_kw",
        *SUBMETERS.values(),
    ]
    staged_df = household.household_staging(spark, data_dir)
    for household_id, ts, *measures in values(staged_df, *columns):
        kw, *zones = (
            None if number is None else Fraction(repr(number)) for number in measures
        )
        unmetered_wh = 0 if None in zones else max(0, kw * 1000 / 60 - sum(zones))
        minute_rows.append((household_id, ts, [kw, *zones, unmetered_wh]))
    hourly_rows = []
    for key, (kw, *zones) in group_columns_by_key(
        minute_rows, lambda ts: ts.replace(minute=0, second=0)
    ).items():
        zone_totals = [total(zone) for zone in zones]
        hourly_rows.append(
            (
                *key,
                [
                    mean(kw),
                    *zone_totals,
                    None if None in zone_totals else sum(zone_totals),
                ],
            )
        )
    return hourly_rows


def test_monthly_cost_breakdown_matches_exact_arithmetic(spark, data_dir, exact_hours):
    kwh_per_wh = Fraction(1, 1000)
    expected = {
        key: [
            *(round_half_up(total(wh), 2, kwh_per_wh) for wh in wh_columns),
            round_half_up(total(wh_columns[-1]), 2, kwh_per_wh * TARIFF),
        ]
        for key, (_, *wh_columns) in group_columns_by_key(
            exact_hours, lambda ts: f"{ts:%Y %B}"
        ).items()
    }
    rows = values(household.monthly_cost_breakdown(spark, data_dir))
    assert {
        (household_id, f"{year} {month}"): metrics
        for household_id, year, month, *metrics in rows
    } == expected


def test_hourly_load_profile_matches_exact_arithmetic(spark, data_dir, exact_hours):
    expected = {
        key: [
            round_half_up(mean(kw), 3),
            *(round_half_up(mean(wh), 1) for wh in zones),
            round_half_up(mean(total_wh), 4, TARIFF / 1000),
        ]
        for key, (kw, *zones, total_wh) in group_columns_by_key(
            exact_hours, lambda ts: ts.hour
        ).items()
    }
    rows = values(household.hourly_load_profile(spark, data_dir))
    assert {
        (household_id, hour): metrics for household_id, hour, *metrics in rows
    } == expected
