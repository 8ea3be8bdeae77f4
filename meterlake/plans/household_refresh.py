"""Incremental refresh of stored household metrics, including arbitrarily late readings.

The hourly table stores sums and counts alongside the final metrics. New readings are merged into
these partial aggregates, so minute-level rows from earlier loads are never reread.
"""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators import household
from meterlake.operators.household import DAY_KEY
from meterlake.plans.loads import Counts, Writable, apply_once
from meterlake.rules import DEFAULT_RULES, Rules
from meterlake.sources.store import PERIOD_COLUMN, Store, Transaction

HOURLY_TABLE = "metric_hourly"
DAILY_TABLE = "metric_daily"

_MERGE_STATE_COLUMNS = ["voltage_sum", "voltage_count", "power_sum", "last_received_at"]


class HourlyMergeResult(NamedTuple):
    """The ``days`` affected by a merge, all their ``hours``, and the overwritten ``periods``."""

    days: DataFrame
    hours: DataFrame
    periods: list[int]


def _last_received_aggregates(column: str) -> list[Column]:
    return [F.max(column).alias("last_received_at")]


def merge_hourly_metrics(
    txn: Transaction, staged: DataFrame, rules: Rules
) -> HourlyMergeResult:
    """Merge readings and their ``received_at`` into the affected partitions of the hourly table."""
    if txn.properties.setdefault("rules", asdict(rules)) != asdict(rules):
        raise ValueError(
            f"The metrics in {txn.location} are kept under different rules"
        )
    new_sums = txn.hold(
        household.hourly_sums(staged, also=_last_received_aggregates("received_at"))
    )
    periods = txn.touched_periods(HOURLY_TABLE, new_sums, "date_day")

    merged_sums = new_sums
    if HOURLY_TABLE in txn:
        unioned = new_sums.unionByName(
            txn.read(HOURLY_TABLE, periods).select(*new_sums.columns)
        )
        merged_sums = household.combine_hourly_sums(
            unioned, also=_last_received_aggregates("last_received_at")
        )
    hourly = household.hourly_metrics(merged_sums, rules, keep=_MERGE_STATE_COLUMNS)
    txn.replace_periods(
        HOURLY_TABLE, hourly.withColumn(PERIOD_COLUMN, txn.period("date_day")), periods
    )

    affected_days = new_sums.select(*DAY_KEY).distinct()
    return HourlyMergeResult(
        affected_days,
        txn.last_written(HOURLY_TABLE).join(affected_days, DAY_KEY, "left_semi"),
        periods,
    )


def replace_affected_days(
    txn: Transaction, table: str, updates: DataFrame, merge_result: HourlyMergeResult
) -> None:
    """In a table of household days, put ``rows`` in place of those that a revision touched."""
    with_period = updates.withColumn(PERIOD_COLUMN, txn.period("date_day"))
    txn.upsert(table, with_period, merge_result.days, merge_result.periods)


def refresh_daily(
    store: Writable, raw: DataFrame, load_id: str, rules: Rules = DEFAULT_RULES
) -> Counts:
    """Apply one load of raw readings: recompute and count the household days that it touches."""

    def merge(txn: Transaction) -> Counts:
        merge_result = merge_hourly_metrics(
            txn, household.stage_readings(raw, keep=["received_at"]), rules
        )
        daily = household.daily_metrics(
            merge_result.hours, rules, _last_received_aggregates("last_received_at")
        )
        replace_affected_days(txn, DAILY_TABLE, daily, merge_result)
        return {"days": merge_result.days.count()}

    return apply_once(store, DAILY_TABLE, load_id, merge)


def read_stored_hourly_metrics(store: Store) -> DataFrame:
    """Read the hourly metrics for all readings applied so far."""
    return store.read(HOURLY_TABLE).drop(PERIOD_COLUMN, *_MERGE_STATE_COLUMNS)


def stored_days(store: Store) -> DataFrame:
    """Read the daily metrics for all loads so far, including each day's latest arrival time."""
    return store.read(DAILY_TABLE).drop(PERIOD_COLUMN)
