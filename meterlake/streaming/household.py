"""Streaming jobs over raw minute-level household readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.household import stage_readings, stage_readings_with_rejects
from meterlake.operators.household_reports import high_usage_alerts
from meterlake.operators.voltage import (
    MAX_GAP,
    EXCURSION_KEY,
    excursion_fragments,
    merge_episodes,
)
from meterlake.plans.household_refresh import (
    HOURLY_TABLE,
    merge_hourly_metrics,
    replace_affected_days,
)
from meterlake.rules import DEFAULT_RULES, HIGH_USAGE_KWH, VOLTAGE_BAND, Rules
from meterlake.sources.store import PERIOD_COLUMN, Store, Transaction
from meterlake.streaming.sink import start_stream

REJECTED_TABLE = "rejected_readings"
ALERTS_TABLE = "high_usage_alerts"
EPISODES_TABLE = "voltage_excursions"


def start_hourly_metrics(
    raw_df: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update hourly metrics, and quarantine invalid rows with a reject reason.

    Read the result with `household_refresh.read_stored_hourly_metrics`.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Read the batch twice, since cached minute rows would be many times larger than their
        # source files. The pass that finds rejects parses only the timestamp and active power.
        parsed_df = stage_readings_with_rejects(batch_df, keep=["received_at"])
        merge_hourly_metrics(txn, parsed_df.filter(F.isnull("reject_reason")), rules)
        rejected_df = parsed_df.filter(F.isnotnull("reject_reason"))
        txn.append(REJECTED_TABLE, rejected_df.select("raw.*", "reject_reason"))

    return start_stream(raw_df, store, HOURLY_TABLE, apply_batch, interval)


def start_high_usage_alerts(
    raw_df: DataFrame,
    store: Store,
    limit_kwh: float = HIGH_USAGE_KWH,
    interval: str | None = None,
) -> StreamingQuery:
    """Write one alert per household and day, in the batch where usage first exceeds the limit.

    Late-arriving rows update the alert's total and the hour in which the limit was exceeded.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        revision = merge_hourly_metrics(
            txn, stage_readings(batch_df, keep=["received_at"]), DEFAULT_RULES
        )
        replace_affected_days(
            txn, ALERTS_TABLE, high_usage_alerts(revision.hours, limit_kwh), revision
        )

    return start_stream(raw_df, store, ALERTS_TABLE, apply_batch, interval)


def read_stored_alerts(store: Store) -> DataFrame:
    """Read the stored high-usage alerts."""
    return store.read(ALERTS_TABLE).drop(PERIOD_COLUMN)


def _find_mergeable_episodes(txn: Transaction, fragments_df: DataFrame) -> DataFrame:
    """Return the stored episodes that new fragments could extend or merge."""
    time_bounds_df = fragments_df.groupBy(*EXCURSION_KEY).agg(
        (F.min("start_ts") - MAX_GAP).alias("earliest"),
        (F.max("end_ts") + MAX_GAP).alias("latest"),
    )
    min_period = time_bounds_df.agg(F.min(txn.period("earliest"))).first()[0]
    return (
        txn.read(EPISODES_TABLE)
        .filter(F.col(PERIOD_COLUMN) >= F.lit(min_period))
        .join(time_bounds_df, EXCURSION_KEY)
        .filter(
            (F.col("end_ts") >= F.col("earliest"))
            & (F.col("start_ts") <= F.col("latest"))
        )
        .select(*fragments_df.columns)
    )


def start_voltage_excursions(
    raw_df: DataFrame,
    store: Store,
    band: tuple[float, float] = VOLTAGE_BAND,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update low- and high-voltage episodes; a late row can merge two episodes.

    Episodes are partitioned by end time, so those ending before the batch's time range are pruned.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        fragments_df = txn.hold(excursion_fragments(batch_df, band))
        if EPISODES_TABLE in txn:
            mergeable_df = txn.hold(_find_mergeable_episodes(txn, fragments_df))
            fragments_df = fragments_df.unionByName(mergeable_df)
        txn.upsert(
            EPISODES_TABLE,
            merge_episodes(fragments_df).withColumn(
                PERIOD_COLUMN, txn.period("end_ts")
            ),
            outdated=fragments_df.select(*EXCURSION_KEY, "start_ts"),
            periods=txn.touched_periods(EPISODES_TABLE, fragments_df, "end_ts"),
        )

    voltages_df = stage_readings(raw_df).select(
        "household_id", "reading_ts", "voltage_v"
    )
    return start_stream(voltages_df, store, EPISODES_TABLE, apply_batch, interval)


def read_stored_excursions(store: Store) -> DataFrame:
    """Read the stored voltage excursion episodes."""
    return store.read(EPISODES_TABLE).drop(PERIOD_COLUMN)
