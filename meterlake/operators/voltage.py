"""Detect episodes in which a household's supply voltage is outside the allowed band."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.rules import VOLTAGE_BAND

EXCURSION_KEY = ["household_id", "side"]

# Out-of-band readings at most this far apart belong to the same episode.
MAX_GAP = timedelta(minutes=5)


def _aggregate_episodes(fragments: DataFrame, group_col: str) -> DataFrame:
    is_low = F.col("side") == "low"
    worst_voltage = F.when(is_low, F.min("worst_voltage")).otherwise(
        F.max("worst_voltage")
    )
    return (
        fragments.groupBy(*EXCURSION_KEY, group_col)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings_count").alias("readings_count"),
            worst_voltage.alias("worst_voltage"),
        )
        .drop(group_col)
    )


def excursion_fragments(
    staged: DataFrame, band: tuple[float, float] = VOLTAGE_BAND
) -> DataFrame:
    """Aggregate out-of-band readings into one episode fragment per `MAX_GAP` time bucket.

    Readings in the same bucket always share an episode. Pre-aggregating them before the shuffle
    bounds a household's row count by the time range, regardless of how many meters it has.
    """
    low, high = band
    voltage = F.col("voltage_v")
    ts = F.col("reading_ts")
    seconds = (ts - F.expr("TIMESTAMP_NTZ '0001-01-01'")).cast("long")
    out_of_band = staged.filter((voltage < low) | (voltage > high)).select(
        "household_id",
        F.when(voltage < low, "low").otherwise("high").alias("side"),
        F.floor(seconds / MAX_GAP.total_seconds()).alias("slot"),
        ts.alias("start_ts"),
        ts.alias("end_ts"),
        F.lit(1).alias("readings_count"),
        voltage.alias("worst_voltage"),
    )
    return _aggregate_episodes(out_of_band, "slot")


def merge_episodes(fragments: DataFrame) -> DataFrame:
    """Merge fragments or complete episodes that overlap or are at most `MAX_GAP` apart."""
    window = Window.partitionBy(*EXCURSION_KEY).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = fragments.withColumn(
        "after_gap", F.col("start_ts") > prev_max_end + MAX_GAP
    )
    with_episode_id = with_gap_flag.withColumn(
        "episode", F.count_if("after_gap").over(window)
    )
    return _aggregate_episodes(with_episode_id, "episode")
