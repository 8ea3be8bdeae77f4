"""Anomaly scoring of readings against per-meter baselines by hour, day of week and season."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.numeric import is_finite
from meterlake.operators.buildings import (
    METER_KEY,
    finite_readings,
    with_building_attributes,
)
from meterlake.operators.day_rows import HOURS_PER_DAY, truncate_to_hour, pack_days
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.task_sizes import estimate_task_count
from meterlake.sources.store import Store

BASELINES_TABLE = "normal_loads"

_ATTRIBUTES = ("site_id", "primaryspaceusage")

# Each meter has one slot per (season, day, hour), numbered in that order. Days 0 to 6 are Monday to
# Sunday. Days 7 and 8 aggregate all weekdays and both weekend days, as fallbacks for sparse slots.
_SEASONS, _DAYS = 4, 9
_SATURDAY, _ALL_WEEKDAYS, _WHOLE_WEEKEND = 5, 7, 8
# The pooling windows sort the slots several times, and a task holds all those sorts at once.
_SLOTS_PER_TASK = 200_000

# A slot with fewer readings derives its baseline from the same hour in other slots.
_MIN_READINGS = 5
# Weight, in readings, of the meter's overall spread when it is used as a prior for a slot's spread.
_PRIOR_READINGS = 10
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Lower bounds on the spread, so tiny changes on a very steady or idle meter don't score as extreme.
_MIN_RELATIVE_SPREAD = 0.05
_MIN_SPREAD_KWH = 0.001


def _season_day_key(ts: str, day: Column) -> Column:
    return dates.season_number(ts) * _DAYS + day


def _day_group(day: Column) -> Column:
    is_weekday = (day < _SATURDAY) | (day == _ALL_WEEKDAYS)
    return F.when(is_weekday, _ALL_WEEKDAYS).otherwise(_WHOLE_WEEKEND)


def _explode_range(count: int, value_fn: Callable[[Column], Column]) -> Column:
    """Generate a row of ``(i, value_fn(i))`` for each ``i`` in ``range(count)``."""
    return F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), value_fn))


def _slot_statistics(readings: DataFrame) -> DataFrame:
    """Compute the count, median and spread for every slot of every meter, with zeros if empty.

    Readings within the same hour are averaged, so a meter's history size is bounded by its date
    range. Even the shortest history expands to all slots, so the task count is derived from the
    number of meters.
    """

    def filter_days(season_day_key: Column) -> Column:
        return F.filter(
            "history", lambda day: F.array_contains(day["kinds"], season_day_key)
        )["kwh"]

    def sorted_loads_at(hour: Column) -> Column:
        return F.sort_array(F.array_compact(F.transform("days", lambda day: day[hour])))

    def quantile(fraction: float) -> Column:
        return F.zeroifnull(F.get("loads", (fraction * F.size("loads")).cast("int")))

    weekday = F.weekday("day_start")
    season_day_keys = F.array(
        _season_day_key("day_start", weekday),
        _season_day_key("day_start", _day_group(weekday)),
    )
    day_struct = F.struct(season_day_keys.alias("kinds"), "kwh")
    num_slots = (
        readings.select(*METER_KEY).distinct().count()
        * _SEASONS
        * _DAYS
        * HOURS_PER_DAY
    )
    return (
        pack_days(
            truncate_to_hour(finite_readings(readings)), METER_KEY, kwh="avg(kwh)"
        )
        .repartition(
            estimate_task_count(readings.sparkSession, num_slots, _SLOTS_PER_TASK),
            *METER_KEY,
        )
        .groupBy(*METER_KEY)
        .agg(F.collect_list(day_struct).alias("history"))
        .select(
            *METER_KEY,
            _explode_range(_SEASONS * _DAYS, filter_days).alias("kind", "days"),
        )
        .select(
            *METER_KEY,
            "kind",
            _explode_range(HOURS_PER_DAY, sorted_loads_at).alias("hour", "loads"),
        )
        .select(
            *METER_KEY,
            (F.col("kind") * HOURS_PER_DAY + F.col("hour")).alias("slot"),
            F.floor(F.col("kind") / _DAYS).alias("season"),
            (F.col("kind") % _DAYS).alias("day"),
            "hour",
            F.size("loads").alias("readings"),
            quantile(0.5).alias("median"),
            ((quantile(0.75) - quantile(0.25)) / _IQR_PER_STDDEV).alias("spread"),
        )
    )


def _pooled_mean(
    column: str, *group_cols: str, min_readings: int = _MIN_READINGS
) -> Column:
    """Average ``column`` over a meter's slots sharing ``group_cols``, weighted by reading count."""
    window = Window.partitionBy(*METER_KEY, "is_broad", *group_cols)
    total_readings = F.sum("readings").over(window)
    weighted_sum = F.sum(F.col(column) * F.col("readings")).over(window)
    return F.when(total_readings >= min_readings, weighted_sum / total_readings)


def _day_group_statistic(column: str) -> Column:
    """Return ``column`` from the weekday or weekend aggregate for a slot's season and hour."""
    window = Window.partitionBy(*METER_KEY, "season", "hour", _day_group(F.col("day")))
    return F.max(F.when(F.col("is_broad"), F.col(column))).over(window)


def fit_load_baselines(readings: DataFrame, buildings: DataFrame, store: Store) -> None:
    """Fit and store ``expected_kwh`` and ``spread_kwh`` for every slot of every meter.

    Both are based on the median and quartiles, so they are robust to the anomalies being detected.
    A day of the week with few readings in a season falls back to that season's weekday or weekend
    load, scaled by the day's ratio to that load across all seasons. The building's site and usage
    are denormalized into the table so that scoring needs only one join.
    """
    has_enough_readings = F.col("readings") >= _MIN_READINGS
    slot_median = F.when(has_enough_readings, F.col("median"))
    day_factor = F.try_divide("day_kwh", _pooled_mean("broad_kwh", "day", "hour"))
    expected = F.coalesce(
        slot_median, F.col("broad_kwh") * day_factor, "day_kwh", "broad_kwh"
    )
    weight = F.col("readings") / (F.col("readings") + _PRIOR_READINGS)
    spread = F.greatest(
        F.when(has_enough_readings, F.col("spread")).otherwise(F.col("broad_spread")),
        _MIN_RELATIVE_SPREAD * F.greatest("expected_kwh", "usual_kwh"),
        F.lit(_MIN_SPREAD_KWH),
    )
    baselines_df = (
        _slot_statistics(readings)
        .withColumn("is_broad", F.col("day") >= _ALL_WEEKDAYS)
        .withColumn("usual_kwh", _pooled_mean("median", min_readings=1))
        .withColumn("usual_spread", _pooled_mean("spread", min_readings=1))
        .withColumn(
            "spread", weight * F.col("spread") + (1 - weight) * F.col("usual_spread")
        )
        .withColumn("day_kwh", _pooled_mean("median", "day", "hour"))
        .withColumn("level", F.coalesce(slot_median, "day_kwh", "usual_kwh"))
        .withColumn("broad_kwh", _day_group_statistic("level"))
        .withColumn("broad_spread", _day_group_statistic("spread"))
        .filter(~F.col("is_broad"))
        .withColumn("expected_kwh", expected)
        .select(
            *METER_KEY, "slot", "readings", "expected_kwh", spread.alias("spread_kwh")
        )
    )
    with store.transaction() as txn:
        txn.replace(
            BASELINES_TABLE,
            with_building_attributes(baselines_df, buildings, *_ATTRIBUTES),
        )


def score_readings(
    readings: DataFrame, store: Store, threshold: float = 6.0
) -> DataFrame:
    """Score every reading against the stored baselines.

    ``anomaly_score`` is the absolute deviation from the expected load divided by the spread. It is
    infinite for a NaN or infinite reading, and otherwise null for a meter with no baseline. Rows
    with a null timestamp or value are dropped, as are the negative sentinel values that loggers
    use for missing readings.
    """
    kwh = F.col("kwh")
    z_score = F.abs(kwh - F.col("expected_kwh")) / F.col("spread_kwh")
    score = F.when(is_finite(kwh), z_score).otherwise(float("inf"))
    return (
        readings.filter(F.isnotnull("ts") & ((kwh >= 0) | ~is_finite(kwh)))
        .withColumn(
            "slot",
            _season_day_key("ts", F.weekday("ts")) * HOURS_PER_DAY + F.hour("ts"),
        )
        .join(
            broadcast_if_small(store.read(BASELINES_TABLE)),
            ["slot", *METER_KEY],
            "left",
        )
        .select(*METER_KEY, *_ATTRIBUTES, "ts", "kwh", "expected_kwh", "spread_kwh")
        .withColumns({"anomaly_score": score, "is_anomaly": score > threshold})
    )
