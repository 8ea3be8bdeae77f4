"""Pack hourly readings into one row per meter and day, using 24-element arrays.

Grouping hourly readings by meter and timestamp barely reduces the row count, and shuffles the long
meter key with every value. Grouping by day with one aggregate per hour gives the same results
with 1/24 of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import hour_start

HOURS_PER_DAY = 24


def truncate_to_hour(readings: DataFrame) -> DataFrame:
    """Truncate each reading's ``ts`` to the start of its hour."""
    return readings.withColumn("ts", hour_start(F.to_date("ts"), F.hour("ts")))


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def per_hour(agg_template: str) -> Column:
    """Build an array with one SQL aggregate per hour, filling in the ``{hour}`` placeholder."""
    hourly_exprs = (agg_template.format(hour=hour) for hour in range(HOURS_PER_DAY))
    return F.expr(f"array({', '.join(hourly_exprs)})")


def pack_days(
    readings: DataFrame,
    keys: Sequence[str],
    also: Sequence[Column] = (),
    **hourly_aggs: str,
) -> DataFrame:
    """Group by ``keys`` and day, computing each named SQL aggregate as an array indexed by hour.

    ``day_start`` is the timestamp of the arrays' first element. It is midnight for readings on the
    hour; readings at other minute offsets get separate rows, so distinct timestamps are never
    merged. The aggregates in ``also`` are computed over the whole group.
    """
    array_cols = (
        per_hour(agg_expr + " FILTER (WHERE hour = {hour})").alias(name)
        for name, agg_expr in hourly_aggs.items()
    )
    return (
        readings.withColumn("hour", F.hour("ts"))
        .groupBy(
            F.timestamp_add("HOUR", -F.col("hour"), "ts").alias("day_start"), *keys
        )
        .agg(*array_cols, *also)
    )


def pack_deliveries(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack ``kwh`` by day and ``received_at``, taking the maximum if an hour has duplicates."""
    return pack_days(readings, [*keys, "received_at"], kwh="max(kwh)")


def merge_deliveries(
    deliveries: DataFrame, keys: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Merge packed deliveries, keeping the latest ``kwh`` and ``received_at`` for each hour.

    The aggregates in ``also`` are computed over all of the day's rows.
    """
    not_null_filter = " FILTER (WHERE kwh[{hour}] IS NOT NULL)"
    return deliveries.groupBy("day_start", *keys).agg(
        per_hour("max_by(kwh[{hour}], received_at)" + not_null_filter).alias("kwh"),
        per_hour("max(received_at)" + not_null_filter).alias("received_at"),
        *also,
    )


def pack_current_days(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the latest ``kwh`` and ``received_at`` per hour, breaking ties by highest ``kwh``.

    Meters deliver whole days, so each delivery is packed first and the deliveries are then
    deduplicated hour by hour. Readings that arrive individually give the same result, more slowly.
    """
    return merge_deliveries(pack_deliveries(readings, keys), keys)


def unpack_days(packed_days: DataFrame) -> DataFrame:
    """Explode packed days to one row per ``hour`` and ``ts``, indexing every array by that hour."""
    hourly_cols = {
        name: F.get(name, "hour")
        for name, dtype in packed_days.dtypes
        if dtype.startswith("array")
    }
    return (
        packed_days.withColumn("hour", F.explode(hours_of_day()))
        .withColumns(
            {**hourly_cols, "ts": F.timestamp_add("HOUR", "hour", "day_start")}
        )
        .drop("day_start")
    )
