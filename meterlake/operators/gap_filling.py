"""Impute missing hourly readings so that meter outages are not mistaken for energy savings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.dates import whole_hours_between
from meterlake.functions.numeric import array_sum
from meterlake.operators.buildings import METER_KEY, finite_readings
from meterlake.operators.day_rows import (
    HOURS_PER_DAY,
    hours_of_day,
    truncate_to_hour,
    pack_current_days,
    unpack_days,
)

MEASURED = "measured"
INTERPOLATED = "interpolated"
PROFILE = "profile"


def _is_missing(hour: Column) -> Column:
    return F.isnull(F.get("kwh", hour))


def _hour_index(hour: Column) -> Column:
    return F.col("day") * HOURS_PER_DAY + hour


def _measurement_at(hour: Column) -> Column:
    """Return the epoch hour (``number``) and ``kwh`` at a packed day's ``hour``, or null if it is null."""
    point = F.struct(_hour_index(hour).alias("number"), F.get("kwh", hour).alias("kwh"))
    return F.when(hour.isNotNull(), point)


def _previous_measurement(hour: Column | int) -> Column:
    measured_hours = F.filter(hours_of_day(), lambda h: (h < hour) & ~_is_missing(h))
    return _measurement_at(F.array_max(measured_hours))


def _next_measurement(hour: Column | int) -> Column:
    measured_hours = F.filter(hours_of_day(), lambda h: (h > hour) & ~_is_missing(h))
    return _measurement_at(F.array_min(measured_hours))


def _densify_days(readings: DataFrame, max_distance_days: int) -> DataFrame:
    """Pack readings by meter and day, and add rows for missing days that may be imputed.

    A missing day is added only if there is data within ``max_distance_days`` on both sides. Days
    deeper in a gap cannot be imputed, and the limit stops an outlier date from generating centuries
    of rows. Each row includes the nearest measurements ``before`` and ``after`` that day.
    """
    meter_window = Window.partitionBy(*METER_KEY).orderBy("day")
    packed_days = (
        pack_current_days(truncate_to_hour(finite_readings(readings)), METER_KEY)
        .select(*METER_KEY, F.unix_date(F.to_date("day_start")).alias("day"), "kwh")
        .withColumns(
            {
                "first": _next_measurement(-1),
                "last": _previous_measurement(HOURS_PER_DAY),
            }
        )
        .withColumns(
            {
                "before": F.lag("last").over(meter_window),
                "after": F.lead("first").over(meter_window),
                "days_to_next": F.lead("day").over(meter_window) - F.col("day"),
            }
        )
    )
    days_to_next = F.col("days_to_next")
    offset = F.col("days_later")
    max_offset = F.least(F.zeroifnull(days_to_next - 1), F.lit(max_distance_days))
    return (
        packed_days.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), max_offset))
        )
        .filter((offset == 0) | (days_to_next - offset <= max_distance_days))
        .select(
            *METER_KEY,
            (F.col("day") + offset).alias("day"),
            F.when(offset == 0, F.col("kwh")).alias("kwh"),
            F.when(offset == 0, F.col("before"))
            .otherwise(F.col("last"))
            .alias("before"),
            "after",
        )
    )


def _interpolate_short_gaps(short_gap_hours: int) -> Column:
    """Return a day's linearly interpolated values, with null for hours outside short gaps."""

    def find_gap_bounds(hour: Column) -> Column:
        before = F.coalesce(_previous_measurement(hour), "before").alias("before")
        after = F.coalesce(_next_measurement(hour), "after").alias("after")
        return F.when(_is_missing(hour), F.struct(before, after))

    def interpolate(gap: Column, hour: Column) -> Column:
        before, after = gap.before, gap.after
        span = after.number - before.number
        kwh = before.kwh + (after.kwh - before.kwh) * (
            (_hour_index(hour) - before.number) / span
        )
        return F.when(span <= short_gap_hours + 1, kwh)

    return F.transform(F.transform(hours_of_day(), find_gap_bounds), interpolate)


def _profile_estimate(hour: Column) -> Column:
    """Impute a missing hour with its mean over ``earlier`` and ``later`` days, if both have data."""
    earlier, later = (
        F.array_compact(F.transform(side, lambda day: day[hour]))
        for side in ("earlier", "later")
    )
    samples = F.concat(earlier, later)
    can_impute = _is_missing(hour) & (F.size(earlier) > 0) & (F.size(later) > 0)
    return F.when(can_impute, array_sum(samples) / F.size(samples))


def fill_gaps(
    readings: DataFrame, short_gap_hours: int = 2, weeks: int = 4
) -> DataFrame:
    """Return each meter's measured and imputed hours, labelled with their ``origin``.

    Each hour uses the most recently received reading, with ties going to the highest value. Short
    gaps are linearly interpolated. In longer gaps, each hour gets the mean of the same weekday and
    hour in the ``weeks`` before and after, provided both sides have data. Imputed values are based
    on measurements only.

    All window functions run on packed days. Spark sizes their tasks from that small row count, so
    sorting the unpacked hourly rows would overload a task.
    """
    weekday_window = Window.partitionBy(*METER_KEY, "weekday").orderBy("day")
    frames = {"earlier": (-7 * weeks, -7), "later": (7, 7 * weeks)}
    neighbours = {
        side: F.collect_list("kwh").over(weekday_window.rangeBetween(*bounds))
        for side, bounds in frames.items()
    }
    packed_days = (
        _densify_days(readings, max(7 * weeks, short_gap_hours // HOURS_PER_DAY))
        .withColumn("weekday", F.pmod("day", F.lit(7)))
        .withColumns(neighbours)
        .select(
            *METER_KEY,
            F.date_from_unix_date("day").cast("timestamp_ntz").alias("day_start"),
            F.col("kwh").alias(MEASURED),
            _interpolate_short_gaps(short_gap_hours).alias(INTERPOLATED),
            F.transform(hours_of_day(), _profile_estimate).alias(PROFILE),
        )
    )
    origins = (MEASURED, INTERPOLATED, PROFILE)
    labels = (F.when(F.isnotnull(origin), origin) for origin in origins)
    return (
        unpack_days(packed_days)
        .select(
            *METER_KEY,
            "ts",
            F.coalesce(*origins).alias("kwh"),
            F.coalesce(*labels).alias("origin"),
        )
        .filter(F.isnotnull("origin"))
    )


def count_hours_by_origin(series: DataFrame) -> DataFrame:
    """Count measured, estimated and unfilled hours per meter in the output of `fill_gaps`."""
    hours_spanned = whole_hours_between(F.min("ts"), F.max("ts")) + 1
    return series.groupBy(*METER_KEY).agg(
        F.count_if(F.col("origin") == MEASURED).alias("measured_hours"),
        F.count_if(F.col("origin") != MEASURED).alias("estimated_hours"),
        (hours_spanned - F.count("*")).alias("unfilled_hours"),
    )
