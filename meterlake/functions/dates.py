"""Calendar labels for dates and wall-clock timestamps.

Unlike ``date_trunc`` and ``date_format``, these functions never convert to a time-zone-aware
timestamp, so the session time zone cannot shift a reading, even across a DST transition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.rules import DEFAULT_RULES, Rules

MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
WEEKDAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def month_name(day: Column | str) -> Column:
    """Return the full English name of the month."""
    return F.element_at(F.lit(MONTH_NAMES), F.month(day))


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return F.element_at(F.lit(WEEKDAY_NAMES), F.dayofweek(day))


def weekday_number(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def weekday_type(day: Column | str) -> Column:
    """Label a date as ``Weekend`` or ``Weekday``."""
    return F.when(is_weekend(day), "Weekend").otherwise("Weekday")


def season_number(day: Column | str) -> Column:
    """Return the season index, from 0 (December to February) to 3 (September to November)."""
    return (F.month(day) % 12 / 3).cast("int")


def season(day: Column | str) -> Column:
    """Return the name of the meteorological season in the northern hemisphere."""
    return F.get(F.lit(["Winter", "Spring", "Summer", "Autumn"]), season_number(day))


def is_peak_hour(hour: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an hour of the day is a peak hour. Peak hours also apply on weekends."""
    return hour.between(rules.peak_first_hour, rules.peak_last_hour)


def peak_period(hour: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Label an hour of the day as ``Peak`` or ``Off-Peak``."""
    return F.when(is_peak_hour(hour, rules), "Peak").otherwise("Off-Peak")


def is_business_hours(ts: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a timestamp is within Monday-to-Friday business hours, ignoring holidays."""
    in_hours = F.hour(ts).between(rules.business_first_hour, rules.business_last_hour)
    return F.coalesce(in_hours & ~is_weekend(ts), F.lit(False))


def hour_start(day: Column, hour: Column) -> Column:
    """Return the wall-clock timestamp ``hour`` hours after the start of ``day``."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the whole hours from wall-clock ``start`` to a later ``end``, ignoring DST."""
    return F.floor((end - start).cast("long") / 3600)
