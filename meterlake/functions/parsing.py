"""Strict parsers for string fields. Malformed input returns null instead of raising an error.

Spark's built-in casts are too lenient for meter files: they accept ``1.5d`` as a number and
``2016`` as a date. Each parser therefore validates the format before casting. Leading and trailing
spaces are ignored, and no time zone is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# This only restricts the character set; the cast validates the number syntax.
_DECIMAL_CHARACTERS = r"[-+.0123456789eE ]++"
_NON_FINITE = r" *(?i:nan|[-+]?inf(?:inity)?) *"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _YEAR + r"-\d\d-\d\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return F.when(_full_match(text, _DECIMAL_CHARACTERS), text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse like `parse_decimal`, but also accept ``NaN``, ``inf`` and ``infinity``."""
    is_valid = _full_match(text, f"{_DECIMAL_CHARACTERS}|{_NON_FINITE}")
    return F.when(is_valid, text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal and round half to even to an int, so ``1974.0`` becomes 1974."""
    return F.rint(parse_decimal(text)).try_cast("int")


def parse_yes_no(text: Column) -> Column:
    """Parse ``Yes`` as true and ``No`` as false, case-insensitively."""
    return F.when(_full_match(text, "(?i) *yes *"), True).when(
        _full_match(text, "(?i) *no *"), False
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(_full_match(text, f" *{_ISO_DATE} *"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a wall-clock timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    is_valid = _full_match(text, rf" *{_ISO_DATE} \d\d:\d\d:\d\d *")
    return F.when(is_valid, text.try_cast("timestamp_ntz"))


def parse_day_first_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse a wall-clock timestamp from ``d/M/yyyy`` and ``H:mm:ss``, zero-padded or not."""
    is_date = _full_match(date_text, rf" *\d\d?/\d\d?/{_YEAR} *")
    is_time = _full_match(time_text, r" *\d\d?:\d\d:\d\d *")
    day = F.ltrim(F.substring_index(date_text, "/", 1))
    month = F.substring_index(F.substring_index(date_text, "/", 2), "/", -1)
    year = F.rtrim(F.substring_index(date_text, "/", -1))
    year_first = F.concat(
        year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), F.trim(time_text)
    )
    return F.when(is_date & is_time, year_first.try_cast("timestamp_ntz"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` so that a downstream filter reuses the result instead of recomputing it.

    Spark pushes a filter below the projection it references, so every matching row is parsed twice.
    Filters are not pushed through a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(value))
