"""Floating-point helpers whose results do not depend on Spark's summation order.

A sum of doubles has rounding error in its last digits, and that error varies with partitioning.
It must not affect rounding, threshold comparisons or tie-breaking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the relative error introduced by summation.
_RELATIVE_TOLERANCE = 1e-12
# Cap the tolerance at this fraction of a unit, regardless of the value's magnitude.
_MAX_TOLERANCE_UNITS = 1e-5


def _tolerance(value: Column, unit: float = 1.0) -> Column:
    return F.least(
        F.abs(value) * _RELATIVE_TOLERANCE, F.lit(unit * _MAX_TOLERANCE_UNITS)
    )


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def settled(value: Column | str) -> Column:
    """Return a sort key under which values that differ only by floating-point error tie.

    Rounds to twelve significant digits, or more if needed to keep five decimal places.
    """
    value = _as_double(value)
    decimals = F.least(
        F.greatest(11 - F.floor(F.log10(F.abs(value))), F.lit(5)), F.lit(22)
    )
    scale = F.pow(F.lit(10.0), decimals)
    # Larger doubles already have fewer than five decimal places of precision.
    return F.when(F.abs(value) < 1e11, F.rint(value * scale) / scale).otherwise(value)


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half away from zero, so 1.005 becomes 1.01. NaN and infinities pass through."""
    value = _as_double(value)
    return F.round(
        value + F.signum(value) * _tolerance(value, 10.0**-decimals), decimals
    )


def exceeds(value: Column, limit: Column | float) -> Column:
    """Return whether ``value`` is above ``limit`` beyond tolerance; null if either is null."""
    threshold = F.lit(limit).cast("double")
    return value > threshold + _tolerance(threshold)


def falls_below(value: Column, limit: Column | float) -> Column:
    """Return whether ``value`` is below ``limit`` beyond tolerance; null if either is null."""
    return exceeds(F.lit(limit).cast("double"), value)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is 0."""
    return F.try_divide(100 * (new - old), old)


def array_sum(values: Column | str) -> Column:
    """Sum an array of non-null values as a double. An empty array sums to 0."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
