"""Data quality checks for daily completeness and each layer's invariants.

Checks never raise. Each reports the number of records ``checked`` and the number of ``violations``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import is_finite
from meterlake.operators.buildings import (
    FLAGGED_METERS,
    METER_KEY,
    has_valid_kwh,
    meter_days,
)
from meterlake.operators.day_rows import HOURS_PER_DAY, pack_days
from meterlake.rules import (
    DEFAULT_RULES,
    ELECTRICITY,
    TICKET_CATEGORIES,
    TICKET_PRIORITIES,
    TICKET_STATUSES,
    Rules,
)

MINUTES_PER_DAY = 1440
RELATIVE_TOLERANCE = 1e-9


def _with_coverage(
    daily_counts: DataFrame, expected_count: int, min_ratio: float
) -> DataFrame:
    coverage = F.col("readings_count") / expected_count
    return daily_counts.withColumns(
        {"coverage": coverage, "is_complete": coverage >= min_ratio}
    )


def household_completeness(staged: DataFrame, min_ratio: float = 0.9) -> DataFrame:
    """Compute daily coverage of per-minute readings by household. Duplicates can push it above 1."""
    daily_counts = staged.groupBy(
        "household_id", F.to_date("reading_ts").alias("date")
    ).count()
    entity_counts = daily_counts.select(
        F.lit("household").alias("source"),
        F.col("household_id").cast("string").alias("entity_id"),
        F.lit(ELECTRICITY).alias("meter_type"),
        "date",
        F.col("count").alias("readings_count"),
    )
    return _with_coverage(entity_counts, MINUTES_PER_DAY, min_ratio)


def building_completeness(readings: DataFrame, min_ratio: float = 0.9) -> DataFrame:
    """Compute daily coverage of hourly readings by meter. Duplicates can push it above 1."""
    entity_counts = meter_days(readings).select(
        F.lit("building").alias("source"),
        F.col("building_id").alias("entity_id"),
        "meter_type",
        "date",
        F.col("hours_with_data").alias("readings_count"),
    )
    return _with_coverage(entity_counts, HOURS_PER_DAY, min_ratio)


def _build_check_report(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per check from its ``(checked, violations)`` aggregate expressions."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(checked).alias("checked"),
            F.zeroifnull(violations).alias("violations"),
        )
        for name, (checked, violations) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def check_rows(df: DataFrame, **fail_conditions: Column) -> DataFrame:
    """Run named row-level checks in one pass, each given as a condition that marks a violation."""
    return _build_check_report(
        df,
        {
            name: (F.count("*"), F.count_if(cond))
            for name, cond in fail_conditions.items()
        },
    )


def _differs(actual: Column, expected: Column) -> Column:
    tolerance = RELATIVE_TOLERANCE * F.greatest(F.lit(1.0), F.abs(expected))
    is_close = F.coalesce(F.abs(actual - expected) <= tolerance, F.lit(False))
    return ~(is_close | actual.eqNullSafe(expected))


def household_checks(
    staged: DataFrame,
    rejected: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check household data for key uniqueness, derived values and daily-to-monthly consistency."""
    input_rows = staged.select(F.lit(False).alias("dropped")).union(
        rejected.select(F.lit(True))
    )
    total = F.col("total_consumption_kwh")
    cost = F.col("estimated_cost_eur")
    month_start = (
        F.trunc("date_day", "month").cast("timestamp_ntz").alias("month_start")
    )
    daily_cost_rollup = daily.groupBy("household_id", month_start).agg(
        F.sum(cost).alias("days_cost")
    )
    months_with_cost = monthly.filter(cost.isNotNull())
    unmetered = F.col("sub_metering_unmetered_wh")
    reports = [
        check_rows(input_rows, row_accepted=F.col("dropped")),
        check_rows(
            staged.groupBy("household_id", "reading_ts").count(),
            unique_reading=F.col("count") > 1,
        ),
        check_rows(staged, unmetered_not_negative=unmetered.isNull() | (unmetered < 0)),
        check_rows(daily, day_length=F.col("readings_count") > MINUTES_PER_DAY),
        check_rows(
            daily.filter(total.isNotNull()),
            peak_split=_differs(F.col("peak_kwh") + F.col("offpeak_kwh"), total),
            cost_tariff=_differs(cost, total * rules.tariff_eur_per_kwh),
        ),
        check_rows(
            months_with_cost.join(
                daily_cost_rollup, ["household_id", "month_start"], "left"
            ),
            month_sum=_differs(cost, F.col("days_cost")),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _aggregate_meter_counts(readings: DataFrame) -> DataFrame:
    """Aggregate the per-meter counts used by the row-, timestamp- and day-level checks."""
    row_counts = [
        F.count("*").alias("rows"),
        F.count_if(~is_finite("kwh")).alias("non_finite"),
    ]
    packed = pack_days(
        readings.filter(has_valid_kwh()), METER_KEY, row_counts, copies="count(*)"
    )
    daily_counts = packed.groupBy(F.to_date("day_start").alias("date"), *METER_KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("non_finite").alias("non_finite"),
        F.sum(F.size(F.filter("copies", lambda count: count > 0))).alias("times"),
        F.sum(F.size(F.filter("copies", lambda count: count > 1))).alias(
            "repeated_times"
        ),
    )
    has_date = F.isnotnull("date")
    return daily_counts.groupBy(*METER_KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("non_finite").alias("non_finite"),
        F.sum(F.when(~has_date, F.col("rows"))).alias("undated"),
        F.sum(F.when(has_date, F.col("times"))).alias("times"),
        F.sum(F.when(has_date, F.col("repeated_times"))).alias("repeated_times"),
        F.count("date").alias("days"),
        F.count_if(has_date & (F.col("rows") > HOURS_PER_DAY)).alias("long_days"),
    )


def building_checks(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Check staged readings for unique keys, valid timestamps and values, and building metadata.

    The readings are scanned once, and their counts are rolled up from meters to buildings.
    """
    meter_counts = _aggregate_meter_counts(readings)
    building_exists = F.isnotnull("listed")
    meter_type = F.col("meter_type")
    needs_flag = building_exists & meter_type.isin(*FLAGGED_METERS)
    flags = (
        F.when(meter_type == name, F.col(f"has_{name}")) for name in FLAGGED_METERS
    )
    building_counts = (
        meter_counts.join(
            buildings.withColumn("listed", F.lit(True)), "building_id", "left"
        )
        .groupBy("building_id", "listed", "sqft")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in meter_counts.columns
                if name not in METER_KEY
            ),
            F.count_if(needs_flag).alias("flags_due"),
            F.count_if(needs_flag & ~F.coalesce(*flags, F.lit(False))).alias(
                "flags_missing"
            ),
        )
    )
    has_invalid_area = building_exists & (F.zeroifnull("sqft") <= 0)
    checks = {
        "ts_present": (F.sum("rows"), F.sum("undated")),
        "finite_kwh": (F.sum("rows"), F.sum("non_finite")),
        "unique_reading": (F.sum("times"), F.sum("repeated_times")),
        "day_length": (F.sum("days"), F.sum("long_days")),
        "building_listed": (F.count("*"), F.count_if(~building_exists)),
        "area_positive": (F.count_if(building_exists), F.count_if(has_invalid_area)),
        "meter_flagged": (F.sum("flags_due"), F.sum("flags_missing")),
    }
    return _build_check_report(building_counts, checks)


def ticket_checks(tickets: DataFrame, buildings: DataFrame) -> DataFrame:
    """Check typed tickets for unique keys, accepted values, valid dates and referential integrity.

    Checks that compare two values skip tickets where either is null.
    """

    def is_unknown(col_name: str, accepted_values: Sequence[str]) -> Column:
        return F.isnull(col_name) | ~F.col(col_name).isin(*accepted_values)

    row_checks = {
        "created_date_present": F.isnull("created_date"),
        "dates_in_order": F.col("closed_date") < F.col("created_date"),
        "status_fits_dates": (F.col("status") == "Closed") == F.isnull("closed_date"),
        "known_priority": is_unknown("priority", TICKET_PRIORITIES),
        "known_category": is_unknown("category", TICKET_CATEGORIES),
        "known_status": is_unknown("status", TICKET_STATUSES),
    }
    # Pre-aggregate tickets by check outcome so each building contributes few rows to the join.
    outcome_counts = (
        tickets.withColumns(row_checks)
        .groupBy("building_id", "site_id", *row_checks)
        .count()
    )
    building_lookup = buildings.select(
        "building_id", F.struct("site_id").alias("listed")
    )
    fail_conditions = {
        **{name: F.col(name) for name in row_checks},
        "building_listed": F.isnull("listed"),
        "site_agrees": F.col("site_id") != F.col("listed.site_id"),
    }
    count = F.col("count")
    checks = {
        name: (F.sum(F.when(cond.isNotNull(), count)), F.sum(F.when(cond, count)))
        for name, cond in fail_conditions.items()
    }
    id_counts = tickets.groupBy("work_order_id").count()
    key_check = check_rows(
        id_counts, unique_ticket=F.isnull("work_order_id") | (count > 1)
    )
    return key_check.unionByName(
        _build_check_report(
            outcome_counts.join(building_lookup, "building_id", "left"), checks
        )
    )
