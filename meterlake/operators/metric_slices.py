"""Aggregate metrics across all households, grouped by the requested dimensions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import is_peak_hour
from meterlake.functions.energy import estimated_cost
from meterlake.operators.household import ZONES, hourly_sums, time_attributes
from meterlake.rules import DEFAULT_RULES, Rules

# The columns of the time dimension that the metrics can be sliced by.
DIMENSIONS = (
    "date_day",
    "year",
    "month_name",
    "day_of_week_name",
    "hour_of_day",
    "peak_period",
    "season",
    "weekday_type",
)


def metric_definitions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return each metric's aggregate expression over hourly sums. Energy is in kWh, cost in EUR.

    Unlike in the metric views, a null submeter counts as 0 and voltage is averaged over readings.
    """
    zone_wh = {zone: F.zeroifnull(f"{zone}_wh") for zone in ZONES}
    total_wh = sum(zone_wh.values())
    is_peak = is_peak_hour(F.col("hour_of_day"), rules)
    return {
        **{f"{zone}_consumption": F.sum(wh) / 1000 for zone, wh in zone_wh.items()},
        "total_consumption": F.sum(total_wh) / 1000,
        "estimated_cost": estimated_cost(F.sum(total_wh), rules),
        "peak_consumption": F.sum(F.when(is_peak, total_wh).otherwise(0.0)) / 1000,
        "offpeak_consumption": F.sum(F.when(is_peak, 0.0).otherwise(total_wh)) / 1000,
        "avg_voltage": F.try_divide(F.sum("voltage_sum"), F.sum("voltage_count")),
        "max_current": F.max("max_current_a"),
    }


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )


def _build_aggregates(metrics: Sequence[str] | None, rules: Rules) -> list[Column]:
    definitions = metric_definitions(rules)
    names = list(definitions) if metrics is None else metrics
    _validate_names("metric", names, definitions)
    return [definitions[name].alias(name) for name in names]


def _aggregate_hourly_with_dimensions(
    staged: DataFrame, dimensions: Sequence[str], rules: Rules
) -> DataFrame:
    """Aggregate across households by hour, then add the dimensions, as none has a finer grain."""
    _validate_names("dimension", dimensions, DIMENSIONS)
    attributes = time_attributes(rules)
    hourly_totals = hourly_sums(staged.withColumn("household_id", F.lit(0)))
    return hourly_totals.withColumns({name: attributes[name] for name in dimensions})


def metric_slice(
    staged: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the requested metrics (all by default), grouped by ``dimensions``."""
    hourly_totals = _aggregate_hourly_with_dimensions(staged, dimensions, rules)
    return hourly_totals.groupBy(*dimensions).agg(*_build_aggregates(metrics, rules))


def stack_metric_slices(
    staged: DataFrame,
    slices: Sequence[Sequence[str]],
    metrics: Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute several slices in a single pass over the readings.

    ``dimensions`` holds each row's dimension names and ``member`` their values, comma-separated.
    """
    slice_keys = [
        F.struct(
            F.lit(",".join(names)).alias("dimensions"),
            F.concat_ws(",", *names).alias("member"),
        )
        for names in dict.fromkeys(map(tuple, slices))
    ]
    return (
        _aggregate_hourly_with_dimensions(
            staged, [name for names in slices for name in names], rules
        )
        .select("*", F.inline(F.array(*slice_keys)))
        .groupBy("dimensions", "member")
        .agg(*_build_aggregates(metrics, rules))
    )
