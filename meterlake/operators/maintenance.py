"""Correlate maintenance tickets with metered consumption.

Tickets can be heavily skewed by building, so these operators never join tickets to daily usage on
the building alone. ``daily_usage`` and ``monthly_usage`` are the outputs of `meter_days` and
`meter_months`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.functions.numeric import array_sum, falls_below, percent_change
from meterlake.functions.text import empty_to_null, contains_term
from meterlake.operators.buildings import filter_by_meter_type
from meterlake.operators.work_orders import period_end
from meterlake.rules import ELECTRICITY
from meterlake.sources.scratch import materialize

# Matches a number followed by an optional space and a percent sign.
_PERCENTAGE_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?) ?%"


def _pack_monthly_usage(daily_usage: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return an array of daily kWh per building and month, plus the overall min and max month."""
    daily_totals = (
        F.expr(f"sum(total_kwh) FILTER (WHERE day = {day})") for day in range(1, 32)
    )
    month_bounds = Observation()
    month = F.unix_date("block_month")
    monthly_blocks = materialize(
        daily_usage.withColumn("day", F.dayofmonth("date"))
        .groupBy("building_id", F.trunc("date", "month").alias("block_month"))
        .agg(F.array(*daily_totals).alias("block"))
        .observe(month_bounds, F.min(month).alias("first"), F.max(month).alias("last")),
        "month-blocks",
    )
    first, last = (
        F.date_from_unix_date(F.lit(month_bounds.get[key])) for key in ("first", "last")
    )
    return monthly_blocks, first, last


def add_usage_in_spans(
    df: DataFrame, daily_usage: DataFrame, spans: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Add ``kwh_<name>`` and ``days_<name>`` with the building's usage in each named date range.

    Ranges are inclusive, rows of ``df`` must be distinct, and ``daily_usage`` must contain a single
    meter type. Daily usage is packed into one array per building and month, and each row is joined
    only to the months it overlaps. This turns the range join into a many-to-one equi-join.
    """
    monthly_blocks, first_month, last_month = _pack_monthly_usage(daily_usage)

    def get_overlapping_months(start: Column, end: Column) -> Column:
        """List the range's months, clamped to the data because sentinel dates can span millennia."""
        start_month = F.greatest(F.trunc(start, "month"), first_month)
        end_month = F.least(F.trunc(end, "month"), last_month)
        overlaps = (start <= end) & (end >= first_month) & (start_month <= last_month)
        months = F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH"))
        return F.when(overlaps, months).otherwise(F.array())

    def slice_daily_kwh(start: Column, end: Column) -> Column:
        offset = F.greatest(F.datediff(start, "block_month"), F.lit(0))
        length = F.greatest(F.datediff(end, "block_month") - offset + 1, F.lit(0))
        return F.when(
            start <= end, F.array_compact(F.slice("block", offset + 1, length))
        )

    def build_usage_aggs(name: str) -> list[Column]:
        kwh = F.sum(array_sum(name))
        day_count = F.zeroifnull(F.sum(F.array_size(name)))
        return [
            F.when(day_count > 0, kwh).alias(f"kwh_{name}"),
            day_count.alias(f"days_{name}"),
        ]

    join_months = F.array_distinct(
        F.concat(*(get_overlapping_months(*span) for span in spans.values()))
    )
    return (
        df.select("*", F.explode_outer(join_months).alias("block_month"))
        .join(monthly_blocks, ["building_id", "block_month"], "left")
        .withColumns({name: slice_daily_kwh(*span) for name, span in spans.items()})
        .groupBy(*df.columns)
        .agg(*(column for name in spans for column in build_usage_aggs(name)))
    )


def work_order_period_consumption(
    tickets: DataFrame,
    daily_usage: DataFrame,
    as_of: date,
    meter_type: str = ELECTRICITY,
    priorities: Sequence[str] | None = None,
) -> DataFrame:
    """Sum building usage while each ticket was open; overlapping tickets each get the full amount."""
    if priorities is not None:
        tickets = tickets.filter(F.col("priority").isin(list(priorities)))
    periods = tickets.select(
        "work_order_id",
        "building_id",
        "priority",
        "created_date",
        period_end(as_of).alias("period_end"),
    )
    spans = {"open": (F.col("created_date"), F.col("period_end"))}
    return add_usage_in_spans(
        periods, filter_by_meter_type(daily_usage, meter_type), spans
    ).withColumnsRenamed({"kwh_open": "total_kwh", "days_open": "days_with_data"})


def work_order_month_consumption(
    tickets: DataFrame,
    monthly_usage: DataFrame,
    term: str,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Join tickets whose description contains ``term`` to building usage in their creation month."""
    return (
        tickets.filter(contains_term("description", term))
        .withColumns({"year": F.year("created_date"), "month": F.month("created_date")})
        .join(
            filter_by_meter_type(monthly_usage, meter_type),
            ["building_id", "year", "month"],
            "left",
        )
        .select(
            "work_order_id",
            "building_id",
            "created_date",
            F.col("total_kwh").alias("month_kwh"),
            F.zeroifnull("days_with_data").alias("days_with_data"),
        )
    )


def _compare_usage_before_after(
    tickets: DataFrame, daily_usage: DataFrame, window_days: int, passthrough_col: str
) -> DataFrame:
    created = F.col("created_date")
    closed = F.col("closed_date")
    closed_tickets = tickets.filter(
        (F.col("status") == "Closed") & created.isNotNull() & closed.isNotNull()
    ).select("work_order_id", "building_id", passthrough_col, created, closed)
    spans = {
        "before": (created - window_days, created - 1),
        "after": (closed + 1, closed + window_days),
    }
    avg_before = F.try_divide("kwh_before", "days_before")
    avg_after = F.try_divide("kwh_after", "days_after")
    return add_usage_in_spans(closed_tickets, daily_usage, spans).select(
        "work_order_id",
        "building_id",
        passthrough_col,
        "days_before",
        "days_after",
        avg_before.alias("avg_kwh_before"),
        avg_after.alias("avg_kwh_after"),
        (avg_after - avg_before).alias("change_kwh"),
        percent_change(avg_after, avg_before).alias("change_pct"),
    )


def maintenance_impact(
    tickets: DataFrame,
    daily_usage: DataFrame,
    window_days: int = 30,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Compare average daily usage before creation and after closure for each closed ticket."""
    return _compare_usage_before_after(
        tickets, filter_by_meter_type(daily_usage, meter_type), window_days, "category"
    )


def claimed_savings_check(
    tickets: DataFrame,
    daily_usage: DataFrame,
    window_days: int = 30,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Check the first percentage in each ticket's notes against the `maintenance_impact` saving."""
    claimed_pct = empty_to_null(
        F.regexp_extract("resolution_notes", _PERCENTAGE_PATTERN, 1)
    ).cast("double")
    claims = tickets.withColumn("claimed_pct", claimed_pct).filter(
        F.isnotnull("claimed_pct")
    )
    measured_pct = 0 - F.col("change_pct")
    return _compare_usage_before_after(
        claims,
        filter_by_meter_type(daily_usage, meter_type),
        window_days,
        "claimed_pct",
    ).select(
        "work_order_id",
        "building_id",
        "claimed_pct",
        measured_pct.alias("measured_pct"),
        (~falls_below(measured_pct, F.col("claimed_pct"))).alias("is_confirmed"),
    )


def _build_ticket_timelines(ticket_spans: DataFrame, lead_days: int) -> DataFrame:
    """Build a timeline per building with one event per date on which its related tickets change.

    ``change`` is the net change in the number of related tickets. ``reach`` is the latest end date
    among the tickets that become related on that date.
    """
    start_event = F.struct(
        (F.col("created_date") - lead_days).alias("date"),
        F.col("tickets").alias("change"),
        F.col("last_day").alias("reach"),
    )
    end_event = F.struct(
        (F.col("last_day") + 1).alias("date"),
        (-F.col("tickets")).alias("change"),
        F.lit(None).cast("date").alias("reach"),
    )
    return (
        ticket_spans.select("building_id", F.inline(F.array(start_event, end_event)))
        .groupBy("building_id", "date")
        .agg(F.sum("change").alias("change"), F.max("reach").alias("reach"))
        .groupBy("building_id")
        .agg(F.collect_list(F.struct("date", "change", "reach")).alias("calendar"))
    )


def spike_ticket_attribution(
    spikes: DataFrame, tickets: DataFrame, lead_days: int = 7
) -> DataFrame:
    """Match each spike to its building's tickets open that day or created up to ``lead_days`` later.

    Returns the ticket count and the ticket created closest to the spike, breaking ties by lowest
    id. The count and the closest creation dates come from the building's ticket timeline, whose
    size is bounded by distinct dates rather than ticket volume. Only tickets created on those
    closest dates are then joined.
    """
    ticket_spans = materialize(
        tickets.withColumn("last_day", period_end(date.max))
        .filter(F.col("created_date") - lead_days <= F.col("last_day"))
        .groupBy("created_date", "last_day", "building_id")
        .agg(
            F.count("*").alias("tickets"),
            F.min(F.struct("work_order_id", "category")).alias("ticket"),
        ),
        "ticket-spans",
    )
    spike_date = F.col("date")
    past_events = F.filter("calendar", lambda event: event["date"] <= spike_date)
    related_count = F.aggregate(
        past_events, F.lit(0).cast("bigint"), lambda acc, event: acc + event["change"]
    )
    active_events = F.filter(past_events, lambda event: event["reach"] >= spike_date)
    min_distance = F.array_min(
        F.transform(
            active_events,
            lambda event: F.abs(F.datediff(event["date"] + lead_days, spike_date)),
        )
    )
    spike_cols = ["building_id", "meter_type", "date", "z_score"]
    nearest_dates = F.array(
        spike_date - F.col("distance"), spike_date + F.col("distance")
    )
    is_related = spike_date.between(
        F.col("created_date") - lead_days, F.col("last_day")
    )
    nearest_ticket = F.min(F.when(is_related, F.col("ticket")))
    return (
        spikes.join(
            _build_ticket_timelines(ticket_spans, lead_days), "building_id", "left"
        )
        .select(
            *spike_cols,
            F.zeroifnull(related_count).alias("related_tickets"),
            min_distance.alias("distance"),
        )
        .withColumn("created_date", F.explode(nearest_dates))
        .join(ticket_spans, ["building_id", "created_date"], "left")
        .groupBy(*spike_cols, "related_tickets")
        .agg(
            nearest_ticket["work_order_id"].alias("nearest_work_order_id"),
            nearest_ticket["category"].alias("nearest_category"),
        )
    )
