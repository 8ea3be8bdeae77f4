"""Maintenance ticket reports: duplicates, resolution times and deadline compliance."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.parsing import prevent_filter_pushdown
from meterlake.functions.text import normalize_text
from meterlake.operators.joins import broadcast_if_small
from meterlake.rules import URGENT_PRIORITIES
from meterlake.sources.scratch import materialize


def duplicate_work_orders(tickets: DataFrame, within_days: int = 7) -> DataFrame:
    """Return duplicate tickets, each linked to the original ticket for the same fault.

    A fault is a chain of a building's tickets with the same description (ignoring case and
    whitespace), each created at most ``within_days`` after the previous one. Tickets are aggregated
    by date first, so a ticket filed a million times adds only one row to the window partition.
    """
    fault_key = ["building_id", "digest"]
    required_cols = ["work_order_id", "building_id", "created_date"]
    hashed_tickets = materialize(
        tickets.dropna(subset=required_cols)
        .withColumn("wording", prevent_filter_pushdown(normalize_text("description")))
        .filter(F.col("wording") != "")
        .select(*required_cols, F.unhex(F.sha2("wording", 256)).alias("digest")),
        "ticket-digests",
    )
    fault_window = Window.partitionBy(*fault_key).orderBy("created_date")
    gap_days = F.datediff("created_date", F.lag("created_date").over(fault_window))
    chain_window = Window.partitionBy(*fault_key, "chain")
    repeated_faults = materialize(
        hashed_tickets.groupBy(*fault_key, "created_date")
        .agg(
            F.min("work_order_id").alias("work_order_id"), F.count("*").alias("tickets")
        )
        .withColumn("after_gap", gap_days > within_days)
        .withColumn("chain", F.count_if("after_gap").over(fault_window))
        .select(
            *fault_key,
            "created_date",
            F.min(F.struct("created_date", "work_order_id"))
            .over(chain_window)
            .alias("original"),
            F.sum("tickets").over(chain_window).alias("fault_tickets"),
        )
        .filter(F.col("fault_tickets") > 1),
        "repeated-faults",
    )
    return (
        hashed_tickets.join(
            broadcast_if_small(repeated_faults), [*fault_key, "created_date"]
        )
        .filter(F.col("work_order_id") != F.col("original.work_order_id"))
        .select(
            "work_order_id",
            "building_id",
            "created_date",
            F.col("original.work_order_id").alias("original_work_order_id"),
            F.datediff("created_date", "original.created_date").alias(
                "days_after_original"
            ),
            "fault_tickets",
        )
    )


def resolution_times(tickets: DataFrame) -> DataFrame:
    """Summarize days to close by category and priority, including exact percentiles.

    Tickets with a missing date or a closing date before creation are excluded. Percentiles are
    computed from a frequency count per duration, so a group's tickets are never buffered in memory.
    """
    group_cols = ["category", "priority"]
    days_open = F.col("days_open")
    frequency = F.col("count")
    return (
        tickets.filter(
            (F.col("status") == "Closed")
            & F.isnotnull("closed_date")
            & (days_open >= 0)
        )
        .groupBy(*group_cols, days_open)
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("closed_tickets"),
            (F.sum(days_open * frequency) / F.sum(frequency)).alias("mean_days"),
            F.percentile(days_open, 0.5, frequency).alias("median_days"),
            F.percentile(days_open, 0.9, frequency).alias("p90_days"),
            F.max(days_open).alias("max_days"),
        )
    )


def urgent_hvac_progress(
    tickets: DataFrame, buildings: DataFrame, deadline: date
) -> DataFrame:
    """Count High and Critical HVAC tickets created up to ``deadline``, by site and outcome.

    A site meets the goal if all such tickets were closed by the deadline, or if it has none.
    Outcomes depend on dates rather than current status, and a closing date before creation counts
    as not closed. Buildings without a site are grouped under a null ``site_id``.
    """
    valid_closed_date = F.when(
        F.col("closed_date") >= F.col("created_date"), F.col("closed_date")
    )
    outcomes = {
        "closed_in_time": valid_closed_date <= deadline,
        "closed_late": valid_closed_date > deadline,
        "not_closed": valid_closed_date.isNull(),
    }
    building_counts = (
        tickets.filter(
            (F.col("category") == "HVAC") & F.col("priority").isin(*URGENT_PRIORITIES)
        )
        .filter(F.col("created_date") <= deadline)
        .groupBy("building_id")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
    )
    return (
        building_counts.join(
            buildings.select("building_id", "site_id"), "building_id", "full"
        )
        .groupBy("site_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in outcomes))
        .withColumn("meets_goal", F.col("closed_late") + F.col("not_closed") == 0)
    )
