"""Maintenance ticket parsing, search and backlog reporting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.parsing import parse_decimal, parse_iso_date
from meterlake.functions.text import empty_to_null, contains_term
from meterlake.rules import CRITICAL_HVAC_DAYS, URGENT_PRIORITIES

# Columns in a maintenance system export.
TICKET_FIELDS = (
    "work_order_id",
    "building_id",
    "site_id",
    "primaryspaceusage",
    "sqft",
    "created_date",
    "closed_date",
    "priority",
    "category",
    "status",
    "description",
    "resolution_notes",
)
_PARSERS = {
    "sqft": parse_decimal,
    "created_date": parse_iso_date,
    "closed_date": parse_iso_date,
}


def parse_tickets(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw tickets, passing through ``keep`` columns. Empty or invalid values become null."""
    typed_cols = (
        _PARSERS.get(name, empty_to_null)(F.col(name)).alias(name)
        for name in TICKET_FIELDS
    )
    return raw.select(*typed_cols, *keep)


def period_end(as_of: date) -> Column:
    """Return the ticket's closing date, or ``as_of`` if it is null, regardless of status."""
    return F.coalesce("closed_date", F.lit(as_of))


def with_days_open(tickets: DataFrame, as_of: date) -> DataFrame:
    """Add ``days_open``, from creation to `period_end`; negative if the dates are reversed."""
    days_open = F.datediff(period_end(as_of), "created_date")
    return tickets.withColumn("days_open", days_open.cast("bigint"))


def ticket_table(raw: DataFrame, as_of: date) -> DataFrame:
    """Return parsed tickets with ``days_open``, the input to all ticket analyses."""
    return with_days_open(parse_tickets(raw), as_of)


def is_unresolved() -> Column:
    """Return whether a ticket's status is not ``Closed``, or null if the status is null."""
    return F.col("status") != "Closed"


def is_critical_hvac() -> Column:
    """Return whether a ticket is subject to the resolution goal for critical HVAC work."""
    return (F.col("priority") == "Critical") & (F.col("category") == "HVAC")


def _is_overdue(max_days: int) -> Column:
    return is_unresolved() & is_critical_hvac() & (F.col("days_open") > max_days)


def urgent_tickets(
    tickets: DataFrame,
    priorities: Sequence[str] = URGENT_PRIORITIES,
    category: str | None = None,
) -> DataFrame:
    """Return unresolved tickets with the given priorities, optionally filtered by category."""
    urgent = tickets.filter(is_unresolved() & F.col("priority").isin(list(priorities)))
    return urgent if category is None else urgent.filter(F.col("category") == category)


def search_work_orders(tickets: DataFrame, term: str) -> DataFrame:
    """Search ticket descriptions and resolution notes for a literal term, ignoring case."""
    return tickets.select(
        "work_order_id",
        "building_id",
        "created_date",
        "priority",
        "status",
        "description",
        contains_term("description", term).alias("in_description"),
        contains_term("resolution_notes", term).alias("in_notes"),
    ).filter(F.col("in_description") | F.col("in_notes"))


def urgent_backlog(
    tickets: DataFrame,
    priorities: Sequence[str] = URGENT_PRIORITIES,
    category: str | None = None,
) -> DataFrame:
    """Aggregate `urgent_tickets` per building: count, oldest creation date and overdue count."""
    return (
        urgent_tickets(tickets, priorities, category)
        .groupBy("building_id")
        .agg(
            F.count("*").alias("open_tickets"),
            F.min("created_date").alias("oldest_created_date"),
            F.count_if(_is_overdue(CRITICAL_HVAC_DAYS)).alias("overdue_critical_hvac"),
        )
    )


def open_work_orders(
    tickets: DataFrame,
    priorities: Sequence[str] = URGENT_PRIORITIES,
    category: str | None = None,
) -> DataFrame:
    """Return `urgent_backlog` without the overdue count, so it is independent of the as-of date."""
    return urgent_backlog(tickets, priorities, category).drop("overdue_critical_hvac")


def overdue_work_orders(
    tickets: DataFrame, max_days: int = CRITICAL_HVAC_DAYS
) -> DataFrame:
    """Return unresolved critical HVAC tickets that have been open for more than ``max_days``."""
    return tickets.filter(_is_overdue(max_days)).select(
        "work_order_id", "building_id", "site_id", "created_date", "status", "days_open"
    )
