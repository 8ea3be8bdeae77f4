"""Summaries of tenant-reported faults, the maintenance response and the related consumption.

``reports`` is the output of `match_reports`; ``faults`` is the output of
`reported_faults`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.buildings import filter_by_meter_type, with_building_attributes
from meterlake.operators.joins import left_join_null_safe
from meterlake.operators.maintenance import add_usage_in_spans
from meterlake.operators.work_orders import is_unresolved
from meterlake.rules import ELECTRICITY

NO_WORK_ORDER = "No work order"
UNRESOLVED = "Unresolved"
REPORTED_AFTER_CLOSING = "Reported after closing"
CLOSED = "Closed"


def _aggregate_by_fault(reports: DataFrame) -> DataFrame:
    """Aggregate reports to one row per fault, keeping only faults with at least one request."""
    request_date = F.when(F.isnotnull("request_id"), F.col("created_date"))
    work_order = F.when(
        F.isnotnull("work_order_id"), F.struct("created_date", "work_order_id")
    )
    faults = reports.groupBy("fault", "building_id").agg(
        F.min("request_id").alias("fault_id"),
        F.min(request_date).alias("first_reported"),
        F.max(request_date).alias("last_reported"),
        F.count("request_id").alias("requests"),
        F.count("work_order_id").alias("work_orders"),
        F.min(work_order).alias("first_ticket"),
        F.max("closed_date").alias("last_closed"),
        F.bool_or(is_unresolved()).alias("unresolved"),
    )
    return faults.filter(F.col("requests") > 0)


def assign_request_faults(reports: DataFrame) -> DataFrame:
    """Return each request with its fault's first work order and ``fault_id`` (lowest request ID)."""
    faults = _aggregate_by_fault(reports).select(
        "fault", "fault_id", "first_ticket.work_order_id"
    )
    requests = reports.select("request_id", "building_id", "created_at", "fault")
    return left_join_null_safe(
        requests.filter(F.isnotnull("request_id")), faults, "fault"
    ).drop("fault")


def reported_faults(reports: DataFrame) -> DataFrame:
    """Return one row per tenant-reported fault, with its first work order and ``outcome``.

    ``days_to_work_order`` is negative if the work order predates the first request. A fault is
    unresolved if any of its work orders is. A request after the last closing date suggests that
    the repair failed.
    """
    outcome = (
        F.when(F.col("work_orders") == 0, NO_WORK_ORDER)
        .when(F.col("unresolved"), UNRESOLVED)
        .when(F.col("last_reported") > F.col("last_closed"), REPORTED_AFTER_CLOSING)
        .otherwise(CLOSED)
    )
    response_days = F.datediff("first_ticket.created_date", "first_reported")
    return _aggregate_by_fault(reports).select(
        "fault_id",
        "building_id",
        "first_reported",
        "last_reported",
        "requests",
        "work_orders",
        "first_ticket.work_order_id",
        response_days.alias("days_to_work_order"),
        outcome.alias("outcome"),
    )


def summarize_site_response(faults: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count each site's faults by outcome, grouping unknown buildings under a null site.

    The mean response time excludes faults whose work order predates the first request.
    """
    outcome = F.col("outcome")
    response_days = F.col("days_to_work_order")
    return (
        with_building_attributes(faults, buildings, "site_id")
        .groupBy("site_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("faults"),
            F.count_if(outcome == NO_WORK_ORDER).alias("without_work_order"),
            F.count_if(outcome == UNRESOLVED).alias("unresolved"),
            F.count_if(outcome == REPORTED_AFTER_CLOSING).alias(
                "reported_after_closing"
            ),
            F.avg(F.when(response_days >= 0, response_days)).alias(
                "mean_days_to_work_order"
            ),
        )
    )


def unattended_consumption(
    faults: DataFrame,
    daily_usage: DataFrame,
    window_days: int = 14,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Compare mean daily building usage before and after each fault that has no work order.

    The "after" window starts on the day of the first report. A window's mean is null if it has no
    days with readings.
    """
    first_reported = F.col("first_reported")
    unattended = faults.filter(
        (F.col("outcome") == NO_WORK_ORDER) & first_reported.isNotNull()
    ).select("fault_id", "building_id", first_reported, "requests")
    spans = {
        "before": (first_reported - window_days, first_reported - 1),
        "after": (first_reported, first_reported + window_days - 1),
    }
    avg_before, avg_after = (
        F.try_divide(f"kwh_{span}", f"days_{span}") for span in spans
    )
    return add_usage_in_spans(
        unattended, filter_by_meter_type(daily_usage, meter_type), spans
    ).select(
        *unattended.columns,
        "days_before",
        "days_after",
        avg_before.alias("avg_kwh_before"),
        avg_after.alias("avg_kwh_after"),
        (avg_after - avg_before).alias("change_kwh"),
    )
