"""Attribute a site's year-over-year usage change to its top contributing building and open tickets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import is_finite, percent_change
from meterlake.operators.buildings import filter_by_meter_type, with_building_attributes
from meterlake.operators.work_orders import period_end
from meterlake.rules import ELECTRICITY


def _with_expected_kwh(monthly_usage: DataFrame) -> DataFrame:
    """Add ``expected_kwh``: days with data times the same month's daily average a year earlier."""
    prior_year_window = (
        Window.partitionBy("building_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    prior_daily_kwh = F.max(F.col("total_kwh") / F.col("days_with_data")).over(
        prior_year_window
    )
    return (
        monthly_usage.filter(is_finite("total_kwh"))
        .withColumn("expected_kwh", prior_daily_kwh * F.col("days_with_data"))
        .filter(F.isnotnull("expected_kwh"))
    )


def _with_open_tickets(building_months: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``open_tickets``: the number of the building's tickets open on any day of the month.

    Uses a running sum of tickets opened minus closed to avoid a range join of tickets to months.
    """

    def build_delta(date_col: Column, month_offset: int, delta: int) -> Column:
        month_index = F.year(date_col) * 12 + F.month(date_col) + month_offset
        return F.struct(month_index.alias("serial"), F.lit(delta).alias("step"))

    first_day = F.col("created_date")
    last_day = period_end(date.max)
    monthly_deltas = (
        tickets.filter(first_day <= last_day)
        .select(
            "building_id",
            F.inline(
                F.array(build_delta(first_day, 0, 1), build_delta(last_day, 1, -1))
            ),
        )
        .groupBy("building_id", "serial")
        .agg(F.sum("step").alias("step"))
    )
    cumulative_window = Window.partitionBy("building_id").orderBy("serial")
    return (
        building_months.withColumn("serial", F.col("year") * 12 + F.col("month"))
        .unionByName(monthly_deltas, allowMissingColumns=True)
        .withColumn("open_tickets", F.zeroifnull(F.sum("step").over(cumulative_window)))
        .filter(F.isnull("step"))
        .drop("serial", "step")
    )


def site_change_attribution(
    monthly_usage: DataFrame,
    buildings: DataFrame,
    tickets: DataFrame,
    meter_type: str = ELECTRICITY,
) -> DataFrame:
    """Return each site's monthly year-over-year change and the building with the largest change.

    Only buildings with a finite total in both months are compared, normalized by days with data, so
    new meters and data gaps are not mistaken for usage changes. Buildings are ranked by absolute
    change, breaking ties by lowest ``building_id``.
    """
    total = F.col("total_kwh")
    expected = F.col("expected_kwh")
    change = (total - expected).alias("building_change_kwh")
    top_contributor = F.min(
        F.struct(-F.round(F.abs(total - expected), 6), "building_id", change)
    )
    site_months = (
        with_building_attributes(
            _with_expected_kwh(filter_by_meter_type(monthly_usage, meter_type)),
            buildings,
            "site_id",
        )
        .filter(F.isnotnull("site_id"))
        .groupBy("site_id", "year", "month")
        .agg(
            F.count("*").alias("compared_buildings"),
            F.sum(total).alias("total_kwh"),
            F.sum(expected).alias("expected_kwh"),
            percent_change(F.sum(total), F.sum(expected)).alias("change_pct"),
            *(
                top_contributor[name].alias(name)
                for name in ("building_id", "building_change_kwh")
            ),
        )
    )
    return _with_open_tickets(site_months, tickets)
