"""Recurring reports published as stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import MONTH_NAMES
from meterlake.operators.gap_filling import count_hours_by_origin
from meterlake.operators.profiling import profile_table
from meterlake.sources.store import PERIOD_COLUMN, Store

MONTHLY_EUI_TABLE = "monthly_eui_report"
SCORECARD_TABLE = "quarterly_scorecard"
CATALOGUE_TABLE = "column_catalogue"
RESTATEMENT_TABLE = "monthly_eui_restatement"
FILLED_SERIES_TABLE = "filled_readings"
FILLED_HOURS_TABLE = "filled_hours_per_meter"

# Groups of correlated columns in the layer tables: time attributes and meter attributes.
_COLUMN_FAMILIES = (
    (
        "ts",
        "hour_ts",
        "date",
        "date_day",
        "year",
        "month",
        "hour",
        "hour_of_day",
        "weekday_type",
        "season",
        "is_business_hours",
    ),
    ("building_id", "meter_type", "site_id", "primaryspaceusage"),
)


def publish_monthly_eui(
    store: Store, report: DataFrame, month: tuple[int, int] | None = None
) -> DataFrame:
    """Write `goals.monthly_eui_report` partitioned by month and return all stored months.

    If ``month`` is given as ``(year, month)``, only that partition is overwritten.
    """
    df = report.withColumn(PERIOD_COLUMN, F.col("year") * 100 + F.col("month"))
    with store.transaction() as txn:
        if month is None:
            txn.replace(MONTHLY_EUI_TABLE, df, partition_by=PERIOD_COLUMN)
        else:
            period = month[0] * 100 + month[1]
            txn.replace_periods(
                MONTHLY_EUI_TABLE, df.filter(F.col(PERIOD_COLUMN) == period), [period]
            )
    return store.read(MONTHLY_EUI_TABLE).drop(PERIOD_COLUMN)


def read_monthly_eui(store: Store, year: int, month: int) -> DataFrame:
    """Read one month of the stored report without scanning the other partitions."""
    return store.read(MONTHLY_EUI_TABLE, [year * 100 + month]).drop(PERIOD_COLUMN)


def _publish_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    with store.transaction() as txn:
        txn.replace(table, df)
    return store.read(table)


def publish_scorecard(store: Store, scorecard: DataFrame) -> DataFrame:
    """Overwrite the stored `goals.quarterly_scorecard` and return the stored table."""
    return _publish_table(store, SCORECARD_TABLE, scorecard)


def publish_restatement(store: Store, restatement: DataFrame) -> DataFrame:
    """Overwrite the stored `monthly_eui_restatement` and return the stored table."""
    return _publish_table(store, RESTATEMENT_TABLE, restatement)


def publish_filled_series(store: Store, series: DataFrame) -> DataFrame:
    """Write and return the `fill_gaps` result, and also write per-meter hour counts by origin."""
    series_with_period = series.withColumn(
        PERIOD_COLUMN, F.year("ts") * 100 + F.month("ts")
    )
    with store.transaction() as txn:
        txn.replace(FILLED_SERIES_TABLE, series_with_period, partition_by=PERIOD_COLUMN)
        txn.replace(
            FILLED_HOURS_TABLE, count_hours_by_origin(txn.read(FILLED_SERIES_TABLE))
        )
    return store.read(FILLED_SERIES_TABLE).drop(PERIOD_COLUMN)


def publish_catalogue(store: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the given tables and overwrite the stored column catalogue."""
    profiles = [
        profile_table(df, _COLUMN_FAMILIES).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return _publish_table(
        store, CATALOGUE_TABLE, reduce(DataFrame.unionByName, profiles)
    )


def unpivot_standard_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the household layer's standard reports into one long-format table for dashboards.

    The result has one row per report number, household, row label and measure.
    """
    month_number = F.array_position(F.lit(MONTH_NAMES), F.col("month_name"))
    month_label = F.format_string("%04d-%02d", "year", month_number)
    candidate_label_columns = (
        "year",
        "month_name",
        "season",
        "weekday_type",
        "hour_of_day",
        "date_day",
    )
    unpivoted_dfs = []
    for report_number, report in enumerate(reports.values(), start=1):
        label_columns = [
            name for name in report.columns if name in candidate_label_columns
        ]
        label = (
            month_label
            if "month_name" in label_columns
            else F.col(label_columns[0]).cast("string")
        )
        labeled_df = report.withColumns(
            {"report": F.lit(report_number), "label": label}
        ).drop(*label_columns)
        id_columns = ["report", "household_id", "label"]
        unpivoted_dfs.append(labeled_df.unpivot(id_columns, None, "measure", "value"))
    return reduce(DataFrame.unionByName, unpivoted_dfs)
