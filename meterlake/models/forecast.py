"""Day-ahead forecasts of each building's hourly electricity consumption.

The forecast for an hour is the median of that hour on the last three days of the same type (weekday
or weekend). This adapts to a level shift within two days and ignores a single spike. With fewer
than three values it uses the most recent one, and with none it falls back to the naive forecast:
the mean over all earlier dates. A building's first date has no forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.dates import is_weekend
from meterlake.functions.numeric import array_sum
from meterlake.models.evaluation import write_and_log_report
from meterlake.operators.buildings import finite_readings, filter_by_meter_type
from meterlake.operators.day_rows import pack_days, unpack_days
from meterlake.rules import ELECTRICITY
from meterlake.sources.store import Store

FORECASTS_TABLE = "load_forecasts"
ERRORS = "forecast_errors"

# Maps each lag column to its offset, counted in days of the same type.
_LAG_DAYS = {"last_kwh": 1, "second_last_kwh": 2, "third_last_kwh": 3}


def _daily_history_before(readings: DataFrame, end: date) -> DataFrame:
    valid_df = finite_readings(filter_by_meter_type(readings, ELECTRICITY)).filter(
        F.to_date("ts") < end
    )
    return pack_days(valid_df, ["building_id"], actual_kwh="avg(kwh)")


def _naive_kwh() -> Column:
    observed = F.array_compact("actual_kwh")
    date_window = Window.partitionBy("building_id").orderBy(F.unix_date("date"))
    history_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    total_kwh, num_hours = (
        F.sum(value).over(history_window)
        for value in (array_sum(observed), F.size(observed))
    )
    return F.try_divide(total_kwh, num_hours)


def _predicted_kwh() -> Column:
    lag1, lag2, lag3 = map(F.col, _LAG_DAYS)
    median = F.greatest(F.least(lag1, lag2), F.least(F.greatest(lag1, lag2), lag3))
    median_if_complete = F.when((lag1 + lag2 + lag3).isNotNull(), median)
    return F.coalesce(median_if_complete, lag1, lag2, lag3, "naive_kwh").alias(
        "predicted_kwh"
    )


def _forecast_hours(daily_df: DataFrame) -> DataFrame:
    daily_df = daily_df.withColumn("date", F.to_date("day_start")).withColumn(
        "naive_kwh", _naive_kwh()
    )
    # Dates are unique within a window partition, so every preceding row is from an earlier date.
    time_offset = F.col("day_start") - F.col("date").cast("timestamp_ntz")
    day_type_window = Window.partitionBy(
        "building_id", is_weekend("date"), time_offset
    ).orderBy("date")
    lag_cols = {
        name: F.lag("actual_kwh", lag).over(day_type_window)
        for name, lag in _LAG_DAYS.items()
    }
    lagged_df = daily_df.withColumns(lag_cols).filter(F.isnotnull("naive_kwh"))
    return unpack_days(lagged_df).select(
        "building_id", "ts", "actual_kwh", _predicted_kwh(), "naive_kwh"
    )


def forecast_day(readings: DataFrame, day: date) -> DataFrame:
    """Forecast the 24 hours of ``day`` for every building with earlier readings.

    ``last_reading_date`` shows how stale the readings behind a building's forecast are.
    """
    day_start = F.col("day_start")
    actual = F.col("actual_kwh")
    observed = F.array_compact("actual_kwh")
    is_hour_aligned = day_start == F.to_date(day_start).cast("timestamp_ntz")
    is_comparable_day = is_hour_aligned & (
        is_weekend(day_start) == is_weekend(F.lit(day))
    )
    recency_window = Window.partitionBy("building_id").orderBy(
        is_comparable_day.desc(), day_start.desc()
    )
    lag_cols = (
        F.first(F.when(F.col("back") == lag, actual), ignorenulls=True).alias(name)
        for name, lag in _LAG_DAYS.items()
    )
    features_df = (
        _daily_history_before(readings, day)
        .withColumn(
            "back", F.when(is_comparable_day, F.row_number().over(recency_window))
        )
        .groupBy("building_id")
        .agg(
            (F.sum(array_sum(observed)) / F.sum(F.size(observed))).alias("naive_kwh"),
            F.to_date(F.max(day_start)).alias("last_reading_date"),
            *lag_cols,
        )
        .withColumn("day_start", F.lit(day).cast("timestamp_ntz"))
    )
    return unpack_days(features_df).select(
        "building_id", "ts", _predicted_kwh(), "last_reading_date"
    )


def backtest_forecasts(readings: DataFrame, store: Store, year: int) -> DataFrame:
    """Forecast every metered hour of a past year, and store the model and naive baseline MAE."""
    hourly_df = _forecast_hours(_daily_history_before(readings, date(year + 1, 1, 1)))
    actual = F.col("actual_kwh")
    with store.transaction() as txn:
        txn.replace(
            FORECASTS_TABLE,
            hourly_df.filter((F.year("ts") == year) & actual.isNotNull()),
        )
        errors_df = txn.read(FORECASTS_TABLE).agg(
            F.count("*").alias("hours"),
            F.avg(F.abs(F.col("predicted_kwh") - actual)).alias("model_mean_error_kwh"),
            F.avg(F.abs(F.col("naive_kwh") - actual)).alias("naive_mean_error_kwh"),
        )
        write_and_log_report(txn, ERRORS, errors_df)
    return store.read(FORECASTS_TABLE).drop("naive_kwh")
