"""Machine learning jobs on meter readings and maintenance tickets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import (
    anomalies,
    clustering,
    disaggregation,
    forecast,
    triage,
    usage_type,
)
from meterlake.queries.inputs import REPORT_YEAR, open_inputs, create_scratch_store
from meterlake.sources.store import Store

# Household zone models are trained on readings before this date.
ZONE_TRAINING_END = date(2008, 1, 1)

FORECAST_DAY = date(REPORT_YEAR + 1, 1, 1)


def load_shape_clusters(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Group buildings into six clusters by the shape of their daily electricity load profile."""
    store = store or create_scratch_store(spark, "clusters")
    return clustering.cluster_load_shapes(
        open_inputs(spark, data_dir).readings(), store
    )


def building_load_forecast(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Backtest day-ahead forecasts of each building's hourly electricity over the report year."""
    store = store or create_scratch_store(spark, "forecast")
    return forecast.backtest_forecasts(
        open_inputs(spark, data_dir).readings(), store, year
    )


def next_day_load_forecast(
    spark: SparkSession, data_dir: str, *, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly electricity per building, by default for the day after the report year."""
    return forecast.forecast_day(open_inputs(spark, data_dir).readings(), day)


def usage_type_inference(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Predict each building's usage type from its electricity load, alongside its listed type."""
    store = store or create_scratch_store(spark, "usage")
    inputs = open_inputs(spark, data_dir)
    return usage_type.infer_usage(inputs.readings(), inputs.buildings(), store)


def work_order_triage(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Predict ticket categories from descriptions, training on tickets before the report year."""
    store = store or create_scratch_store(spark, "triage")
    tickets = open_inputs(spark, data_dir).tickets()
    return triage.triage_tickets(tickets, store, train_before=date(year, 1, 1))


def zone_disaggregation(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    *,
    train_before: date = ZONE_TRAINING_END,
) -> DataFrame:
    """Estimate hourly kitchen, laundry and climate consumption from the main meter alone."""
    store = store or create_scratch_store(spark, "zones")
    staged_df = open_inputs(spark, data_dir).household_staged()
    return disaggregation.disaggregate_zones(staged_df, store, train_before)


def hourly_anomaly_scores(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Score each reading against its meter's baseline load for that hour, day and season."""
    store = store or create_scratch_store(spark, "anomalies")
    inputs = open_inputs(spark, data_dir)
    anomalies.fit_load_baselines(inputs.readings(), inputs.buildings(), store)
    return anomalies.score_readings(inputs.readings(), store)
