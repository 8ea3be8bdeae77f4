"""Tests for executed query plans: predicate pushdown, scan counts and skew join handling."""

import pytest
from pyspark.sql import functions as F

from meterlake.operators import buildings, measures
from meterlake.queries.catalog import get_saved_queries

QUERIES = get_saved_queries()


@pytest.fixture
def executed_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "building_consumption_by",
        "building_weekday_load",
        "next_day_load_forecast",
        "site_change_attribution",
        "site_monthly_trend",
        "site_peak_demand",
        "work_order_month_consumption",
    ],
)
def test_readings_are_scanned_once_with_filter_pushdown(
    spark, odd_dir, executed_plan, name
):
    plan = executed_plan(QUERIES[name](spark, odd_dir))
    (scan,) = [line for line in plan.splitlines() if "meter_readings.parquet" in line]
    assert "EqualTo(meter_type,electricity)" in scan.split("PushedFilters")[1]
    assert "source_site" not in scan


def test_household_report_prunes_columns_and_parses_once(spark, odd_dir, executed_plan):
    plan = executed_plan(QUERIES["monthly_cost_breakdown"](spark, odd_dir))
    assert (
        plan.count("FileScan") == 1 and "voltage" not in plan and "Python" not in plan
    )
    assert (
        plan.count("RLIKE(reading_date") == plan.count("RLIKE(global_active_power") == 1
    )


def test_recommendations_use_top_n_instead_of_global_sort(
    spark, odd_dir, executed_plan
):
    assert "TakeOrderedAndProject" in executed_plan(
        QUERIES["recommend_measures"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "maintenance_impact",
        "recommend_measures",
        "spike_ticket_attribution",
        "ticket_measure_match",
        "work_order_period_consumption",
    ],
)
def test_range_and_text_joins_avoid_cartesian_product_and_broadcast(
    spark, odd_dir, executed_plan, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(QUERIES[name](spark, odd_dir))
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_ticket_measure_match_uses_no_python_udfs(
    spark, odd_dir, executed_plan, monkeypatch
):
    monkeypatch.setattr(measures, "materialize", lambda df, label: df)
    assert "Python" not in executed_plan(
        QUERIES["ticket_measure_match"](spark, odd_dir)
    )


def test_skewed_partition_is_split_when_metadata_is_too_large_to_broadcast(
    spark, executed_plan, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    readings_df = spark.range(30_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS building_id", "rand(1) AS kwh"
    )
    metadata_df = spark.range(1000).select(
        F.col("id").cast("string").alias("building_id"), "id"
    )
    assert "skew=true" in executed_plan(
        buildings.with_building_attributes(readings_df, metadata_df, "id")
    )
