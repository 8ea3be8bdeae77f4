"""Tests that compare approximate percentiles and distinct counts with exact results."""

from math import ceil, floor

from pyspark.sql import functions as F
from pytest import approx

from meterlake.operators.sketches import count_reporting_buildings
from meterlake.queries import buildings, household
from meterlake.queries.catalog import expand_sql
from tests.builders import values
from tests.comparison import assert_same_rows, connect_duckdb


def query_exact_values(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(expand_sql(sql)).fetchall()}


def assert_within_rank_tolerance(estimates, quantiles, sorted_values, tolerance):
    count = len(sorted_values)
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(1, floor((quantile - tolerance) * count))
        max_rank = min(count, ceil((quantile + tolerance) * count))
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_breaker_percentiles_are_within_rank_tolerance(spark, data_dir):
    currents = query_exact_values(
        data_dir,
        """SELECT household_id, list_sort(list(current_intensity_a)) FROM {{household_staging}}
        WHERE current_intensity_a IS NOT NULL GROUP BY ALL""",
    )
    rows = values(household.approx_breaker_sizing(spark, data_dir))
    assert len(rows) == len(currents)
    for household_id, count, *estimates, max_current in rows:
        sorted_values = currents[household_id,]
        assert (count, max_current) == (len(sorted_values), sorted_values[-1])
        assert_within_rank_tolerance(estimates, [0.5, 0.95, 0.99], sorted_values, 0.002)


def test_load_percentiles_are_within_rank_tolerance(spark, data_dir):
    intensities = query_exact_values(
        data_dir,
        """SELECT primaryspaceusage, meter_type, list_sort(list(kwh / sqft))
        FROM {{finite_feed}} JOIN building_metadata USING (building_id)
        WHERE sqft > 0 AND isfinite(sqft) GROUP BY ALL""",
    )
    rows = values(buildings.approx_load_percentiles(spark, data_dir))
    assert len(rows) == len(intensities)
    for usage, meter_type, count, *estimates in rows:
        sorted_values = intensities[usage, meter_type]
        assert count == len(sorted_values)
        assert_within_rank_tolerance(
            estimates, [0.25, 0.5, 0.75, 0.99], sorted_values, 0.005
        )


def test_reporting_building_counts_are_within_tolerance(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT meter_type, year(ts), month(ts),
            [count(*), count(DISTINCT building_id), count(DISTINCT (building_id, ts))]
        FROM meter_readings WHERE ts IS NOT NULL AND kwh >= 0
        GROUP BY meter_type, year(ts), ROLLUP (month(ts))""",
    )
    rows = values(buildings.approx_reporting_buildings(spark, data_dir))
    assert len(rows) == len(exact_counts)
    for meter_type, year, month, readings_count, *estimates in rows:
        exact_readings_count, *distinct_counts = exact_counts[meter_type, year, month]
        assert readings_count == exact_readings_count
        assert estimates == approx(distinct_counts, rel=0.05, abs=1)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    readings_df = spark.range(60_000, numPartitions=1).select(
        (F.col("id") % 40_000).cast("string").alias("building_id"),
        F.lit("gas").alias("meter_type"),
        F.expr("make_timestamp_ntz(2016, 1 + id % 2, 1, id % 23, 0, 0)").alias("ts"),
        F.lit(1.0).alias("kwh"),
    )
    duplicated_df = readings_df.union(readings_df).repartition(7)
    assert_same_rows(
        count_reporting_buildings(duplicated_df).drop("readings_count"),
        count_reporting_buildings(readings_df).drop("readings_count"),
    )
