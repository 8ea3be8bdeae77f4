"""Tests for sustainability goal thresholds and ranking within large groups."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pytest import approx
from meterlake.operators.buildings import meter_months
from meterlake.operators.ranking import rank_in_large_groups, tile_number
from meterlake.operators.work_orders import ticket_table
from tests.builders import make_building, make_input_df, reading, values


@pytest.fixture
def listed(spark):
    """Return metadata for two 365 sq ft buildings, sized so that EUI equals kWh per day."""
    return make_input_df(
        spark,
        "building_metadata",
        [make_building("A", 365.0), make_building("B", 365.0)],
    )


@pytest.fixture
def targets(spark):
    return make_input_df(
        spark, "site_targets", [{"site_id": "North", "target_eui": 10.0}]
    )


def make_meter_months_df(spark, *rows):
    return meter_months(
        make_input_df(spark, "meter_readings", [reading(*row) for row in rows])
    )


def make_tickets_df(spark, *rows):
    return ticket_table(
        make_input_df(spark, "work_orders", list(rows)), date(2018, 3, 1)
    )


def test_ranking_across_partitions_matches_window_functions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    id_col = F.col("id")
    group_key = F.when(id_col < 60, F.floor(F.sqrt(2 * id_col))).when(
        id_col % 3 > 0, -1
    )
    df = spark.range(3000).select(
        "id", group_key.alias("peers"), (id_col * 7 % 5).alias("score")
    )
    window = Window.partitionBy("peers").orderBy("score", "id")
    comparison_df = rank_in_large_groups(df, "peers", ["score", "id"]).select(
        F.col("rank") == F.row_number().over(window),
        tile_number(F.col("rank"), F.col("group_size"), 4) == F.ntile(4).over(window),
    )
    assert [tuple(row) for row in comparison_df.collect()] == [(True, True)] * 3000
