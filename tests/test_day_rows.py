"""Test that packed daily rows match a plain aggregation by meter and timestamp."""

from pyspark.sql import functions as F

from meterlake.operators.buildings import METER_KEY, READING_KEY, valid_readings
from meterlake.operators.day_rows import pack_current_days, pack_days, unpack_days
from meterlake.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_pack_unpack_round_trip_matches_group_by(spark, odd_dir):
    readings_df = valid_readings(read_table(spark, odd_dir, "meter_readings"))
    packed_df = pack_days(readings_df, METER_KEY, total="sum(kwh)", copies="count(*)")
    expected_df = readings_df.groupBy(*READING_KEY).agg(
        F.sum("kwh").alias("total"), F.count("*").alias("copies")
    )
    assert_same_rows(
        unpack_days(packed_df).filter("copies > 0").select(*expected_df.columns),
        expected_df,
    )


def test_deduplication_keeps_latest_received_then_highest_kwh(spark, odd_dir):
    readings_df = valid_readings(read_table(spark, odd_dir, "meter_readings"))
    latest_df = readings_df.groupBy(*READING_KEY).agg(
        F.max(F.struct("received_at", "kwh")).alias("last")
    )
    expected_df = latest_df.select(*READING_KEY, "last.*")
    actual_df = unpack_days(pack_current_days(readings_df, METER_KEY)).filter(
        "kwh IS NOT NULL"
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
