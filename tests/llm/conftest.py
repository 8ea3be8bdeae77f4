"""Fixtures for the corpus operator tests."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm.corpus import get_executed_plan


@pytest.fixture
def several_partitions(configure):
    """Disable AQE partition coalescing, so that small inputs exercise partition boundaries."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )


@pytest.fixture
def assert_no_python(monkeypatch):
    """Assert that the plans of a result and its intermediate writes contain no Python UDFs."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **options)

    def check_plans(result_df):
        assert not re.search(
            "Python|InPandas|InArrow", "".join([*plans, get_executed_plan(result_df)])
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return check_plans
