"""Shared fixtures for the Spark session and the test datasets."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest

from meterlake.session import build_session
from meterlake.sources.store import Store
from tests.builders import make_arrow_table, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, which must not affect any result."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def land(spark, tmp_path):
    """Append rows to an input table in ``tmp_path`` as a new Parquet file."""
    file_ids = count()

    def write_file(table, *rows):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), folder / f"{next(file_ids)}.parquet"
        )

    return write_file


@pytest.fixture
def resume(spark, tmp_path, store):
    """Run a job on the available input in ``tmp_path``, reopening the store as a restart would."""
    return lambda job: job(spark, str(tmp_path), Store(spark, store.location))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
