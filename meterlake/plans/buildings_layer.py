"""The buildings layer: stored meter readings and buildings, a time dimension and metric views."""

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import buildings
from meterlake.operators.wide_files import STAGED_COLUMNS, stage_meter_files
from meterlake.plans.layer import Layer, get_layer_properties
from meterlake.rules import DEFAULT_RULES, METER_TYPES, Rules
from meterlake.sources import filesystem
from meterlake.sources.csv_files import read_table_csv
from meterlake.sources.meter_files import FILE_SUFFIX, MeterFiles, read_meter_files
from meterlake.sources.store import Store

logger = logging.getLogger(__name__)

LAYER_NAME = "buildings"
_READINGS_TABLE = "stg_meter_readings"
_DIMENSION_TABLE = "dim_building"


def define_buildings_layer(
    readings: DataFrame, building_dim: DataFrame, rules: Rules = DEFAULT_RULES
) -> Layer:
    """Define views over long-format readings (from files or a feed) and the building dimension."""
    staged = readings.filter(buildings.has_valid_kwh())
    daily = buildings.meter_days(staged)
    monthly = buildings.meter_months(staged)
    relations = {
        _READINGS_TABLE: staged.select(*STAGED_COLUMNS),
        _DIMENSION_TABLE: building_dim,
        "dim_time": buildings.time_dimension(staged, rules),
        "metric_building_hourly": buildings.hourly_metrics(staged, building_dim, rules),
        "metric_building_daily": buildings.daily_metrics(daily, building_dim),
        "metric_building_monthly": monthly,
        "metric_site_monthly": buildings.site_monthly_metrics(monthly, building_dim),
    }
    return Layer(LAYER_NAME, relations, rules)


def open_buildings_layer(spark: SparkSession, location: str) -> Layer:
    """Open the stored layer using the rules it was built with."""
    store = Store(spark, location)
    properties = get_layer_properties(store, LAYER_NAME)
    rules = Rules(**properties["rules"])
    layer = define_buildings_layer(
        store.read(_READINGS_TABLE), store.read(_DIMENSION_TABLE), rules
    )
    return replace(layer, row_counts=properties["row_counts"])


def read_stored_readings(store: Store) -> DataFrame:
    """Read the stored readings, including the ``year`` and ``month`` partition columns."""
    get_layer_properties(store, LAYER_NAME)
    return store.read(_READINGS_TABLE)


def read_stored_dimension(store: Store) -> DataFrame:
    """Read the stored building dimension."""
    get_layer_properties(store, LAYER_NAME)
    return store.read(_DIMENSION_TABLE)


def store_buildings_layer(
    files: MeterFiles, metadata: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the stored layer from wide meter files and raw building metadata.

    Both tables are replaced atomically, so a failed write leaves the previous layer intact. The
    readings are partitioned by meter type and month, so prefer reading the files with ``by_month``.
    """
    staged = stage_meter_files(files)
    readings = staged.select("*", *buildings.year_and_month(staged))
    with Store(metadata.sparkSession, location).transaction() as txn:
        row_counts = {
            _READINGS_TABLE: txn.replace(
                _READINGS_TABLE, readings, "meter_type", ["year", "month"]
            ),
            _DIMENSION_TABLE: txn.replace(
                _DIMENSION_TABLE, buildings.building_dimension(metadata)
            ),
        }
        txn.properties[LAYER_NAME] = {"rules": asdict(rules), "row_counts": row_counts}
    logger.info("Stored the buildings layer in %s: %s", location, row_counts)


def _find_meter_files(spark: SparkSession, input_dir: str) -> MeterFiles:
    if not filesystem.exists(spark, input_dir):
        raise FileNotFoundError(f"Input not found: {input_dir}")
    files = read_meter_files(spark, [input_dir], by_month=True)
    found_types = {
        row.meter_type
        for row in files.headers.select("meter_type").distinct().collect()
    }
    if not found_types:
        raise FileNotFoundError(f"No <meter type>{FILE_SUFFIX} file in {input_dir}")
    for meter_type in METER_TYPES:
        if meter_type not in found_types:
            logger.warning(
                "Skipping %s: it has no meter file in %s", meter_type, input_dir
            )
    return files


def build_buildings_layer(
    spark: SparkSession,
    input_dir: str,
    location: str,
    metadata_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Layer:
    """Build and publish the layer from wide meter files found recursively under ``input_dir``.

    ``metadata_path`` defaults to ``metadata.csv`` in that directory.
    """
    files = _find_meter_files(spark, input_dir)
    metadata_path = metadata_path or f"{input_dir}/metadata.csv"
    metadata = read_table_csv(spark, metadata_path, buildings.METADATA_FIELDS)
    store_buildings_layer(files, metadata, location, rules)
    return open_buildings_layer(spark, location).publish()
