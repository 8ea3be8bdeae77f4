"""Schemas and readers for raw input tables, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.filesystem import escape_glob

_TICKET_FIELDS_DDL = """
    work_order_id string, building_id string, site_id string, primaryspaceusage string,
    sqft string, created_date string, closed_date string, priority string, category string,
    status string, description string, resolution_notes string
"""

SCHEMAS = {
    "household_readings": """
        household_id bigint, reading_date string, reading_time string,
        global_active_power string, global_reactive_power string, voltage string,
        global_intensity string, sub_metering_1 string, sub_metering_2 string,
        sub_metering_3 string, received_at timestamp_ntz
    """,
    "meter_readings": """
        source_site string, building_id string, meter_type string, ts timestamp_ntz,
        kwh double, received_at timestamp_ntz
    """,
    "meter_file_lines": "export_id bigint, file_name string, line_no bigint, line_text string",
    "building_metadata": """
        building_id string, site_id string, primaryspaceusage string,
        sub_primaryspaceusage string, sqm double, sqft double, lat double, lng double,
        timezone string, industry string, yearbuilt string, numberoffloors string,
        electricity string, gas string, hotwater string, chilledwater string, steam string,
        water string, irrigation string, solar string, occupants string
    """,
    "site_targets": "site_id string, target_eui double",
    "work_orders": _TICKET_FIELDS_DDL,
    "work_order_updates": f"update_id bigint, changed_at timestamp_ntz, {_TICKET_FIELDS_DDL}",
    "efficiency_measures": """
        eem_id bigint, document string, cat_lev1 string, cat_lev2 string, eem_name string
    """,
    "service_requests": """
        request_id bigint, building_id string, created_at timestamp_ntz, description string
    """,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def list_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List each file's ``path``, ``name`` (relative to ``data_dir``) and ``size``.

    File contents are not read.
    """
    files_df = spark.read.format("binaryFile").load(f"{data_dir}/{table}.parquet")
    relative_path = F.regexp_extract("path", rf"/({table}\.parquet(/.*)?)$", 1)
    return files_df.select(
        "path", relative_path.alias("name"), F.col("length").alias("size")
    )


def read_table_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Read the given files of an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(*map(escape_glob, paths))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming source path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
