"""CSV readers and writers. All fields are read as strings and selected by header name."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources import filesystem

# Columns of a household meter file. Data loggers name the first two Date and Time.
HOUSEHOLD_FIELDS = (
    "reading_date",
    "reading_time",
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
_LOGGER_COLUMN_MAPPING = {"date": "reading_date", "time": "reading_time"}


def _read_with_header(spark: SparkSession, path: str, **options) -> DataFrame:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    # With enforceSchema disabled, a file with a mismatched header fails the read instead of
    # having its columns mapped by position.
    df = spark.read.csv(path, header=True, escape='"', enforceSchema=False, **options)
    return df.toDF(*(name.strip().lower() for name in df.columns))


def _select_required_columns(
    df: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*columns)


def read_household_csv(
    spark: SparkSession, path: str, household_id: int = 0
) -> DataFrame:
    """Read semicolon-delimited files of minute-level readings, treating ``?`` as null.

    Files without a ``household_id`` column are assigned the given ``household_id``.
    """
    df = _read_with_header(spark, path, sep=";", nullValue="?").withColumnsRenamed(
        _LOGGER_COLUMN_MAPPING
    )
    id_col = (
        F.col("household_id") if "household_id" in df.columns else F.lit(household_id)
    )
    df = df.withColumn("household_id", id_col.try_cast("bigint"))
    return _select_required_columns(df, ("household_id", *HOUSEHOLD_FIELDS), path)


def read_table_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns from CSV files that may contain multiline quoted fields."""
    # Use a random nullValue, since by default Spark also reads quoted empty strings as null.
    df = _read_with_header(spark, path, multiLine=True, nullValue=uuid4().hex)
    return _select_required_columns(df, columns, path)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files whose strings round-trip through `read_table_csv`.

    Each file has a header, and nulls are written as empty fields.
    """
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
