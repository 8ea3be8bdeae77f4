"""Unpivot wide meter files into long-format readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.parsing import (
    parse_double,
    parse_iso_timestamp,
    prevent_filter_pushdown,
)
from meterlake.sources.meter_files import FILE_KEY, MeterFiles

STAGED_COLUMNS = ["ts", "building_id", "meter_type", "kwh"]


def unpivot_cells(files: MeterFiles, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-empty ``cell`` in a building column, plus the ``keep`` columns.

    The timestamp is parsed once per line and is null if invalid.
    """
    lines = files.lines.withColumn(
        "ts", parse_iso_timestamp(F.substring_index("line_text", ",", 1))
    )
    line_cells = F.slice(F.split("line_text", ","), 2, F.size("building_ids"))
    cells = lines.select("*", F.posexplode(line_cells).alias("position", "cell"))
    building_id = F.get("building_ids", "position").alias("building_id")
    return cells.filter(F.col("cell") != "").select(
        "ts", building_id, "meter_type", "cell", *keep
    )


def stage_meter_files(files: MeterFiles, keep: Sequence[str] = ()) -> DataFrame:
    """Parse non-negative numeric cells into readings, passing through the ``keep`` columns.

    NaN, infinity, duplicates and null timestamps are retained so quality checks can report them.
    """
    return (
        unpivot_cells(files, keep)
        .select("*", prevent_filter_pushdown(parse_double(F.col("cell"))).alias("kwh"))
        .filter(F.col("kwh") >= 0)
        .select(*STAGED_COLUMNS, *keep)
    )


def build_file_ledger(files: MeterFiles, staged: DataFrame) -> DataFrame:
    """Reconcile each file's cell count with its staged rows, which must include the file key."""
    widths = files.headers.select(
        *FILE_KEY, F.size("building_ids").cast("bigint").alias("width")
    )
    staged_counts = staged.groupBy(*FILE_KEY).count()
    is_loaded = F.isnotnull("width")
    column_count = F.zeroifnull("width")
    row_count = F.zeroifnull("count")
    line_count = F.when(is_loaded, F.col("data_lines")).otherwise(0)
    return (
        files.listing.join(widths, FILE_KEY, "left")
        .join(staged_counts, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            is_loaded.alias("is_loaded"),
            column_count.alias("building_columns"),
            line_count.alias("data_lines"),
            row_count.alias("staged_rows"),
            (column_count * line_count - row_count).alias("skipped_cells"),
        )
    )
