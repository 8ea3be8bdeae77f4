"""Readers for wide-format meter files: a timestamp column followed by one column per building.

Each file has different columns, so no single CSV schema applies. The files are instead read as
text lines, and each line is joined to its file's header. This lets one scan cover any number of
files and splits large files across many tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.rules import METER_TYPES
from meterlake.sources.scratch import materialize

FILE_KEY = ["export_id", "file_name"]
FILE_SUFFIX = "_cleaned.csv"
METER_FILE_NAMES = [meter_type + FILE_SUFFIX for meter_type in METER_TYPES]

MAX_BROADCAST_HEADER_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 128


class MeterFiles(NamedTuple):
    """A set of files, keyed by ``export_id`` and ``file_name``.

    Attributes:
        listing: One row per file, with its ``data_lines`` count.
        headers: One row per recognized meter file, with its ``meter_type`` and ``building_ids``.
        lines: One row per data line (``line_text``) of those meter files, joined to its header's
            ``meter_type`` and ``building_ids``.
    """

    listing: DataFrame
    headers: DataFrame
    lines: DataFrame


def _parse_meter_headers(header_lines: DataFrame) -> DataFrame:
    fields = F.split("header_text", ",")
    return header_lines.filter(F.col("file_name").isin(METER_FILE_NAMES)).select(
        *FILE_KEY,
        "header_text",
        F.substring_index("file_name", FILE_SUFFIX, 1).alias("meter_type"),
        F.slice(fields, 2, F.size(fields)).alias("building_ids"),
    )


def _repartition_by_month(lines: DataFrame) -> DataFrame:
    """Rebalance lines by meter type and month so that few tasks write each output partition.

    Shuffling the wide lines is much cheaper than shuffling the unpivoted readings.
    """
    with_month = lines.withColumn(
        "month_text", F.left("line_text", F.lit(len("yyyy-MM")))
    )
    return with_month.hint("rebalance", "file_name", "month_text").drop("month_text")


def _join_headers(lines: DataFrame, headers: DataFrame, by_month: bool) -> DataFrame:
    """Join lines to their headers, broadcasting the headers if they are small enough.

    Otherwise use a sort-merge join and let Spark split the skewed partitions of large files. The
    header size is computed explicitly because Spark estimates it as the size of all the lines.
    """
    header_bytes = headers.agg(
        F.sum(F.octet_length("header_text") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    if (header_bytes or 0) > MAX_BROADCAST_HEADER_BYTES:
        return lines.join(headers.hint("merge"), FILE_KEY)
    return (_repartition_by_month(lines) if by_month else lines).join(
        F.broadcast(headers), FILE_KEY
    )


def from_numbered_lines(lines: DataFrame, by_month: bool = False) -> MeterFiles:
    """Build `MeterFiles` from rows of ``export_id``, ``file_name``, ``line_no`` and ``line_text``.

    Line 0 is the header; a file without one is not treated as a meter file.
    """
    is_data = F.col("line_no") > 0
    listing = lines.groupBy(*FILE_KEY).agg(F.count_if(is_data).alias("data_lines"))
    header_lines = lines.filter(F.col("line_no") == 0).withColumnRenamed(
        "line_text", "header_text"
    )
    headers = _parse_meter_headers(header_lines)
    return MeterFiles(
        listing, headers, _join_headers(lines.filter(is_data), headers, by_month)
    )


def read_meter_files(
    spark: SparkSession,
    paths: Sequence[str],
    names: str = f"*{FILE_SUFFIX}",
    by_month: bool = False,
) -> MeterFiles:
    """Recursively read files matching the ``names`` glob; ``export_id`` is the parent directory."""
    raw_lines = spark.read.text(
        list(paths), recursiveFileLookup=True, pathGlobFilter=names
    ).select(
        F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("export_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    # IDs increase in read order within a split, so the header has the first split's lowest ID.
    position = F.struct("split_start", F.monotonically_increasing_id())
    # Count the few lines that do not start with a digit by hash, to detect duplicate headers.
    line_hash = F.when(
        ~F.left("line_text", F.lit(1)).between("0", "9"), F.xxhash64("line_text")
    )
    header_lines = materialize(
        raw_lines.withColumns({"position": position, "wording": line_hash})
        .groupBy(*FILE_KEY, "wording")
        .agg(
            F.min(F.struct("position", "line_text")).alias("first"),
            F.count("*").alias("lines"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.min("first")["line_text"].alias("header_text"),
            (F.min_by("lines", "first.position") - 1).cast("int").alias("repeats"),
            (F.sum("lines") - 1).alias("data_lines"),
        ),
        "meter-file-headers",
    )
    # Positions are not stable across scans, so the second scan filters out every copy of the
    # header, and the duplicates (all but the first line) are added back with a union.
    duplicate_headers = header_lines.select(
        *FILE_KEY,
        F.explode(F.array_repeat("header_text", "repeats")).alias("line_text"),
        "repeats",
    )
    headers = _parse_meter_headers(header_lines)
    lines = raw_lines.drop("split_start").unionByName(
        duplicate_headers, allowMissingColumns=True
    )
    is_data = (F.col("line_text") != F.col("header_text")) | F.isnotnull("repeats")
    return MeterFiles(
        header_lines.select(*FILE_KEY, "data_lines"),
        headers,
        _join_headers(lines, headers, by_month).filter(is_data).drop("repeats"),
    )
