"""Helpers for passing input rows through an operator, with any schema and with duplicates.

Operators work on narrow rows and join the text back in last, so that the text is shuffled at most
once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting those named in ``results``."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def content_key() -> Column:
    """Return ``content_key``, a 16-byte hash of all columns that identifies a row by content."""
    return F.unhex(F.md5(F.to_json(F.struct("*")))).alias("content_key")


def fetch_rows(selected: DataFrame, source: DataFrame) -> DataFrame:
    """Join each ``content_key`` in ``selected`` to its deduplicated ``row`` from ``source``."""
    deduplicated = source.select(content_key(), pack_row()).dropDuplicates(
        ["content_key"]
    )
    return deduplicated.join(selected, "content_key")
