"""Join helpers that handle misleading size estimates and skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized table if it is small, else a sort-merge join.

    This uses the row count because Spark's estimate is based on file size. Hourly meter rows
    compress to a few bytes each, so a table under Spark's broadcast threshold could still take
    gigabytes of memory.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``keys_df`` if it is small enough to broadcast.

    Otherwise, return ``rows`` unchanged. This removes irrelevant rows before a downstream shuffle
    without ever adding a shuffle itself.
    """
    if keys_df.count() > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(F.broadcast(keys_df), keys_df.columns, "semi")


def left_join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left-join a lookup table that has one row per key, using null-safe equality.

    The null-safe condition also forces a separate shuffle on each side, which adaptive query
    execution needs to split skewed partitions. A plain join to an aggregate would reuse the
    aggregate's partitioning instead.
    """
    key_aliases = {key: f"matched_{key}" for key in join_keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
