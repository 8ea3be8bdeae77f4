"""Rank rows within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int | None,
) -> DataFrame:
    """Return the top ``n`` rows per group (all rows if ``n`` is None) with a 1-based ``rank``.

    Spark limits each group to ``n`` rows in every task before the shuffle.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = df.withColumn("rank", F.row_number().over(rank_window))
    return ranked if n is None else ranked.filter(F.col("rank") <= n)


def rank_in_large_groups(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``rank`` and the ``group_size`` to each row, scaling to very large groups.

    A window function would sort a whole group in one task. Instead, rows are range-partitioned,
    sorted and numbered within each partition, then offset by the group's row count in earlier
    partitions. ``order_by`` must not produce ties.
    """
    # Spark resamples range boundaries on every evaluation, so materialize to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {
                "slice": F.struct(F.spark_partition_id().alias("number"), group_col),
                "serial": F.monotonically_increasing_id(),
            }
        ),
        "ranking",
    )
    partition_stats = partitioned.groupBy("slice").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    group_window = Window.partitionBy(F.col("slice")[group_col])
    running_count = F.sum("size").over(group_window.orderBy("slice.number"))
    offsets = partition_stats.select(
        "slice",
        (running_count - F.col("last")).alias("offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return partitioned.join(offsets, "slice", "left").select(
        *df.columns, (F.col("serial") + F.col("offset")).alias("rank"), "group_size"
    )


def tile_number(rank: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a rank. Tile sizes differ by at most one, larger tiles first."""
    base_size = F.floor(group_size / num_tiles)
    num_large_tiles = group_size % num_tiles
    in_large_tile = rank <= num_large_tiles * (base_size + 1)
    position = F.when(in_large_tile, rank / (base_size + 1)).otherwise(
        (rank - num_large_tiles) / base_size
    )
    return F.ceil(position).cast("int")
