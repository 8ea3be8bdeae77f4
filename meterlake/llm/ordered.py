"""Global window functions that avoid the single-task bottleneck of an unpartitioned window.

Rows are range-partitioned into slices and the window runs within each slice. Cross-slice state
comes from a summary table with one row per slice. The input is evaluated twice, so it should be
materialized or be the output of a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Spark resamples range boundaries on every evaluation, so materialize to keep them stable.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    return materialize(partitioned, "slices")


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``value_exprs``."""
    partitioned = _range_partition(df.withColumns(dict(value_exprs)), order_by)
    offset_window = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_totals = partitioned.groupBy("slice").agg(
        *[F.sum(name).alias(name) for name in value_exprs]
    )
    offset_cols = [
        F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
        for name in value_exprs
    ]
    offsets = slice_totals.select("slice", F.struct(*offset_cols).alias("offset"))
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.col("offset")[name]
        for name in value_exprs
    }
    return (
        partitioned.join(F.broadcast(offsets), "slice")
        .withColumns(running_totals)
        .drop("slice", "offset")
    )


def with_adjacent_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the ``previous`` and ``following`` rows as structs. ``order_by`` must be a unique key."""
    partitioned = _range_partition(df, order_by).select(
        "slice", F.struct(*df.columns).alias("own")
    )
    sort_keys = [F.col("own")[name] for name in order_by]
    cross_slice_window = Window.orderBy("slice")
    boundaries = partitioned.groupBy("slice").agg(
        F.min_by("own", F.struct(*sort_keys)).alias("first"),
        F.max_by("own", F.struct(*sort_keys)).alias("last"),
    )
    boundary_copies = F.array(
        F.struct(
            F.lag("slice").over(cross_slice_window).alias("slice"),
            F.col("first").alias("own"),
        ),
        F.struct(
            F.lead("slice").over(cross_slice_window).alias("slice"),
            F.col("last").alias("own"),
        ),
    )
    overlap_rows = boundaries.select(boundary_copies.alias("visits")).select(
        F.inline("visits")
    )
    slice_window = Window.partitionBy("slice").orderBy(*sort_keys)
    return (
        partitioned.withColumn("at_home", F.lit(True))
        .unionByName(overlap_rows.withColumn("at_home", F.lit(False)))
        .withColumn("previous", F.lag("own").over(slice_window))
        .withColumn("following", F.lead("own").over(slice_window))
        .filter("at_home")
        .select("own.*", "previous", "following")
    )
