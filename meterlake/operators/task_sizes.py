"""Estimate task counts for stages whose memory usage Spark would underestimate.

Spark sizes tasks by their compressed shuffle input. That is a poor proxy for memory when rows
compress to a few bytes or each input row explodes into hundreds of rows.
"""

from math import ceil

from pyspark.sql import SparkSession

# Below this row count, the overhead of a separate task and output file is not worthwhile.
_MIN_ROWS_PER_TASK = 50_000


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return enough tasks to stay within ``rows_per_task``, or more if cores would be idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / rows_per_task), usable_cores, 1)
