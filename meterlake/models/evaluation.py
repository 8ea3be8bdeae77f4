"""Model evaluation metrics and reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.store import Transaction

logger = logging.getLogger(__name__)

_LOGGED_ROWS = 20


def accuracy_by_label(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the row count, correct count and accuracy for each non-null label."""
    return (
        predictions.filter(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(
            F.count("*").alias("labelled"),
            F.count_if(F.col(prediction_col) == F.col(label_col)).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("labelled"))
    )


def write_and_log_report(txn: Transaction, table: str, report: DataFrame) -> None:
    """Write the full report to ``table`` and log its first rows."""
    txn.replace(table, report)
    if logger.isEnabledFor(logging.INFO):
        for row in txn.read(table).take(_LOGGED_ROWS):
            logger.info("%s: %s", table, row.asDict())
