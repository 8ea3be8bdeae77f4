"""Corpus table readers, models and settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.expressions import in_fold
from meterlake.llm.fair_queueing import MixConfig, cycling_weights
from meterlake.llm.neighbour_voting import NeighbourModel, fit_neighbour_model
from meterlake.operators.joins import broadcast_if_small
from meterlake.sources.filesystem import size_in_bytes

SOURCE_MIX = MixConfig(cycling_weights(1, 2, 3), budget_share=1.0, max_epochs=3)

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``.

    A single small file is usually one row group, which Spark cannot split. Processing text costs
    far more than shuffling it, so such a file is repartitioned across the available cores.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    size_bytes = size_in_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if (
        n_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(n_partitions)
    return df


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents that are labelled high quality and not labelled toxic."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    trusted_ids = read(spark, data_dir, "labels").filter(is_trusted).select("doc_id")
    return read(spark, data_dir, "documents").join(
        broadcast_if_small(trusted_ids), "doc_id", "left_semi"
    )


def is_classifier_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from quality classifier training."""
    return in_fold(5, 0)


def fit_quality_model(spark: SparkSession, data_dir: str) -> NeighbourModel:
    """Fit the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").filter(~is_classifier_holdout())
    examples = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_neighbour_model(read(spark, data_dir, "documents"), examples)
