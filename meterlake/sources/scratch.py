"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used before."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/meterlake/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so later steps do not recompute it."""
    spark = df.sparkSession
    location = new_scratch_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
