"""Scratch storage for intermediate results in the shared directory set by `spark.checkpoint.dir`.

Data stored here survives executor loss, so a result used by several steps is computed only once.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardiosift.errors import SetupError
from cardiosift.sources.folders import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one, deleted on exit."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise SetupError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardiosift-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    return HadoopDirectory(spark, get_checkpoint_dir(spark)).create_temporary(
        f"cardiosift-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage. Use when downstream steps read all columns."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Use for large tables that benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
