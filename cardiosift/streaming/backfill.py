"""Stage stored tables in landing zones so that streaming jobs can backfill historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiosift.sources.folders import HadoopDirectory
from cardiosift.sources.replay import DELIVERIES, upload_folder, write_deliveries
from cardiosift.sources.scratch import create_scratch_dir
from cardiosift.streaming.runner import Landing


def stage_table_backlog(
    df: DataFrame, arrival_time_col: str, num_batches: int = DELIVERIES
) -> Landing:
    """Stage rows as Parquet files in scratch storage, to be processed in about `num_batches` micro-batches."""
    landing_dir = HadoopDirectory(
        df.sparkSession, create_scratch_dir(df.sparkSession, "landing")
    )
    write_deliveries(df, arrival_time_col, landing_dir.path, num_batches)
    num_files = landing_dir.count("*/*.parquet")
    return Landing(
        landing_dir.path,
        _files_per_batch(num_files, num_batches),
        state_partitions=_num_state_partitions(landing_dir.spark, num_files),
    )


def stage_upload_backlog(
    uploads_df: DataFrame, num_batches: int = DELIVERIES
) -> Landing:
    """Stage stored uploads as xlsx files, to be processed in about `num_batches` micro-batches."""
    return Landing(
        upload_folder(uploads_df), _files_per_batch(uploads_df.count(), num_batches)
    )


def _files_per_batch(num_files: int, num_batches: int) -> int:
    return max(1, round(num_files / num_batches))


def _num_state_partitions(spark: SparkSession, num_files: int) -> int:
    """Return the state partition count, capped at the session's shuffle partition count.

    Small backlogs use fewer partitions because every partition commits in every micro-batch, even when empty.
    """
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(num_files, spark.sparkContext.defaultParallelism),
    )
