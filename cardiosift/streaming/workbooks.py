"""Incremental ingestion of uploaded workbooks into the raw table.

Spark's file source would list the landing directory and track every file on the driver. Here the stream only
acts as a trigger. On each trigger, tasks list the directory, and files missing from the ledger are treated as new.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cardiosift.plans.ingest import write_exams_and_ledger
from cardiosift.sources.store import SnapshotStore
from cardiosift.sources.uploads import UploadFolder
from cardiosift.streaming.runner import Landing, StreamingJob, start
from cardiosift.study import CARDIAC, Study


def follow_workbooks(
    spark: SparkSession, landing: Landing, output_dir: str, study: Study = CARDIAC
) -> StreamingJob:
    """Append new xlsx files to `exams` and `ledger`, with one snapshot per batch of about `files_per_batch` files.

    A batch's rows and ledger entries are committed atomically, so a restart neither loses nor duplicates a file.
    Unreadable files are recorded without failing the job. A file that is overwritten is ingested again.
    """
    store = SnapshotStore(spark, output_dir)
    folder = UploadFolder(spark, landing.folder)

    def load_new_files(_trigger_df: DataFrame, _batch_id: int) -> None:
        latest = store.latest()
        new_files_df = folder.new_files(latest.read("ledger") if latest else None)
        num_files = new_files_df.count()
        # Publish the first snapshot even if it is empty, so the tables exist for readers from the start.
        num_batches = max(
            math.ceil(num_files / landing.files_per_batch), 0 if latest else 1
        )
        for batch_index in range(num_batches):
            batch_df = new_files_df.where(
                f"pmod(xxhash64(workbook_id), {num_batches}) = {batch_index}"
            )
            snapshot = store.draft(extends=latest)
            write_exams_and_ledger(
                folder.read(batch_df, num_files // num_batches),
                batch_df,
                snapshot,
                study,
            )
            latest = snapshot.publish()

    trigger_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    query = start(
        spark,
        trigger_stream.writeStream.foreachBatch(load_new_files),
        landing,
        output_dir,
    )
    return StreamingJob(query, lambda: store.read("ledger"))
