"""Shared streaming utilities: the file source, deduplication, and fault-tolerant sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cardiosift.functions.sql import quoted
from cardiosift.session import session_settings
from cardiosift.sources.store import SnapshotStore

# Deduplication state never expires, so store it in RocksDB unless the session overrides this. Changelog
# checkpointing uploads only each batch's changes, and disabling row count tracking saves a lookup per key.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Number of aggregate snapshots a running job retains, giving readers two micro-batches to finish.
RETAINED_SNAPSHOTS = 3


@dataclass(frozen=True)
class Landing:
    """A landing directory and the options for streaming files from it.

    With a trigger `interval` such as '1 minute', the job keeps running. Without one, it processes the available
    files and stops, which suits scheduled runs. `state_partitions` is fixed when the job first starts and
    defaults to the session's number of shuffle partitions.
    """

    folder: str
    files_per_batch: int = 10_000
    interval: str | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores files over a week older than the newest one, which could skip moved files.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream incoming Parquet files. Paths must not contain glob characters, or Spark reads duplicate rows."""
        return (
            self.reader(spark)
            .schema(schema)
            .parquet(self.folder, recursiveFileLookup=True)
        )


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query. `stored` reads the output committed so far."""

    query: StreamingQuery
    stored: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.stored()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    Spark's streaming deduplication shuffles all rows for a key to one task, so identical rows are
    deduplicated map-side first.
    """
    # The state store compares keys bitwise, so add zero to normalize -0.0 to 0.0.
    df = stream_df.withColumns(
        {
            name: col(quoted(name)) + 0.0
            for name, dtype in stream_df.dtypes
            if dtype == "double"
        }
    )
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(list(keys))


def start_append_sink(
    stream_df: DataFrame, landing: Landing, output_dir: str
) -> StreamingJob:
    """Append each micro-batch as Parquet to `<output_dir>/rows`. Spark's file sink guarantees exactly-once writes."""
    spark = stream_df.sparkSession
    path = f"{output_dir}/rows"
    query = start(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        landing,
        output_dir,
        LARGE_STATE_SETTINGS,
    )
    return StreamingJob(
        query, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def start_snapshot_sink(
    totals_df: DataFrame,
    landing: Landing,
    output_dir: str,
    settings: dict[str, str] | None = None,
) -> StreamingJob:
    """Publish a full snapshot of a small streaming aggregate to the `totals` table after each micro-batch.

    A batch replayed after a restart publishes the same values. Each run deletes all but the latest
    `RETAINED_SNAPSHOTS` of the snapshots that it published itself.
    """
    spark = totals_df.sparkSession
    store = SnapshotStore(spark, output_dir)

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = store.draft()
        snapshot.write("totals", batch_df)
        snapshot.publish(batch_id=batch_id)
        store.remove_own_editions(keep=RETAINED_SNAPSHOTS)

    def read_latest_totals() -> DataFrame:
        latest = store.latest()
        return (
            latest.read("totals")
            if latest
            else spark.createDataFrame([], totals_df.schema)
        )

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot)
    return StreamingJob(
        start(spark, writer, landing, output_dir, settings), read_latest_totals
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    landing: Landing,
    output_dir: str,
    defaults: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query from `<output_dir>/_checkpoint`, applying `defaults` to unset session configs."""
    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    settings = {
        key: value
        for key, value in (defaults or {}).items()
        if spark.conf.get(key, None) is None
    }
    if landing.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(landing.state_partitions)
    # A streaming query copies the session config on start, so the original values can be restored immediately.
    with session_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/_checkpoint"
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
