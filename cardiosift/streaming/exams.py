"""Streaming jobs over incoming Parquet files of raw exams. No watermark is set, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardiosift.functions.sql import quoted
from cardiosift.operators.cleaning import drop_incomplete
from cardiosift.operators.profiling import kpis
from cardiosift.sources.tables import exam_schema
from cardiosift.streaming.runner import (
    Landing,
    StreamingJob,
    start_append_sink,
    deduplicate_stream,
    start_snapshot_sink,
)
from cardiosift.study import CARDIAC, Study


def start_dedup_stream(
    spark: SparkSession, landing: Landing, output_dir: str, study: Study = CARDIAC
) -> StreamingJob:
    """Start a stream that appends the first occurrence of each complete record, deduplicating across sites."""
    complete_df = drop_incomplete(landing.parquet(spark, exam_schema(study)), study)
    return start_append_sink(
        deduplicate_stream(
            complete_df.select(*map(quoted, study.record)), study.record
        ),
        landing,
        output_dir,
    )


def start_monthly_kpis_stream(
    spark: SparkSession, landing: Landing, output_dir: str, study: Study = CARDIAC
) -> StreamingJob:
    """Start a stream that maintains counts and class balance per exam month. The state holds one row per month."""
    exams_df = landing.parquet(spark, exam_schema(study)).selectExpr(
        "trunc(exam_date, 'month') AS exam_month", "target"
    )
    return start_snapshot_sink(
        kpis(exams_df, ["exam_month"]).drop("unlabelled"), landing, output_dir
    )
