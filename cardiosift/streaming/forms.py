"""Streaming jobs over incoming Parquet files of forms. Duplicate requests are dropped however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiosift.models.bundle import load_latest_bundle
from cardiosift.operators.forms import count_daily_warnings, select_submitted_values
from cardiosift.operators.scoring import SCORED_COLUMNS, score_forms
from cardiosift.plans.scoring import MODEL_COLUMNS
from cardiosift.sources.tables import form_schema
from cardiosift.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Landing,
    StreamingJob,
    start_append_sink,
    deduplicate_stream,
    start_snapshot_sink,
)
from cardiosift.study import CARDIAC, Study


def follow_scores(
    bundles_df: DataFrame, landing: Landing, output_dir: str, study: Study = CARDIAC
) -> StreamingJob:
    """Start a stream that appends one scored row per request, using the latest model bundle at startup."""
    bundle = load_latest_bundle(bundles_df)
    scored_df = score_forms(
        _stream_distinct_requests(bundles_df.sparkSession, landing, study),
        bundle,
        study,
    )
    return start_append_sink(
        scored_df.select(*SCORED_COLUMNS, *MODEL_COLUMNS), landing, output_dir
    )


def start_daily_warnings_stream(
    spark: SparkSession, landing: Landing, output_dir: str, study: Study = CARDIAC
) -> StreamingJob:
    """Start a stream that maintains the daily count of requests that raise each input warning."""
    return start_snapshot_sink(
        count_daily_warnings(_stream_distinct_requests(spark, landing, study), study),
        landing,
        output_dir,
        LARGE_STATE_SETTINGS,
    )


def _stream_distinct_requests(
    spark: SparkSession, landing: Landing, study: Study
) -> DataFrame:
    forms_df = select_submitted_values(
        landing.parquet(spark, form_schema(study)), study, keep=["submitted_at"]
    )
    return deduplicate_stream(forms_df, ["request_id"])
