"""Backfill queries that replay a full stored table through a streaming job and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiosift.operators.scoring import SCORED_COLUMNS
from cardiosift.sources.scratch import create_scratch_dir
from cardiosift.sources.tables import exam_schema, form_schema, read_table
from cardiosift.streaming.backfill import stage_table_backlog, stage_upload_backlog
from cardiosift.streaming.exams import start_monthly_kpis_stream, start_dedup_stream
from cardiosift.streaming.forms import start_daily_warnings_stream, follow_scores
from cardiosift.streaming.runner import Landing
from cardiosift.streaming.workbooks import follow_workbooks


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion ledger with each upload's load status, row count and missing columns."""
    landing = stage_upload_backlog(read_table(spark, data_dir, "workbooks"))
    ledger_df = follow_workbooks(
        spark, landing, create_scratch_dir(spark, "raw")
    ).finish()
    return ledger_df.select("workbook_id", "status", "n_rows", "absent_columns")


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete exam records with duplicates removed."""
    return start_dedup_stream(
        spark,
        _stage_exam_backlog(spark, data_dir),
        create_scratch_dir(spark, "records"),
    ).finish()


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam counts and class balance per exam month."""
    return start_monthly_kpis_stream(
        spark, _stage_exam_backlog(spark, data_dir), create_scratch_dir(spark, "kpis")
    ).finish()


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scored row per request, matching the batch scoring output."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    scored_df = follow_scores(
        bundles_df,
        _stage_form_backlog(spark, data_dir),
        create_scratch_dir(spark, "scores"),
    ).finish()
    return scored_df.select(*SCORED_COLUMNS)


def stream_daily_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of requests that raised each input warning."""
    return start_daily_warnings_stream(
        spark,
        _stage_form_backlog(spark, data_dir),
        create_scratch_dir(spark, "warnings"),
    ).finish()


def _stage_exam_backlog(spark: SparkSession, data_dir: str) -> Landing:
    return stage_table_backlog(
        read_table(spark, data_dir, "exams", exam_schema()), "loaded_at"
    )


def _stage_form_backlog(spark: SparkSession, data_dir: str) -> Landing:
    return stage_table_backlog(
        read_table(spark, data_dir, "intake_forms", form_schema()), "submitted_at"
    )
