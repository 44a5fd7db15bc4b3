"""Queries on the uploaded spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiosift.operators.cleaning import assign_row_ids
from cardiosift.plans.ingest import load_workbooks
from cardiosift.sources import workbooks
from cardiosift.sources.replay import upload_folder
from cardiosift.sources.scratch import materialize, create_scratch_dir
from cardiosift.sources.tables import read_table


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files into a raw exam table and return the stored table."""
    upload_dir = upload_folder(read_table(spark, data_dir, "workbooks"))
    return load_workbooks(spark, [upload_dir], create_scratch_dir(spark, "raw")).read(
        "exams"
    )


def workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's columns, their inferred types and whether they are dropped as metadata."""
    return workbooks.workbook_columns(_read_uploads(spark, data_dir))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode exams directly from the uploads table and assign row IDs in entry order."""
    raw_df = materialize(
        workbooks.exam_rows(workbooks.decode_workbooks(_read_uploads(spark, data_dir)))
    )
    return assign_row_ids(raw_df)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table with at least one partition per core, since it is small but expensive to decode."""
    uploads_df = read_table(spark, data_dir, "workbooks")
    cores = spark.sparkContext.defaultParallelism
    return (
        uploads_df.repartition(cores, "workbook_id")
        if uploads_df.rdd.getNumPartitions() < cores
        else uploads_df
    )
