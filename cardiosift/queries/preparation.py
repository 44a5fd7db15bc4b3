"""Queries that prepare training data from raw exams and audit the preparation steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiosift.concurrency import run_concurrently
from cardiosift.operators import audits, cleaning, correlation, scaling, splitting
from cardiosift.operators.forms import dedup_requests, prepare_model_input
from cardiosift.plans.merging import upsert_load
from cardiosift.plans.preparation import prepare, publish_preparation, split_exams
from cardiosift.sources.replay import write_deliveries
from cardiosift.sources.scratch import create_scratch_dir
from cardiosift.sources.store import read_published
from cardiosift.sources.tables import exam_schema, read_table
from cardiosift.study import CARDIAC


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam's `sex` with the numeric code used by the models."""
    [sex_feature] = (feature for feature in CARDIAC.features if feature.name == "sex")
    return cleaning.encode_category(
        _read_exams(spark, data_dir).select("row_id", "sex"),
        "sex",
        sex_feature.exam_texts,
        "sex_code",
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exams whose features and target are all valid, including duplicates."""
    return cleaning.drop_incomplete(_read_exams(spark, data_dir)).select(
        "row_id", *CARDIAC.record
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete records, returning the first occurrence of each with its occurrence count."""
    return cleaning.dedup_records(
        cleaning.drop_incomplete(_read_exams(spark, data_dir))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector and label for each clean record."""
    clean_df = cleaning.clean_records(_read_exams(spark, data_dir))
    return cleaning.assemble_features(clean_df).selectExpr(
        "row_id", "features", "target AS label"
    )


def clean_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation with the target after dropping incomplete and duplicate exams."""
    return correlation.target_correlation(
        cleaning.clean_records(_read_exams(spark, data_dir)), CARDIAC.names
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean record to the 'train', 'val' or 'test' split."""
    return _split_keys(spark, data_dir).rows


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training record to a cross-validation fold."""
    return splitting.stratified_folds(_split_keys(spark, data_dir).train).drop("split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that both classes contribute equally to training."""
    return scaling.class_weights(_split_keys(spark, data_dir).train)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale on the training set."""
    return scaling.scaler_statistics(split_exams(_read_exams(spark, data_dir)).train)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean record's split, label and standardized feature vector."""
    scaled_df = prepare(_read_exams(spark, data_dir)).scaled.rows
    return cleaning.assemble_features(scaled_df).selectExpr(
        "row_id", "split", "features", "target AS label"
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three splits and the scaler, and return the standardized records."""
    snapshot = publish_preparation(
        _read_exams(spark, data_dir), create_scratch_dir(spark, "prepared")
    )
    return snapshot.read("scaled").select("row_id", "split", "target", *CARDIAC.names)


def merge_clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into the clean records table in arrival order, and return the table."""
    scratch_dir = create_scratch_dir(spark, "merge")
    exams_df = read_table(spark, data_dir, "exams", exam_schema())
    for load_path in write_deliveries(exams_df, "loaded_at", f"{scratch_dir}/loads"):
        upsert_load(
            spark.read.schema(exams_df.schema).parquet(load_path),
            load_path,
            f"{scratch_dir}/clean",
        )
    return read_published(spark, f"{scratch_dir}/clean/records")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exams dropped as incomplete or duplicate for each site."""
    return audits.cleaning_funnel(_read_exams(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature vectors that are labelled both healthy and diseased."""
    return audits.find_label_conflicts(
        cleaning.drop_incomplete(_read_exams(spark, data_dir))
    )


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records per site and overall."""
    return audits.approx_distinct_records(_read_exams(spark, data_dir))


def duplicate_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows that also occur in the training set, with and without deduplication before the split."""
    split_with_duplicates, deduplicated_split = run_concurrently(
        spark,
        [
            lambda: splitting.stratified_split(drop_incomplete(spark, data_dir)),
            lambda: split_exams(_read_exams(spark, data_dir)),
        ],
    )
    return (
        audits.measure_leakage(split_with_duplicates)
        .selectExpr("'with_repeats' AS variant", "*")
        .union(
            audits.measure_leakage(deduplicated_split).selectExpr(
                "'deduplicated' AS variant", "*"
            )
        )
    )


def training_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clamp ranges with the training set ranges, and count the forms outside each."""
    requests_df = dedup_requests(read_table(spark, data_dir, "intake_forms"))
    return audits.check_training_ranges(
        split_exams(_read_exams(spark, data_dir)).train, requests_df
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training set and the preprocessed requests."""
    inputs_df = prepare_model_input(
        dedup_requests(read_table(spark, data_dir, "intake_forms"))
    )
    return audits.compute_feature_drift(
        split_exams(_read_exams(spark, data_dir)).train, inputs_df
    )


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams")


def _split_keys(spark: SparkSession, data_dir: str) -> splitting.Split:
    """Split the clean records, keeping only `row_id` and `target`, for queries that need no features."""
    keys_df = cleaning.clean_records(_read_exams(spark, data_dir)).select(
        "row_id", "target"
    )
    return splitting.stratified_split(keys_df)
