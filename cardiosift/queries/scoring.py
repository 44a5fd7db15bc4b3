"""Queries that validate intake forms and apply the saved models to forms and labelled exams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardiosift.models.bundle import load_latest_bundle, map_bundles
from cardiosift.operators import explanations, forms, monitoring, scoring
from cardiosift.operators.cleaning import clean_records
from cardiosift.operators.scaling import standardize
from cardiosift.plans.preparation import split_exams
from cardiosift.plans.releases import release_bundles
from cardiosift.plans.scoring import publish_cards, publish_scores
from cardiosift.sources.scratch import create_scratch_dir
from cardiosift.sources.tables import read_table
from cardiosift.study import CARDIAC


def validate_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each submitted form's features that are missing or outside the form's allowed ranges and options."""
    validated_df = forms.validate_forms(_read_submitted_forms(spark, data_dir))
    return validated_df.selectExpr(
        "request_id", "violations", "size(violations) = 0 AS is_valid"
    )


def input_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values in each submitted form that strongly influence a prediction or look implausible."""
    return forms.validate_forms(_read_submitted_forms(spark, data_dir)).select(
        "request_id", "warnings"
    )


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted form's rule-based risk factors: those displayed after a warning, and all that apply."""
    return forms.validate_forms(_read_submitted_forms(spark, data_dir)).select(
        "request_id", "risk_factors", "all_factors"
    )


def clamp_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each submitted form's measurements to the ranges the models support."""
    return forms.clamp_measurements(_read_submitted_forms(spark, data_dir)).select(
        "request_id", *CARDIAC.measurements
    )


def clamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and clamped value of every submitted measurement that clamping changes."""
    return forms.clamp_audit(_read_submitted_forms(spark, data_dir))


def standardize_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each request as model input and standardize it with the latest bundle's scaler."""
    return standardize(
        forms.prepare_model_input(_read_distinct_requests(spark, data_dir)),
        load_latest_bundle(_read_model_bundles(spark, data_dir)).scaler,
    )


def score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's disease probability with the latest bundle's neural network."""
    inputs_df = forms.prepare_model_input(_read_distinct_requests(spark, data_dir))
    return scoring.apply_bundles(
        inputs_df, [load_latest_bundle(_read_model_bundles(spark, data_dir))]
    ).select("request_id", "ann_prob")


def score_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's margin and disease probability with every bundle's SVM."""
    inputs_df = forms.prepare_model_input(_read_distinct_requests(spark, data_dir))
    return map_bundles(
        _read_model_bundles(spark, data_dir),
        lambda bundles: scoring.apply_bundles(inputs_df, bundles).select(
            "request_id", "bundle_id", "margin", "svm_prob"
        ),
    )


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request and publish its validation results, both predictions, risk tier and risk factors."""
    forms_df = read_table(spark, data_dir, "intake_forms")
    snapshot = publish_scores(
        forms_df,
        _read_model_bundles(spark, data_dir),
        create_scratch_dir(spark, "scores"),
    )
    return snapshot.read("scored").select(*scoring.SCORED_COLUMNS)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an explanation card per request and model: the predicted label and each feature's contribution."""
    forms_df = read_table(spark, data_dir, "intake_forms")
    return publish_cards(
        forms_df,
        _read_model_bundles(spark, data_dir),
        create_scratch_dir(spark, "cards"),
    ).read("cards")


def rescore_on_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the saved bundles in order, and return the stored history of each request's predictions and risk tier."""
    forms_df = read_table(spark, data_dir, "intake_forms")
    return release_bundles(
        forms_df,
        _read_model_bundles(spark, data_dir),
        create_scratch_dir(spark, "releases"),
    ).read("history")


def site_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk tiers, model disagreement and input quality for each site's requests."""
    scored_df = scoring.score_forms(
        _read_distinct_requests(spark, data_dir, "site_id"),
        load_latest_bundle(_read_model_bundles(spark, data_dir)),
    )
    return scoring.risk_summary(scored_df, ["site_id"])


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the current clean records, to help decide whether retraining is needed."""
    clean_df = clean_records(read_table(spark, data_dir, "exams"))
    return map_bundles(
        _read_model_bundles(spark, data_dir),
        partial(monitoring.evaluate_bundles, clean_df),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in the latest models' AUC on the clean records when each feature is permuted."""
    clean_df = clean_records(read_table(spark, data_dir, "exams"))
    return explanations.permutation_importance(
        clean_df, load_latest_bundle(_read_model_bundles(spark, data_dir))
    )


def calibrate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each saved SVM's sigmoid calibration on clean records it was not trained on."""
    clean_df = clean_records(read_table(spark, data_dir, "exams"))
    return map_bundles(
        _read_model_bundles(spark, data_dir),
        partial(monitoring.recalibrate_bundles, clean_df),
    )


def support_vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training records that are support vectors, per saved SVM and class."""
    train_df = split_exams(read_table(spark, data_dir, "exams")).train
    return map_bundles(
        _read_model_bundles(spark, data_dir),
        partial(monitoring.bundle_support_vectors, train_df),
    )


def _read_submitted_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.select_submitted_values(read_table(spark, data_dir, "intake_forms"))


def _read_distinct_requests(
    spark: SparkSession, data_dir: str, *keep: str
) -> DataFrame:
    return forms.dedup_requests(read_table(spark, data_dir, "intake_forms"), keep=keep)


def _read_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_bundles")
