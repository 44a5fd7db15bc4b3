"""Queries on the logged probabilities of earlier training runs.

Thresholds always come from a run's validation rows, and metrics from its test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiosift.operators import comparison, curves, metrics
from cardiosift.operators.holdout import (
    RUN_KEYS,
    predict_test_cases,
    paired_test_cases,
    thresholds_and_test_points,
    get_valid_scores,
    validation_thresholds,
    with_recall_goals,
    with_thresholds,
)
from cardiosift.plans.evaluation import publish_evaluation
from cardiosift.sources.scratch import create_scratch_dir
from cardiosift.sources.tables import read_table

_PER_MODEL = [*RUN_KEYS, "model"]


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the evaluation of all runs, and return each model's threshold, confusion counts and metrics."""
    return publish_evaluation(
        _read_holdout_scores(spark, data_dir), create_scratch_dir(spark, "evaluation")
    ).read("metrics")


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes Youden's J (sensitivity + specificity - 1) for each run and model."""
    return validation_thresholds(_read_holdout_scores(spark, data_dir))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction for each test case."""
    holdout_df = _read_holdout_scores(spark, data_dir)
    predictions_df = predict_test_cases(holdout_df, validation_thresholds(holdout_df))
    return predictions_df.select(
        "case_id", "model", "run_id", "prob", "threshold", "pred"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and model."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir), _PER_MODEL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run and model. Omitting AUC avoids sorting test scores."""
    return metrics.binary_metrics(_confusion_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall, F1 and support for each run and model."""
    return metrics.classification_report(_confusion_counts(spark, data_dir), _PER_MODEL)


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five metrics for each run, model and site to show where a model underperforms."""
    return _compute_metrics(spark, data_dir, "site_id").drop("threshold")


def threshold_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuned threshold with a 0.5 baseline, particularly on false negatives."""
    return metrics.compare_thresholds(
        _test_scores_with_thresholds(spark, data_dir), _PER_MODEL
    )


def recall_trade_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost in false positives of tuning each model for 80, 90, 95 or 99% recall."""
    return metrics.error_trade_off(
        with_recall_goals(_read_holdout_scores(spark, data_dir)),
        [*_PER_MODEL, "goal_pct"],
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve on the test set. The risk tiers assume calibrated probabilities."""
    return curves.calibration_curve(
        get_valid_scores(_read_holdout_scores(spark, data_dir), "test"), _PER_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test ROC curve for each run and model."""
    scores_df = get_valid_scores(_read_holdout_scores(spark, data_dir), "test")
    return curves.roc_curve(
        curves.compute_curve_points(scores_df, _PER_MODEL), _PER_MODEL
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point approximate test ROC curve and its AUC for each run and model."""
    return curves.approx_roc_curve(
        get_valid_scores(_read_holdout_scores(spark, data_dir), "test"), _PER_MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and model on the validation and test sets."""
    keys = [*_PER_MODEL, "split"]
    return curves.roc_auc(
        curves.compute_curve_points(
            get_valid_scores(_read_holdout_scores(spark, data_dir), "val", "test"), keys
        ),
        keys,
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's models on the five metrics, flagging the best value of each."""
    return comparison.compare_models(_compute_metrics(spark, data_dir), RUN_KEYS)


def metric_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models side by side and select one winner per run and metric."""
    return comparison.metric_winner(_compute_metrics(spark, data_dir), RUN_KEYS)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between the two models' predictions for each run."""
    return comparison.model_agreement(_paired_decisions(spark, data_dir), RUN_KEYS)


def winner_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the accuracy difference between each run's two models is statistically significant."""
    return comparison.winner_significance(_paired_decisions(spark, data_dir), RUN_KEYS)


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of both models' probabilities and the risk tier for each test case."""
    tiers_df = comparison.with_risk_tier(
        paired_test_cases(_read_holdout_scores(spark, data_dir))
    )
    return tiers_df.select("case_id", "run_id", "mean_prob", "risk_tier")


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed disease rate among the test cases in each risk tier."""
    return comparison.risk_tier_outcomes(
        paired_test_cases(_read_holdout_scores(spark, data_dir)), RUN_KEYS
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _test_scores_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout_df = _read_holdout_scores(spark, data_dir)
    return with_thresholds(
        get_valid_scores(holdout_df, "test"), validation_thresholds(holdout_df)
    )


def _paired_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout_df = _read_holdout_scores(spark, data_dir)
    return comparison.decide_pairs(
        paired_test_cases(holdout_df), validation_thresholds(holdout_df), RUN_KEYS
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _test_scores_with_thresholds(spark, data_dir), _PER_MODEL
    )


def _compute_metrics(spark: SparkSession, data_dir: str, *extra_keys: str) -> DataFrame:
    thresholds_df, points_df = thresholds_and_test_points(
        _read_holdout_scores(spark, data_dir), RUN_KEYS, extra_keys
    )
    return metrics.evaluate(
        with_thresholds(points_df, thresholds_df), [*_PER_MODEL, *extra_keys]
    )
