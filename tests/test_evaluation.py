"""Tests for thresholds and metrics against hand-computed values, and for approximate ROC error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardiosift.operators import curves, metrics
from cardiosift.operators.holdout import get_valid_scores
from cardiosift.plans.evaluation import publish_evaluation
from cardiosift.queries import evaluation, evaluation_sql
from cardiosift.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def scores(spark):
    targets = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    probs = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]
    return spark.createDataFrame(
        list(zip(targets, probs, strict=True)), "target int, prob double"
    )


def test_youden_tie_selects_higher_threshold_and_clips_it(scores):
    assert_same_rows(
        curves.youden_thresholds(curves.compute_curve_points(scores, []), []),
        [(4, 6, 0.5, 0.8, 0.75)],
    )


def test_constant_scores_give_max_threshold_and_chance_level_auc(scores):
    points = curves.compute_curve_points(scores.withColumn("prob", lit(0.5)), [])
    assert_same_rows(curves.youden_thresholds(points, []), [(4, 6, 0.0, None, 0.75)])
    assert curves.roc_auc(points, []).first().auc == 0.5


@pytest.mark.parametrize(
    "expected",
    [
        (0.75, 6, 0, 2, 2, 0.8, 1.0, 0.5, 0.6667, 0.8125),
        (0.6, 4, 2, 1, 3, 0.7, 0.6, 0.75, 0.6667, 0.8125),
    ],
)
def test_score_equal_to_threshold_is_predicted_positive(scores, expected):
    points = curves.compute_curve_points(
        scores.withColumn("threshold", lit(expected[0])), ["threshold"]
    )
    assert_same_rows(metrics.evaluate(points, []), [expected])


def assert_approximates_exact_roc(approx_roc, scores, group_cols):
    exact_roc = (
        curves.roc_curve(curves.compute_curve_points(scores, group_cols), group_cols)
        .dropna(subset=["tpr", "fpr"])
        .toPandas()
    )
    approx_roc = approx_roc.toPandas().sort_values("step_no").groupby(group_cols)
    assert approx_roc.ngroups == exact_roc.groupby(group_cols).ngroups
    for key, points in exact_roc.sort_values(["fp", "tp"]).groupby(group_cols):
        steps = approx_roc.get_group(key)
        assert steps.fpr.tolist() == [step / 100 for step in range(101)]
        assert (
            steps.tpr.is_monotonic_increasing
            and steps.tpr.iloc[0] >= 0
            and steps.tpr.iloc[-1] == 1
        )
        # Interpolate on fpr + tpr: it increases along the curve, and each step's nearest exact point has the same sum.
        nearest_tpr = np.interp(
            steps.fpr + steps.tpr, points.fpr + points.tpr, points.tpr
        )
        assert np.abs(nearest_tpr - steps.tpr).max() <= 0.005
        exact_auc = (points.fpr.diff() * points.tpr.rolling(2).mean()).sum()
        assert steps.auc.nunique() == 1 and steps.auc.iloc[0] == pytest.approx(
            exact_auc, abs=0.005
        )


@pytest.mark.parametrize(
    "data", ["small_data", "medium_data", "hostile_data", "empty_data"]
)
def test_approx_roc_is_within_tolerance_of_exact_roc(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = get_valid_scores(read_table(spark, data_dir, "holdout_scores"), "test")
    assert_approximates_exact_roc(
        evaluation.approx_roc_curve(spark, data_dir), scores, ["run_id", "model"]
    )


def test_approx_roc_handles_clustered_scores_ties_and_class_imbalance(spark):
    scores = spark.range(300_000).selectExpr(
        "id % 3 AS run_id",
        "'ann' AS model",
        "int(rand(1) < IF(id % 3 = 2, 0.0005, 0.4)) AS target",
        "CASE WHEN id % 3 = 0 THEN 0.5 + (randn(2) + target) * 1e-10 WHEN rand(3) < 0.4 THEN 0.5 "
        "ELSE (rand(4) + target * rand(5)) / 2 END AS prob",
    )
    group_cols = ["run_id", "model"]
    assert_approximates_exact_roc(
        curves.approx_roc_curve(scores, group_cols), scores, group_cols
    )


def test_published_report_matches_individual_queries(spark, hostile_data, tmp_path):
    report = publish_evaluation(
        read_table(spark, hostile_data, "holdout_scores"), str(tmp_path)
    )
    assert_matches_sql(
        report.read("thresholds"), evaluation_sql.YOUDEN_THRESHOLD, hostile_data
    )
    for name in (
        "confusion_matrix",
        "roc_curve",
        "classification_report",
        "compare_models",
        "metric_winner",
    ):
        assert_matches_sql(
            report.read(name), getattr(evaluation_sql, name.upper()), hostile_data
        )
