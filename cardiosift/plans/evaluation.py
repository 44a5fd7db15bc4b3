"""Evaluation report for logged training runs. Thresholds come from validation scores, metrics from test scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardiosift.concurrency import run_concurrently
from cardiosift.operators.comparison import compare_models, metric_winner
from cardiosift.operators.curves import roc_curve
from cardiosift.operators.holdout import (
    RUN_KEYS,
    thresholds_and_test_points,
    with_thresholds,
)
from cardiosift.operators.metrics import (
    classification_report,
    confusion_matrix,
    evaluate,
)
from cardiosift.sources.scratch import checkpoint
from cardiosift.sources.store import Edition, SnapshotStore
from cardiosift.study import CARDIAC, Study


def publish_evaluation(
    df: DataFrame, out: str, run_keys: Sequence[str] = RUN_KEYS, study: Study = CARDIAC
) -> Edition:
    """Publish evaluation tables for every run and model, reading and sorting the holdout scores only once.

    The tables are `thresholds`, `metrics`, `confusion_matrix`, `roc_curve`, `classification_report`,
    `compare_models` and `metric_winner`.
    """
    group_cols = [*run_keys, "model"]
    draft = SnapshotStore(df.sparkSession, out).draft()
    val_thresholds_df, test_points_df = thresholds_and_test_points(df, run_keys)
    steps = [
        lambda: draft.write("thresholds", val_thresholds_df),
        lambda: checkpoint(test_points_df),
    ]
    thresholds_df, points_df = run_concurrently(df.sparkSession, steps)
    metrics_df = draft.write(
        "metrics",
        evaluate(with_thresholds(points_df, thresholds_df, run_keys), group_cols),
    )
    draft.write_all(
        roc_curve=roc_curve(points_df, group_cols),
        confusion_matrix=confusion_matrix(metrics_df, group_cols),
        classification_report=classification_report(metrics_df, group_cols, study),
        compare_models=compare_models(metrics_df, run_keys),
        metric_winner=metric_winner(metrics_df, run_keys),
    )
    return draft.publish()
