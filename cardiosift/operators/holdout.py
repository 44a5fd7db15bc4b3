"""Threshold selection on both models' held-out validation scores, and application to their test scores.

A holdout table has `split`, `target` and one probability column per model. `run_keys` names the columns
that identify a training run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardiosift.functions.sql import inline_rows, quoted, text, texts
from cardiosift.functions.values import is_probability
from cardiosift.operators.curves import (
    recall_thresholds,
    compute_curve_points,
    materialize_score_counts,
    curve_points_from_counts,
    youden_thresholds,
)
from cardiosift.operators.joins import join_lookup
from cardiosift.operators.metrics import with_prediction

MODELS = ("ann", "svm")
RUN_KEYS = ("run_id",)


def unpivot_model_scores(holdout: DataFrame, *splits: str) -> DataFrame:
    """Unpivot the given splits to one row per case and `model`. `prob` is null unless it lies in [0, 1]."""
    prob_cols = {f"{model}_prob": model for model in MODELS}
    passthrough_cols = [
        quoted(column) for column in holdout.columns if column not in prob_cols
    ]
    scores = inline_rows(
        {"model": text(model), "prob": f"IF({is_probability(column)}, {column}, NULL)"}
        for column, model in prob_cols.items()
    )
    return holdout.where(f"split IN ({texts(splits)})").selectExpr(
        *passthrough_cols, scores
    )


def get_valid_scores(holdout: DataFrame, *splits: str) -> DataFrame:
    """Return the `unpivot_model_scores` rows with a non-null probability and a target of 0 or 1."""
    return unpivot_model_scores(holdout.where("target IN (0, 1)"), *splits).where(
        "prob IS NOT NULL"
    )


def validation_thresholds(
    holdout: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Select each model's threshold using only the run's 'val' rows."""
    by = [*run_keys, "model"]
    return youden_thresholds(
        compute_curve_points(get_valid_scores(holdout, "val"), by), by
    )


def thresholds_and_test_points(
    holdout: DataFrame,
    run_keys: Sequence[str] = RUN_KEYS,
    subgroup_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute the `validation_thresholds` and the 'test' curve points per model and `subgroup_cols` in one scan."""
    by = [*run_keys, "model"]
    test_only_cols = {
        name: when(col("split") == "test", col(name)) for name in subgroup_cols
    }
    score_counts = materialize_score_counts(
        get_valid_scores(holdout, "val", "test").withColumns(test_only_cols),
        ["split", *by, *subgroup_cols],
    )
    thresholds = youden_thresholds(
        curve_points_from_counts(score_counts.where("split = 'val'"), by), by
    )
    return thresholds, curve_points_from_counts(
        score_counts.where("split = 'test'"), [*by, *subgroup_cols]
    )


def with_thresholds(
    scores: DataFrame, thresholds: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Join each model's `threshold` to its scores, dropping models that have no threshold."""
    by = [*run_keys, "model"]
    return join_lookup(
        scores, thresholds.where("threshold IS NOT NULL").select(*by, "threshold"), by
    )


def with_recall_goals(
    holdout: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return valid 'test' scores once per `goal_pct`, with the `threshold` that reached that recall on 'val' rows."""
    by = [*run_keys, "model"]
    thresholds = recall_thresholds(
        compute_curve_points(get_valid_scores(holdout, "val"), by), by
    )
    return join_lookup(get_valid_scores(holdout, "test"), thresholds, by)


def predict_test_cases(
    holdout: DataFrame, thresholds: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return one row per 'test' case and model, with `threshold` and `pred` (null where unavailable)."""
    by = [*run_keys, "model"]
    scores = join_lookup(
        unpivot_model_scores(holdout, "test"),
        thresholds.select(*by, "threshold"),
        by,
        how="left",
    )
    return with_prediction(scores)


def paired_test_cases(holdout: DataFrame) -> DataFrame:
    """Return the 'test' cases that have a valid probability from both models."""
    return holdout.where(
        " AND ".join(
            ["split = 'test'", *(is_probability(f"{model}_prob") for model in MODELS)]
        )
    )
