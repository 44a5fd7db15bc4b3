"""Model inference and form scoring.

Bundles are serialized with the task and rows are scored independently, so scoring adds no shuffle and
also works on streams. Features are transferred to Python only once, even with multiple bundles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiosift.functions.sql import double, quoted
from cardiosift.functions.values import decode_value
from cardiosift.models.bundle import Bundle
from cardiosift.models.inference import RowModel, model_output
from cardiosift.operators.cleaning import assemble_features
from cardiosift.operators.comparison import with_decisions, with_risk_tier
from cardiosift.operators.forms import validate_forms, prepare_model_input
from cardiosift.operators.holdout import MODELS
from cardiosift.study import CARDIAC, Study

SCORED_COLUMNS = (
    "request_id",
    "violations",
    "warnings",
    "clamped",
    "risk_factors",
    "ann_prob",
    "svm_prob",
    "ann_pred",
    "svm_pred",
    "mean_prob",
    "agree",
    "risk_tier",
)


def with_model_output(
    scaled_df: DataFrame, output_col: str, model: RowModel, study: Study = CARDIAC
) -> DataFrame:
    """Apply an in-memory model to each scaled row and add the result as `output_col`."""
    return (
        assemble_features(scaled_df, study)
        .withColumn(output_col, model_output(model))
        .drop("features")
    )


def apply_bundles(
    df: DataFrame, bundles: Sequence[Bundle], study: Study = CARDIAC
) -> DataFrame:
    """Score encoded, unscaled rows, returning one row per input row and bundle.

    Adds `bundle_id`, `ann_prob`, `margin`, `svm_prob` and the bundle's two thresholds. The scores are null
    if a feature is missing. A model is not run if its output columns are unused.
    """
    outputs, bundle_exprs = {}, []
    for index, bundle in enumerate(bundles):
        ann_prob_col = f"_ann_prob_{index}"
        margin_col = f"_margin_{index}"
        outputs[ann_prob_col] = model_output(bundle.network.probability, bundle.scaler)
        outputs[margin_col] = model_output(bundle.svm.margin, bundle.scaler)
        bundle_exprs.append(
            {
                "bundle_id": f"{bundle.bundle_id}L",
                "ann_prob": ann_prob_col,
                "margin": margin_col,
                "svm_prob": bundle.sigmoid.probability(margin_col),
                "ann_threshold": double(bundle.ann_threshold),
                "svm_threshold": double(bundle.svm_threshold),
            }
        )

    def build_case_expr(column: str) -> str:
        when_clauses = " ".join(
            f"WHEN {index} THEN {exprs[column]}"
            for index, exprs in enumerate(bundle_exprs)
        )
        return f"CASE _place {when_clauses} END AS {column}"

    return (
        assemble_features(df, study)
        .withColumns(outputs)
        .selectExpr("*", f"explode(sequence(0, {len(bundles) - 1})) AS _place")
        .selectExpr(*map(quoted, df.columns), *map(build_case_expr, bundle_exprs[0]))
    )


def score_forms(
    forms_df: DataFrame, bundle: Bundle, study: Study = CARDIAC
) -> DataFrame:
    """Add validation results, both predictions and the risk tier to submitted forms (see `SCORED_COLUMNS`).

    Validation uses the submitted values, while the models use clamped values. A form with a missing feature
    keeps its array columns but gets null scores; other violations don't prevent scoring. `ann_label` and
    `svm_label` hold the display labels for the predictions.
    """
    prepared_df = prepare_model_input(validate_forms(forms_df, study), study)
    scored_df = with_risk_tier(
        with_decisions(apply_bundles(prepared_df, [bundle], study))
    )
    label_exprs = (
        f"{decode_value(f'{model}_pred', study.decisions)} AS {model}_label"
        for model in MODELS
    )
    return scored_df.selectExpr("*", *label_exprs)


def risk_summary(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize risk tiers, model disagreement and input quality for each group of scored forms."""
    return scored_df.groupBy(*group_cols).agg(
        expr("count(*) AS forms"),
        expr("count_if(risk_tier IS NULL) AS unscored"),
        *(
            expr(f"count_if(risk_tier = '{tier}') AS {tier}_risk")
            for tier in ("low", "medium", "high")
        ),
        expr("count_if(NOT agree) AS disagreements"),
        expr("count_if(size(violations) > 0) AS invalid_forms"),
        expr("count_if(size(warnings) > 0) AS warned_forms"),
        expr("count_if(size(clamped) > 0) AS clamped_forms"),
        expr("avg(mean_prob) AS mean_prob"),
    )
