"""Explanations for the saved models: per-form feature effects and global permutation importance.

Both use feature ablation, scoring a row with one feature replaced at a time. Each row is sent to the Python worker
once, and its variants are generated and scored there.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit

from cardiosift.functions.sql import double, inline_rows, quoted, text
from cardiosift.functions.values import encode_value, apply_threshold, decode_value
from cardiosift.models.bundle import Bundle
from cardiosift.models.inference import ablation_outputs
from cardiosift.operators.cleaning import assemble_features
from cardiosift.operators.forms import clamp_measurements, prepare_model_input
from cardiosift.operators.holdout import MODELS
from cardiosift.operators.running import RangeBounds, running_totals
from cardiosift.operators.scorers import evaluate_scorers
from cardiosift.sources.scratch import materialize
from cardiosift.sources.tables import create_small_df
from cardiosift.study import CARDIAC, Study

EFFECT_DECIMALS = 6
SHUFFLE_SEED = 42


def explain_predictions(
    forms: DataFrame, bundle: Bundle, study: Study = CARDIAC
) -> DataFrame:
    """Return `prob`, `threshold`, `pred`, `pred_label`, effects and `drivers` per row of submitted values and `model`.

    `<feature>_effect` is the drop in probability when that feature is replaced with the scaler's mean. `drivers`
    lists the features with a positive effect, largest first, with ties in model feature order. A form with a missing
    feature gets only its threshold and an empty list. No shuffle is needed, so this also supports streaming.
    """
    means = array(*map(lit, bundle.scaler.mean))
    inputs = assemble_features(prepare_model_input(forms, study), study).withColumn(
        "stand_ins", means
    )
    effects = [quoted(f"{name}_effect") for name in study.names]
    explanations = _ablation_probabilities(inputs, bundle, "request_id").selectExpr(
        "request_id",
        "model",
        "probs[0] AS prob",
        "threshold",
        f"{apply_threshold('probs[0]', 'threshold')} AS pred",
        f"{decode_value(apply_threshold('probs[0]', 'threshold'), study.decisions)} AS pred_label",
        *(
            f"bround(probs[0] - probs[{i}], {EFFECT_DECIMALS}) AS {effect}"
            for i, effect in enumerate(effects, 1)
        ),
    )
    entries = ", ".join(
        f"struct(-{effect} AS fall, {i} AS place, {text(name)} AS name)"
        for i, (name, effect) in enumerate(zip(study.names, effects, strict=True))
    )
    return explanations.withColumn(
        "drivers",
        expr(f"sort_array(filter(array({entries}), entry -> entry.fall < 0)).name"),
    )


def permutation_importance(
    records: DataFrame, bundle: Bundle, study: Study = CARDIAC, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Compute exact AUC and recall on clean records per `model`, before and after permuting each `feature`.

    `rank_no` 1 is the feature whose permutation gives the lowest AUC; ties are broken by name. AUC is null unless
    both classes are present, and recall is 0 if there are no positives. Records are clamped the same way as forms.
    """
    features = list(enumerate([None, *study.names]))
    variants = [
        {"scorer": scorer, "model": model, "variant": i, "feature": name}
        for scorer, (model, (i, name)) in enumerate(product(MODELS, features))
    ]

    def score_variants(df: DataFrame) -> DataFrame:
        baseline_scorer = (
            f"{encode_value('model', MODELS)} * {len(features)} AS unshuffled"
        )
        probs = _ablation_probabilities(df, bundle, "target").selectExpr(
            "target", baseline_scorer, "probs"
        )
        scores = probs.selectExpr(
            "target", "unshuffled", "posexplode(probs) AS (variant, prob)"
        )
        return scores.selectExpr("unshuffled + variant AS scorer", "target", "prob")

    permuted = with_permuted_features(clamp_measurements(records, study), study, seed)
    metrics = evaluate_scorers(
        permuted,
        score_variants,
        [bundle.thresholds[variant["model"]] for variant in variants],
    )
    baseline_window = "OVER (PARTITION BY model ORDER BY variant)"
    return (
        create_small_df(
            records.sparkSession,
            variants,
            "scorer int, model string, variant int, feature string",
        )
        .join(broadcast(metrics.select("scorer", "auc", "recall")), "scorer", "left")
        .fillna({"recall": 0.0})
        .selectExpr(
            "model",
            "feature",
            f"first(auc) {baseline_window} AS base_auc",
            "auc AS shuffled_auc",
            f"first(recall) {baseline_window} AS base_recall",
            "recall AS shuffled_recall",
        )
        .where("feature IS NOT NULL")
        .withColumn(
            "rank_no",
            expr(
                "row_number() OVER (PARTITION BY model ORDER BY shuffled_auc, feature)"
            ),
        )
    )


def with_permuted_features(
    records: DataFrame, study: Study = CARDIAC, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Return `target`, `features` and `stand_ins` (the next record's features in a seeded cyclic permutation).

    Records are ordered by a hash of `row_id`, so the result is independent of storage order. The ordering is
    range-partitioned so that the ranges are sorted in parallel.
    """
    value_cols = [f"value_{i}" for i in range(len(study.names))]
    hashed = materialize(
        records.selectExpr(
            f"md5(concat('{seed:d}:shuffle:', row_id)) AS digest",
            "row_id",
            "target",
            *(
                f"double({quoted(name)}) AS {column}"
                for name, column in zip(study.names, value_cols, strict=True)
            ),
        )
    )
    first_row = hashed.orderBy("digest", "row_id").first() or dict.fromkeys(value_cols)
    ranges = RangeBounds.balanced(hashed, "conv(left(digest, 12), 16, 10)")
    next_values = (
        f"coalesce({column}_next, {double(first_row[column])})" for column in value_cols
    )
    return running_totals(
        hashed, [], value_cols, ranges, "struct(digest, row_id)"
    ).selectExpr(
        "target",
        f"array({', '.join(value_cols)}) AS features",
        f"array({', '.join(next_values)}) AS stand_ins",
    )


def _ablation_probabilities(
    df: DataFrame, bundle: Bundle, passthrough_col: str
) -> DataFrame:
    """Return `threshold` and `probs` per row and `model`: the baseline first, then one per `stand_ins` substitution."""
    probs = {
        "ann": "ann_probs",
        "svm": f"transform(margins, margin -> {bundle.sigmoid.probability('margin')})",
    }
    thresholds = bundle.thresholds
    models = (
        {
            "model": text(name),
            "threshold": double(thresholds[name]),
            "probs": probs[name],
        }
        for name in MODELS
    )
    return df.select(
        passthrough_col,
        ablation_outputs(bundle.network.probability, bundle.scaler).alias("ann_probs"),
        ablation_outputs(bundle.svm.margin, bundle.scaler).alias("margins"),
    ).selectExpr(passthrough_col, inline_rows(models))
