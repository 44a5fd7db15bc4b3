"""Tests for prediction explanations and permutation importance, using models simple enough to verify by hand."""

import hashlib
import math

import numpy as np
import pytest

from cardiosift import CARDIAC
from cardiosift.models.bundle import Bundle, load_latest_bundle
from cardiosift.models.inference import Scaler
from cardiosift.models.network import Layer, Network
from cardiosift.models.svm import Kernel, Sigmoid, Svm
from cardiosift.operators import running
from cardiosift.operators.cleaning import clean_records
from cardiosift.operators.explanations import (
    permutation_importance,
    explain_predictions,
    with_permuted_features,
)
from cardiosift.operators.forms import select_submitted_values
from tests.compare import assert_same_rows, physical_plan
from tests.made_up import (
    RING_STUDY,
    create_exams_df,
    form,
    create_forms_df,
    generate_learnable_exams,
)

RECORD_SCHEMA = "row_id long, x double, `y axis` double, target int"


def linear_bundle(*weights):
    """Build a synthetic bundle in which both models return `logistic(dot(weights, features - 1))`."""
    vector = np.array([weights], float)
    network = Network((Layer(vector, np.zeros(1)),))
    svm = Svm(Kernel("linear"), vector, np.ones(1), 0.0)
    return Bundle(
        1, Scaler((1.0, 1.0), (1.0, 1.0)), network, 0.5, svm, Sigmoid(-1.0, 0.0), 0.9
    )


def logistic(value):
    return 1 / (1 + math.exp(-value))


def permutation_order(count):
    return sorted(
        range(count),
        key=lambda row_id: hashlib.md5(f"42:shuffle:{row_id}".encode()).hexdigest(),
    )


def test_explanations_match_hand_computed_values(spark):
    rows = [
        (1, 2.0, 2.0),
        (2, 1.5, 99.0),
        (3, 1.0, 0.0),
        (4, 1.0, 1.0),
        (5, math.nan, 2.0),
    ]
    forms = select_submitted_values(
        spark.createDataFrame(rows, "request_id long, x double, `y axis` double"),
        RING_STUDY,
    )
    explanations = explain_predictions(forms, linear_bundle(1, 1), RING_STUDY)
    expected = [
        (1, "ann", logistic(2), 0.5, 1, "at risk", 0.149738, 0.149738, ["x", "y axis"]),
        (
            2,
            "ann",
            logistic(1.5),
            0.5,
            1,
            "at risk",
            0.086516,
            0.195115,
            ["y axis", "x"],
        ),
        (3, "ann", logistic(-1), 0.5, 0, "healthy", 0.0, -0.231059, []),
        (4, "ann", 0.5, 0.5, 1, "at risk", 0.0, 0.0, []),
        (5, "ann", None, 0.5, None, None, None, None, []),
    ]
    assert_same_rows(explanations.where("model = 'ann'"), expected)
    svm_labels = (
        explanations.where("model = 'svm'").select("threshold", "pred_label").distinct()
    )
    assert_same_rows(svm_labels, [(0.9, "healthy"), (0.9, None)])


def test_explanations_use_one_arrow_eval_and_no_shuffle(spark, bundles, capsys):
    plan = physical_plan(
        explain_predictions(
            select_submitted_values(create_forms_df(spark, [form(1)])),
            load_latest_bundle(bundles),
        ),
        capsys,
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("count", "rows_per_range"), [(1, 1000), (200, 1000), (200, 7)]
)
def test_permuted_features_come_from_next_record_in_cycle(
    spark, monkeypatch, count, rows_per_range
):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", rows_per_range)
    records = spark.createDataFrame(
        [(row_id, float(row_id), 0.0, 0) for row_id in range(count)], RECORD_SCHEMA
    )
    order = permutation_order(count)
    pairs = with_permuted_features(records.repartition(3), RING_STUDY).selectExpr(
        "int(features[0])", "int(stand_ins[0])"
    )
    assert_same_rows(pairs, zip(order, order[1:] + order[:1], strict=True))


def test_importance_matches_hand_computed_values(spark):
    """`x` separates the classes. After a cyclic shift by one, positives get 1.5 and 0.5, and negatives get 0 and 2."""
    values = [(2.0, 0.3, 1), (1.5, 0.1, 1), (0.5, 0.2, 0), (0.0, 0.4, 0)]
    records = spark.createDataFrame(
        [
            (row_id, *row)
            for row_id, row in zip(permutation_order(4), values, strict=True)
        ],
        RECORD_SCHEMA,
    )
    expected = [
        ("ann", "x", 1.0, 0.5, 1.0, 0.5, 1),
        ("ann", "y axis", 1.0, 1.0, 1.0, 1.0, 2),
    ]
    # The highest probability is 0.73, so nothing reaches the SVM's threshold of 0.9.
    expected += [
        ("svm", "x", 1.0, 0.5, 0.0, 0.0, 1),
        ("svm", "y axis", 1.0, 1.0, 0.0, 0.0, 2),
    ]
    assert_same_rows(
        permutation_importance(records, linear_bundle(1, 0), RING_STUDY), expected
    )


def test_importance_without_positives_ranks_by_name(spark, bundles):
    records = clean_records(create_exams_df(spark, generate_learnable_exams(30))).where(
        "target = 0"
    )
    ranked_df = (
        permutation_importance(records, load_latest_bundle(bundles))
        .where("model = 'svm'")
        .drop("model")
    )
    assert_same_rows(
        ranked_df,
        [
            (name, None, None, 0.0, 0.0, rank)
            for rank, name in enumerate(sorted(CARDIAC.names), 1)
        ],
    )
