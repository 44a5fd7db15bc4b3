"""Tests for form validation at boundary values and for scoring with saved bundles."""

import math

import pytest
from cardiosift.functions.values import risk_tier
from cardiosift.models.bundle import (
    build_model_table,
    network_columns,
    load_latest_bundle,
    svm_columns,
)
from cardiosift.operators.forms import (
    validate_forms,
    clamp_measurements,
    select_submitted_values,
)
from cardiosift.operators.scoring import score_forms
from tests.compare import assert_same_rows
from tests.made_up import form, create_forms_df


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, {}),
        ({"age": 20}, {"clamped": ["age"]}),
        (
            {"age": 19, "sex": "male"},
            {"violations": ["age", "sex"], "clamped": ["age"]},
        ),
        ({"exang": 1, "ca": 1}, {"all_factors": ["ca", "exang"]}),
        ({"chol": 149}, {"warnings": ["chol"]}),
        ({"thalach": 100, "chol": 150, "trestbps": 95}, {"all_factors": ["thalach"]}),
        ({"oldpeak": math.inf, "cp": None}, {"violations": ["cp", "oldpeak"]}),
        (
            {"cp": 3, "ca": 2, "oldpeak": 1.5},
            {
                "warnings": ["cp", "ca"],
                "all_factors": ["ca", "cp"],
                "risk_factors": ["ca", "cp"],
            },
        ),
    ],
)
def test_validation_rules_at_boundary_values(spark, changes, expected):
    validated_row = validate_forms(
        select_submitted_values(create_forms_df(spark, [form(1, **changes)]))
    ).first()
    for name in ("violations", "warnings", "clamped", "all_factors", "risk_factors"):
        assert validated_row[name] == expected.get(name, [])


def test_clamping_preserves_missing_values_and_is_idempotent(spark):
    clamped_df = clamp_measurements(
        select_submitted_values(
            create_forms_df(spark, [form(1, age=None, chol=9999, oldpeak=math.nan)])
        )
    )
    assert tuple(clamped_df.select("age", "chol", "oldpeak").first()) == (
        None,
        564,
        None,
    )
    assert_same_rows(clamp_measurements(clamped_df), clamped_df)


def test_mean_on_tier_boundary_maps_to_lower_tier(spark):
    means = spark.createDataFrame(
        [(0.4,), (0.41,), (0.65,), (0.66,), (None,)], "mean double"
    )
    tiers = [tier for [tier] in means.selectExpr(risk_tier("mean")).collect()]
    assert tiers == ["low", "medium", "medium", "high", None]


@pytest.mark.parametrize("kernel", ["rbf", "linear"])
def test_scores_are_bitwise_identical_regardless_of_batch_position(
    spark, bundles, kernel
):
    rows = [form(i, age=30 + i % 11, oldpeak=i % 11 / 7) for i in range(1237)]
    forms = select_submitted_values(
        create_forms_df(spark, rows).union(create_forms_df(spark, rows[:1]))
    )
    scored_df = score_forms(
        forms, load_latest_bundle(bundles.where(bundles.svm_kernel == kernel))
    )
    assert scored_df.select("age", "ann_prob", "svm_prob").distinct().count() == 11


def test_bundle_serialization_round_trip(spark, bundles):
    bundle = load_latest_bundle(bundles)
    columns = {
        "bundle_id": bundle.bundle_id,
        **network_columns(bundle.scaler, bundle.network, bundle.ann_threshold),
        **svm_columns(bundle.scaler, bundle.svm, bundle.sigmoid, bundle.svm_threshold),
    }
    assert (
        build_model_table(spark, columns).first().asDict()
        == bundles.orderBy("bundle_id").tail(1)[0].asDict()
    )
