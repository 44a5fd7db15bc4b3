"""Tests for queries and operators on small synthetic datasets with hand-computed expected results."""

import pytest

from cardiosift import InputError
from cardiosift.operators import audits, curves, distributions
from cardiosift.operators.correlation import (
    correlation_matrix,
    rank_target_correlations,
    target_correlation,
)
from cardiosift.operators.metrics import binary_metrics
from cardiosift.operators.profiling import class_distribution
from cardiosift.operators.splitting import Split
from cardiosift.queries import evaluation, preparation, profiling
from tests.compare import assert_same_rows
from tests.made_up import RING_STUDY, exam, create_exams_df, write_data_dir


@pytest.fixture(scope="module")
def data(tmp_path_factory, small_data):
    """Write six exams, three dictionary entries, and one run with thresholds of 0.6 (network) and 0.4 (SVM)."""
    exams = [
        exam(1, age=20),
        exam(2, age=20, site_id=2),
        exam(3, age=20, target=1),
        exam(4, age=31, target=1, sex="female", cp=7),
        exam(5, age=64, target=1, site_id=2),
        exam(6, age=None, target=None, site_id=None),
    ]
    dictionary = [
        {
            "feature": "age",
            "feature_no": 1,
            "description": " Age (years) (whole)",
            "code_labels": None,
        },
        {
            "feature": "cp",
            "feature_no": 3,
            "description": "Pain",
            "code_labels": ["none", "mild", "sharp"],
        },
        {
            "feature": "target",
            "feature_no": 14,
            "description": "Outcome",
            "code_labels": ["well", "ill"],
        },
    ]
    val_cases = [(1, 0.9, 0.8), (1, 0.6, 0.4), (0, 0.3, 0.2), (0, 0.1, 0.1)]
    test_cases = [(1, 0.95, 0.9), (1, 0.55, 0.45), (1, 0.25, 0.42)]
    test_cases += [(0, 0.65, 0.3), (0, 0.21, 0.41), (0, 0.05, 0.5), (0, 0.0, 0.1)]
    cases = [("val", *case) for case in val_cases] + [
        ("test", *case) for case in test_cases
    ]
    columns = (
        "case_id",
        "run_id",
        "site_id",
        "split",
        "target",
        "ann_prob",
        "svm_prob",
    )
    scores = [
        dict(zip(columns, (case_id, 1, 1, *case), strict=True))
        for case_id, case in enumerate(cases)
    ]
    tables = {
        "exams": exams,
        "feature_dictionary": dictionary,
        "holdout_scores": scores,
    }
    return write_data_dir(tmp_path_factory.mktemp("by hand"), small_data, **tables)


def test_histogram(spark, data):
    bins = profiling.histogram(spark, data)
    assert bins.where("feature = 'age'").count() == 22
    expected = [
        ("age", 0, 20.0, 22.0, 3),
        ("age", 5, 30.0, 32.0, 1),
        ("age", 21, 62.0, 64.0, 1),
    ]
    assert_same_rows(bins.where("feature = 'age' AND n > 0"), expected)
    assert_same_rows(bins.where("feature = 'chol'"), [("chol", 0, 220.0, 220.0, 6)])


def test_class_histograms_share_bin_edges(spark, data):
    bins = profiling.histogram_by_class(spark, data).where("feature = 'age'")
    assert bins.count() == 40
    expected = [
        ("healthy", 0, 20.0, 2),
        ("disease", 0, 20.0, 1),
        ("disease", 5, 31.0, 1),
        ("disease", 19, 61.8, 1),
    ]
    assert_same_rows(
        bins.where("n > 0").select("status", "bin", "bin_low", "n"), expected
    )


def test_explicit_edges_put_outliers_in_underflow_and_overflow_bins(spark):
    ages = (-5, 20, 39, 40, 80, 2**31 - 1, None)
    counts = distributions.value_counts(
        create_exams_df(spark, (exam(1, age=age) for age in ages)), ["age"]
    )
    bins = distributions.histogram_from_edges(
        counts, {"age": (20, 40, 50, 60, 80)}
    ).drop("feature")
    inner_bins = [
        (0, 20.0, 40.0, 2),
        (1, 40.0, 50.0, 1),
        (2, 50.0, 60.0, 0),
        (3, 60.0, 80.0, 1),
    ]
    assert_same_rows(bins, [(-1, None, 20.0, 1), *inner_bins, (4, 80.0, None, 1)])
    with pytest.raises(InputError, match="ascending order"):
        distributions.histogram_from_edges(counts, {"age": (40, 20)})


def test_fractional_codes_do_not_produce_duplicate_rows(spark):
    exams = create_exams_df(spark, [exam(1), exam(2)])
    fractional_df = exams.withColumns(
        {"cp": 1.5 + exams.row_id / 2, "target": exams.row_id / 4}
    )
    counts = distributions.value_counts(fractional_df, ["cp", "target"])
    assert_same_rows(distributions.code_counts(counts, ["cp"]), [("cp", 2, 2)])
    assert_same_rows(class_distribution(counts), [(0, 2, 1.0)])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_zero_correlation_is_exact_and_not_positive_for_any_partitioning(
    spark, partitions
):
    df = spark.range(0, 60, 1, partitions).selectExpr(
        "0.1D * (id % 30) + 1e3 AS x", "int(id >= 30) AS target"
    )
    for result in (
        target_correlation(df, ["x"]),
        rank_target_correlations(correlation_matrix(df, ["x", "target"])),
    ):
        assert_same_rows(result, [("x", 60, 0.0, 1, False)], tolerance=0)


def test_decode_labels(spark, data):
    labels = profiling.decode_labels(spark, data).where("row_id IN (1, 4, 6)")
    expected = [
        (1, "sharp", None, "well"),
        (4, None, None, "ill"),
        (6, "sharp", None, None),
    ]
    assert_same_rows(
        labels.select("row_id", "cp_label", "sex_label", "target_label"), expected
    )


def test_feature_catalog(spark, data):
    expected = [
        ("age", 1, " Age (years) (whole)", "Age", 1, 3),
        ("cp", 3, "Pain", "Pain", 0, 2),
    ]
    assert_same_rows(profiling.feature_catalog(spark, data), expected)


def test_duplicate_is_attributed_to_site_of_later_row(spark, data):
    expected = [(1, 3, 0, 0, 3, 0.0), (2, 2, 0, 1, 1, 50.0), (None, 1, 1, 0, 0, 0.0)]
    assert_same_rows(preparation.cleaning_funnel(spark, data), expected)


def test_label_conflicts(spark, data):
    conflicts = preparation.label_conflicts(spark, data)
    assert_same_rows(
        conflicts.select("row_id", "age", "positives", "negatives"), [(1, 20, 1, 2)]
    )


def test_duplicate_records_leak_into_both_holdouts(spark, small_data, tmp_path):
    # With 20 rows, test gets 15% and val gets 17.6% of the remainder, rounded up. A single row goes to test.
    audit = preparation.duplicate_leakage_audit(
        spark, write_data_dir(tmp_path, small_data, exams=map(exam, range(20)))
    )
    with_duplicates = [
        ("with_repeats", "test", 3, 3, 100.0),
        ("with_repeats", "val", 3, 3, 100.0),
    ]
    assert_same_rows(
        audit,
        [
            *with_duplicates,
            ("deduplicated", "test", 1, 0, 0.0),
            ("deduplicated", "val", 0, 0, None),
        ],
    )


def test_leaked_row_is_counted_once_despite_multiple_train_matches(spark):
    rows = [
        (0, 0, 1, "train"),
        (0, 0, 1, "train"),
        (0, 0, 1, "test"),
        (0, 0, 0, "test"),
        (0, 0, 0, "val"),
    ]
    split = Split(
        spark.createDataFrame(rows, [*RING_STUDY.record, "split"]),
        dict.fromkeys(["train", "val", "test"]),
    )
    assert_same_rows(
        audits.measure_leakage(split, RING_STUDY),
        [("test", 2, 1, 50.0), ("val", 1, 0, 0.0)],
    )


def test_drift_is_kolmogorov_smirnov_statistic(spark):
    train_df = spark.createDataFrame(
        [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], RING_STUDY.names
    )
    forms = spark.createDataFrame(
        [(3.0, 5.0), (4.0, None), (8.0, 5.0)], RING_STUDY.names
    )
    expected = [("x", 4, 3, 2.5, 5.0, 0.5), ("y axis", 4, 2, 5.0, 5.0, 0.0)]
    assert_same_rows(
        audits.compute_feature_drift(train_df, forms, RING_STUDY), expected
    )


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    cases = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.7),
        (0, 0.6),
        (0, 0.5),
        (1, 0.4),
        (0, 0.4),
        (0, 0.3),
        (0, 0.2),
    ]
    points = curves.compute_curve_points(
        spark.createDataFrame(cases, "target int, prob double"), []
    )
    expected = [
        (0, 0, None),
        (1, 0, 0.9),
        (3, 0, 0.7),
        (3, 2, 0.5),
        (4, 3, 0.4),
        (4, 5, 0.2),
    ]
    assert_same_rows(
        curves.roc_curve(points, []),
        [(tp, fp, prob, tp / 4, fp / 5) for tp, fp, prob in expected],
    )


def test_classification_report(spark, data):
    # The network correctly classifies 3 of the 4 healthy cases and 1 of the 3 diseased cases.
    expected = [
        ("healthy", 0.6, 0.75, 0.6667, 4),
        ("disease", 0.5, 0.3333, 0.4, 3),
        ("accuracy", 0.5714, 0.5714, 0.5714, 7),
        ("macro_avg", 0.55, 0.5417, 0.5333, 7),
        ("weighted_avg", 0.5571, 0.5714, 0.5524, 7),
    ]
    report = evaluation.classification_report(spark, data)
    assert_same_rows(report.where("model = 'ann'").drop("run_id", "model"), expected)


def test_threshold_gain(spark, data):
    expected = [
        ("ann", "tuned", 0.6, 2, 1, 0.3333, 0.75, 0.4),
        ("ann", "default", 0.5, 1, 1, 0.6667, 0.75, 0.6667),
        ("svm", "tuned", 0.4, 0, 2, 1.0, 0.5, 0.75),
        ("svm", "default", 0.5, 2, 1, 0.3333, 0.75, 0.4),
    ]
    assert_same_rows(evaluation.threshold_gain(spark, data).drop("run_id"), expected)


def test_selects_best_model_per_metric(spark, data):
    metrics = {
        "accuracy": (0.5714, 0.7143),
        "precision": (0.5, 0.6),
        "recall": (0.3333, 1.0),
        "f1": (0.4, 0.75),
    }
    metrics["auc"] = (0.8333, 0.8333)
    assert_same_rows(
        evaluation.metric_winner(spark, data),
        [(1, name, *pair, "svm") for name, pair in metrics.items()],
    )
    best_models = (
        evaluation.compare_models(spark, data)
        .where("is_best")
        .select("model", "metric")
    )
    assert_same_rows(
        best_models, [("ann", "auc"), *(("svm", name) for name in metrics)]
    )


def test_thresholds_for_recall_targets(spark, data):
    # With two positive validation cases, any recall target above 50% selects the lower probability as the threshold.
    metrics_by_model = {
        "ann": (0.6, 2, 1, 0.3333, 0.75, 0.4),
        "svm": (0.4, 0, 2, 1.0, 0.5, 0.75),
    }
    expected = [
        (1, model, goal, *metrics)
        for model, metrics in metrics_by_model.items()
        for goal in (80, 90, 95, 99)
    ]
    assert_same_rows(evaluation.recall_trade_off(spark, data), expected)
    points = curves.compute_curve_points(
        spark.range(1, 11).selectExpr("1 AS target", "id / 10 AS prob"), []
    )
    assert_same_rows(
        curves.recall_thresholds(points, []),
        [(80, 0.3), (90, 0.2), (95, 0.1), (99, 0.1)],
    )


def test_calibration_curve(spark, data):
    expected = [
        (0, 2, 0.025, 0.0, 0.00125),
        (2, 2, 0.23, 0.5, 0.3033),
        (5, 1, 0.55, 1.0, 0.2025),
        (6, 1, 0.65, 0.0, 0.4225),
        (9, 1, 0.95, 1.0, 0.0025),
    ]
    assert_same_rows(
        evaluation.calibration_curve(spark, data)
        .where("model = 'ann'")
        .drop("run_id", "model"),
        expected,
    )
