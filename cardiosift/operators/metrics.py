"""Classification metrics for thresholded predictions: confusion counts and the metrics derived from them.

`by` names the grouping columns, and each group has one `threshold`. The positive class is
target 1. A ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiosift.functions.ratios import ratio, rounded_mean, rounded_ratio
from cardiosift.functions.sql import double, inline_rows, text
from cardiosift.functions.values import apply_threshold
from cardiosift.operators.curves import PAIR_COUNTS
from cardiosift.study import CARDIAC, Study

METRICS = ("accuracy", "precision", "recall", "f1", "auc")
DEFAULT_THRESHOLD = 0.5

# Confusion matrix cells as (actual, predicted) targets.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Each metric as (numerator, denominator), treating target 1 and target 0 in turn as the positive class.
_POSITIVE_CLASS_RATIOS = {
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
_NEGATIVE_CLASS_RATIOS = {
    "precision": ("tn", "tn + fn"),
    "recall": ("tn", "tn + fp"),
    "f1": ("2 * tn", "2 * tn + fp + fn"),
}
_TOTAL_COUNT = "tn + fp + fn + tp"
_ACCURACY = ("tn + tp", _TOTAL_COUNT)


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add `pred`: 1 if `prob` is at or above the threshold, 0 if it is below."""
    return scores.withColumn("pred", expr(apply_threshold("prob", "threshold")))


def confusion_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group in a single aggregation, without sorting."""
    cells = (
        f"count_if(target = {actual} AND pred = {pred}) AS {cell}"
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    )
    return with_prediction(scores).groupBy(*by, "threshold").agg(*map(expr, cells))


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows per group, including zero-count cells."""
    cells = (
        {"actual": actual, "predicted": predicted, "cell": text(cell), "n": cell}
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(*by, inline_rows(cells))


def binary_metrics(counts: DataFrame, rounded: bool = True) -> DataFrame:
    """Add `accuracy`, `precision`, `recall` and `f1` to confusion counts."""
    return counts.selectExpr(
        "*", *_ratio_exprs({"accuracy": _ACCURACY, **_POSITIVE_CLASS_RATIOS}, rounded)
    )


def evaluate(points: DataFrame, by: Sequence[str], rounded: bool = True) -> DataFrame:
    """Compute confusion counts and all five metrics from curve points that include their group's `threshold`."""
    count_cols = ("neg", "pos")
    cells = (
        f"sum(IF(pred = {pred}, {count_cols[actual]}, 0)) AS {cell}"
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    )
    counts = (
        with_prediction(points)
        .groupBy(*by, "threshold")
        .agg(*map(expr, (*cells, *PAIR_COUNTS)))
    )
    return all_metrics(counts, rounded)


def all_metrics(counts: DataFrame, rounded: bool = True) -> DataFrame:
    """Add the `binary_metrics` to confusion counts and replace `ordered_pairs` and `all_pairs` with `auc`."""
    auc = (rounded_ratio if rounded else ratio)("ordered_pairs", "all_pairs")
    return binary_metrics(counts, rounded).selectExpr(
        "* EXCEPT (ordered_pairs, all_pairs)", f"{auc} AS auc"
    )


def classification_report(
    counts: DataFrame, by: Sequence[str], study: Study = CARDIAC
) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    neg_support, pos_support = "tn + fp", "fn + tp"
    # Every report row is a weighted mean over the two classes; only the weights differ.
    report_rows = [
        (study.statuses[0], "1L", "0L", neg_support),
        (study.statuses[1], "0L", "1L", pos_support),
        ("accuracy", neg_support, pos_support, _TOTAL_COUNT),
        ("macro_avg", "1L", "1L", _TOTAL_COUNT),
        ("weighted_avg", neg_support, pos_support, _TOTAL_COUNT),
    ]
    items = inline_rows(
        {
            "item": text(item),
            "weight_0": weight_0,
            "weight_1": weight_1,
            "support": support,
        }
        for item, weight_0, weight_1, support in report_rows
    )
    weights = ("weight_0", "weight_1")
    means = (
        f"{rounded_mean(_NEGATIVE_CLASS_RATIOS[name], _POSITIVE_CLASS_RATIOS[name], weights)} AS {name}"
        for name in _POSITIVE_CLASS_RATIOS
    )
    report = counts.selectExpr("*", items).selectExpr(*by, "item", "support", *means)
    # Accuracy is the recall weighted by support.
    metric_exprs = (
        f"IF(item = 'accuracy', recall, {name}) AS {name}"
        for name in _POSITIVE_CLASS_RATIOS
    )
    return report.selectExpr(*by, "item", *metric_exprs, "support")


def compare_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare false negatives and false positives at the 'tuned' threshold and the 'default' of 0.5."""
    policies = inline_rows(
        [
            {"policy": "'tuned'", "threshold": "threshold"},
            {"policy": "'default'", "threshold": double(DEFAULT_THRESHOLD)},
        ]
    )
    return error_trade_off(
        scores.selectExpr(*by, "target", "prob", policies), [*by, "policy"]
    )


def error_trade_off(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute false negatives (`fn`), false positives (`fp`), recall, specificity and F1 at each group's threshold."""
    metrics = {
        "recall": _POSITIVE_CLASS_RATIOS["recall"],
        "specificity": _NEGATIVE_CLASS_RATIOS["recall"],
        "f1": _POSITIVE_CLASS_RATIOS["f1"],
    }
    return confusion_counts(scores, by).selectExpr(
        *by, "threshold", "fn", "fp", *_ratio_exprs(metrics, rounded=True)
    )


def _ratio_exprs(metrics: dict[str, tuple[str, str]], rounded: bool) -> list[str]:
    divide = rounded_ratio if rounded else ratio
    return [
        f"coalesce({divide(*operands)}, 0D) AS {name}"
        for name, operands in metrics.items()
    ]
