"""Score-based evaluation: ROC curves, AUC, decision thresholds and calibration.

`scores_df` has non-null `target` (0 or 1) and `prob` columns. `group_cols` lists the grouping columns,
such as run and model. Exact metrics are computed from the output of `compute_curve_points`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from cardiosift.functions.ratios import ratio, rounded_ratio, widen_count
from cardiosift.functions.sql import double
from cardiosift.functions.values import clamped
from cardiosift.operators.running import RangeBounds, running_totals
from cardiosift.sources.scratch import materialize

# Tuned thresholds are clamped to these bounds to keep a model from almost always predicting one class.
THRESHOLD_BOUNDS = (0.15, 0.75)
RECALL_GOALS = (80, 90, 95, 99)
CALIBRATION_BINS = 10

CURVE_STEPS = 100
# The approximate ROC curve's error is at most 1 / (2 * quantiles) + 1 / accuracy along each axis.
SKETCH_QUANTILES = 500
SKETCH_ACCURACY = 2000

# Aggregates over curve points. AUC is `ordered_pairs / all_pairs`; both are doubled so that a tie counts as 1.
PAIR_COUNTS = (
    f"sum({widen_count('neg')} * (2 * pos_through - pos)) AS ordered_pairs",
    f"2 * {widen_count('sum(pos)')} * sum(neg) AS all_pairs",
)


def compute_curve_points(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `pos` and `neg` counts per group and distinct `prob`, with running totals in descending `prob` order.

    `pos_through` and `neg_through` are the true and false positive counts when that `prob` is the threshold.
    """
    return curve_points_from_counts(
        materialize_score_counts(scores_df, group_cols), group_cols
    )


def materialize_score_counts(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Materialize `pos` and `neg` counts per group and `prob` to scratch storage, so scores are scanned only once."""
    return materialize(_count_by_score(scores_df, group_cols))


def curve_points_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute curve points from any subset of `materialize_score_counts` output with one row per group and `prob`."""
    projected_df = counts_df.select(*group_cols, "prob", "pos", "neg")
    return running_totals(
        projected_df,
        group_cols,
        ["pos", "neg"],
        RangeBounds.balanced(projected_df, "-prob"),
    )


def _count_by_score(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*group_cols, "prob").agg(
        expr("count_if(target = 1) AS pos"), expr("count_if(target = 0) AS neg")
    )


def roc_auc(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs.

    Ties count as half. AUC is null for single-class groups.
    """
    agg_exprs = ("sum(pos) AS positives", "sum(neg) AS negatives", *PAIR_COUNTS)
    totals_df = points_df.groupBy(*group_cols).agg(*map(expr, agg_exprs))
    return totals_df.selectExpr(
        *group_cols,
        "positives",
        "negatives",
        f"{rounded_ratio('ordered_pairs', 'all_pairs')} AS auc",
    )


def roc_curve(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve from the origin, dropping intermediate points between identical steps."""
    is_highest = "pos_through = pos AND neg_through = neg"
    vertices_df = points_df.where(
        f"({is_highest}) OR NOT (pos <=> pos_next AND neg <=> neg_next)"
    )
    vertex = "struct(pos_through AS tp, neg_through AS fp, prob AS threshold)"
    origin = "struct(0L AS tp, 0L AS fp, double(NULL) AS threshold)"
    return vertices_df.selectExpr(
        *group_cols,
        "pos_total",
        "neg_total",
        f"inline(IF({is_highest}, array({origin}, {vertex}), array({vertex})))",
    ).selectExpr(
        *group_cols,
        "tp",
        "fp",
        "threshold",
        f"{ratio('tp', 'pos_total')} AS tpr",
        f"{ratio('fp', 'neg_total')} AS fpr",
    )


def youden_thresholds(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes Youden's J (TPR - FPR) for each group.

    `raw_threshold` is the highest such probability, and `threshold` is that value clamped to `THRESHOLD_BOUNDS`.
    Groups whose scores never beat chance get the upper bound; single-class groups get a null threshold.
    """
    # Compare the integer numerator of J so that ties are detected exactly.
    j_numerator = f"{widen_count('pos_through')} * neg_total - {widen_count('neg_through')} * pos_total"
    best_df = points_df.groupBy(*group_cols).agg(
        expr("sum(pos) AS positives"),
        expr("sum(neg) AS negatives"),
        expr(f"max(struct({j_numerator} AS gain, prob)) AS best"),
    )
    low, high = THRESHOLD_BOUNDS
    return best_df.selectExpr(
        *group_cols,
        "positives",
        "negatives",
        f"{ratio('best.gain', widen_count('positives') + ' * negatives')} AS best_j",
        "IF(best.gain > 0, best.prob, NULL) AS raw_threshold",
        f"CASE WHEN best.gain > 0 THEN {clamped('best.prob', low, high)} "
        f"WHEN positives > 0 AND negatives > 0 THEN {double(high)} END AS threshold",
    )


def recall_thresholds(
    points_df: DataFrame, group_cols: Sequence[str], goals: Sequence[int] = RECALL_GOALS
) -> DataFrame:
    """Find the highest `threshold` that meets each recall goal (`goal_pct`), for every group with positives."""
    return (
        points_df.where("pos > 0")
        .withColumn("goal_pct", explode(lit(list(goals))))
        .where("100 * pos_through >= goal_pct * pos_total")
        .groupBy(*group_cols, "goal_pct")
        .agg(expr("max(prob) AS threshold"))
    )


def calibration_curve(
    scores_df: DataFrame, group_cols: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability, observed positive rate and Brier score per group and non-empty bin."""
    return scores_df.groupBy(
        *group_cols, expr(f"int(least(floor({bins} * prob), {bins - 1})) AS bin")
    ).agg(
        expr("count(*) AS n"),
        expr("avg(prob) AS mean_prob"),
        expr("avg(target) AS positive_rate"),
        expr("avg(pow(prob - target, 2)) AS brier_score"),
    )


def approx_roc_curve(
    scores_df: DataFrame, group_cols: Sequence[str], steps: int = CURVE_STEPS
) -> DataFrame:
    """Approximate the AUC and the TPR at evenly spaced FPR values, for groups with both classes.

    A single scan builds a quantile sketch per class, and evenly spaced quantiles then represent its scores.
    Raw scores are never shuffled. The error is bounded by rank, so tied or clustered scores do not reduce accuracy.
    """
    n_quantiles = SKETCH_QUANTILES
    midpoints = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles_df = scores_df.groupBy(*group_cols, "target").agg(
        expr(
            f"explode(percentile_approx(prob, array({midpoints}), {SKETCH_ACCURACY})) AS prob"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    # Each point ends a line segment. Interpolate the TPR at every FPR step on that segment.
    first_step = f"int(ceil((neg_through - neg) * {steps} / {n_quantiles}))"
    last_step = f"int(floor(neg_through * {steps} / {n_quantiles}))"
    remaining_fraction = (
        f"coalesce(try_divide(neg_through - step_no * {n_quantiles} / {steps}, neg), 0)"
    )
    return (
        running_totals(
            _count_by_score(quantiles_df, group_cols),
            group_cols,
            ["pos", "neg"],
            RangeBounds("-prob"),
        )
        .where("pos_total > 0 AND neg_total > 0")
        .withColumn(
            "auc",
            expr(
                f"sum(neg * (pos_through - pos / 2)) OVER ({partition_clause}) / {n_quantiles * n_quantiles}"
            ),
        )
        .where(f"{first_step} <= {last_step}")
        .withColumn("step_no", expr(f"explode(sequence({first_step}, {last_step}))"))
        .groupBy(*group_cols, "step_no")
        .agg(
            expr(f"step_no / {steps} AS fpr"),
            expr(
                f"max(pos_through - pos * {remaining_fraction}) / {n_quantiles} AS tpr"
            ),
            expr("max(auc) AS auc"),
        )
    )
