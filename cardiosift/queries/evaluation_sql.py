"""DuckDB reference SQL for the queries in `evaluation`. AUC is computed from rank sums here."""

from cardiosift.queries.shared_sql import (
    expand_template,
    round_half_even_sql,
    union_all_sql,
)

_MODELS = ("ann", "svm")
_METRICS = ("accuracy", "precision", "recall", "f1", "auc")

# Check isfinite explicitly: DuckDB may evaluate a range predicate from Parquet statistics, which ignore NaN.
_IS_PROBABILITY = "isfinite(#_prob) AND #_prob BETWEEN 0 AND 1"
_MODEL_SCORES = f"SELECT *, '#' AS model, CASE WHEN {_IS_PROBABILITY} THEN #_prob END AS prob FROM holdout_scores"
_SCORES = f"({union_all_sql(_MODEL_SCORES, _MODELS)})"
_USABLE = f"(SELECT * FROM {_SCORES} WHERE prob IS NOT NULL AND target IN (0, 1))"

_POINTS = f"""(
    SELECT *, sum(pos) OVER down::BIGINT AS tp, sum(neg) OVER down::BIGINT AS fp,
           sum(pos) OVER whole::BIGINT AS positives, sum(neg) OVER whole::BIGINT AS negatives,
           row_number() OVER down AS place, lead(pos) OVER down AS next_pos, lead(neg) OVER down AS next_neg
    FROM (SELECT run_id, model, split, prob, sum(target) AS pos, sum(1 - target) AS neg FROM {_USABLE} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY run_id, model, split),
           down AS (PARTITION BY run_id, model, split ORDER BY prob DESC))"""

YOUDEN_THRESHOLD = f"""
    SELECT run_id, model, positives, negatives, gain / nullif(positives * negatives, 0) AS best_j,
           CASE WHEN gain > 0 THEN prob END AS raw_threshold,
           CASE WHEN gain > 0 THEN least(greatest(prob, 0.15), 0.75)
                WHEN positives * negatives > 0 THEN 0.75 END AS threshold
    FROM (SELECT *, tp * negatives - fp * positives AS gain FROM {_POINTS} WHERE split = 'val')
    QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY gain DESC, prob DESC) = 1"""

_THRESHOLDS = f"(SELECT run_id, model, threshold FROM ({YOUDEN_THRESHOLD}) WHERE threshold IS NOT NULL)"
_TEST_SCORES = f"(SELECT * FROM {_USABLE} JOIN {_THRESHOLDS} USING (run_id, model) WHERE split = 'test')"

APPLY_THRESHOLD = f"""
    SELECT case_id, model, run_id, prob, threshold, (prob >= threshold)::INT AS pred
    FROM {_SCORES} LEFT JOIN {_THRESHOLDS} USING (run_id, model) WHERE split = 'test'"""


def confusion_counts_sql(scores: str, keys: str) -> str:
    """Build SQL for each group's confusion counts at its threshold and its AUC terms, `ordered_pairs / all_pairs`."""
    return f"""(
        SELECT {keys}, threshold,
               count(*) FILTER (target = 0 AND prob < threshold) AS tn,
               count(*) FILTER (target = 0 AND prob >= threshold) AS fp,
               count(*) FILTER (target = 1 AND prob < threshold) AS fn,
               count(*) FILTER (target = 1 AND prob >= threshold) AS tp,
               sum(target * doubled_rank) - (tp + fn) * (tp + fn + 1) AS ordered_pairs,
               2 * (tp + fn) * (tn + fp) AS all_pairs
        FROM (SELECT *, rank() OVER up + count(*) OVER up AS doubled_rank
              FROM {scores} WINDOW up AS (PARTITION BY {keys} ORDER BY prob))
        GROUP BY {keys}, threshold)"""


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({round_half_even_sql(numerator, denominator)}, 0)"


_COUNTS = confusion_counts_sql(_TEST_SCORES, "run_id, model")
_FIGURES = f"""tn, fp, fn, tp, {_rounded_ratio_sql("tn + tp", "tn + fp + fn + tp")} AS accuracy,
    {_rounded_ratio_sql("tp", "tp + fp")} AS "precision",
    {_rounded_ratio_sql("tp", "tp + fn")} AS recall, {_rounded_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
    {round_half_even_sql("ordered_pairs", "all_pairs")} AS auc"""

EVALUATION_REPORT = f"SELECT run_id, model, threshold, {_FIGURES} FROM {_COUNTS}"

BINARY_METRICS = f"SELECT * EXCLUDE (auc) FROM ({EVALUATION_REPORT})"

SITE_METRICS = f"""
    SELECT run_id, model, site_id, {_FIGURES} FROM {confusion_counts_sql(_TEST_SCORES, 'run_id, model, site_id')}"""

CONFUSION_MATRIX = f"""
    SELECT run_id, model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest(['tn', 'fp', 'fn', 'tp']) AS cell, unnest([tn, fp, fn, tp]) AS n
    FROM {_COUNTS}"""

ROC_AUC = f"""
    SELECT run_id, model, split, tp + fn AS positives, tn + fp AS negatives,
           {round_half_even_sql("ordered_pairs", "all_pairs")} AS auc
    FROM {confusion_counts_sql(f"(SELECT *, 0 AS threshold FROM {_USABLE})", "run_id, model, split")}
    WHERE split IN ('val', 'test')"""

ROC_CURVE = f"""
    WITH points AS (SELECT * FROM {_POINTS} WHERE split = 'test')
    SELECT run_id, model, tp, fp, prob AS threshold, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM (SELECT * FROM points WHERE place = 1 OR next_pos IS NULL OR pos != next_pos OR neg != next_neg
          UNION ALL SELECT * REPLACE (0 AS tp, 0 AS fp, NULL AS prob) FROM points WHERE place = 1)"""

# Precision, recall and F1 terms: numerator and denominator for the healthy class, then for the disease class.
_CLASS_FRACTIONS = (
    ("tn", "tn + fn", "tp", "tp + fp"),
    ("tn", "tn + fp", "tp", "tp + fn"),
    ("2 * tn", "2 * tn + fp + fn", "2 * tp", "2 * tp + fp + fn"),
)


def _report_row_sql(
    item: str, healthy_weight: str, disease_weight: str, support: str
) -> str:
    weighted_means = (
        _rounded_ratio_sql(
            f"({healthy_weight})::HUGEINT * {healthy_num} * greatest({disease_denom}, 1)"
            f" + ({disease_weight})::HUGEINT * {disease_num} * greatest({healthy_denom}, 1)",
            f"({healthy_weight} + {disease_weight})::HUGEINT * greatest({healthy_denom}, 1) * greatest({disease_denom}, 1)",
        )
        for healthy_num, healthy_denom, disease_num, disease_denom in _CLASS_FRACTIONS
    )
    return f"SELECT run_id, model, '{item}', {', '.join(weighted_means)}, {support} FROM report"


CLASSIFICATION_REPORT = f"""
    WITH report AS (SELECT *, tn + fp + fn + tp AS n FROM ({EVALUATION_REPORT}))
    SELECT run_id, model, 'accuracy' AS item, accuracy AS "precision", accuracy AS recall, accuracy AS f1,
           n AS support FROM report
    UNION ALL {_report_row_sql("healthy", "1", "0", "tn + fp")}
    UNION ALL {_report_row_sql("disease", "0", "1", "fn + tp")}
    UNION ALL {_report_row_sql("macro_avg", "1", "1", "n")}
    UNION ALL {_report_row_sql("weighted_avg", "tn + fp", "fn + tp", "n")}"""

_POLICIES = f"""(SELECT *, 'tuned' AS policy FROM {_TEST_SCORES}
                 UNION ALL SELECT * REPLACE (0.5 AS threshold), 'default' FROM {_TEST_SCORES})"""


def _threshold_metrics_sql(scores: str, keys: str) -> str:
    return f"""
        SELECT {keys}, threshold, fn, fp, {_rounded_ratio_sql("tp", "tp + fn")} AS recall,
               {_rounded_ratio_sql("tn", "tn + fp")} AS specificity, {_rounded_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS f1
        FROM {confusion_counts_sql(scores, keys)}"""


THRESHOLD_GAIN = _threshold_metrics_sql(_POLICIES, "run_id, model, policy")

_METRIC_VALUES = f"""(
    SELECT run_id, model, unnest([{expand_template("'#'", _METRICS)}]) AS metric, unnest([{expand_template("report.#", _METRICS)}]) AS value
    FROM ({EVALUATION_REPORT}) AS report)"""

COMPARE_MODELS = f"""
    SELECT *, coalesce(value = max(value) OVER (PARTITION BY run_id, metric), false) AS is_best FROM {_METRIC_VALUES}"""

METRIC_WINNER = f"""
    WITH figures AS {_METRIC_VALUES}
    SELECT run_id, metric, ann.value AS ann_value, svm.value AS svm_value,
           CASE WHEN ann.value > svm.value THEN 'ann' WHEN ann.value <= svm.value THEN 'svm' END AS winner
    FROM figures AS ann JOIN figures AS svm USING (run_id, metric) WHERE ann.model = 'ann' AND svm.model = 'svm'"""

MODEL_AGREEMENT = f"""
    WITH decided AS (SELECT * FROM ({APPLY_THRESHOLD}) WHERE pred IS NOT NULL)
    SELECT run_id, count(*) AS n, count(*) FILTER (ann.pred + svm.pred = 2) AS both_positive,
           count(*) FILTER (ann.pred + svm.pred = 0) AS both_negative,
           count(*) FILTER (ann.pred - svm.pred = 1) AS only_ann,
           count(*) FILTER (svm.pred - ann.pred = 1) AS only_svm, (both_positive + both_negative) / n AS agree_rate
    FROM decided AS ann JOIN decided AS svm USING (run_id, case_id) WHERE ann.model = 'ann' AND svm.model = 'svm'
    GROUP BY run_id"""

_TIERS = f"""(
    SELECT *, (ann_prob + svm_prob) / 2 AS mean_prob,
           CASE WHEN mean_prob > 0.65e0 THEN 'high' WHEN mean_prob > 0.4e0 THEN 'medium' ELSE 'low' END AS risk_tier
    FROM holdout_scores WHERE split = 'test' AND {expand_template(_IS_PROBABILITY, _MODELS, " AND ")})"""

RISK_TIER = f"SELECT case_id, run_id, mean_prob, risk_tier FROM {_TIERS}"

RISK_TIER_OUTCOMES = f"""
    SELECT run_id, risk_tier, count(*) AS n, sum(target)::BIGINT AS positives, avg(target) AS positive_rate,
           avg(mean_prob) AS mean_prob
    FROM {_TIERS} WHERE target IN (0, 1) GROUP BY run_id, risk_tier"""

_GOAL_THRESHOLDS = f"""(
    SELECT run_id, model, goal_pct, probs[(goal_pct * len(probs) + 99) // 100] AS threshold
    FROM (SELECT run_id, model, list(prob ORDER BY prob DESC) AS probs, unnest([80, 90, 95, 99]) AS goal_pct
          FROM {_USABLE} WHERE split = 'val' AND target = 1 GROUP BY run_id, model))"""
_GOAL_SCORES = f"(SELECT * FROM {_USABLE} JOIN {_GOAL_THRESHOLDS} USING (run_id, model) WHERE split = 'test')"

RECALL_TRADE_OFF = _threshold_metrics_sql(_GOAL_SCORES, "run_id, model, goal_pct")

CALIBRATION_CURVE = f"""
    SELECT run_id, model, least(floor(10 * prob), 9)::INT AS bin, count(*) AS n, avg(prob) AS mean_prob,
           avg(target) AS positive_rate, avg((prob - target) ** 2) AS brier_score
    FROM {_USABLE} WHERE split = 'test' GROUP BY ALL"""

WINNER_SIGNIFICANCE = f"""
    WITH marked AS (SELECT *, (prob >= threshold) = (target = 1) AS is_right FROM {_TEST_SCORES})
    SELECT run_id, count(*) AS n, count(*) FILTER (ann.is_right AND NOT svm.is_right) AS only_ann_right,
           count(*) FILTER (svm.is_right AND NOT ann.is_right) AS only_svm_right,
           if(only_ann_right = only_svm_right, 0,
              (abs(only_ann_right - only_svm_right) - 1) ** 2 / (only_ann_right + only_svm_right)) AS chi_square,
           chi_square > 1.959963984540054 ** 2 AS is_significant
    FROM marked AS ann JOIN marked AS svm USING (run_id, case_id) WHERE ann.model = 'ann' AND svm.model = 'svm'
    GROUP BY run_id"""
