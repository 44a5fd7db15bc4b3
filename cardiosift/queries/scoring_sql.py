"""DuckDB reference SQL for the queries in `scoring`. Model inference is implemented with list functions."""

from cardiosift.queries.evaluation_sql import confusion_counts_sql
from cardiosift.queries.shared_sql import (
    CLAMP_EXPRESSIONS,
    CLAMP_SELECT_LIST,
    CLEAN_RECORDS,
    FEATURES,
    FORM_INPUTS,
    CLAMP_BOUNDS,
    REQUESTS,
    SUBMITTED_FORMS,
    TRAIN_RECORDS,
    expand_template,
    union_all_sql,
)

# Rules for form validation, input warnings and risk factors, each in reporting order.
_DOMAIN_RULES = {
    "age": "BETWEEN 20 AND 80",
    "sex": "IN ('Male', 'Female')",
    "cp": "BETWEEN 0 AND 3",
    "trestbps": "BETWEEN 94 AND 200",
    "chol": "BETWEEN 126 AND 564",
    "fbs": "IN (0, 1)",
    "restecg": "BETWEEN 0 AND 2",
    "thalach": "BETWEEN 71 AND 202",
    "exang": "IN (0, 1)",
    "oldpeak": "BETWEEN 0 AND 6.2e0",
    "slope": "BETWEEN 0 AND 2",
    "ca": "BETWEEN 0 AND 3",
    "thal": "BETWEEN 0 AND 2",
}
WARNING_RULES = {
    "cp": "= 3",
    "ca": ">= 2",
    "thalach": "< 100",
    "chol": "< 150",
    "trestbps": "< 95",
}
_FACTOR_RULES = {
    "ca": "> 0",
    "cp": "= 3",
    "exang": "= 1",
    "oldpeak": "> 1.5",
    "slope": "= 0",
    "thalach": "< 130",
}


def _matching_features_sql(rules: dict[str, str], truth_test: str = "IS TRUE") -> str:
    cases = ", ".join(
        f"CASE WHEN ({name} {rule}) {truth_test} THEN '{name}' END"
        for name, rule in rules.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


_VIOLATIONS = _matching_features_sql(_DOMAIN_RULES, "IS NOT TRUE")
_WARNINGS = _matching_features_sql(WARNING_RULES)
_ALL_FACTORS = _matching_features_sql(_FACTOR_RULES)
_RISK_FACTORS = f"if(len({_WARNINGS}) > 0, {_ALL_FACTORS}, [])"
_IN_RANGE = {
    name: f"BETWEEN {low}e0 AND {high}e0" for name, (low, high) in CLAMP_BOUNDS.items()
}
_CLAMPED_FEATURES = _matching_features_sql(_IN_RANGE, "IS FALSE")

VALIDATE_DOMAIN = f"""
    SELECT request_id, {_VIOLATIONS} AS violations, len(violations) = 0 AS is_valid FROM {SUBMITTED_FORMS}"""

INPUT_WARNINGS = f"SELECT request_id, {_WARNINGS} AS warnings FROM {SUBMITTED_FORMS}"

RISK_FACTORS = f"""
    SELECT request_id, {_RISK_FACTORS} AS risk_factors, {_ALL_FACTORS} AS all_factors FROM {SUBMITTED_FORMS}"""

CLAMP_RANGES = f"SELECT request_id, {CLAMP_SELECT_LIST} FROM {SUBMITTED_FORMS}"

CLAMP_AUDIT = " UNION ALL ".join(
    f"""SELECT request_id, '{name}' AS feature, {name}::DOUBLE AS old_value, ({expr})::DOUBLE AS new_value
        FROM {SUBMITTED_FORMS} WHERE old_value != new_value"""
    for name, expr in CLAMP_EXPRESSIONS.items()
)

_LATEST_BUNDLE = "(SELECT * FROM model_bundles ORDER BY bundle_id DESC LIMIT 1)"


def _standardize_sql(relation: str, bundles: str) -> str:
    """Build SQL that cross joins rows with model bundles and adds the standardized features as the list `x`."""
    return f"""(
        SELECT *, list_transform([{expand_template("#::DOUBLE", FEATURES)}],
                                 lambda v, i: (v - scaler_mean[i]) / scaler_scale[i]) AS x
        FROM (SELECT *, unnest((SELECT list(bundle_id) FROM {bundles})) AS bundle_id FROM {relation})
        JOIN model_bundles USING (bundle_id))"""


def _score_sql(relation: str, bundles: str = "model_bundles") -> str:
    """Build SQL that adds `ann_prob`, `margin` and `svm_prob` to the output of `_standardize_sql`."""
    return f"""(
        WITH inputs AS (
            SELECT * REPLACE (list_transform(x, lambda v: coalesce(v, 0)) AS x), list_count(x) = 13 AS whole
            FROM {_standardize_sql(relation, bundles)}
        ), layer_1 AS (
            SELECT *, list_transform(ann_w1, lambda w, i: greatest(list_dot_product(w, x) + ann_b1[i], 0)) AS h1,
                   list_transform(svm_vectors, lambda v, i: svm_coefs[i] * if(
                       svm_kernel = 'linear', list_dot_product(v, x), exp(-svm_gamma * list_distance(v, x) ** 2)
                   )) AS terms
            FROM inputs
        ), layer_2 AS (
            SELECT *, list_transform(ann_w2, lambda w, i: greatest(list_dot_product(w, h1) + ann_b2[i], 0)) AS h2,
                   CASE WHEN whole THEN svm_intercept + list_sum(terms) END AS margin
            FROM layer_1
        )
        SELECT *, CASE WHEN whole THEN 1 / (1 + exp(-list_dot_product(ann_w3, h2) - ann_b3)) END AS ann_prob,
               1 / (1 + exp(svm_a * margin + svm_b)) AS svm_prob
        FROM layer_2)"""


STANDARDIZE_FORMS = f"""
    SELECT request_id, {", ".join(f"x[{index}] AS {name}" for index, name in enumerate(FEATURES, start=1))}
    FROM {_standardize_sql(FORM_INPUTS, _LATEST_BUNDLE)}"""

SCORE_NETWORK = (
    f"SELECT request_id, ann_prob FROM {_score_sql(FORM_INPUTS, _LATEST_BUNDLE)}"
)

SCORE_SVM = (
    f"SELECT request_id, bundle_id, margin, svm_prob FROM {_score_sql(FORM_INPUTS)}"
)

_RISK_TIER = """CASE WHEN mean_prob > 0.65e0 THEN 'high' WHEN mean_prob > 0.4e0 THEN 'medium'
                     WHEN mean_prob >= 0 THEN 'low' END"""

SCORE_RECORDS = f"""
    SELECT checks.*, ann_prob, svm_prob, (ann_prob >= ann_threshold)::INT AS ann_pred,
           (svm_prob >= svm_threshold)::INT AS svm_pred,
           (ann_prob + svm_prob) / 2 AS mean_prob, ann_pred = svm_pred AS agree, {_RISK_TIER} AS risk_tier
    FROM (SELECT request_id, {_VIOLATIONS} AS violations, {_WARNINGS} AS warnings, {_CLAMPED_FEATURES} AS clamped,
                 {_RISK_FACTORS} AS risk_factors
          FROM {REQUESTS}) AS checks
    JOIN {_score_sql(FORM_INPUTS, _LATEST_BUNDLE)} USING (request_id)"""

SITE_RISK_SUMMARY = f"""
    SELECT site_id, count(*) AS forms, count(*) - count(risk_tier) AS unscored,
           {expand_template("count(*) FILTER (risk_tier = '#') AS #_risk", ("low", "medium", "high"))},
           count(*) FILTER (ann_pred != svm_pred) AS disagreements, count(violations[1]) AS invalid_forms,
           count(warnings[1]) AS warned_forms, count(clamped[1]) AS clamped_forms, avg(mean_prob) AS mean_prob
    FROM ({SCORE_RECORDS}) JOIN {REQUESTS} USING (request_id) GROUP BY site_id"""

_SAVED_MODEL_SCORES = union_all_sql(
    "SELECT bundle_id, target, '#' AS model, #_prob AS prob, #_threshold AS threshold FROM scored",
    ("ann", "svm"),
)

EVALUATE_SAVED_MODELS = f"""
    WITH scored AS (SELECT bundle_id, target, ann_prob, svm_prob, ann_threshold, svm_threshold
                    FROM {_score_sql(f"(SELECT * REPLACE ({CLAMP_SELECT_LIST}) FROM {CLEAN_RECORDS})")})
    SELECT bundle_id, model, tn, fp, fn, tp, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
           tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, ordered_pairs / nullif(all_pairs, 0) AS auc
    FROM {confusion_counts_sql(f"({_SAVED_MODEL_SCORES})", "bundle_id, model")}"""

SUPPORT_VECTOR_STATS = f"""
    SELECT bundle_id, count(margin) AS n_train, count(*) FILTER (target = 0 AND -margin <= 1 + 1e-9) AS sv_healthy,
           count(*) FILTER (target = 1 AND margin <= 1 + 1e-9) AS sv_disease, sv_healthy + sv_disease AS sv_total,
           sv_total / nullif(n_train, 0) AS sv_ratio
    FROM model_bundles LEFT JOIN (SELECT bundle_id, target, margin FROM {_score_sql(TRAIN_RECORDS)}) USING (bundle_id)
    GROUP BY bundle_id"""

RESCORE_ON_RELEASE = f"""
    WITH outcomes AS (
        SELECT request_id, bundle_id, (ann_prob >= ann_threshold)::INT AS ann_pred,
               (svm_prob >= svm_threshold)::INT AS svm_pred, (ann_prob + svm_prob) / 2 AS mean_prob,
               {_RISK_TIER} AS risk_tier, concat(ann_pred, svm_pred, risk_tier) AS outcome
        FROM {_score_sql(FORM_INPUTS)}
    ), changes AS (
        SELECT * FROM outcomes
        QUALIFY outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY request_id ORDER BY bundle_id)
    )
    SELECT request_id, bundle_id AS from_bundle,
           lead(bundle_id) OVER (PARTITION BY request_id ORDER BY bundle_id) AS to_bundle, ann_pred, svm_pred, risk_tier
    FROM changes"""


def _perturbed_scores_sql(relation: str, passthrough_cols: str) -> str:
    """Build SQL that scores each row with both models, replacing one feature at a time with `<name>_other`.

    The unperturbed baseline scores are included with `feature` set to ''.
    """
    variants = f"""(
        SELECT {passthrough_cols}, feature, {expand_template("if(feature = '#' AND # IS NOT NULL, #_other, #) AS #", FEATURES)}
        FROM (SELECT *, unnest(['', {expand_template("'#'", FEATURES)}]) AS feature FROM {relation}))"""
    model_template = f"SELECT {passthrough_cols}, feature, '#' AS model, #_prob AS prob, #_threshold AS threshold FROM scored"
    return f"""(
        WITH scored AS (SELECT {passthrough_cols}, feature, ann_prob, svm_prob, ann_threshold, svm_threshold
                        FROM {_score_sql(variants, _LATEST_BUNDLE)})
        {union_all_sql(model_template, ("ann", "svm"))})"""


_WITH_MEANS = f"""(
    SELECT *, {", ".join(f"means[{index}] AS {name}_other" for index, name in enumerate(FEATURES, start=1))}
    FROM (SELECT *, (SELECT scaler_mean FROM {_LATEST_BUNDLE}) AS means FROM {FORM_INPUTS}))"""

EXPLAIN_PREDICTIONS = f"""
    WITH effects AS (
        SELECT *, max(prob) FILTER (feature = '') OVER (PARTITION BY request_id, model) AS own,
               round_even(own - prob, 6) AS effect, list_position([{expand_template("'#'", FEATURES)}], feature) AS place
        FROM {_perturbed_scores_sql(_WITH_MEANS, "request_id")}
    )
    SELECT request_id, model, own AS prob, threshold, (own >= threshold)::INT AS pred,
           ['healthy', 'at risk'][pred + 1] AS pred_label,
           {expand_template("max(effect) FILTER (feature = '#') AS #_effect", FEATURES)},
           coalesce(list(feature ORDER BY effect DESC, place) FILTER (effect > 0), []) AS drivers
    FROM effects GROUP BY request_id, model, own, threshold"""

_WITH_PERMUTED_VALUES = f"""(
    SELECT *, {expand_template("coalesce(lead(#) OVER drawn, first(#) OVER drawn) AS #_other", FEATURES)}
    FROM (SELECT * REPLACE ({CLAMP_SELECT_LIST}) FROM {CLEAN_RECORDS})
    WINDOW drawn AS (ORDER BY md5('42:shuffle:' || row_id), row_id))"""

PERMUTATION_IMPORTANCE = f"""
    WITH scores AS {_perturbed_scores_sql(_WITH_PERMUTED_VALUES, "target")}, measures AS (
        SELECT model, feature, ordered_pairs / nullif(all_pairs, 0) AS auc, tp / greatest(tp + fn, 1) AS recall
        FROM {confusion_counts_sql("scores", "model, feature")}
    )
    SELECT model, feature, base.auc AS base_auc, shuffled.auc AS shuffled_auc, coalesce(base.recall, 0) AS base_recall,
           coalesce(shuffled.recall, 0) AS shuffled_recall,
           row_number() OVER (PARTITION BY model ORDER BY shuffled.auc, feature) AS rank_no
    FROM (SELECT model, unnest([{expand_template("'#'", FEATURES)}]) AS feature FROM (VALUES ('ann'), ('svm')) AS models(model))
    LEFT JOIN measures AS shuffled USING (model, feature)
    LEFT JOIN (SELECT model, auc, recall FROM measures WHERE feature = '') AS base USING (model)"""
