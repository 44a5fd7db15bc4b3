"""Validation and preprocessing of submitted forms. Only `dedup_requests` shuffles; the rest also support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiosift.functions.sql import double, inline_rows, quoted, text, texts
from cardiosift.functions.values import (
    clamped,
    encode_value,
    matching_rule_codes,
    missing_as_null,
)
from cardiosift.sources.tables import require_columns
from cardiosift.study import CARDIAC, Feature, Rule, Study


def select_submitted_values(
    forms: DataFrame, study: Study = CARDIAC, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `request_id`, the `keep` columns and the submitted features, replacing NaN and infinity with null.

    The result is the input to the other operators in this module.
    """
    require_columns(forms, study, "request_id")
    dtypes = dict(forms.dtypes)
    features = (
        f"{missing_as_null(quoted(name), dtypes[name])} AS {quoted(name)}"
        for name in study.names
    )
    return forms.selectExpr("request_id", *map(quoted, keep), *features)


def dedup_requests(
    forms: DataFrame, study: Study = CARDIAC, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the output of `select_submitted_values`. Resends are exact duplicates, combined map-side first."""
    return select_submitted_values(forms, study, keep).distinct()


def validate_forms(forms: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Add five array columns, which may be empty but are never null. No form is dropped.

    `violations` lists the features that are missing or not allowed on the entry form, and `clamped`
    those outside the models' supported range. `warnings` and `all_factors` hold the codes of the
    matching study rules. `risk_factors` is populated only for forms that raised a warning.
    """
    dtypes = dict(forms.dtypes)

    def build_violation_rule(feature: Feature) -> Rule:
        value = quoted(feature.name)
        is_string = dtypes[feature.name] == "string"
        is_allowed = (
            f"{value} IN ({texts(feature.form_texts)})"
            if is_string
            else _is_within(value, *feature.allowed)
        )
        return Rule(feature.name, f"({is_allowed}) IS NOT TRUE")

    clamp_rules = (
        Rule(name, f"NOT {_is_within(quoted(name), *bounds)}")
        for name, bounds in study.clamp_ranges.items()
    )
    return forms.selectExpr(
        "*",
        f"{matching_rule_codes(map(build_violation_rule, study.features))} AS violations",
        f"{matching_rule_codes(study.warnings)} AS warnings",
        f"{matching_rule_codes(clamp_rules)} AS clamped",
        f"{matching_rule_codes(study.risk_factors)} AS all_factors",
    ).selectExpr("*", "IF(size(warnings) > 0, all_factors, array()) AS risk_factors")


def clamp_measurements(df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Clamp each measurement to the models' supported range and cast it to its declared type, preserving nulls."""
    measurements = (feature for feature in study.features if feature.clamp)
    return df.withColumns(
        {
            f.name: expr(f"CAST({clamped(quoted(f.name), *f.clamp)} AS {f.dtype})")
            for f in measurements
        }
    )


def clamp_audit(forms: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Return one row per value changed by clamping: `request_id`, `feature`, `old_value` and `new_value`."""
    changes = (
        {
            "feature": text(name),
            "old_value": f"double({quoted(name)})",
            "new_value": clamped(quoted(name), *bounds),
        }
        for name, bounds in study.clamp_ranges.items()
    )
    has_change = " OR ".join(
        f"NOT {_is_within(quoted(name), *bounds)}"
        for name, bounds in study.clamp_ranges.items()
    )
    return (
        forms.where(has_change)
        .selectExpr("request_id", inline_rows(changes))
        .where("old_value != new_value")
    )


def prepare_model_input(forms: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Encode string features and clamp measurements for the scaler. Unknown strings are encoded as 0."""
    dtypes = dict(forms.dtypes)
    string_features = (
        feature for feature in study.features if dtypes[feature.name] == "string"
    )
    encoded = forms.withColumns(
        {
            f.name: expr(encode_value(quoted(f.name), f.form_texts, other=0))
            for f in string_features
        }
    )
    return clamp_measurements(encoded, study)


def count_daily_warnings(forms: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Count all forms, forms with any warning and forms with each warning, per `submitted_at` date."""
    rule_counts = (
        f"count_if(array_contains(warnings, {text(rule.code)})) AS {quoted('warn_' + rule.code)}"
        for rule in study.warnings
    )
    return (
        validate_forms(forms, study)
        .groupBy(expr("date(submitted_at) AS form_day"))
        .agg(
            expr("count(*) AS forms"),
            expr("count_if(size(warnings) > 0) AS warned"),
            *map(expr, rule_counts),
        )
    )


def _is_within(value: str, low: float, high: float) -> str:
    return f"({value} >= {double(low)} AND {value} <= {double(high)})"
