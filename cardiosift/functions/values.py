"""Scalar expressions for missing values, categorical encoding, clamping, rules and risk tiers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from cardiosift.functions.sql import double, text
from cardiosift.study import Rule

# Exclusive lower bounds on the mean probability for the high and medium risk tiers.
HIGH_RISK = 0.65
MEDIUM_RISK = 0.4


def is_present(value: str, dtype: str) -> str:
    """Build a predicate that excludes null, NaN and infinite values. It can be pushed down to Parquet scans."""
    if dtype in ("float", "double"):
        # Spark orders NaN above infinity, so the upper bound excludes it too.
        return f"({value} > double('-inf') AND {value} < double('inf'))"
    return f"({value} IS NOT NULL)"


def missing_as_null(value: str, dtype: str) -> str:
    return (
        f"IF({is_present(value, dtype)}, {value}, NULL)"
        if dtype in ("float", "double")
        else value
    )


def encode_value(
    value: str, categories: Sequence[str], other: int | None = None
) -> str:
    """Encode a string as its index in `categories` by exact match. Unmatched non-null strings map to `other`."""
    cases = [
        f"WHEN {value} = {text(category)} THEN {code}"
        for code, category in enumerate(categories)
    ]
    if other is not None:
        cases.append(f"WHEN {value} IS NOT NULL THEN {other}")
    return f"CASE {' '.join(cases)} END"


def decode_value(code: str, categories: Sequence[str]) -> str:
    """Map a code to its category, or null if the code is unknown. The inverse of `encode_value`."""
    cases = (
        f"WHEN {index} THEN {text(category)}"
        for index, category in enumerate(categories)
    )
    return f"CASE {code} {' '.join(cases)} END"


def clamped(value: str, low: float, high: float) -> str:
    """Clamp the value to the range. Unlike `least` and `greatest`, this preserves nulls."""
    lower_bound = double(low)
    upper_bound = double(high)
    return (
        f"CASE WHEN {value} < {lower_bound} THEN {lower_bound} "
        f"WHEN {value} > {upper_bound} THEN {upper_bound} ELSE {value} END"
    )


def matching_rule_codes(rules: Iterable[Rule]) -> str:
    """Return an array of the matching rules' codes, in rule order. It may be empty but is never null."""
    # `array_compact` would be shorter, but disables whole-stage code generation for the projection.
    code_exprs = [f"IF({rule.condition}, {text(rule.code)}, '')" for rule in rules] or [
        "''"
    ]
    return f"array_remove(array({', '.join(code_exprs)}), '')"


def is_probability(value: str) -> str:
    return f"({value} >= 0 AND {value} <= 1)"


def apply_threshold(probability: str, threshold: str) -> str:
    """Return 1 at or above the threshold, 0 below it, and null if either input is null."""
    return f"int({probability} >= {threshold})"


def risk_tier(probability: str) -> str:
    return (
        f"CASE WHEN {probability} > {double(HIGH_RISK)} THEN 'high' "
        f"WHEN {probability} > {double(MEDIUM_RISK)} THEN 'medium' "
        f"WHEN {probability} IS NOT NULL THEN 'low' END"
    )
