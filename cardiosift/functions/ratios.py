"""Ratios of counts, rounded half-even without floating-point error.

Models are compared on rounded metrics, so a ratio exactly halfway between two rounded values must
round deterministically. The arithmetic uses 38-digit integers, which can hold the product of two
counts of up to 10^16 rows each.
"""

from __future__ import annotations

DECIMALS = 4
_SCALE = 10**DECIMALS

Ratio = tuple[str, str]


def widen_count(count: str) -> str:
    """Cast a count to DECIMAL(38, 0) so that products of counts don't overflow."""
    return f"CAST({count} AS DECIMAL(38, 0))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return the quotient of two counts rounded to `DECIMALS` places, or null if the denominator is zero."""
    half_units, remainder = _to_half_units(
        numerator, f"nullif({widen_count(denominator)}, 0)"
    )
    return _round_half_units(half_units, f"{remainder} > 0")


def rounded_mean(first: Ratio, second: Ratio, weights: tuple[str, str]) -> str:
    """Return the weighted mean of two ratios rounded to `DECIMALS` places, treating 0 / 0 as 0."""
    first_denom, second_denom = (
        widen_count(f"greatest({denominator}, 1)") for _, denominator in (first, second)
    )
    first_quotient, first_remainder = _to_half_units(
        f"{widen_count(first[0])} * ({weights[0]})", first_denom
    )
    second_quotient, second_remainder = _to_half_units(
        f"{widen_count(second[0])} * ({weights[1]})", second_denom
    )
    # Put only the remainders over a common denominator to avoid multiplying three counts.
    remainder_sum = (
        f"({first_remainder} * {second_denom} + {second_remainder} * {first_denom})"
    )
    common_denom = f"({first_denom} * {second_denom})"
    quotient = (
        f"({first_quotient} + {second_quotient} + {remainder_sum} DIV {common_denom})"
    )
    total_weight = f"({weights[0]} + {weights[1]})"
    return _round_half_units(
        f"({quotient} DIV {total_weight})",
        f"{quotient} % {total_weight} > 0 OR {remainder_sum} % {common_denom} > 0",
    )


def _to_half_units(numerator: str, denominator: str) -> tuple[str, str]:
    """Return the ratio's quotient and remainder, in half-units of the last decimal place."""
    scaled = f"({widen_count(numerator)} * {2 * _SCALE})"
    return f"({scaled} DIV {denominator})", f"({scaled} % {denominator})"


def _round_half_units(half_units: str, is_inexact: str) -> str:
    """Round half-even, replacing a nonzero remainder with 0.25, which rounds the same way and is exact in binary."""
    return f"(bround({half_units} / 2D + IF({is_inexact}, 0.25D, 0D)) / {_SCALE})"
