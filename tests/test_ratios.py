"""Tests that rounded ratios match exact fractions, including rounding ties and counts in the trillions."""

import random
from fractions import Fraction
from itertools import product

from cardiosift.functions.ratios import rounded_mean, rounded_ratio


def test_ratios_round_half_even_exactly(spark):
    near_ties = product(range(1, 60), (1, 10**14), (-1, 0, 1))
    cases = [
        (numerator * factor + offset, 20000 * factor)
        for numerator, factor, offset in near_ties
    ]
    rows = (
        spark.createDataFrame(cases, "a long, b long")
        .selectExpr("*", rounded_ratio("a", "b"))
        .collect()
    )
    assert [value for _, _, value in rows] == [
        float(round(Fraction(a, b), 4)) for a, b, _ in rows
    ]


def test_zero_denominator_returns_null(spark):
    assert spark.sql(f"SELECT {rounded_ratio('0', '0')}").first()[0] is None


def test_weighted_means_round_half_even_exactly(spark):
    rng = random.Random(1)
    cases = [
        (1, 3, 20003, 30000, 1, 1),
        (1, 3, 20009, 30000, 1, 1),
        (0, 0, 1, 32, 0, 1),
        (0, 0, 0, 0, 1, 1),
    ]
    for limit in [33] * 500 + [5 * 10**12] * 200:
        b, d, w = (rng.randint(1, limit) for _ in range(3))
        cases.append(
            (rng.randint(0, b), b, rng.randint(0, d), d, rng.randint(0, limit), w)
        )
    df = spark.createDataFrame(cases, "a long, b long, c long, d long, v long, w long")
    for a, b, c, d, v, w, value in df.selectExpr(
        "*", rounded_mean(("a", "b"), ("c", "d"), ("v", "w"))
    ).collect():
        assert value == float(
            round((v * Fraction(a, b or 1) + w * Fraction(c, d or 1)) / (v + w), 4)
        )
