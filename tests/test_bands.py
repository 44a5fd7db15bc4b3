"""Tests for aggregating outcomes into bands with fixed bin edges."""

import math

import pytest

from cardiosift import InputError
from cardiosift.operators.bands import outcome_by_band
from tests.compare import assert_same_rows
from tests.made_up import exam, create_exams_df


def test_uneven_bands_match_hand_computed_values(spark):
    cases = [
        (-5, 2),
        (40, 1),
        (40, 1),
        (40, 0),
        (40, None),
        (70, 0),
        (2**31 - 1, 1),
        (None, 1),
    ]
    exams = create_exams_df(
        spark,
        [
            exam(row_id, age=age, target=target)
            for row_id, (age, target) in enumerate(cases)
        ],
    )
    expected = [
        ("age", 0, None, 40.0, 1, 0, 0, None),
        ("age", 1, 40.0, 40.5, 4, 2, 1, 200 / 3),
        ("age", 2, 40.5, 70.0, 0, 0, 0, None),
        ("age", 3, 70.0, None, 2, 1, 1, 50.0),
        ("chol", 0, None, None, 8, 4, 2, 200 / 3),
    ]
    assert_same_rows(
        outcome_by_band(exams, {"age": [40, 40.5, 70], "chol": []}), expected
    )


def test_lower_bound_is_inclusive_with_many_edges(spark):
    exams = create_exams_df(
        spark, [exam(value, chol=value) for value in range(-1, 300)]
    )
    counts = outcome_by_band(exams, {"chol": range(300)}).select("band", "n")
    assert_same_rows(counts, [(band, 1) for band in range(301)])


@pytest.mark.parametrize(
    "edges",
    [
        {},
        {"height": [1]},
        {"age": [2, 1]},
        {"age": [1, 1]},
        {"age": [1, math.inf]},
        {"age": [math.nan]},
    ],
)
def test_rejects_invalid_edges(spark, edges):
    with pytest.raises(InputError):
        outcome_by_band(create_exams_df(spark, [exam(1)]), edges)
