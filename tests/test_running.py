"""Tests that running totals and lookup joins return the same rows regardless of partitioning or join strategy."""

import pytest

from cardiosift.operators import joins, running
from cardiosift.operators.joins import join_lookup
from cardiosift.operators.running import RangeBounds, running_totals
from tests.compare import assert_same_rows


@pytest.mark.parametrize("cuts", [(), (0.0,), (-100.0, -3.0, 2.5, 2.6, 7.0, 100.0)])
def test_running_totals_are_independent_of_range_bounds(spark, cuts):
    groups = {"hot": range(-20, 20), None: [7, 9, 15], "single": [0]}
    rows, expected = [], []
    for key, positions in groups.items():
        amounts = [position % 4 for position in positions]
        for i, (position, next_amount) in enumerate(
            zip(positions, [*amounts[1:], None], strict=True)
        ):
            rows.append((key, position, amounts[i]))
            expected.append(
                (*rows[-1], sum(amounts[: i + 1]), sum(amounts), next_amount)
            )
    df = spark.createDataFrame(rows[::-1], "key string, position int, n long")
    assert_same_rows(
        running_totals(df, ["key"], ["n"], RangeBounds("position", cuts)), expected
    )


def test_ranges_are_balanced_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 10_000)
    df = spark.range(200_000).selectExpr(
        "IF(id % 10 = 0, id / 200000, 0.5D + id * 1e-15) AS prob"
    )
    labelled_df = RangeBounds.balanced(df, "prob").label(df, "range")
    sizes = [size for _, size in labelled_df.groupBy("range").count().collect()]
    assert len(sizes) == 20
    assert max(sizes) < 15_000


@pytest.mark.parametrize("limit", [0, 10])
def test_broadcast_and_salted_lookup_joins_preserve_all_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(300).selectExpr("IF(id < 200, 0, id % 4) AS key", "id")
    lookup_df = spark.range(3).selectExpr("id AS key", "10 * id AS value")
    expected = [
        (key, row_id, 10 * key if key < 3 else None) for key, row_id in df.collect()
    ]
    assert_same_rows(join_lookup(df, lookup_df, ["key"], "left"), expected)
