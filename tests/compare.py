"""Helpers for order-insensitive, row-by-row comparison of results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "exams",
    "workbooks",
    "intake_forms",
    "holdout_scores",
    "model_bundles",
    "feature_dictionary",
)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, [tuple(row.values()) for row in expected.to_pylist()])


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _sorted_rows(rows):
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point error can't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return type(actual) is type(expected) and actual == expected
