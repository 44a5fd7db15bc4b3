"""Compare the workbook queries with a pure-Python reference implementation on every stored upload."""

import pytest

from cardiosift import CARDIAC
from cardiosift.queries import streams, workbooks
from cardiosift.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.spreadsheets import parse_xlsx_with_regex


@pytest.fixture(scope="module")
def sheets(spark, medium_data):
    uploads = (
        read_table(spark, medium_data, "workbooks").orderBy("workbook_id").collect()
    )
    return {row.workbook_id: parse_xlsx_with_regex(row.content) for row in uploads}


def header_columns(cells):
    return {
        name: min(
            (
                column
                for (row_no, column), value in cells.items()
                if row_no == 1 and value == name
            ),
            default=None,
        )
        for name in CARDIAC.record
    }


def coerce_cell_value(column_name, value):
    if column_name != "sex":
        return float(value) if isinstance(value, float | bool) else None
    if isinstance(value, float):
        return {0: "female", 1: "male"}.get(value)
    return value if isinstance(value, str) else None


def records(cells):
    column_indices = header_columns(cells)
    for row_no in sorted({row_no for row_no, _ in cells} - {1}):
        record = [
            coerce_cell_value(name, cells.get((row_no, column)))
            for name, column in column_indices.items()
        ]
        if any(value is not None for value in record):
            yield row_no, *record


def infer_column_type(values):
    value_types = set(map(type, values))
    if not value_types or str in value_types:
        return "string" if value_types else "empty"
    return (
        "boolean"
        if value_types == {bool}
        else "double" if any(value % 1 for value in values) else "integer"
    )


def test_raw_table_from_files_and_stored_uploads_matches_reference(
    spark, medium_data, sheets
):
    expected = [
        (workbook_id, *record)
        for workbook_id, cells in sheets.items()
        for record in records(cells or {})
    ]
    assert_same_rows(workbooks.ingest_workbooks(spark, medium_data), expected)
    expected_with_ids = [(row_id, *row) for row_id, row in enumerate(expected, start=1)]
    assert_same_rows(workbooks.read_workbooks(spark, medium_data), expected_with_ids)


def test_streaming_ingestion_ledger_matches_reference(spark, medium_data, sheets):
    def build_ledger_entry(cells):
        if cells is None:
            return "unreadable", 0, None
        missing_columns = [
            name for name, column in header_columns(cells).items() if column is None
        ]
        return "loaded", len(list(records(cells))), missing_columns

    expected = [
        (workbook_id, *build_ledger_entry(cells))
        for workbook_id, cells in sheets.items()
    ]
    assert_same_rows(streams.stream_ingest_workbooks(spark, medium_data), expected)


def test_columns_and_inferred_types_match_reference(spark, medium_data, sheets):
    def profile_columns(cells):
        for column_no in range(max((column + 1 for _, column in cells), default=0)):
            header = cells.get((1, column_no), f"Unnamed: {column_no}")
            values = [
                value
                for (row_no, column), value in cells.items()
                if column == column_no and row_no > 1
            ]
            yield column_no, header, "Unnamed" in header or "Attributes" in header, len(
                values
            ), infer_column_type(values)

    expected = [
        (workbook_id, *profile)
        for workbook_id, cells in sheets.items()
        for profile in profile_columns(cells or {})
    ]
    assert_same_rows(workbooks.workbook_columns(spark, medium_data), expected)
