"""Clean raw exams: encode features, drop incomplete rows and deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cardiosift.functions.sql import to_double_array, quoted, texts
from cardiosift.functions.values import encode_value, is_present, missing_as_null
from cardiosift.operators.running import RangeBounds, running_totals
from cardiosift.sources.tables import require_columns
from cardiosift.sources.workbooks import MAX_SHEET_ROWS
from cardiosift.study import CARDIAC, Study


def assign_row_ids(raw_df: DataFrame) -> DataFrame:
    """Add a sequential, 1-based `row_id` to exams read from workbooks, ordered by workbook and sheet row."""
    bounds = RangeBounds.balanced(
        raw_df, f"workbook_id + least(sheet_row / {MAX_SHEET_ROWS}, 1)"
    )
    numbered_df = running_totals(
        raw_df.withColumn("one", lit(1)),
        [],
        ["one"],
        bounds,
        "struct(workbook_id, sheet_row)",
    )
    return numbered_df.selectExpr("one_through AS row_id", *map(quoted, raw_df.columns))


def encode_category(
    df: DataFrame, input_col: str, categories: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with each string's index in `categories`, or null if unknown. Numbers pass through unchanged."""
    is_string = dict(df.dtypes)[input_col] == "string"
    return df.withColumn(
        output_col,
        expr(
            encode_value(quoted(input_col), categories)
            if is_string
            else quoted(input_col)
        ),
    )


def encode_exams(exams_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Encode the features and target as numbers.

    Unknown categories, NaN and infinity become null. Other columns pass through unchanged.
    """
    require_columns(exams_df, study, "target")
    dtypes = dict(exams_df.dtypes)
    categories = {feature.name: feature.exam_texts for feature in study.features}

    def encode_column(name: str) -> str:
        if name not in study.record:
            return quoted(name)
        if dtypes[name] == "string":
            return encode_value(quoted(name), categories[name])
        return missing_as_null(quoted(name), dtypes[name])

    return exams_df.selectExpr(
        *(f"{encode_column(name)} AS {quoted(name)}" for name in dtypes)
    )


def is_complete(exams_df: DataFrame, study: Study = CARDIAC) -> str:
    """Return a SQL predicate matching raw exams where every feature is valid and the target is 0 or 1."""
    require_columns(exams_df, study, "target")
    dtypes = dict(exams_df.dtypes)
    predicates = [
        (
            f"{quoted(feature.name)} IN ({texts(feature.exam_texts)})"
            if dtypes[feature.name] == "string"
            else is_present(quoted(feature.name), dtypes[feature.name])
        )
        for feature in study.features
    ]
    return " AND ".join([*predicates, "target IN (0, 1)"])


def drop_incomplete(exams_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Drop incomplete exams and encode the rest. The filter is pushed down to the scan."""
    complete_df = encode_exams(exams_df.where(is_complete(exams_df, study)), study)
    return complete_df.withColumn("target", expr("int(target)"))


def dedup_records(
    complete_df: DataFrame, study: Study = CARDIAC, also: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate records, returning each with its lowest `row_id`, row count (`copies`) and the aggregates in `also`.

    Map-side partial aggregation collapses duplicates before the shuffle, so even a record that makes up
    a third of the table causes no skew.
    """
    require_columns(complete_df, study, "row_id")
    deduped_df = complete_df.groupBy(*map(quoted, study.record)).agg(
        expr("min(row_id) AS row_id"), expr("count(*) AS copies"), *also
    )
    return deduped_df.selectExpr("row_id", "* EXCEPT (row_id)")


def clean_records(exams_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Return `row_id`, the features and `target` for the first occurrence of each complete record in the raw exams."""
    return dedup_records(drop_incomplete(exams_df, study), study).drop("copies")


def assemble_features(records_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Add `features`, an array of the study's features as doubles in model input order, regardless of column order."""
    return records_df.withColumn("features", expr(to_double_array(study.names)))
