"""Tests for categorical encoding, completeness filtering and deduplication."""

import math

import pytest
from pyspark.sql.functions import expr, lit

from cardiosift import InputError
from cardiosift.operators import cleaning
from cardiosift.operators.profiling import preview
from tests.compare import assert_same_rows
from tests.made_up import exam, create_exams_df, generate_learnable_exams


def test_encodes_only_exact_category_matches(spark):
    raw_values = ["male", "female", "Male", " male", "mále", "1", "", None]
    exams = create_exams_df(
        spark, (exam(row_id, sex=sex) for row_id, sex in enumerate(raw_values))
    )
    encoded_df = cleaning.encode_category(exams, "sex", ("female", "male"), "code")
    assert [row.code for row in encoded_df.orderBy("row_id").collect()] == [
        1,
        0,
        *[None] * 6,
    ]


def test_already_encoded_column_passes_through(spark):
    raw_df = create_exams_df(spark, generate_learnable_exams(30))
    encoded_df = raw_df.withColumn("sex", expr("int(sex = 'male')"))
    assert (
        cleaning.encode_category(encoded_df, "sex", ("female", "male"), "code")
        .where("code != sex")
        .isEmpty()
    )
    assert_same_rows(cleaning.clean_records(encoded_df), cleaning.clean_records(raw_df))
    assert_same_rows(preview(encoded_df), preview(raw_df))


def test_dedup_keeps_lowest_row_id_and_counts_duplicates(spark):
    rows = [
        exam(9, site_id=2),
        exam(4, oldpeak=-0.0),
        exam(7, site_id=None, exam_date=None),
        exam(8, target=1),
        exam(1, target=2),
        exam(2, oldpeak=math.nan),
        exam(3, oldpeak=-math.inf),
    ]
    records = cleaning.dedup_records(
        cleaning.drop_incomplete(create_exams_df(spark, rows))
    )
    assert_same_rows(
        records.select("row_id", "target", "copies"), [(4, 0, 3), (8, 1, 1)]
    )


def test_features_are_resolved_by_column_name(spark):
    exams = create_exams_df(spark, [exam(1)])
    records = cleaning.clean_records(exams.select(*reversed(exams.columns)))
    assert cleaning.assemble_features(records).first().features == [
        50,
        1,
        2,
        120,
        220,
        0,
        0,
        155,
        0,
        0,
        2,
        0,
        0,
    ]


def test_schema_errors_report_missing_and_non_numeric_columns(spark):
    exams = create_exams_df(spark, [exam(1)])
    with pytest.raises(InputError, match=r"lacks the columns \['chol', 'target'\]"):
        cleaning.clean_records(exams.drop("chol", "target"))
    with pytest.raises(InputError, match="must hold numbers.*age"):
        cleaning.clean_records(exams.withColumn("age", lit("fifty")))
