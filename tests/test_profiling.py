"""Tests for exact statistics against hand-checked values and for the error bounds of approximate statistics."""

import numpy as np
import pandas as pd
import pytest

from cardiosift import CARDIAC, InputError
from cardiosift.operators import audits, distributions
from cardiosift.operators.cleaning import drop_incomplete, encode_exams
from cardiosift.operators.correlation import correlation_matrix, target_correlation
from cardiosift.operators.distributions import PER_CLASS
from cardiosift.plans.reports import publish_exploration, publish_overview
from cardiosift.queries import preparation, profiling, profiling_sql
from cardiosift.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import RING_STUDY, exam, create_exams_df


def test_summary_statistics_match_hand_computed_values(spark):
    exams = create_exams_df(
        spark, (exam(age, age=age) for age in (1, 2, 3, 4, 5, 6, 7, 30))
    )
    counts = distributions.value_counts(exams, ["age"])
    summary = distributions.summarize(counts, ["age"], PER_CLASS)
    assert_same_rows(
        distributions.describe(counts, ["age"]),
        [("age", 8, 7.25, 9.407, 1.0, 2.75, 4.5, 6.25, 30.0)],
    )
    assert_same_rows(
        distributions.box_stats(counts, summary),
        [("age", "healthy", 8, 2.75, 4.5, 6.25, 1.0, 7.0, 1)],
    )
    assert_same_rows(
        distributions.box_outliers(exams, summary),
        [(30, "age", "healthy", 30.0, "high")],
    )
    curve = distributions.density(counts, summary).orderBy("grid_no").toPandas()
    assert curve.density.sum() * curve.x.diff().mean() == pytest.approx(1, abs=0.02)


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    spark,
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(30_000, 3)), columns=["a", "b", "late"]).assign(
        constant=0.1
    )
    pdf["b"] += pdf.a + 1e9
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf.loc[:25_000, "late"] = np.nan
    df = spark.createDataFrame(pdf).replace(np.nan, None).coalesce(2)
    expected = pdf.assign(b=pdf.b - 1e9).corr()
    for x, y, n, r in correlation_matrix(df, list(pdf)).collect():
        assert n == (pdf[x].notna() & pdf[y].notna()).sum()
        assert r == (
            None
            if "constant" in (x, y)
            else pytest.approx(expected.loc[x, y], abs=1e-7)
        )


def test_equal_correlations_are_ranked_by_name(spark):
    features = ("id * 0.1D AS b", "id * 0.7D AS a", "-id AS c", "1 AS flat")
    df = spark.range(99).selectExpr(*features, "int(id > 30) AS target")
    ranking = target_correlation(df, ["flat", "b", "a", "c"]).select(
        "feature", "rank_no", "is_positive"
    )
    assert_same_rows(
        ranking, [("c", 1, False), ("a", 2, True), ("b", 3, True), ("flat", 4, False)]
    )


def assert_quartiles_within_bounds(estimates, exams, study):
    pdf = encode_exams(exams, study).toPandas()
    classes = {
        "all": pdf,
        "healthy": pdf[pdf.target == 0],
        "disease": pdf[pdf.target == 1],
    }
    groups = {
        (name, status): rows[name].dropna()
        for name in study.measurements
        for status, rows in classes.items()
    }
    rows = estimates.collect()
    assert {(row.feature, row.status) for row in rows} == {
        key for key, values in groups.items() if len(values)
    }
    for row in rows:
        values = groups[row.feature, row.status]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in distributions.QUARTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * row.n - 1


@pytest.mark.parametrize("data", ["medium_data", "hostile_data", "empty_data"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exams = read_table(spark, data_dir, "exams")
    assert_quartiles_within_bounds(
        profiling.approx_quartiles(spark, data_dir), exams, CARDIAC
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    exams = spark.range(400_000).selectExpr(
        "exp(randn(1) * 5) AS x",
        "double(id) AS `y axis`",
        "int(id % 7 = 0) AS target",
        "id % 2 AS site_id",
    )
    assert_quartiles_within_bounds(
        distributions.approx_quartiles(exams, RING_STUDY), exams, RING_STUDY
    )
    for row in audits.approx_distinct_records(exams.union(exams), RING_STUDY).collect():
        assert row.distinct_records == pytest.approx(row.complete_rows / 2, rel=0.05)


@pytest.mark.parametrize("data", ["medium_data", "hostile_data", "empty_data"])
def test_distinct_records_are_estimated_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    complete_df = drop_incomplete(read_table(spark, data_dir, "exams"))
    groups = {("all", None): []}
    for site_id, *record in complete_df.select("site_id", *CARDIAC.record).collect():
        for key in (("all", None), ("site", site_id)):
            groups.setdefault(key, []).append(tuple(record))
    rows = preparation.approx_distinct_records(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for scope, site_id, complete_rows, distinct_records in rows:
        records = groups[scope, site_id]
        assert distinct_records <= complete_rows == len(records)
        assert distinct_records == pytest.approx(len(set(records)), rel=0.05, abs=3)


def test_reports_write_auxiliary_tables(spark, hostile_data, tmp_path):
    exams, dictionary = (
        read_table(spark, hostile_data, name)
        for name in ("exams", "feature_dictionary")
    )
    overview = publish_overview(exams, dictionary, f"{tmp_path}/overview")
    charts = publish_exploration(exams, f"{tmp_path}/charts")
    auxiliary_tables = {
        overview: ("feature_catalog", "preview_rows"),
        charts: ("target_correlation", "scatter_points", "box_outliers", "histogram"),
    }
    for report, names in auxiliary_tables.items():
        for name in names:
            assert_matches_sql(
                report.read(name), getattr(profiling_sql, name.upper()), hostile_data
            )


def test_reports_fail_before_writing_if_column_is_missing(spark, tmp_path):
    exams = create_exams_df(spark, [exam(1)]).drop("thal")
    with pytest.raises(InputError, match="thal"):
        publish_overview(exams, exams, str(tmp_path))
    with pytest.raises(InputError, match="thal"):
        publish_exploration(exams, str(tmp_path))
    assert not list(tmp_path.iterdir())
