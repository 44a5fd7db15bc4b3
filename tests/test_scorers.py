"""Tests that metrics from sorted score arrays match those from curve points, regardless of partitioning."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from cardiosift.models.bundle import load_latest_bundle
from cardiosift.operators import scorers
from cardiosift.operators.cleaning import clean_records
from cardiosift.operators.curves import compute_curve_points
from cardiosift.operators.explanations import permutation_importance
from cardiosift.operators.metrics import evaluate
from tests.compare import assert_same_rows
from tests.made_up import create_exams_df, generate_learnable_exams


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the row count of each table written to Parquet."""
    counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        write_parquet(writer, path)
        counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


@pytest.mark.parametrize("scores_per_range", [1500, 10**6])
def test_metrics_match_curve_points_for_tied_extreme_and_missing_scores(
    spark, monkeypatch, scores_per_range
):
    monkeypatch.setattr(scorers, "SCORES_PER_RANGE", scores_per_range)
    monkeypatch.setattr(scorers, "SCORES_PER_RUN", scores_per_range)
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "id", "int(pmod(hash(id), 12000) < id) AS target"
    )
    edge_case_expr = (
        "array(0D, double('-0.0'), 1D, NULL, double('NaN'), 0.3D)[int(id % 6)]"
    )

    def score(input_df):
        return input_df.selectExpr(
            "target",
            f"posexplode(array(id / 12000, id % 5 / 4, 0.5D, {edge_case_expr})) AS (scorer, prob)",
        )

    scores = score(df).selectExpr(
        "*", "array(0.4D, 0.25D, 0.5D, 0.3D)[scorer] AS threshold"
    )
    expected = evaluate(
        compute_curve_points(scores, ["scorer", "threshold"]), ["scorer"], rounded=False
    ).drop("threshold")
    assert_same_rows(
        scorers.evaluate_scorers(df, score, [0.4, 0.25, 0.5, 0.3]),
        expected,
        tolerance=0,
    )


def test_pair_count_does_not_overflow_with_billions_of_tied_rows():
    tied_chunk = {
        "scorer": 0,
        "range_no": 0,
        "positions": np.float64(-0.5).tobytes(),
        "counts": np.int32(10**9).tobytes(),
    }
    chunks = pa.Table.from_pylist(
        [{**tied_chunk, "target": target} for target in (0, 1)] * 5
    )
    assert scorers._count_range(chunks, [0.5])["inner_pairs"].to_pylist() == [
        25 * 10**18
    ]


def test_importance_does_not_materialize_one_row_per_score(spark, bundles, stored_rows):
    records = clean_records(create_exams_df(spark, generate_learnable_exams(300)))
    assert (
        len(permutation_importance(records, load_latest_bundle(bundles)).collect())
        == 26
    )
    assert max(stored_rows) <= records.count()
