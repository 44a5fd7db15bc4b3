"""Tests for splits, folds and scaling: exact sizes, deterministic assignment and no holdout leakage."""

import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from cardiosift import InputError
from cardiosift.operators import splitting
from cardiosift.operators.splitting import (
    allocate_holdout_sizes,
    stratified_folds,
    stratified_split,
)
from cardiosift.plans.preparation import PreparedData, prepare, publish_preparation
from cardiosift.queries import preparation as queries
from cardiosift.sources.store import SnapshotStore
from tests.compare import assert_same_rows
from tests.made_up import create_exams_df, generate_learnable_exams


def create_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "id AS row_id", f"int(id >= {negatives}) AS target"
    )


def sort_by_hash(row_ids, stage):
    return sorted(
        row_ids,
        key=lambda row_id: hashlib.md5(f"42:{stage}:{row_id}".encode()).hexdigest(),
    )


@settings(database=None)
@given(st.integers(0, 10**13), st.integers(0, 10**13), st.fractions(0, 1))
def test_holdout_size_rounds_up_and_stays_within_class_counts(
    negatives, positives, fraction
):
    holdout_negatives, holdout_positives = allocate_holdout_sizes(
        (negatives, positives), fraction
    )
    assert holdout_negatives + holdout_positives == math.ceil(
        fraction * (negatives + positives)
    )
    assert 0 <= holdout_negatives <= negatives and 0 <= holdout_positives <= positives


@pytest.mark.parametrize("finalists", [1, 4096])
def test_split_holds_out_lowest_hashes_per_class(spark, monkeypatch, finalists):
    monkeypatch.setattr(splitting, "MAX_FINALISTS", finalists)
    split = stratified_split(create_labelled_df(spark, 138, 164).repartition(5))
    assert split.sizes == {"test": (21, 25), "val": (21, 25), "train": (96, 114)}

    expected = []
    for target, (remaining_ids, holdout_size) in enumerate(
        [(range(138), 21), (range(138, 302), 25)]
    ):
        for name in ("test", "val"):
            remaining_ids = sort_by_hash(remaining_ids, name)
            expected += [
                (row_id, target, name) for row_id in remaining_ids[:holdout_size]
            ]
            remaining_ids = remaining_ids[holdout_size:]
        expected += [(row_id, target, "train") for row_id in remaining_ids]
    assert_same_rows(split.rows, expected)


@pytest.mark.parametrize(("zeros", "ones"), [(1, 0), (0, 2), (1, 1), (40, 1)])
def test_reported_sizes_match_row_counts_for_tiny_and_imbalanced_input(
    spark, zeros, ones
):
    split = stratified_split(create_labelled_df(spark, zeros, ones))
    counts = Counter((row.split, row.target) for row in split.rows.collect())
    assert split.sizes == {
        name: (counts[name, 0], counts[name, 1]) for name in ("train", "val", "test")
    }


def test_rejects_duplicate_row_ids_before_collecting_rows(spark):
    with pytest.raises(InputError, match="row_id is unique"):
        stratified_split(spark.range(5000).selectExpr("7L AS row_id", "0 AS target"))


@pytest.mark.parametrize(("zeros", "ones"), [(503, 7), (3, 0)])
def test_folds_are_balanced_per_class_and_independent_of_row_order(spark, zeros, ones):
    df = create_labelled_df(spark, zeros, ones)
    folds = stratified_folds(df)
    sizes = Counter((row.target, row.fold) for row in folds.collect())
    for target, total in enumerate((zeros, ones)):
        fold_sizes = [sizes[target, fold] for fold in range(5)]
        assert sum(fold_sizes) == total and max(fold_sizes) - min(fold_sizes) <= 1
    assert_same_rows(stratified_folds(df.orderBy(desc("row_id")).repartition(3)), folds)


def test_folds_cover_exactly_the_train_rows(spark, small_data, prepared):
    folds = queries.stratified_folds(spark, small_data)
    assert_same_rows(
        folds.select("row_id", "target"),
        prepared.scaled.train.select("row_id", "target"),
    )


def test_scaler_is_unaffected_by_holdout_values_and_duplicates(spark):
    rows = list(generate_learnable_exams(200))
    baseline = prepare(create_exams_df(spark, rows))
    holdout_ids = {row.row_id for row in baseline.scaled.held_out.collect()}
    modified_rows = [
        {**row, "chol": 9000} if row["row_id"] in holdout_ids else row for row in rows
    ]
    duplicates = [{**row, "row_id": row["row_id"] + 1000} for row in modified_rows[:90]]
    result = prepare(create_exams_df(spark, duplicates + modified_rows))
    assert_same_rows(result.scaled.train, baseline.scaled.train)
    assert (
        result.scaler.scale[4] == 1.0
        and result.scaled.held_out.first().chol == 9000 - 220
    )


def test_published_splits_are_loadable_and_reproducible(spark, tmp_path):
    exams = create_exams_df(spark, generate_learnable_exams(60))
    first = publish_preparation(exams, str(tmp_path))
    publish_preparation(exams, str(tmp_path))
    second = SnapshotStore(spark, str(tmp_path)).latest()
    assert second.path != first.path and second.tables == [
        "scaled",
        "scaler",
        "unscaled",
    ]
    for name in second.tables:
        assert_same_rows(second.read(name), first.read(name))
    loaded = PreparedData.from_edition(second)
    assert loaded.scaled.train.count() == sum(loaded.scaled.sizes["train"]) == 42
