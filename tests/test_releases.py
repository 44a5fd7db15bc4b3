"""Tests for outcome history across releases: replays, crash recovery and added or removed forms."""

import pytest
from pyspark.sql.functions import lit

from cardiosift import InputError
from cardiosift.cli import main
from cardiosift.plans.releases import OUTCOME_COLUMNS, release_bundles
from cardiosift.queries.scoring import score_records
from cardiosift.sources.store import Edition, read_published
from tests.compare import assert_same_rows
from tests.made_up import Stopped, form, create_forms_df, stop


@pytest.fixture
def release(spark, bundles, tmp_path):
    """Provide a function that releases one synthetic bundle and returns the history.

    The bundle's network threshold is set to force the requested prediction.
    """

    def run_release(bundle_id, ann_pred, rows):
        overrides = {
            "bundle_id": lit(bundle_id).cast("long"),
            "ann_threshold": lit(0.0 if ann_pred else 2.0),
        }
        bundle = bundles.orderBy("bundle_id").limit(1).withColumns(overrides)
        release_bundles(create_forms_df(spark, rows), bundle, str(tmp_path))
        return history(spark, tmp_path)

    return run_release


def history(spark, output_dir):
    return read_published(spark, f"{output_dir}/history").select(
        "request_id", "from_bundle", "to_bundle", "ann_pred"
    )


def test_adds_history_row_only_when_outcome_changes(release):
    rows = [form(1), form(1), form(2, chol=None)]
    release(-3, 0, [*rows, form(3)])
    release(5, 0, rows)
    release(6, 1, [*rows, form(4)])
    expected = [
        (1, -3, 6, 0),
        (1, 6, 9, 1),
        (1, 9, None, 0),
        (2, -3, None, None),
        (3, -3, None, 0),
    ]
    assert_same_rows(
        release(9, 0, [*rows, form(4)]), [*expected, (4, 6, 9, 1), (4, 9, None, 0)]
    )


def test_release_is_idempotent_and_rejects_out_of_order_bundle(release):
    release(1, 0, [form(1)])
    expected = release(3, 1, [form(1)]).collect()
    assert_same_rows(release(3, 1, [form(1)]), expected)
    assert_same_rows(release(1, 0, [form(1)]), expected)
    with pytest.raises(InputError, match="after bundle 3"):
        release(2, 0, [form(1)])


def test_crash_preserves_published_history(spark, release, tmp_path, monkeypatch):
    history_before = release(1, 0, map(form, range(20))).collect()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Edition, "publish", stop)
        release(2, 1, [form(0)])
    assert_same_rows(history(spark, tmp_path), history_before)
    unchanged_rows = [(request_id, 1, None, 0) for request_id in range(1, 20)]
    assert_same_rows(
        release(2, 1, [form(0)]), [(0, 1, 2, 0), (0, 2, None, 1), *unchanged_rows]
    )
    assert spark.read.parquet(f"{tmp_path}/edition-00000003/history.part").count() == 2


def test_current_history_rows_match_latest_scores(spark, small_data, tmp_path):
    input_args = [
        "--forms",
        f"{small_data}/intake_forms.parquet",
        "--bundles",
        f"{small_data}/model_bundles.parquet",
    ]
    assert main(["release", *input_args, "--out", str(tmp_path)]) == 0
    current_df = (
        read_published(spark, f"{tmp_path}/history")
        .where("to_bundle IS NULL")
        .select("request_id", *OUTCOME_COLUMNS)
    )
    assert_same_rows(
        current_df,
        score_records(spark, small_data).select("request_id", *OUTCOME_COLUMNS),
    )


def test_release_requires_at_least_one_bundle(spark, bundles, tmp_path):
    with pytest.raises(InputError, match="no saved model bundle"):
        release_bundles(
            create_forms_df(spark, [form(1)]), bundles.limit(0), str(tmp_path)
        )
