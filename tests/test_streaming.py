"""Test that streaming jobs neither lose nor duplicate input across restarts."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from cardiosift.sources.store import Edition, SnapshotStore
from cardiosift.streaming.backfill import stage_table_backlog
from cardiosift.streaming.exams import start_monthly_kpis_stream, start_dedup_stream
from cardiosift.streaming.forms import start_daily_warnings_stream, follow_scores
from cardiosift.streaming.runner import (
    RETAINED_SNAPSHOTS,
    LARGE_STATE_SETTINGS,
    Landing,
)
from cardiosift.streaming.workbooks import follow_workbooks
from tests.compare import assert_same_rows
from tests.made_up import (
    BASE_TIMESTAMP,
    Stopped,
    exam,
    create_exams_df,
    form,
    create_forms_df,
    generate_learnable_exams,
    stop,
)
from tests.spreadsheets import (
    EDGE_CASE_FILENAMES,
    record_rows,
    with_corrupt_lzma,
    workbook,
)

YEAR_LATER = BASE_TIMESTAMP + dt.timedelta(days=366)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return Landing(f"{tmp_path}/landing", files_per_batch=1)


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


def append_to_landing_zone(landing, df):
    df.write.mode("append").parquet(landing.folder)


def delete_last_commit(tmp_path):
    """Delete the latest checkpoint commit to force a batch replay, simulating a crash between write and commit."""
    commits_dir = tmp_path / "out" / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_dedup_state_persists_across_restarts(spark, landing, out, tmp_path):
    append_to_landing_zone(
        landing, create_exams_df(spark, [exam(1), exam(2), exam(3, age=None)])
    )
    append_to_landing_zone(landing, create_exams_df(spark, [exam(4, age=60)]))
    assert start_dedup_stream(spark, landing, out).finish().count() == 2

    delete_last_commit(tmp_path)
    append_to_landing_zone(
        landing,
        create_exams_df(
            spark,
            [exam(5, oldpeak=-0.0, site_id=9, loaded_at=YEAR_LATER), exam(6, target=1)],
        ),
    )
    deduplicated_df = start_dedup_stream(spark, landing, out).finish()
    assert_same_rows(
        deduplicated_df.select("age", "target"), [(50, 0), (60, 0), (50, 1)]
    )
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


def test_hot_key_is_deduplicated_before_stateful_operator(spark, landing, out):
    append_to_landing_zone(landing, create_exams_df(spark, map(exam, range(5000))))
    job = start_dedup_stream(spark, landing, out)
    assert job.finish().count() == 1
    assert (
        job.query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        == 0
    )


def test_late_exams_are_aggregated_by_exam_month(spark, landing, out, tmp_path):
    assert start_monthly_kpis_stream(spark, landing, out).finish().isEmpty()
    append_to_landing_zone(
        landing,
        create_exams_df(
            spark, [exam(1), exam(2, exam_date=YEAR_LATER.date(), target=1)]
        ),
    )
    assert start_monthly_kpis_stream(spark, landing, out).finish().count() == 2

    delete_last_commit(tmp_path)
    late_exam = exam(3, exam_date=dt.date(2024, 1, 31), loaded_at=YEAR_LATER, target=1)
    append_to_landing_zone(
        landing,
        create_exams_df(spark, [late_exam, exam(4, exam_date=None, target=None)]),
    )
    expected = [
        (dt.date(2024, 1, 1), 2, 1, 1, 50.0),
        (dt.date(2025, 1, 1), 1, 1, 0, 100.0),
        (None, 1, 0, 0, None),
    ]
    assert_same_rows(start_monthly_kpis_stream(spark, landing, out).finish(), expected)


def test_duplicate_request_keeps_original_score_after_bundle_update(
    spark, bundles, landing, out, tmp_path
):
    oldest_id, *_, latest_id = sorted(
        row.bundle_id for row in bundles.select("bundle_id").collect()
    )
    append_to_landing_zone(
        landing, create_forms_df(spark, [form(1)] * 50 + [form(2, chol=None)])
    )
    follow_scores(bundles.where(bundles.bundle_id == oldest_id), landing, out).finish()

    delete_last_commit(tmp_path)
    append_to_landing_zone(
        landing, create_forms_df(spark, [form(3, submitted_at=YEAR_LATER), form(1)])
    )
    scores_df = (
        follow_scores(bundles, landing, out)
        .finish()
        .selectExpr("request_id", "bundle_id", "risk_tier IS NULL")
    )
    assert_same_rows(
        scores_df, [(1, oldest_id, False), (2, oldest_id, True), (3, latest_id, False)]
    )


def test_duplicate_form_is_counted_once(spark, landing, out, tmp_path):
    form_with_warnings = form(1, cp=3, chol=100)
    append_to_landing_zone(
        landing,
        create_forms_df(spark, [form_with_warnings, form(2, submitted_at=YEAR_LATER)]),
    )
    start_daily_warnings_stream(spark, landing, out).finish()

    delete_last_commit(tmp_path)
    append_to_landing_zone(
        landing, create_forms_df(spark, [form_with_warnings, form(3, cp=3, ca=None)])
    )
    expected = [
        (BASE_TIMESTAMP.date(), 2, 2, 2, 0, 0, 1, 0),
        (YEAR_LATER.date(), 1, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        start_daily_warnings_stream(spark, landing, out).finish(), expected
    )


def test_ledger_records_each_upload_exactly_once(spark, landing, out, tmp_path):
    content = workbook(record_rows(generate_learnable_exams(4)))
    # The content of file 4 is deliberately not a workbook.
    for uploads in ({1: content, 2: b""}, {3: b""}, {4: b"junk", 5: content}):
        for workbook_id, data in uploads.items():
            (tmp_path / "landing" / f"{workbook_id}.xlsx").write_bytes(data)
        ledger_df = follow_workbooks(spark, landing, out).finish()
        assert ledger_df.count() == max(uploads)
        delete_last_commit(tmp_path)
    expected = [
        (1, "loaded", 4),
        (2, "unreadable", 0),
        (3, "unreadable", 0),
        (4, "unreadable", 0),
        (5, "loaded", 4),
    ]
    assert_same_rows(ledger_df.select("workbook_id", "status", "n_rows"), expected)
    assert_same_rows(
        SnapshotStore(spark, out).read("exams").groupBy("workbook_id").count(),
        [(1, 4), (5, 4)],
    )


def test_brackets_in_filename_do_not_duplicate_batch(spark, landing, out, tmp_path):
    for name in ("export.xlsx", "export [1].xlsx", "export {2}.xlsx"):
        (tmp_path / "landing" / name).write_bytes(
            workbook(record_rows(generate_learnable_exams(4)))
        )
    ledger_df = follow_workbooks(spark, Landing(landing.folder), out).finish()
    assert [row.n_rows for row in ledger_df.collect()] == [4, 4, 4]
    assert SnapshotStore(spark, out).read("exams").count() == 12


def test_ledger_records_edge_case_filenames_and_corrupt_or_overwritten_files(
    spark, landing, out, tmp_path
):
    original, replacement = (
        workbook(record_rows(generate_learnable_exams(count))) for count in (2, 5)
    )
    filenames = [*EDGE_CASE_FILENAMES, "exams.xlsx", "8.xlsx"]
    for uploads in (
        dict.fromkeys(filenames, original),
        {"exams.xlsx": replacement, "8.xlsx": with_corrupt_lzma(replacement)},
    ):
        for name, data in uploads.items():
            (tmp_path / "landing" / name).write_bytes(data)
        ledger_df = follow_workbooks(spark, Landing(landing.folder), out).finish()
    expected = [*((name, 2) for name in filenames), ("exams.xlsx", 5), ("8.xlsx", 0)]
    assert_same_rows(ledger_df.select("file_name", "n_rows"), expected)
    assert ledger_df.select("workbook_id").distinct().count() == len(expected)


def test_failed_workbook_batch_is_loaded_exactly_once_on_retry(
    spark, landing, out, tmp_path, monkeypatch
):
    assert follow_workbooks(spark, landing, out).finish().isEmpty()
    (tmp_path / "landing" / "1.xlsx").write_bytes(
        workbook(record_rows(generate_learnable_exams(4)))
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match=Stopped.__name__
    ):
        patched.setattr(Edition, "publish", stop)
        follow_workbooks(spark, landing, out).finish()
    assert SnapshotStore(spark, out).read("exams").isEmpty()
    assert follow_workbooks(spark, landing, out).finish().count() == 1
    assert SnapshotStore(spark, out).read("exams").count() == 4


def test_running_job_retains_only_latest_kpi_snapshots(spark, landing, out, tmp_path):
    append_to_landing_zone(
        landing,
        create_exams_df(spark, map(exam, range(50))).repartition(
            RETAINED_SNAPSHOTS + 2
        ),
    )
    assert start_monthly_kpis_stream(spark, landing, out).finish().first().n == 50
    assert SnapshotStore(spark, out).latest().number == RETAINED_SNAPSHOTS + 2
    assert len(list((tmp_path / "out").glob("edition-*"))) == RETAINED_SNAPSHOTS


def test_file_with_old_modification_time_is_ingested(spark, landing, out, tmp_path):
    for index, modified_at in enumerate((YEAR_LATER, BASE_TIMESTAMP)):
        file = tmp_path / "landing" / f"{index}.xlsx"
        file.write_bytes(workbook([]))
        os.utime(file, (modified_at.timestamp(),) * 2)
        assert follow_workbooks(spark, landing, out).finish().count() == index + 1


def test_processing_time_trigger_writes_results_while_query_is_active(
    spark, landing, out
):
    job = start_dedup_stream(
        spark, Landing(landing.folder, interval="100 milliseconds"), out
    )
    try:
        for count in (1, 2):
            append_to_landing_zone(
                landing, create_exams_df(spark, [exam(count, age=count)])
            )
            job.query.processAllAvailable()
            assert job.query.isActive and job.stored().count() == count
    finally:
        job.query.stop()


@pytest.mark.parametrize("partitions", [1, 6])
def test_backfill_uses_three_batches_regardless_of_file_count(spark, out, partitions):
    exams_df = create_exams_df(
        spark,
        (exam(day, loaded_at=BASE_TIMESTAMP + dt.timedelta(day)) for day in range(300)),
    )
    job = start_monthly_kpis_stream(
        spark, stage_table_backlog(exams_df.repartition(partitions), "loaded_at"), out
    )
    assert job.finish().groupBy().sum("n").first()[0] == 300
    assert sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 3


def test_state_partitions_apply_without_changing_session_config(spark, landing, out):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    append_to_landing_zone(landing, create_exams_df(spark, [exam(1)]))
    job = start_dedup_stream(spark, Landing(landing.folder, state_partitions=3), out)
    job.finish()
    assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
