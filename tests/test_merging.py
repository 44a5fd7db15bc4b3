"""Tests for upserts into the clean records table: late-arriving rows, idempotency and crash recovery."""

import datetime as dt

import pytest

from cardiosift import InputError
from cardiosift.cli import main
from cardiosift.operators.cleaning import dedup_records, drop_incomplete
from cardiosift.plans.merging import upsert_load
from cardiosift.sources import store
from cardiosift.sources.store import Edition, read_published
from tests.compare import assert_same_rows, physical_plan
from tests.made_up import (
    BASE_TIMESTAMP,
    Stopped,
    exam,
    create_exams_df,
    generate_learnable_exams,
    stop,
)

LATER_TIMESTAMP = BASE_TIMESTAMP + dt.timedelta(days=40)


def read_record_stats(spark, output_dir):
    return read_published(spark, f"{output_dir}/records").select(
        "row_id", "copies", "first_day", "last_day"
    )


def test_late_row_updates_record_and_replayed_load_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path)
    loads = {
        "january": [exam(5), exam(6, age=60)],
        "february": [exam(1, loaded_at=LATER_TIMESTAMP), exam(2, age=None)],
    }
    for load_id in ("january", "february", "february", "january"):
        upsert_load(create_exams_df(spark, loads[load_id]), load_id, output_dir)
    first_day = BASE_TIMESTAMP.date()
    last_day = LATER_TIMESTAMP.date()
    assert_same_rows(
        read_record_stats(spark, output_dir),
        [(1, 2, first_day, last_day), (6, 1, first_day, first_day)],
    )


def test_crash_preserves_published_table_and_rerun_resumes(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    loads = {
        load_id: create_exams_df(spark, [exam(row_id)])
        for row_id, load_id in enumerate("abc")
    }
    upsert_load(loads["a"], "a", output_dir)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Edition, "publish", stop)
        upsert_load(loads["b"], "b", output_dir)
    assert read_record_stats(spark, output_dir).first().copies == 1
    for load_id, load in loads.items():
        upsert_load(load, load_id, output_dir)
    assert read_record_stats(spark, output_dir).first().copies == 3


def test_small_loads_write_only_changed_records_and_table_stays_complete(
    spark, tmp_path, capsys
):
    output_dir, rows = f"{tmp_path}/clean table", list(generate_learnable_exams(100))
    upsert_load(create_exams_df(spark, rows), "history", output_dir)
    for day in range(3):
        load = [{**rows[i], "row_id": -10 * day - i} for i in range(3)] + [
            exam(500 + day, age=day)
        ]
        rows += load
        snapshot = upsert_load(create_exams_df(spark, load), f"day {day}", output_dir)
        written_df = spark.read.parquet(f"{snapshot.path}/records.part")
        assert (
            written_df.count() == 4 + day
            and written_df.where(f"copies = {day + 2}").count() == 3
        )
        records = read_published(spark, f"{output_dir}/records")
        assert_same_rows(
            records.drop("first_day", "last_day"),
            dedup_records(drop_incomplete(create_exams_df(spark, rows))),
        )
        assert "Exchange" not in physical_plan(records, capsys)


def test_small_load_matches_existing_records_without_shuffling_table(
    spark, tmp_path, monkeypatch, capsys
):
    rows = list(generate_learnable_exams(100))
    upsert_load(create_exams_df(spark, rows), "history", str(tmp_path))
    monkeypatch.setattr(store, "write_bucketed", lambda df, *_: stop(df.explain()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with pytest.raises(Stopped):
            upsert_load(create_exams_df(spark, rows[:3]), "today", str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_to_scan_parts = (
        capsys.readouterr().out.split("LeftSemi")[1].partition("Bucketed: true")
    )
    assert join_to_scan_parts[1] and "Exchange" not in join_to_scan_parts[0]


def test_cli_prints_path_to_full_table(spark, tmp_path, capsys):
    rows = list(generate_learnable_exams(50))
    for load_id, load in {
        "large": rows,
        "small": [{**rows[0], "row_id": 0}],
        "empty": [],
    }.items():
        create_exams_df(spark, load).write.parquet(f"{tmp_path}/{load_id}")
        assert (
            main(
                [
                    "merge",
                    "--exams",
                    f"{tmp_path}/{load_id}",
                    "--load-id",
                    load_id,
                    "--out",
                    f"{tmp_path}/out",
                ]
            )
            == 0
        )
        records = read_published(spark, capsys.readouterr().out.strip())
    assert_same_rows(
        records.selectExpr("count(*)", "sum(copies)", "min(row_id)"), [(50, 51, 0)]
    )


def test_rejects_load_with_mismatched_column_types(spark, tmp_path):
    exams = create_exams_df(spark, [exam(1)])
    upsert_load(exams, "whole numbers", str(tmp_path))
    with pytest.raises(InputError, match="records holds"):
        upsert_load(exams.withColumn("age", exams.age / 1), "fractions", str(tmp_path))
