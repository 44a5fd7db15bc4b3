"""Tests for the CLI: chaining jobs through published output and reporting invalid input."""

from cardiosift.cli import main
from cardiosift.sources.store import read_published
from tests.made_up import form, create_forms_df, generate_learnable_exams
from tests.spreadsheets import record_rows, workbook


def test_prepare_reads_published_ingest_output(spark, tmp_path, capsys):
    (tmp_path / "1.xlsx").write_bytes(
        workbook(record_rows(generate_learnable_exams(20)))
    )
    assert (
        main(
            [
                "ingest",
                "--workbooks",
                f"{tmp_path}/none",
                str(tmp_path),
                "--out",
                f"{tmp_path}/raw",
            ]
        )
        == 0
    )
    assert f"{tmp_path}/raw/edition-00000001/exams" in capsys.readouterr().out
    assert (
        main(
            ["prepare", "--exams", f"{tmp_path}/raw/exams", "--out", f"{tmp_path}/sets"]
        )
        == 0
    )
    assert read_published(spark, f"{tmp_path}/sets/scaled").count() == 20


def test_stream_processes_available_files_and_stops(
    spark, small_data, tmp_path, capsys
):
    create_forms_df(spark, [form(1), form(1), form(2)]).write.parquet(
        f"{tmp_path}/forms"
    )
    input_args = [
        "--landing",
        f"{tmp_path}/forms",
        "--bundles",
        f"{small_data}/model_bundles.parquet",
    ]
    assert main(["follow-scores", *input_args, "--out", f"{tmp_path}/out"]) == 0
    assert "holds 2 rows" in capsys.readouterr().out


def test_runs_query_by_name(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "--name",
                "preview_rows",
                "--data",
                small_data,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert read_published(spark, f"{tmp_path}/preview_rows").count() == 10


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert (
        main(["ingest", "--workbooks", str(tmp_path), "--out", f"{tmp_path}/raw"]) == 1
    )
    assert "No workbook found" in capsys.readouterr().err
