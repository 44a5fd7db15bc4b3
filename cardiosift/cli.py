"""Run cardiosift jobs. Tables are Parquet paths, and each job publishes to its --out directory."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardiosift.errors import InputError, SetupError
from cardiosift.fitting.network import NetworkRecipe
from cardiosift.fitting.svm import LANDMARKS
from cardiosift.operators.cleaning import assign_row_ids
from cardiosift.plans.application import run_application
from cardiosift.plans.evaluation import publish_evaluation
from cardiosift.plans.ingest import load_workbooks
from cardiosift.plans.merging import upsert_load
from cardiosift.plans.preparation import publish_preparation
from cardiosift.plans.releases import release_bundles
from cardiosift.plans.reports import publish_exploration, publish_overview
from cardiosift.plans.scoring import publish_cards, publish_scores
from cardiosift.plans.training import train_and_compare
from cardiosift.queries.catalog import all_queries
from cardiosift.session import build_session
from cardiosift.sources.store import Edition, SnapshotStore, read_published
from cardiosift.streaming.exams import start_monthly_kpis_stream, start_dedup_stream
from cardiosift.streaming.forms import start_daily_warnings_stream, follow_scores
from cardiosift.streaming.runner import Landing, StreamingJob
from cardiosift.streaming.workbooks import follow_workbooks


def _run_ingest(spark: SparkSession, args: Namespace) -> Edition:
    """Load xlsx files into a raw exam table."""
    return load_workbooks(spark, args.workbooks, args.out)


def _run_overview(spark: SparkSession, args: Namespace) -> Edition:
    """Publish summary counts, descriptive statistics, the data dictionary and a preview."""
    return publish_overview(
        _load_exams(spark, args), read_published(spark, args.dictionary), args.out
    )


def _run_explore(spark: SparkSession, args: Namespace) -> Edition:
    """Publish the data for the exploration charts."""
    return publish_exploration(_load_exams(spark, args), args.out)


def _run_prepare(spark: SparkSession, args: Namespace) -> Edition:
    """Publish cleaned, stratified and standardized train, validation and test sets."""
    return publish_preparation(_load_exams(spark, args), args.out)


def _run_merge(spark: SparkSession, args: Namespace) -> Edition:
    """Upsert one load of exams, with their row_id and loaded_at, into the clean records table."""
    return upsert_load(read_published(spark, args.exams), args.load_id, args.out)


def _run_train(spark: SparkSession, args: Namespace) -> Edition:
    """Train, compare and save both models."""
    return train_and_compare(
        _load_exams(spark, args),
        args.out,
        bundle_id=args.bundle_id,
        **_get_training_options(args),
    )


def _run_evaluate(spark: SparkSession, args: Namespace) -> Edition:
    """Evaluate the logged probabilities of training runs."""
    return publish_evaluation(read_published(spark, args.scores), args.out)


def _run_score(spark: SparkSession, args: Namespace) -> Edition:
    """Validate and score forms with the latest saved models."""
    return publish_scores(
        read_published(spark, args.forms), read_published(spark, args.bundles), args.out
    )


def _run_explain(spark: SparkSession, args: Namespace) -> Edition:
    """Publish each form's labelled predictions and each feature's contribution to its probabilities."""
    return publish_cards(
        read_published(spark, args.forms), read_published(spark, args.bundles), args.out
    )


def _run_release(spark: SparkSession, args: Namespace) -> Edition:
    """Rescore all forms with each new model bundle and record changes in predictions or risk tier."""
    return release_bundles(
        read_published(spark, args.forms), read_published(spark, args.bundles), args.out
    )


def _run_pipeline(spark: SparkSession, args: Namespace) -> Edition:
    """Run the end-to-end pipeline: load workbooks, train both models and score forms."""
    return run_application(
        args.workbooks,
        read_published(spark, args.forms),
        args.out,
        **_get_training_options(args),
    )


def _run_query(spark: SparkSession, args: Namespace) -> Edition:
    """Run a named query against a data directory."""
    draft = SnapshotStore(spark, args.out).draft()
    draft.write(args.name, all_queries()[args.name](spark, args.data))
    return draft.publish()


def _start_workbook_stream(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Load xlsx files as they are uploaded."""
    return follow_workbooks(spark, _build_landing_source(args), args.out)


def _start_record_stream(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Stream complete exam records, dropping duplicates."""
    return start_dedup_stream(spark, _build_landing_source(args), args.out)


def _start_kpi_stream(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Incrementally update monthly exam counts."""
    return start_monthly_kpis_stream(spark, _build_landing_source(args), args.out)


def _start_scoring_stream(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Score forms as they arrive."""
    return follow_scores(
        read_published(spark, args.bundles), _build_landing_source(args), args.out
    )


def _start_warning_stream(spark: SparkSession, args: Namespace) -> StreamingJob:
    """Incrementally update daily counts of input warnings."""
    return start_daily_warnings_stream(spark, _build_landing_source(args), args.out)


_OPTIONS = {
    "out": {"help": "the job's output folder"},
    "workbooks": {
        "nargs": "+",
        "help": "candidate folders; the first that holds xlsx files is read",
    },
    "exams": {"help": "raw exams"},
    "forms": {"help": "submitted forms"},
    "dictionary": {"help": "the feature dictionary"},
    "scores": {"help": "held-out probabilities of training runs"},
    "bundles": {"help": "saved models, such as <training folder>/bundle/model_bundles"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "a folder with the tables that the query reads"},
    "load-id": {
        "help": "a name for the load; a name that was merged before is skipped"
    },
    "bundle-id": {
        "type": int,
        "default": 1,
        "help": "the number to save the models under",
    },
    "landmarks": {
        "type": int,
        "default": LANDMARKS,
        "help": "how many points span the radial SVM",
    },
    "shards": {
        "type": int,
        "default": None,
        "help": "how many tasks train the network side by side",
    },
    "landing": {"help": "the folder that files arrive in"},
    "files-per-batch": {
        "type": int,
        "default": Landing.files_per_batch,
        "help": "the most files to take at a time",
    },
    "interval": {
        "default": None,
        "help": "keep running and look for files this often, such as '1 minute'",
    },
}
_STREAM_OPTIONS = ("landing", "files-per-batch", "interval")
_COMMANDS = {
    "ingest": (_run_ingest, "workbooks"),
    "overview": (_run_overview, "exams", "dictionary"),
    "explore": (_run_explore, "exams"),
    "prepare": (_run_prepare, "exams"),
    "merge": (_run_merge, "exams", "load-id"),
    "train": (_run_train, "exams", "bundle-id", "landmarks", "shards"),
    "evaluate": (_run_evaluate, "scores"),
    "score": (_run_score, "forms", "bundles"),
    "explain": (_run_explain, "forms", "bundles"),
    "release": (_run_release, "forms", "bundles"),
    "run": (_run_pipeline, "workbooks", "forms", "landmarks", "shards"),
    "query": (_run_query, "name", "data"),
    "follow-workbooks": (_start_workbook_stream, *_STREAM_OPTIONS),
    "follow-records": (_start_record_stream, *_STREAM_OPTIONS),
    "follow-kpis": (_start_kpi_stream, *_STREAM_OPTIONS),
    "follow-scores": (_start_scoring_stream, "bundles", *_STREAM_OPTIONS),
    "follow-warnings": (_start_warning_stream, *_STREAM_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its output paths, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.job(build_session(args.local), args)
    except (InputError, SetupError, AnalysisException) as error:
        print(f"cardiosift: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingJob):
        print(f"{args.out} now holds {result.finish().count()} rows")
    else:
        print("\n".join(map(result.address, result.tables)))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardiosift", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*options, "out"):
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser


def _load_exams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw exams, assigning a `row_id` if they were ingested directly from workbooks."""
    exams_df = read_published(spark, args.exams)
    return (
        assign_row_ids(exams_df)
        if "row_id" not in exams_df.columns and "sheet_row" in exams_df.columns
        else exams_df
    )


def _get_training_options(args: Namespace) -> dict[str, object]:
    return {"recipe": NetworkRecipe(shards=args.shards), "landmarks": args.landmarks}


def _build_landing_source(args: Namespace) -> Landing:
    return Landing(args.landing, args.files_per_batch, args.interval)
