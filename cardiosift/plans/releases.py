"""Rescore all forms on each model bundle release and track the outcomes in an SCD Type 2 history table.

A request's outcome consists of both predictions and its risk tier. `<out>/history` has one row per interval of
releases with an unchanged outcome, from `from_bundle` (inclusive) to `to_bundle` (exclusive, null for the current row).
It is a keyed table, so a release writes only the rows that it opens or closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cardiosift.errors import InputError
from cardiosift.functions.sql import inline_rows
from cardiosift.models.bundle import Bundle, iter_bundles
from cardiosift.operators.forms import dedup_requests
from cardiosift.operators.scoring import score_forms
from cardiosift.sources.scratch import materialize
from cardiosift.sources.store import Edition, SnapshotStore
from cardiosift.study import CARDIAC, Study

HISTORY_KEY = ("request_id", "from_bundle")
OUTCOME_COLUMNS = ("ann_pred", "svm_pred", "risk_tier")
HISTORY_COLUMNS = (*HISTORY_KEY, "to_bundle", *OUTCOME_COLUMNS)


def release_bundles(
    forms_df: DataFrame, bundles_df: DataFrame, out: str, study: Study = CARDIAC
) -> Edition:
    """Apply unreleased bundles to the `history` table under `out`, in ascending `bundle_id` order.

    Each release needs only its own models and is committed atomically with its ID. Reapplying a release is a
    no-op, and the last committed history stays readable after an interruption. A request's history starts with the
    first release that scores it and is left unchanged if the request is no longer in `forms_df`. Raises
    `InputError` if an unreleased bundle is older than the latest release.
    """
    store = SnapshotStore(forms_df.sparkSession, out)
    current, requests_df = store.latest(), None
    for bundle in iter_bundles(bundles_df):
        released_ids = current.notes["releases"] if current else []
        if bundle.bundle_id in released_ids:
            continue
        if released_ids and bundle.bundle_id < released_ids[-1]:
            raise InputError(
                f"Bundle {bundle.bundle_id} can't be released after bundle {released_ids[-1]}."
            )
        if requests_df is None:
            requests_df = materialize(dedup_requests(forms_df, study))
        changes_df = _compute_history_changes(
            requests_df, bundle, current.read("history") if current else None, study
        )
        draft = store.draft()
        draft.upsert(
            "history", materialize(changes_df), HISTORY_KEY, _dedup_history, current
        )
        current = draft.publish(releases=[*released_ids, bundle.bundle_id])
    return current


def _compute_history_changes(
    df: DataFrame, bundle: Bundle, history_df: DataFrame | None, study: Study
) -> DataFrame:
    """Return the history rows this release opens or closes. Both sides of the join are unique on `request_id`."""
    release_id = f"{bundle.bundle_id}L"
    outcome = struct(*OUTCOME_COLUMNS)
    opened = {"from_bundle": release_id, "to_bundle": "bigint(NULL)", "outcome": "now"}
    closed = {"from_bundle": "since", "to_bundle": release_id, "outcome": "before"}
    changed_df = score_forms(df, bundle, study).select(
        "request_id", outcome.alias("now")
    )
    if history_df is not None:
        current_df = history_df.where("to_bundle IS NULL")
        current_df = current_df.select(
            "request_id", col("from_bundle").alias("since"), outcome.alias("before")
        )
        changed_df = changed_df.join(current_df, "request_id", "left").where(
            "NOT now <=> before"
        )
    intervals_df = changed_df.selectExpr(
        "request_id", inline_rows([opened] if history_df is None else [opened, closed])
    )
    return intervals_df.where("from_bundle IS NOT NULL").select(
        *HISTORY_KEY, "to_bundle", "outcome.*"
    )


def _dedup_history(df: DataFrame) -> DataFrame:
    """Deduplicate history intervals, preferring the closed row over the open one."""
    return (
        df.groupBy(*HISTORY_KEY, *OUTCOME_COLUMNS)
        .agg(F.max("to_bundle").alias("to_bundle"))
        .select(*HISTORY_COLUMNS)
    )
