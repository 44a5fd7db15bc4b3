"""Incrementally upsert loads of raw exams into the table of clean records.

`<out>/records` is a keyed table. A load shuffles and writes only the records it inserts or updates, and finds existing
records in a single bucket-by-bucket scan of the stored table. Reads return one row per record without a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiosift.functions.sql import quoted
from cardiosift.operators.cleaning import drop_incomplete
from cardiosift.sources.scratch import materialize
from cardiosift.sources.store import Edition, SnapshotStore
from cardiosift.study import CARDIAC, Study

# Aggregates for merging duplicate records. All are order-independent, so late-arriving rows need no special handling.
_MERGE_AGGREGATES = {
    "row_id": "min",
    "copies": "sum",
    "first_day": "min",
    "last_day": "max",
}


def upsert_load(
    exams_df: DataFrame, load_id: str, out: str, study: Study = CARDIAC
) -> Edition:
    """Upsert a load into the `records` table, inserting new records and updating the aggregates of existing ones.

    Each record tracks its minimum `row_id`, its number of `copies` and its first and last load dates. All loads
    into a table must have the same column types.

    Load IDs are committed atomically with the rows, so the upsert is idempotent: a redelivered load is a no-op,
    and all loads can be safely replayed after an interruption.
    """
    store = SnapshotStore(exams_df.sparkSession, out)
    current = store.latest()
    merged_load_ids = current.notes["loads"] if current else []
    if load_id in merged_load_ids:
        return current

    date_exprs = ("date(loaded_at) AS first_day", "date(loaded_at) AS last_day")
    df = drop_incomplete(exams_df, study).selectExpr(
        "row_id", *map(quoted, study.record), "1L AS copies", *date_exprs
    )
    aggregate = partial(_aggregate_records, study=study)
    draft = store.draft()
    draft.upsert(
        "records", materialize(aggregate(df)), study.record, aggregate, current
    )
    return draft.publish(loads=[*merged_load_ids, load_id])


def _aggregate_records(df: DataFrame, study: Study) -> DataFrame:
    agg_exprs = (
        expr(f"{agg_func}({column}) AS {column}")
        for column, agg_func in _MERGE_AGGREGATES.items()
    )
    return (
        df.groupBy(*map(quoted, study.record))
        .agg(*agg_exprs)
        .select(*map(quoted, df.columns))
    )
