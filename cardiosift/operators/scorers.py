"""Exact metrics for a few scorers over large datasets, without shuffling one row per score.

ROC AUC depends only on the order of the scores, so the curve is never built. Each scorer's scores are partitioned
into ranges of bounded size and shuffled as sorted arrays of distinct values with their counts. Pairs within a range
are counted locally, and pairs across ranges are derived from the per-range totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from cardiosift.functions.ratios import widen_count
from cardiosift.operators.metrics import CONFUSION_CELLS, all_metrics
from cardiosift.operators.running import MAX_RANGES, PROBES_PER_RANGE
from cardiosift.sources.scratch import materialize

SCORES_PER_RANGE = 500_000
RANGES_PER_TASK = 8
# Number of scores a task sorts in memory at a time (16 MB).
SCORES_PER_RUN = 1_000_000

# Ascending sort key: nulls first, then probabilities from highest to lowest, then NaN.
_POSITION = "coalesce(nanvl(-prob, double('inf')), double('-inf')) AS position"
_PIECE = "scorer int, range_no long, target long, positions binary, counts binary"
_COUNTS = "scorer int, range_no long, neg long, pos long, tn long, fp long, fn long, tp long, inner_pairs decimal(38, 0)"


def evaluate_scorers(
    rows: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute confusion counts and unrounded metrics per `scorer`, matching `evaluate` on its curve points.

    `score` expands each input row to one row per `scorer` (an index into `thresholds`), with a 0/1 `target`
    and a `prob`.
    """

    def compute_positions(df: DataFrame) -> DataFrame:
        return score(df).selectExpr(
            "int(scorer) AS scorer", "int(target) AS target", _POSITION
        )

    labeled_df = materialize(rows.where("target IN (0, 1)"))
    row_count = labeled_df.count()
    num_ranges = min(math.ceil(row_count / SCORES_PER_RANGE), MAX_RANGES)
    cuts = {}
    if num_ranges > 1:
        # The sampled range boundaries only balance the load; they never affect the result.
        sample_df = compute_positions(
            labeled_df.sample(
                min(1.0, num_ranges * PROBES_PER_RANGE / row_count), seed=0
            )
        )
        quantiles = percentile_approx(
            "position", [i / num_ranges for i in range(1, num_ranges)], 10 * num_ranges
        )
        cuts = {
            scorer: np.unique(values)
            for scorer, values in sample_df.groupBy("scorer").agg(quantiles).collect()
        }

    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_ranges * len(thresholds) // RANGES_PER_TASK,
    )
    range_counts_df = (
        compute_positions(labeled_df)
        .mapInArrow(partial(_pack_runs, cuts, SCORES_PER_RUN), _PIECE)
        .repartition(num_tasks, "scorer", "range_no")
        .groupBy("scorer", "range_no")
        .applyInArrow(lambda pieces: _count_range(pieces, thresholds), _COUNTS)
        .withColumn(
            "pos_above",
            expr("sum(pos) OVER (PARTITION BY scorer ORDER BY range_no) - pos"),
        )
    )
    agg_exprs = (
        *(f"sum({cell}) AS {cell}" for cell in CONFUSION_CELLS),
        f"sum(inner_pairs + {widen_count('neg')} * (2 * pos_above)) AS ordered_pairs",
        f"2 * {widen_count('sum(pos)')} * sum(neg) AS all_pairs",
    )
    return all_metrics(
        range_counts_df.groupBy("scorer").agg(*map(expr, agg_exprs)), rounded=False
    )


def _pack_runs(
    cuts: dict[int, np.ndarray], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    run, row_count = [], 0
    for batch in batches:
        run.append(batch)
        row_count += len(batch)
        if row_count >= limit:
            yield pa.RecordBatch.from_pylist(list(_split_run_by_range(cuts, run)))
            run, row_count = [], 0
    if row_count:
        yield pa.RecordBatch.from_pylist(list(_split_run_by_range(cuts, run)))


def _split_run_by_range(
    cuts: dict[int, np.ndarray], run: list[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the distinct positions and their counts for each scorer, target and range."""
    scorers, targets, positions = (
        column.to_numpy() for column in pa.Table.from_batches(run).columns
    )
    group_ids = 2 * scorers + targets
    positions_by_group = positions[
        group_ids.astype(np.min_scalar_type(group_ids.max())).argsort(kind="stable")
    ]
    for group_id, group_positions in enumerate(
        np.split(positions_by_group, np.bincount(group_ids).cumsum()[:-1])
    ):
        scorer, target = divmod(group_id, 2)
        distinct, counts = np.unique(group_positions, return_counts=True)
        offsets = [0, *distinct.searchsorted(cuts.get(scorer, [])), len(distinct)]
        for range_no, (start, stop) in enumerate(pairwise(offsets)):
            if start < stop:
                yield {
                    "scorer": np.int32(scorer),
                    "range_no": range_no,
                    "target": target,
                    "positions": distinct[start:stop].tobytes(),
                    "counts": counts[start:stop].astype(np.int32).tobytes(),
                }


def _count_range(pieces: pa.Table, thresholds: Sequence[float]) -> pa.Table:
    """Compute class counts, confusion counts and concordant pairs (doubled, so a tie counts as 1) for one range."""
    by_class = [
        _merge_segments(pieces.filter(pieces["target"].to_numpy() == target))
        for target in (0, 1)
    ]
    (negatives, neg), (positives, pos) = by_class
    cum_pos = np.concatenate([[0], pos.cumsum()])
    weights = (
        cum_pos[positives.searchsorted(negatives, "left")]
        + cum_pos[positives.searchsorted(negatives, "right")]
    )
    if 2 * int(pos.sum()) * int(neg.sum()) > np.iinfo(np.int64).max:
        weights = weights.astype(object)

    counts = {key: pieces[key][:1] for key in ("scorer", "range_no")} | {
        "neg": [neg.sum()],
        "pos": [pos.sum()],
    }
    cutoff = -np.float64(thresholds[pieces["scorer"][0].as_py()])
    for cell, (actual, pred) in CONFUSION_CELLS.items():
        positions, row_counts = by_class[actual]
        # Match SQL semantics: NaN is >= every threshold, and a null yields no prediction.
        meets_threshold = (positions <= cutoff) | (positions == np.inf)
        counts[cell] = [
            row_counts[
                (meets_threshold == pred) & (positions > -np.inf) & ~np.isnan(cutoff)
            ].sum()
        ]
    return pa.table(
        {**counts, "inner_pairs": pa.array([int(neg @ weights)], pa.decimal128(38, 0))}
    )


def _merge_segments(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all pieces in ascending order, and their counts."""
    positions = np.frombuffer(b"".join(pieces["positions"].to_pylist()), np.float64)
    counts = np.frombuffer(b"".join(pieces["counts"].to_pylist()), np.int32)
    order = positions.argsort()
    return positions[order], counts[order].astype(np.int64)
