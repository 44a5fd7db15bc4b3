"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardiosift.functions.sql import double, to_double_array, quoted, texts
from cardiosift.functions.values import clamped
from cardiosift.sources.tables import create_small_df

# Correlations below this magnitude are treated as 0: they are floating-point error, so their sign is meaningless.
ROUNDING_NOISE = 1e-12

_CORRELATION_EXPR = f"IF(abs(r) < {double(ROUNDING_NOISE)}, 0D, {clamped('r', -1, 1)})"
_MOMENTS_SCHEMA = (
    "x long, y long, n long, mean_x double, mean_y double, sxx double, syy double, sxy double, "
    "min_x double, max_x double, min_y double, max_y double"
)


def target_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each encoded feature's `n` and target correlation `r` in one SQL aggregation, then rank the features."""
    pairs_df = df.selectExpr(
        f"posexplode({to_double_array(features)}) AS (place, x)", "double(target) AS y"
    ).dropna()
    stats_df = pairs_df.groupBy("place").agg(
        expr("count(*) AS n"),
        expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS r"),
    )
    feature_rows = [
        {"place": feature_idx, "feature_x": name}
        for feature_idx, name in enumerate(features)
    ]
    names_df = create_small_df(
        df.sparkSession, feature_rows, "place int, feature_x string"
    )
    exprs = (
        "'target' AS feature_y",
        "coalesce(n, 0) AS n",
        f"IF(both_vary, {_CORRELATION_EXPR}, NULL) AS r",
    )
    return rank_target_correlations(
        names_df.join(broadcast(stats_df), "place", "left").selectExpr(
            "feature_x", *exprs
        )
    )


def rank_target_correlations(matrix_df: DataFrame) -> DataFrame:
    """Select target correlations from a matrix, adding `rank_no` (ascending `r`, nulls last) and `is_positive`."""
    return matrix_df.where("feature_x != 'target' AND feature_y = 'target'").selectExpr(
        "feature_x AS feature",
        "n",
        "r",
        # Treat correlations that differ only by floating-point error as ties, and break ties by feature name.
        "row_number() OVER (ORDER BY round(r, 12) NULLS LAST, feature_x) AS rank_no",
        "coalesce(r > 0, false) AS is_positive",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n` and `r` for every ordered pair of encoded columns in a single scan.

    Plain SQL would need hundreds of aggregates, too many for whole-stage code generation. Instead, each
    task computes partial moments per pair using matrix products, and Spark merges them
    (Chan, Golub and LeVeque, 1983). `r` is null if either column is constant. Constant columns are detected
    by comparing min and max, because rounding can give them a tiny nonzero variance.
    """
    values_df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    stats_df = (
        values_df.mapInArrow(_compute_pair_moments, _MOMENTS_SCHEMA)
        .selectExpr(
            "*",
            "mean_x - sum(n * mean_x) OVER (PARTITION BY x, y) / sum(n) OVER (PARTITION BY x, y) AS dx",
            "mean_y - sum(n * mean_y) OVER (PARTITION BY x, y) / sum(n) OVER (PARTITION BY x, y) AS dy",
        )
        .groupBy("x", "y")
        .agg(
            expr("sum(n) AS n"),
            expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS both_vary"),
            expr(
                "try_divide(sum(sxy + n * dx * dy), sqrt(sum(sxx + n * dx * dx) * sum(syy + n * dy * dy))) AS r"
            ),
        )
    )
    indices = range(len(columns))
    cells = [
        {"i": i, "j": j, "x": min(i, j), "y": max(i, j)}
        for i in indices
        for j in indices
    ]
    names = f"array({texts(columns)})"
    return (
        create_small_df(df.sparkSession, cells, "i int, j int, x long, y long")
        .join(broadcast(stats_df), ["x", "y"], "left")
        .selectExpr(
            f"{names}[i] AS feature_x",
            f"{names}[j] AS feature_y",
            "coalesce(n, 0) AS n",
            f"IF(both_vary, IF(x = y, 1D, {_CORRELATION_EXPR}), NULL) AS r",
        )
    )


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one row of moments per column index pair x <= y with complete observations in this partition."""
    sums = None
    for batch in batches:
        sums = sums or _PairSums(batch.num_columns)
        sums.add(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
    if sums:
        yield sums.centered()


class _PairSums:
    """Pairwise statistics accumulator. Matrix entry [x, y] summarizes column x over rows where y is also non-null."""

    def __init__(self, width: int):
        # Shift each column by a typical value before summing, to avoid losing precision on large offsets.
        self.origin = np.full(width, np.nan)
        self.n, self.sum, self.squares, self.products = np.zeros((4, width, width))
        self.low, self.high = np.full((2, width, width), np.nan)

    def add(self, columns: np.ndarray) -> None:
        not_null = ~np.isnan(columns)
        for x in np.flatnonzero(np.isnan(self.origin) & not_null.any(axis=1)):
            self.origin[x] = np.median(columns[x, not_null[x]])
        shifted = np.where(not_null, columns - self.origin[:, None], 0.0)
        mask = not_null.astype(float)
        self.n += mask @ mask.T
        self.sum += shifted @ mask.T
        self.squares += shifted**2 @ mask.T
        self.products += shifted @ shifted.T
        self._widen_extremes(columns, not_null.all(axis=0))

    def _widen_extremes(self, columns: np.ndarray, is_complete: np.ndarray) -> None:
        # Complete rows contribute to every pair, so they can be reduced to a per-column min and max first.
        complete = np.where(is_complete, columns, np.nan)
        min_max = np.fmin.reduce(complete, axis=1), np.fmax.reduce(complete, axis=1)
        candidates = np.column_stack([*min_max, columns[:, ~is_complete]])
        for y, values in enumerate(candidates):
            paired_values = np.where(np.isnan(values), np.nan, candidates)
            self.low[:, y] = np.fmin(
                self.low[:, y], np.fmin.reduce(paired_values, axis=1)
            )
            self.high[:, y] = np.fmax(
                self.high[:, y], np.fmax.reduce(paired_values, axis=1)
            )

    def centered(self) -> pa.RecordBatch:
        x, y = np.nonzero(np.triu(self.n))
        n = self.n[x, y]
        sum_x = self.sum[x, y]
        sum_y = self.sum[y, x]
        return pa.record_batch(
            {
                "x": x,
                "y": y,
                "n": n.astype(np.int64),
                "mean_x": self.origin[x] + sum_x / n,
                "mean_y": self.origin[y] + sum_y / n,
                "sxx": self.squares[x, y] - sum_x * sum_x / n,
                "syy": self.squares[y, x] - sum_y * sum_y / n,
                "sxy": self.products[x, y] - sum_x * sum_y / n,
                "min_x": self.low[x, y],
                "max_x": self.high[x, y],
                "min_y": self.low[y, x],
                "max_y": self.high[y, x],
            }
        )
