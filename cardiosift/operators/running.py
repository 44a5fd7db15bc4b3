"""Running totals within groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid that, rows are first bucketed
into ordered ranges of similar size, and the window is partitioned by group and range. The sum of the
preceding ranges is prepended to each window partition as an offset row, so no join or broadcast is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiosift.functions.sql import quoted

ROWS_PER_RANGE = 200_000
MAX_RANGES = 50_000
PROBES_PER_RANGE = 100

_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RangeBounds:
    """Range partition boundaries on the numeric SQL expression `position`. They affect parallelism, never results."""

    position: str
    cuts: tuple[float, ...] = ()

    @classmethod
    def balanced(cls, rows: DataFrame, position: str) -> RangeBounds:
        """Compute boundaries that give about `ROWS_PER_RANGE` rows per range, even if `position` is skewed."""
        row_count = rows.count()
        num_ranges = min(math.ceil(row_count / ROWS_PER_RANGE), MAX_RANGES)
        if num_ranges <= 1:
            return cls(position)
        fraction = min(1.0, num_ranges * PROBES_PER_RANGE / row_count)
        sample = rows.selectExpr(f"double({position}) AS position").sample(
            fraction, seed=0
        )
        bounds = sample.approxQuantile(
            "position", [i / num_ranges for i in range(1, num_ranges)], 0.1 / num_ranges
        )
        return cls(position, tuple(sorted(set(bounds))))

    def label(self, rows: DataFrame, column: str) -> DataFrame:
        """Add each row's range index as `column`."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol=column,
        )
        return bucketizer.transform(
            rows.withColumn("_position", expr(f"double({self.position})"))
        ).drop("_position")


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    ranges: RangeBounds,
    order_by: str | None = None,
) -> DataFrame:
    """Add three columns for each of `value_cols`, computed within each group sorted by `order_by` ascending.

    `<column>_through` is the running sum including the current row, `<column>_total` the group total
    and `<column>_next` the next row's value. Catalyst prunes any that are unused.

    `order_by` is a SQL expression that must be non-null and unique within a group. It defaults to
    `ranges.position`, which must be non-decreasing in that order. Aggregate ties first, so that even
    a heavily skewed value is a single row here.
    """
    keys = [quoted(key) for key in by]
    input_cols = [quoted(column) for column in rows.columns]
    ordered = rows.withColumn("_order", expr(order_by or ranges.position))
    if not ranges.cuts:
        return ordered.selectExpr(
            *input_cols, *_single_range_totals(value_cols, _window_spec(keys, "_order"))
        )

    labelled = ranges.label(ordered, "_range")
    with_offsets = labelled.unionByName(
        _compute_range_offsets(labelled, keys, value_cols), allowMissingColumns=True
    )
    # Offset rows have a null `_order`, which sorts them first in their range and marks them for removal.
    totals = _multi_range_totals(
        value_cols, _window_spec(["_range", *keys], "_order NULLS FIRST")
    )
    return (
        with_offsets.selectExpr(*input_cols, "_order", *totals)
        .where("_order IS NOT NULL")
        .drop("_order")
    )


def _single_range_totals(value_cols: Sequence[str], window: str) -> Iterator[str]:
    """Yield the three window expressions per value column when all rows fit in one range."""
    for column in value_cols:
        yield f"sum({column}) OVER ({window} {_SO_FAR}) AS {column}_through"
        yield f"sum({column}) OVER ({window} {_ALL_ROWS}) AS {column}_total"
        yield f"lead({column}) OVER ({window}) AS {column}_next"


def _multi_range_totals(value_cols: Sequence[str], window: str) -> Iterator[str]:
    """Yield the three window expressions per value column, using the offset row to account for other ranges."""
    for column in value_cols:
        next_range_value = f"first({column}_next) OVER ({window} {_SO_FAR})"
        yield f"sum({column}) OVER ({window} {_SO_FAR}) AS {column}_through"
        yield f"first({column}_total) OVER ({window} {_SO_FAR}) AS {column}_total"
        yield f"coalesce(lead({column}) OVER ({window}), {next_range_value}) AS {column}_next"


def _compute_range_offsets(
    labelled: DataFrame, keys: list[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and range: sums of preceding ranges, group totals and the next range's first values."""
    range_sums = labelled.groupBy(*keys, "_range").agg(
        *(expr(f"sum({column}) AS {column}_sum") for column in value_cols),
        *(expr(f"min_by({column}, _order) AS {column}_first") for column in value_cols),
    )
    window = _window_spec(keys, "_range")
    offset_exprs = []
    for column in value_cols:
        offset_exprs += [
            f"sum({column}_sum) OVER ({window} {_SO_FAR}) - {column}_sum AS {column}",
            f"sum({column}_sum) OVER ({window} {_ALL_ROWS}) AS {column}_total",
            f"lead({column}_first) OVER ({window}) AS {column}_next",
        ]
    return range_sums.selectExpr(*keys, "_range", *offset_exprs)


def _window_spec(keys: Sequence[str], order_by: str) -> str:
    return (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
        if keys
        else f"ORDER BY {order_by}"
    )
