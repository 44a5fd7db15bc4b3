"""Stratified splits and folds with exact sizes and row assignments that any engine can reproduce.

Within a class, rows are ordered by the MD5 of `<seed>:<stage>:<row_id>`. Sorting a class would put
half the table in one task, and only the rows at the quota boundaries matter. Those rows are found
by counting hash prefixes, and every row is then compared against them, so no rows are shuffled.
The input is materialized once with its hash prefixes, and the search scans only those prefixes.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from cardiosift.errors import InputError
from cardiosift.functions.sql import quoted, text
from cardiosift.sources.scratch import materialize

SEED = 42
FOLDS = 5
# Each fraction applies to the remaining rows, giving a train/val/test split of about 70/15/15.
HOLDOUTS = (("test", Fraction("0.15")), ("val", Fraction("0.176")))

# Maximum number of candidate rows per boundary to collect to the driver.
MAX_FINALISTS = 4096
_PREFIX_LENGTHS = (2, 5, 8)

ClassSizes = tuple[int, int]


@dataclass(frozen=True)
class Split:
    """A DataFrame with a `split` column, plus each split's row counts for targets 0 and 1."""

    rows: DataFrame
    sizes: dict[str, ClassSizes]

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def held_out(self) -> DataFrame:
        return self.rows.where("split != 'train'")

    def require_classes(self, **min_rows_by_split: int) -> None:
        """Raise `InputError` unless each named split has at least the given number of rows per class."""
        for name, min_rows in min_rows_by_split.items():
            num_neg, num_pos = self.sizes[name]
            if min(num_neg, num_pos) < min_rows:
                raise InputError(
                    f"The {name} split needs at least {min_rows} of each class, "
                    f"but has {num_neg} rows with target 0 and {num_pos} with target 1."
                )


def allocate_holdout_sizes(sizes: ClassSizes, share: Fraction) -> ClassSizes:
    """Return the holdout size for each class.

    The total is rounded up and allocated proportionally, with rounding ties going to target 1.
    """
    total = sum(sizes)
    holdout_size = math.ceil(share * total)
    num_pos = (
        math.floor(Fraction(holdout_size * sizes[1], total) + Fraction(1, 2))
        if total
        else 0
    )
    return holdout_size - num_pos, num_pos


def stratified_split(
    df: DataFrame, seed: int = SEED, holdouts: Sequence[tuple[str, Fraction]] = HOLDOUTS
) -> Split:
    """Assign each record to a holdout or to 'train'. Requires a unique `row_id` and a 0/1 `target`."""
    hashed_df = _with_hash_prefixes(df, seed, [name for name, _ in holdouts])
    remaining_df, cases, sizes = hashed_df, [], {}
    for name, share in holdouts:
        order = _SeededOrder(remaining_df, seed, name)
        sizes[name] = quota = allocate_holdout_sizes(order.sizes, share)
        sizes["train"] = (order.sizes[0] - quota[0], order.sizes[1] - quota[1])
        [is_held_out] = order.among_first([quota])
        cases.append(f"WHEN {is_held_out} THEN {text(name)}")
        remaining_df = remaining_df.where(f"NOT {is_held_out}")
    split_df = hashed_df.selectExpr(
        *map(quoted, df.columns), f"CASE {' '.join(cases)} ELSE 'train' END AS split"
    )
    return Split(split_df, sizes)


def stratified_folds(
    train: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column. Within each class, fold sizes differ by at most one row."""
    hashed_df = _with_hash_prefixes(train, seed, ["fold"])
    order = _SeededOrder(hashed_df, seed, "fold")
    num_neg, num_pos = order.sizes
    boundaries = [
        (num_neg * fold // num_folds, num_pos * fold // num_folds)
        for fold in range(1, num_folds)
    ]
    cases = (
        f"WHEN {predicate} THEN {fold}"
        for fold, predicate in enumerate(order.among_first(boundaries))
    )
    return hashed_df.selectExpr(
        *map(quoted, train.columns),
        f"CASE {' '.join(cases)} ELSE {num_folds - 1} END AS fold",
    )


def _digest(seed: int, stage: str) -> str:
    return f"md5(concat({text(f'{seed}:{stage}:')}, string(row_id)))"


def _head(stage: str) -> str:
    return quoted(f"_{stage}_digest_head")


def _with_hash_prefixes(rows: DataFrame, seed: int, stages: Sequence[str]) -> DataFrame:
    prefix_exprs = (
        f"left({_digest(seed, stage)}, {_PREFIX_LENGTHS[-1]}) AS {_head(stage)}"
        for stage in stages
    )
    return materialize(rows.selectExpr("*", *prefix_exprs))


class _RankSearch(NamedTuple):
    """Search state for the `rank`-th of the `size` rows in class `target` whose hash starts with `prefix`."""

    target: int
    prefix: str
    rank: int
    size: int

    def narrowed(self, buckets: list[Row]) -> _RankSearch:
        """Return the search narrowed to the longer prefix whose bucket contains the row."""
        matches = [
            b
            for b in buckets
            if b.target == self.target and b.prefix.startswith(self.prefix)
        ]
        offsets = [0, *accumulate(b.size for b in matches)]
        index = bisect_left(offsets, self.rank) - 1
        return _RankSearch(
            self.target,
            matches[index].prefix,
            self.rank - offsets[index],
            matches[index].size,
        )


class _SeededOrder:
    """Deterministic row ordering within each class, by the stage's hash and then by `row_id`."""

    def __init__(self, hashed_df: DataFrame, seed: int, stage: str):
        self._rows = hashed_df
        self._digest = _digest(seed, stage)
        self._head = _head(stage)
        self._coarse = self._buckets(hashed_df, _PREFIX_LENGTHS[0])
        num_neg, num_pos = (
            sum(size for target, _, size in self._coarse if target == label)
            for label in (0, 1)
        )
        self.sizes: ClassSizes = (num_neg, num_pos)

    def among_first(self, quotas: Sequence[ClassSizes]) -> list[str]:
        """Return one SQL predicate per quota, selecting the first `quota[target]` rows of each class."""
        keys = self._keys_at(
            {
                (target, rank)
                for quota in quotas
                for target, rank in enumerate(quota)
                if rank
            }
        )

        def build_predicate(target: int, rank: int) -> str:
            if not rank:
                return "false"
            digest, row_id = keys[target, rank]
            prefix = text(digest[: _PREFIX_LENGTHS[-1]])
            full_key_predicate = (
                f"({self._digest}, bigint(row_id)) <= ({text(digest)}, {row_id}L)"
            )
            return f"IF({self._head} = {prefix}, {full_key_predicate}, {self._head} < {prefix})"

        return [
            f"IF(target = 0, {build_predicate(0, neg)}, {build_predicate(1, pos)})"
            for neg, pos in quotas
        ]

    def _keys_at(
        self, boundaries: set[tuple[int, int]]
    ) -> dict[tuple[int, int], tuple[str, int]]:
        """Return the hash and `row_id` for each (class, rank) pair. Ranks are one-based."""
        if not boundaries:
            return {}
        searches = [
            _RankSearch(label, "", rank, self.sizes[label]).narrowed(self._coarse)
            for label, rank in boundaries
        ]
        for length in _PREFIX_LENGTHS[1:]:
            if any(search.size > MAX_FINALISTS for search in searches):
                buckets = self._buckets(self._candidates(searches), length)
                searches = [search.narrowed(buckets) for search in searches]
        if any(search.size > MAX_FINALISTS for search in searches):
            raise InputError("Rows can only be split if row_id is unique.")

        candidates = sorted(
            self._candidates(searches)
            .selectExpr("target", self._digest, "row_id")
            .collect()
        )
        return {
            boundary: candidates[
                bisect_left(candidates, (search.target, search.prefix))
                + search.rank
                - 1
            ][1:]
            for boundary, search in zip(boundaries, searches, strict=True)
        }

    def _candidates(self, searches: list[_RankSearch]) -> DataFrame:
        """Return the rows that match the class and hash prefix of any search."""
        filters = (
            f"target = {target} AND startswith({self._head}, {text(prefix)})"
            for target, prefix, *_ in searches
        )
        return self._rows.where(" OR ".join(filters))

    def _buckets(self, rows: DataFrame, length: int) -> list[Row]:
        """Collect row counts grouped and sorted by `target` and hash `prefix` (at most 16^3 per active search)."""
        prefix = expr(f"left({self._head}, {length}) AS prefix")
        return sorted(
            rows.groupBy("target", prefix).agg(expr("count(*) AS size")).collect()
        )
