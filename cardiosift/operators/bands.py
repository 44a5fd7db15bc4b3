"""Outcome counts by feature band. Fixed bin edges are unaffected by outliers and keep loads comparable."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardiosift.errors import InputError
from cardiosift.functions.ratios import ratio
from cardiosift.functions.sql import double, quoted
from cardiosift.operators.cleaning import encode_exams
from cardiosift.sources.tables import create_small_df
from cardiosift.study import CARDIAC, Study

_COUNTS = {
    "n": "count(*)",
    "positives": "count_if(target = 1)",
    "negatives": "count_if(target = 0)",
}


def outcome_by_band(
    exams_df: DataFrame,
    edges: Mapping[str, Sequence[float]] | None = None,
    study: Study = CARDIAC,
) -> DataFrame:
    """Bin raw exams and return the edges, `n`, `positives`, `negatives` and `positive_pct` per `feature` and `band`.

    `edges` defaults to the study's. They must be finite and strictly ascending, but may be unevenly spaced. A value's
    band is the number of edges at or below it, so the first and last bands are open-ended. Empty bands are included.
    A missing value is excluded for that feature only, and `positive_pct` is null for bands with no labelled exams.

    Values are binned and counted in one scan, so each task's shuffle output and the broadcast have at most one
    row per band.
    """
    edges = {
        name: list(map(float, cuts))
        for name, cuts in (study.band_edges if edges is None else edges).items()
    }
    if not edges or not set(edges) <= set(study.names):
        raise InputError(
            f"Give edges for some of the features {study.names}, not for {list(edges)}."
        )
    if not all(
        low < high
        for cuts in edges.values()
        for low, high in pairwise([-math.inf, *cuts, math.inf])
    ):
        raise InputError(f"Edges must be finite and strictly ascending: {edges}.")

    band_exprs = (
        f"IF({quoted(name)} IS NULL, NULL, {_band_index(quoted(name), cuts)})"
        for name, cuts in edges.items()
    )
    counts_df = (
        encode_exams(exams_df, study)
        .selectExpr(
            "target", f"posexplode(array({', '.join(band_exprs)})) AS (place, band)"
        )
        .groupBy("place", "band")
        .agg(*(expr(f"{count_expr} AS {name}") for name, count_expr in _COUNTS.items()))
    )
    bands = [
        {
            "place": feature_idx,
            "feature": name,
            "band": band,
            "band_low": low,
            "band_high": high,
        }
        for feature_idx, (name, cuts) in enumerate(edges.items())
        for band, (low, high) in enumerate(pairwise([None, *cuts, None]))
    ]
    positive_pct = (
        f"{ratio('100 * positives', 'positives + negatives')} AS positive_pct"
    )
    return (
        create_small_df(
            exams_df.sparkSession,
            bands,
            "place int, feature string, band int, band_low double, band_high double",
        )
        .join(broadcast(counts_df), ["place", "band"], "left")
        .fillna(0, list(_COUNTS))
        .selectExpr("feature", "band", "band_low", "band_high", *_COUNTS, positive_pct)
    )


def _band_index(value: str, edges: Sequence[float], offset: int = 0) -> str:
    """Build a SQL expression that uses binary search to count the edges at or below `value`."""
    if not edges:
        return str(offset)
    mid = len(edges) // 2
    lower = _band_index(value, edges[:mid], offset)
    upper = _band_index(value, edges[mid + 1 :], offset + mid + 1)
    return f"IF({value} < {double(edges[mid])}, {lower}, {upper})"
