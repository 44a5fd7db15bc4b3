"""Distributions of exam columns: counts, quartiles, histograms, box plots and densities.

The exact operators start from `value_counts`, a single scan that pre-aggregates equal values before the shuffle.
Operators that take `counts` read it more than once, so pass a checkpointed or stored table.
No operator assumes low cardinality. Broadcast and collected data has a fixed number of rows per
feature and status, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cardiosift.errors import InputError
from cardiosift.functions.sql import double, to_double_array, inline_rows, quoted, text
from cardiosift.functions.values import decode_value
from cardiosift.operators.cleaning import encode_exams
from cardiosift.operators.running import RangeBounds, running_totals
from cardiosift.sources.tables import create_small_df
from cardiosift.study import CARDIAC, Study

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
HISTOGRAM_BINS = 22
CLASS_HISTOGRAM_BINS = 20
# Tukey fences lie this many IQRs beyond Q1 and Q3; a value within the tolerance of a fence is not an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
DENSITY_POINTS = 100
MIN_DENSITY = 1e-12
# At this size the sketch's rank error is about 0.005%; an error of 0.1% is over ten standard deviations away.
SKETCH_SIZE = 16_384

PER_CLASS = ["feature", "status"]
_OUTCOME = "IF(target IN (0, 1), int(target), -1) AS outcome"
_LOW_FENCE = f"q1 - {double(IQR_MULTIPLIER)} * (q3 - q1) - {double(FENCE_TOLERANCE)}"
_HIGH_FENCE = f"q3 + {double(IQR_MULTIPLIER)} * (q3 - q1) + {double(FENCE_TOLERANCE)}"


def value_counts(
    exams: DataFrame, columns: Sequence[str], study: Study = CARDIAC
) -> DataFrame:
    """Count raw exams (`n`) per `feature`, `status` and `value`.

    Missing values and unlabelled exams are counted under null.
    """
    # Grouping on numbers is much faster than on strings, so names are decoded afterwards. Integer-valued doubles
    # collide in Spark's first-level hash table, which the redundant grouping key `spread` prevents.
    counts = (
        encode_exams(exams, study)
        .selectExpr(
            _OUTCOME, f"posexplode({to_double_array(columns)}) AS (place, value)"
        )
        .groupBy("place", "outcome", "value", expr("hash(value) AS spread"))
        .agg(expr("count(*) AS n"))
    )
    status = decode_value("outcome", study.statuses)
    return counts.selectExpr(
        f"{decode_value('place', columns)} AS feature",
        f"{status} AS status",
        "value",
        "n",
    )


def non_missing_counts(
    counts: DataFrame, features: Sequence[str], by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Return counts of `features` per `by` and value, excluding missing values and, if per class, unlabelled exams."""
    filtered = counts.where(col("feature").isin(list(features))).dropna(
        subset=[*by, "value"]
    )
    return (
        filtered
        if "status" in by
        else filtered.groupBy(*by, "value").agg(expr("sum(n) AS n"))
    )


def code_counts(
    counts: DataFrame, features: Sequence[str], by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Count each observed code, including unexpected ones. Fractional values are truncated to integers."""
    codes = counts.withColumn("value", expr("try_cast(value AS int)"))
    filtered = codes.where(col("feature").isin(list(features))).dropna(
        subset=[*by, "value"]
    )
    return filtered.groupBy("feature", col("value").alias("code"), *by[1:]).agg(
        expr("sum(n) AS n")
    )


def summarize(
    counts: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `n`, mean, sample standard deviation, min, max and linearly interpolated quartiles per group."""
    values = non_missing_counts(counts, features, by).withColumn(
        "mass", expr("value * n")
    )
    cumulative = running_totals(
        values, by, ["n", "mass"], RangeBounds.balanced(counts, "value")
    )

    def quantile_expr(q: float) -> str:
        rank = f"({double(q)} * (n_total - 1))"
        lower, upper = (
            f"min(IF(n_through > {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"

    return cumulative.groupBy(*by).agg(
        expr("max(n_total) AS n"),
        expr("max(mass_total / n_total) AS mean"),
        expr(
            "sqrt(try_divide(sum(n * pow(value - mass_total / n_total, 2)), max(n_total) - 1)) AS std"
        ),
        expr("min(value) AS min_value"),
        *(expr(f"{quantile_expr(q)} AS {name}") for name, q in QUARTILES.items()),
        expr("max(value) AS max_value"),
    )


def describe(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the `summarize` statistics rounded to three decimals, including features with no values."""
    names = create_small_df(
        counts.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return names.join(
        broadcast(summarize(counts, features, ["feature"])), "feature", "left"
    ).selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        *(f"bround({name}, 3) AS {name}" for name in SUMMARY_STATS),
    )


def histogram(
    counts: DataFrame,
    features: Sequence[str],
    bins: int,
    by: Sequence[str] = ("feature",),
) -> DataFrame:
    """Count values in equal-width bins from each feature's minimum to its maximum, including empty bins.

    All groups of a feature share the same bin edges. The last bin is closed, and a constant feature has one bin.
    """
    values = non_missing_counts(counts, features, by)
    ranges = values.groupBy("feature").agg(
        expr("min(value) AS low"), expr("max(value) - min(value) AS span")
    )
    bin_counts = ", ".join(
        f"sum(IF(bin = {bin_index}, n, 0))" for bin_index in range(bins)
    )
    binned = (
        values.join(broadcast(ranges), "feature")
        .withColumn(
            "bin",
            expr(
                f"IF(span = 0, 0, int(least(floor({bins} * (value - low) / span), {bins - 1})))"
            ),
        )
        .groupBy(*by, "low", "span")
        .agg(expr(f"array({bin_counts}) AS sizes"))
    )
    return (
        binned.selectExpr("*", "posexplode(sizes) AS (bin, n)")
        .where("bin = 0 OR span > 0")
        .selectExpr(
            *by,
            "bin",
            f"round(low + bin * span / {bins}, 6) AS bin_low",
            f"round(low + (bin + 1) * span / {bins}, 6) AS bin_high",
            "n",
        )
    )


def histogram_from_edges(
    counts: DataFrame,
    edges: Mapping[str, Sequence[float]],
    by: Sequence[str] = ("feature",),
) -> DataFrame:
    """Count values in bins defined by each feature's ascending edges, including empty bins. The last bin is closed.

    Out-of-range values are kept without distorting the regular bins: they go to the underflow bin (-1), which has
    no lower edge, or to the overflow bin after the last one, which has no upper edge.
    """
    if any(
        len(bounds) < 2 or any(low >= high for low, high in pairwise(bounds))
        for bounds in edges.values()
    ):
        raise InputError(
            f"Each feature needs two or more edges in ascending order: {dict(edges)}."
        )
    cases = (
        f"WHEN {text(name)} THEN array({', '.join(map(double, bounds))})"
        for name, bounds in edges.items()
    )
    feature_edges = expr(f"CASE feature {' '.join(cases)} END")
    bin_expr = "size(filter(edges, edge -> edge <= value)) - IF(value = element_at(edges, -1), 2, 1) AS bin"
    return (
        non_missing_counts(counts, list(edges), by)
        .withColumn("edges", feature_edges)
        .groupBy(*by, expr(bin_expr))
        .agg(expr("sum(n) AS n"))
        .groupBy(*by)
        .agg(expr("map_from_entries(collect_list(struct(bin, n))) AS sizes"))
        .withColumn("edges", feature_edges)
        .withColumn("bin", expr("explode(sequence(-1, size(edges) - 1))"))
        .selectExpr(
            *by,
            "bin",
            "get(edges, bin) AS bin_low",
            "get(edges, bin + 1) AS bin_high",
            "coalesce(sizes[bin], 0) AS n",
        )
    )


def box_stats(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Return quartiles, whiskers (min and max within the fences) and outlier count for each per-class `summary` row."""
    quartiles = summary.select(*PER_CLASS, *QUARTILES)
    return (
        counts.where("value IS NOT NULL")
        .join(broadcast(quartiles), PER_CLASS)
        .withColumn("is_inside", expr(f"value BETWEEN {_LOW_FENCE} AND {_HIGH_FENCE}"))
        .groupBy(*PER_CLASS)
        .agg(
            expr("sum(n) AS n"),
            *(expr(f"max({name}) AS {name}") for name in QUARTILES),
            expr("min(IF(is_inside, value, NULL)) AS whisker_low"),
            expr("max(IF(is_inside, value, NULL)) AS whisker_high"),
            expr("sum(IF(is_inside, 0, n)) AS outliers"),
        )
    )


def box_outliers(
    exams: DataFrame, summary: DataFrame, study: Study = CARDIAC
) -> DataFrame:
    """Return each raw exam measurement outside its class's fences, with `side` set to 'low' or 'high'."""
    rows = summary.selectExpr(*PER_CLASS, _LOW_FENCE, _HIGH_FENCE).collect()
    fences = {(feature, status): bounds for feature, status, *bounds in rows}

    def side_expr(name: str) -> str:
        cases = []
        for target, status in enumerate(study.statuses):
            low, high = map(double, fences.get((name, status), (None, None)))
            cases.append(
                f"WHEN target = {target} AND {quoted(name)} < {low} THEN 'low'"
            )
            cases.append(
                f"WHEN target = {target} AND {quoted(name)} > {high} THEN 'high'"
            )
        return f"CASE {' '.join(cases)} END"

    status = decode_value("target", study.statuses)
    measurement_rows = (
        {
            "feature": text(name),
            "status": status,
            "value": f"double({quoted(name)})",
            "side": side_expr(name),
        }
        for name in study.measurements
    )
    has_outlier = " OR ".join(
        f"{side_expr(name)} IS NOT NULL" for name in study.measurements
    )
    outlier_exams = encode_exams(exams, study).where(has_outlier)
    return outlier_exams.selectExpr("row_id", inline_rows(measurement_rows)).where(
        "side IS NOT NULL"
    )


def density(
    counts: DataFrame, summary: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant group in a per-class `summary`.

    The bandwidth follows Scott's rule of thumb, with a floor of 1% of the range so that a zero IQR
    still produces a curve. The grid extends two bandwidths beyond the minimum and maximum.
    """
    scott_bandwidth = "1.059D * least(std, (q3 - q1) / 1.349D) * pow(n, -0.2D)"
    grids = (
        summary.where("max_value > min_value")
        .withColumn(
            "bandwidth",
            expr(f"greatest({scott_bandwidth}, (max_value - min_value) / 100)"),
        )
        .withColumn("grid_no", expr(f"explode(sequence(0, {num_points - 1}))"))
        .selectExpr(
            *PER_CLASS,
            "grid_no",
            "bandwidth",
            f"min_value - 2 * bandwidth + grid_no * (max_value - min_value + 4 * bandwidth) / {num_points - 1} AS x",
        )
    )
    kde_expr = "sum(n * exp(-0.5D * pow((x - value) / bandwidth, 2))) / (sum(n) * bandwidth * sqrt(2 * pi()))"
    return (
        counts.where("value IS NOT NULL")
        .join(broadcast(grids), PER_CLASS)
        .groupBy(*PER_CLASS, "grid_no", "bandwidth", "x")
        .agg(expr(f"IF({kde_expr} < {double(MIN_DENSITY)}, 0D, {kde_expr}) AS density"))
    )


def approx_quartiles(exams: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Estimate the quartiles of each measurement, per class and for status 'all', in one scan with bounded memory.

    Each value is added to one KLL sketch (Karnin, Lang and Liberty, 2016); per-class sketches are merged for 'all'.
    """

    def sketch_aggs(name: str) -> dict[str, str]:
        value = f"double({quoted(name)})"
        min_max = {"min_value": f"min({value})", "max_value": f"max({value})"}
        sketch = f"kll_sketch_agg_double({value}, {SKETCH_SIZE})"
        return {
            "feature": text(name),
            "n": f"count({value})",
            **min_max,
            "sketch": sketch,
        }

    quartiles = (
        f"kll_sketch_get_quantile_double(sketch, {q}D) AS {name}"
        for name, q in QUARTILES.items()
    )
    return (
        encode_exams(exams, study)
        .groupBy(expr(_OUTCOME))
        .agg(expr(inline_rows(map(sketch_aggs, study.measurements))))
        .withColumn(
            "status",
            expr(f"explode(array('all', {decode_value('outcome', study.statuses)}))"),
        )
        .where("status IS NOT NULL AND n > 0")
        .groupBy(*PER_CLASS)
        .agg(
            expr("sum(n) AS n"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
            expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr(*PER_CLASS, "n", "min_value", *quartiles, "max_value")
    )
