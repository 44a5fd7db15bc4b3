"""Data profiling for raw exams: KPIs, the data dictionary, a preview and display labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, get, lit

from cardiosift.functions.ratios import ratio
from cardiosift.functions.sql import quoted
from cardiosift.functions.values import missing_as_null, decode_value
from cardiosift.operators.cleaning import encode_exams
from cardiosift.operators.distributions import code_counts
from cardiosift.sources.tables import require_columns
from cardiosift.study import CARDIAC, Study

PREVIEW_ROWS = 10


def kpis(exams: DataFrame, by: Sequence[str] = (), weight: str = "1L") -> DataFrame:
    """Compute exam counts and class balance per group, counting each row as `weight` exams. Supports streaming."""

    def count_expr(condition: str) -> str:
        return f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0)"

    return exams.groupBy(*by).agg(
        expr(f"{count_expr('true')} AS n"),
        expr(f"{count_expr('target = 1')} AS positives"),
        expr(f"{count_expr('target = 0')} AS negatives"),
        expr(f"{count_expr('true')} - {count_expr('target IN (0, 1)')} AS unlabelled"),
        expr(
            f"{ratio('100 * ' + count_expr('target = 1'), count_expr('target IN (0, 1)'))} AS positive_pct"
        ),
    )


def summary_kpis(counts: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Return one row with the overall `kpis` and the number of `features`, from value counts that include `target`."""
    targets = counts.where("feature = 'target'").selectExpr(
        "value AS target", "n AS exams"
    )
    return kpis(targets, weight="exams").withColumn(
        "features", lit(len(study.features))
    )


def class_distribution(counts: DataFrame) -> DataFrame:
    """Return the count and share of each target value, valid or not, from value counts that include `target`."""
    classes = code_counts(counts, ["target"])
    total = classes.groupBy("feature").agg(expr("sum(n) AS total"))
    return classes.join(broadcast(total), "feature").selectExpr(
        "code AS target", "n", "n / total AS share"
    )


def feature_catalog(
    dictionary: DataFrame, counts: DataFrame, study: Study = CARDIAC
) -> DataFrame:
    """Return each study feature's data dictionary entry, with a short label and missing and distinct value counts."""
    feature_stats = counts.groupBy("feature").agg(
        expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
        expr("count(DISTINCT value) AS n_distinct"),
    )
    return (
        dictionary.where(col("feature").isin(study.names))
        .join(broadcast(feature_stats), "feature", "left")
        .selectExpr(
            "feature",
            "feature_no",
            "description",
            "trim(substring_index(description, '(', 1)) AS short_label",
            "coalesce(n_missing, 0) AS n_missing",
            "coalesce(n_distinct, 0) AS n_distinct",
        )
    )


def preview(
    exams: DataFrame, study: Study = CARDIAC, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first raw exams by `row_id`, decoding any string features that arrive already encoded."""
    require_columns(exams, study, "row_id", "target")
    dtypes = dict(exams.dtypes)
    labels = {
        f.name: f.exam_texts
        for f in study.features
        if f.exam_texts and dtypes[f.name] != "string"
    }

    def display_expr(name: str) -> str:
        return (
            decode_value(quoted(name), labels[name])
            if name in labels
            else missing_as_null(quoted(name), dtypes[name])
        )

    column_exprs = (f"{display_expr(name)} AS {quoted(name)}" for name in study.record)
    return exams.selectExpr("row_id", *column_exprs).orderBy("row_id").limit(num_rows)


def decode_labels(
    exams: DataFrame, dictionary: DataFrame, study: Study = CARDIAC
) -> DataFrame:
    """Return `row_id` and the display label of each code and the target, or null if the dictionary has none."""
    encoded_cols = [*study.codes, "target"]
    entries = dictionary.where(col("feature").isin(encoded_cols)).select(
        "feature", "code_labels"
    )
    labels = dict(entries.head(len(encoded_cols)))

    def lookup_label(name: str):
        label_array = lit(labels.get(name)).cast("array<string>")
        return get(label_array, expr(f"try_cast({quoted(name)} AS int)")).alias(
            f"{name}_label"
        )

    return encode_exams(exams, study).select("row_id", *map(lookup_label, encoded_cols))


def scatter_points(exams: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Count exams (`n`) per `status` and distinct pair of values of the two compared measurements."""
    axes = [quoted(name) for name in study.compared_measurements]
    points = encode_exams(exams, study).selectExpr(
        *axes, f"{decode_value('target', study.statuses)} AS status"
    )
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in [*axes, "status"])
    return points.where(is_complete).groupBy(*axes, "status").agg(expr("count(*) AS n"))
