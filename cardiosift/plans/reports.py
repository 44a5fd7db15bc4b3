"""Overview and exploration reports on raw exams. Both count every row, including duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cardiosift.concurrency import run_concurrently
from cardiosift.functions.sql import inline_rows, text
from cardiosift.operators import correlation, distributions, profiling
from cardiosift.operators.cleaning import encode_exams
from cardiosift.operators.distributions import (
    CLASS_HISTOGRAM_BINS,
    SUMMARY_STATS,
    HISTOGRAM_BINS,
    PER_CLASS,
)
from cardiosift.sources.scratch import checkpoint
from cardiosift.sources.store import Edition, SnapshotStore
from cardiosift.sources.tables import require_columns
from cardiosift.study import CARDIAC, Study


def publish_overview(
    exams_df: DataFrame, dictionary_df: DataFrame, out: str, study: Study = CARDIAC
) -> Edition:
    """Publish `kpi`, `class_balance`, `describe`, `feature_catalog` and `preview_rows`."""
    require_columns(exams_df, study, "row_id", "target")
    counts_df = checkpoint(distributions.value_counts(exams_df, study.record, study))
    draft = SnapshotStore(exams_df.sparkSession, out).draft()
    draft.write_all(
        kpi=profiling.summary_kpis(counts_df, study),
        class_balance=profiling.class_distribution(counts_df),
        describe=distributions.describe(counts_df, study.numeric_columns),
        feature_catalog=profiling.feature_catalog(dictionary_df, counts_df, study),
        preview_rows=profiling.preview(exams_df, study),
    )
    return draft.publish()


def overview_figures(report: Edition) -> DataFrame:
    """Return the overview statistics in long format, with one `value` per `section`, `item` and `statistic`."""

    def unpivot_section(
        name: str, table: str, item: str, statistics: dict[str, str]
    ) -> DataFrame:
        values = (
            {"statistic": text(label), "value": f"double({column})"}
            for label, column in statistics.items()
        )
        return report.read(table).selectExpr(
            f"{text(name)} AS section", f"string({item}) AS item", inline_rows(values)
        )

    kpi_cols = {
        "rows": "n",
        **{
            name: name
            for name in ("features", "positives", "negatives", "positive_pct")
        },
    }
    return (
        unpivot_section("kpi", "kpi", "'all'", kpi_cols)
        .union(
            unpivot_section(
                "class", "class_balance", "target", {"count": "n", "share": "share"}
            )
        )
        .union(
            unpivot_section(
                "describe",
                "describe",
                "feature",
                {name: name for name in ("n", *SUMMARY_STATS)},
            )
        )
    )


def publish_exploration(
    exams_df: DataFrame, out: str, study: Study = CARDIAC
) -> Edition:
    """Publish one table per chart. Value counts are computed once and reused for all distributions."""
    require_columns(exams_df, study, "row_id", "target")
    draft = SnapshotStore(exams_df.sparkSession, out).draft()

    def write_distributions() -> None:
        counts_df = checkpoint(distributions.value_counts(exams_df, study.names, study))
        summary_df = checkpoint(
            distributions.summarize(counts_df, study.measurements, PER_CLASS)
        )
        compared_cols = study.compared_measurements
        draft.write_all(
            histogram=distributions.histogram(
                counts_df, study.measurements, HISTOGRAM_BINS
            ),
            histogram_by_class=distributions.histogram(
                counts_df, compared_cols, CLASS_HISTOGRAM_BINS, PER_CLASS
            ),
            category_counts=distributions.code_counts(counts_df, study.codes),
            crosstab_by_class=distributions.code_counts(
                counts_df, study.compared_codes, PER_CLASS
            ),
            box_stats=distributions.box_stats(counts_df, summary_df),
            box_outliers=distributions.box_outliers(exams_df, summary_df, study),
            density_by_class=distributions.density(counts_df, summary_df),
        )

    def write_correlations() -> None:
        corr_df = correlation.correlation_matrix(
            encode_exams(exams_df, study), study.record
        )
        draft.write(
            "target_correlation",
            correlation.rank_target_correlations(
                draft.write("correlation_matrix", corr_df)
            ).drop("n"),
        )

    def write_scatter_points() -> None:
        draft.write("scatter_points", profiling.scatter_points(exams_df, study))

    run_concurrently(
        exams_df.sparkSession,
        [write_distributions, write_correlations, write_scatter_points],
    )
    return draft.publish()


def exploration_figures(report: Edition) -> DataFrame:
    """Return the chart data in long format, with one `value` per `chart`, `feature`, `status` and `item`."""

    def unpivot_chart(
        name: str, items: dict[str, str], feature: str = "feature"
    ) -> DataFrame:
        df = report.read(name)
        status = "status" if "status" in df.columns else "'all'"
        values = (
            {"item": f"string({item})", "value": f"double({value})"}
            for item, value in items.items()
        )
        key_exprs = (
            f"{text(name)} AS chart",
            f"{feature} AS feature",
            f"{status} AS status",
        )
        return df.selectExpr(*key_exprs, inline_rows(values))

    box_cols = ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    chart_dfs = [
        unpivot_chart("histogram", {"bin": "n"}),
        unpivot_chart("histogram_by_class", {"bin": "n"}),
        unpivot_chart("category_counts", {"code": "n"}),
        unpivot_chart("crosstab_by_class", {"code": "n"}),
        unpivot_chart("correlation_matrix", {"feature_y": "r"}, feature="feature_x"),
        unpivot_chart("box_stats", {text(column): column for column in box_cols}),
        unpivot_chart("density_by_class", {"grid_no": "density"}),
    ]
    return reduce(DataFrame.union, chart_dfs)
