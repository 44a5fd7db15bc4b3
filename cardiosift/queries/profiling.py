"""Queries that profile the raw exams. All rows are counted, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardiosift.operators import bands, correlation, distributions, profiling
from cardiosift.operators.cleaning import encode_exams
from cardiosift.operators.distributions import (
    CLASS_HISTOGRAM_BINS,
    HISTOGRAM_BINS,
    PER_CLASS,
)
from cardiosift.plans import reports
from cardiosift.sources.scratch import checkpoint, create_scratch_dir
from cardiosift.sources.tables import read_table
from cardiosift.study import CARDIAC


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overview report, and return its KPIs, class balance and descriptive statistics."""
    dictionary_df = read_table(spark, data_dir, "feature_dictionary")
    report = reports.publish_overview(
        _read_exams(spark, data_dir),
        dictionary_df,
        create_scratch_dir(spark, "overview"),
    )
    return reports.overview_figures(report)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data for all exploration charts, and return it as one long-format table."""
    report = reports.publish_exploration(
        _read_exams(spark, data_dir), create_scratch_dir(spark, "exploration")
    )
    return reports.exploration_figures(report)


def dataset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, feature count and class balance of the full dataset."""
    return profiling.summary_kpis(_count_values(spark, data_dir, ["target"]))


def site_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and class balance for each source site."""
    return profiling.kpis(_read_exams(spark, data_dir), ["site_id"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each target value, sorted by descending count."""
    distribution_df = profiling.class_distribution(
        _count_values(spark, data_dir, ["target"])
    )
    return distribution_df.orderBy(["n", "target"], ascending=[False, True])


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary with short labels and each feature's missing and distinct value counts."""
    dictionary_df = read_table(spark, data_dir, "feature_dictionary")
    return profiling.feature_catalog(
        dictionary_df, _count_values(spark, data_dir, CARDIAC.names)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each numeric column."""
    columns = CARDIAC.numeric_columns
    return distributions.describe(
        checkpoint(_count_values(spark, data_dir, columns)), columns
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's quartiles, overall and per class, in a single scan with bounded rank error."""
    return distributions.approx_quartiles(_read_exams(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten exams in insertion order."""
    return profiling.preview(_read_exams(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exam's category codes to display labels from the data dictionary."""
    return profiling.decode_labels(
        _read_exams(spark, data_dir), read_table(spark, data_dir, "feature_dictionary")
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measurement with 22 equal-width bins."""
    features = CARDIAC.measurements
    return distributions.histogram(
        checkpoint(_count_values(spark, data_dir, features)), features, HISTOGRAM_BINS
    )


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of age and maximum heart rate, using the same 20 bins for both classes."""
    features = CARDIAC.compared_measurements
    counts_df = checkpoint(_count_values(spark, data_dir, features))
    return distributions.histogram(counts_df, features, CLASS_HISTOGRAM_BINS, PER_CLASS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical feature."""
    return distributions.code_counts(
        _count_values(spark, data_dir, CARDIAC.codes), CARDIAC.codes
    )


def crosstab_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class value counts for sex and for chest pain type."""
    features = CARDIAC.compared_codes
    return distributions.code_counts(
        _count_values(spark, data_dir, features), features, PER_CLASS
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams by age, maximum heart rate and class for a scatter plot."""
    return profiling.scatter_points(_read_exams(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each measurement and class."""
    return distributions.box_stats(*_class_summary(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements that fall outside the box plot whiskers for their class."""
    _, summary_df = _class_summary(spark, data_dir)
    return distributions.box_outliers(_read_exams(spark, data_dir), summary_df)


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each measurement per class, for violin plots."""
    return distributions.density(*_class_summary(spark, data_dir))


def outcome_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and disease rate per measurement bin. Fixed bin edges keep results comparable across loads."""
    return bands.outcome_by_band(_read_exams(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of all features and the target."""
    return correlation.correlation_matrix(
        encode_exams(_read_exams(spark, data_dir)), CARDIAC.record
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation with the target."""
    return correlation.target_correlation(
        encode_exams(_read_exams(spark, data_dir)), CARDIAC.names
    ).drop("n")


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams")


def _count_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return distributions.value_counts(_read_exams(spark, data_dir), columns)


def _class_summary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    counts_df = checkpoint(_count_values(spark, data_dir, CARDIAC.measurements))
    return counts_df, distributions.summarize(
        counts_df, CARDIAC.measurements, PER_CLASS
    )
