"""Data quality audits for the training data: rows dropped by cleaning, leakage from duplicates, and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiosift.functions.ratios import ratio
from cardiosift.functions.sql import double, to_double_array, inline_rows, quoted, text
from cardiosift.functions.values import decode_value
from cardiosift.operators.cleaning import dedup_records, drop_incomplete, is_complete
from cardiosift.operators.running import RangeBounds, running_totals
from cardiosift.operators.splitting import Split
from cardiosift.sources.scratch import checkpoint
from cardiosift.study import CARDIAC, Study

# 2^14 registers give a standard error under 1%, using at most 16 KiB per sketch.
SKETCH_BITS = 14


def cleaning_funnel(exams_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Count incomplete, duplicate and retained exams per site. Duplicates are detected across all sites."""
    raw_df = exams_df.selectExpr(
        "site_id",
        "1 AS raw",
        f"IF({is_complete(exams_df, study)}, 1, 0) AS complete",
        "0 AS kept",
    )
    first_site = expr("min_by(site_id, row_id) AS site_id")
    deduped_df = dedup_records(
        drop_incomplete(exams_df, study), study, also=[first_site]
    )
    return (
        raw_df.unionByName(
            deduped_df.selectExpr("site_id", "0 AS raw", "0 AS complete", "1 AS kept")
        )
        .groupBy("site_id")
        .agg(
            expr("sum(raw) AS raw_rows"),
            expr("sum(raw) - sum(complete) AS incomplete_rows"),
            expr("sum(complete) - sum(kept) AS repeated_rows"),
            expr("sum(kept) AS kept_rows"),
            expr("100 * (sum(complete) - sum(kept)) / sum(raw) AS repeated_pct"),
        )
    )


def find_label_conflicts(complete_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Return feature vectors that occur with both labels, with their lowest `row_id` and exam count per label.

    Cleaning retains both records, and no model can classify both correctly.
    """
    return (
        complete_df.groupBy(*map(quoted, study.names))
        .agg(
            expr("min(row_id) AS row_id"),
            expr("count_if(target = 1) AS positives"),
            expr("count_if(target = 0) AS negatives"),
        )
        .where("positives > 0 AND negatives > 0")
        .selectExpr("row_id", "* EXCEPT (row_id)")
    )


def measure_leakage(split: Split, study: Study = CARDIAC) -> DataFrame:
    """Count the rows in each holdout set that also appear in the training set.

    Duplicates are counted per record and split, which avoids a many-to-many join.
    """
    record_counts_df = split.rows.groupBy(*map(quoted, study.record)).agg(
        *(expr(f"count_if(split = {text(name)}) AS in_{name}") for name in split.sizes)
    )
    holdouts = (
        {
            "split": text(name),
            "n": f"coalesce(sum(in_{name}), 0)",
            "leaked": f"coalesce(sum(in_{name}) FILTER (WHERE in_train > 0), 0)",
        }
        for name in split.sizes
        if name != "train"
    )
    return record_counts_df.selectExpr(inline_rows(holdouts)).selectExpr(
        "*", f"{ratio('100 * leaked', 'n')} AS leaked_pct"
    )


def approx_distinct_records(exams_df: DataFrame, study: Study = CARDIAC) -> DataFrame:
    """Count complete exams and estimate their distinct records, per site ('site') and overall ('all').

    A single scan builds one HyperLogLog sketch per site. The sketches are merged for the overall estimate.
    """
    record_hash = f"xxhash64({', '.join(map(quoted, study.record))})"
    site_sketches_df = (
        drop_incomplete(exams_df, study)
        .groupBy("site_id")
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg({record_hash}, {SKETCH_BITS}) AS sketch"),
        )
    )
    scopes = inline_rows(
        [
            {"scope": "'site'", "site_id": "site_id"},
            {"scope": "'all'", "site_id": "NULL"},
        ]
    )
    # Ensure the overall row exists even when there are no complete exams.
    zero_total_df = exams_df.sparkSession.sql("SELECT 'all' AS scope, 0L AS n")
    return (
        site_sketches_df.selectExpr(scopes, "n", "sketch")
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("scope", "site_id")
        .agg(
            expr("sum(n) AS complete_rows"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch, true)), sum(n)) AS distinct_records"
            ),
        )
    )


def check_training_ranges(
    train_df: DataFrame, requests_df: DataFrame, study: Study = CARDIAC
) -> DataFrame:
    """Report each measurement's clamp range and training min/max, and count the requests outside each range."""
    min_max_exprs = (
        {
            "feature": text(name),
            "low": f"double(min({quoted(name)}))",
            "high": f"double(max({quoted(name)}))",
        }
        for name in study.measurements
    )
    train_ranges = {
        row.feature: (row.low, row.high)
        for row in train_df.selectExpr(inline_rows(min_max_exprs)).collect()
    }

    def build_range_exprs(name: str) -> dict[str, str]:
        value = quoted(name)
        clamp_low, clamp_high, train_min, train_max = map(
            double, (*study.clamp_ranges[name], *train_ranges[name])
        )
        return {
            "feature": text(name),
            "clamp_low": clamp_low,
            "clamp_high": clamp_high,
            "train_min": train_min,
            "train_max": train_max,
            "n_forms": f"count({value})",
            "below_clamp": f"count_if({value} < {clamp_low})",
            "above_clamp": f"count_if({value} > {clamp_high})",
            "below_train": f"count_if({value} < {train_min})",
            "above_train": f"count_if({value} > {train_max})",
        }

    return requests_df.selectExpr(
        inline_rows(map(build_range_exprs, study.measurements))
    )


def compute_feature_drift(
    train_df: DataFrame, inputs_df: DataFrame, study: Study = CARDIAC
) -> DataFrame:
    """Measure per-feature drift between the training data and the model inputs.

    `distance` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two empirical
    CDFs, from 0 (identical distributions) to 1. It is null if either dataset has no values for the feature.
    """
    unpivot_expr = f"posexplode({to_double_array(study.names)}) AS (place, value)"
    counts_df = checkpoint(
        train_df.selectExpr(unpivot_expr, "true AS is_train")
        .union(inputs_df.selectExpr(unpivot_expr, "false AS is_train"))
        .where("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(
            expr("count_if(is_train) AS train"), expr("count_if(NOT is_train) AS forms")
        )
    )
    cdf_diff = f"abs({ratio('train_through', 'train_total')} - {ratio('forms_through', 'forms_total')})"
    return (
        running_totals(
            counts_df,
            ["place"],
            ["train", "forms"],
            RangeBounds.balanced(counts_df, "value"),
        )
        .groupBy(expr(f"{decode_value('place', study.names)} AS feature"))
        .agg(
            expr("sum(train) AS n_train"),
            expr("sum(forms) AS n_forms"),
            expr(f"{ratio('sum(train * value)', 'sum(train)')} AS train_mean"),
            expr(f"{ratio('sum(forms * value)', 'sum(forms)')} AS form_mean"),
            expr(f"max({cdf_diff}) AS distance"),
        )
    )
