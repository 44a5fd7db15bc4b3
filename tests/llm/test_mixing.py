"""Tests for Poisson resampling: the inverse CDF, the resulting source proportions, and JVM-only execution."""

import math
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, spark_partition_id

from cardiosift import InputError
from cardiosift.llm import mixing
from cardiosift.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from cardiosift.operators import joins
from tests.compare import assert_same_rows, physical_plan
from tests.llm.made_up import documents


def quantile(probability, mean):
    cdf = accumulate(
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
    )
    return next(
        k for k, cumulative_prob in enumerate(cdf) if cumulative_prob >= probability
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed documents: one source has 90% of the rows, and another source is null."""
    source_expr = (
        "CASE WHEN id % 10 > 0 THEN 'hot' WHEN id % 20 = 0 THEN 'rare' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 1 + id % 7) AS text", source_expr
    )


def test_poisson_quantile_matches_reference_even_when_leading_terms_underflow(spark):
    cases = [
        (u, mean)
        for u in (1e-12, 0.01, 0.3678, 0.368, 0.5, 0.999999)
        for mean in (1e-9, 0.2, 1.0, 7.5, 2000.0)
    ]
    result_df = spark.createDataFrame(cases, ["u", "mean"]).withColumn(
        "k", poisson_quantile(col("u"), col("mean"))
    )
    assert_same_rows(result_df, [(*case, quantile(*case)) for case in cases])


def test_computes_sampling_rates_from_weights_or_temperature(spark):
    df = documents(
        spark, ["x" * 90, "x" * 10, None, ""], source=["a", None, "a", "empty"]
    )
    weighted_rates = compute_sampling_rates(
        df, {"a": 1, None: 3, "empty": 5, "absent": 9}, epochs=2
    )
    assert_same_rows(
        weighted_rates,
        [
            ("a", 90.0, 0.25, 50 / 90),
            (None, 10.0, 0.75, 15.0),
            ("empty", 0.0, 0.0, 0.0),
        ],
    )
    temperature_rates = compute_sampling_rates(df)
    assert_same_rows(
        temperature_rates,
        [("a", 90.0, 0.75, 75 / 90), (None, 10.0, 0.25, 2.5), ("empty", 0.0, 0.0, 0.0)],
    )
    assert mix_sources(df, compute_sampling_rates(df, {})).isEmpty()
    with pytest.raises(InputError, match="not negative"):
        compute_sampling_rates(df, {"a": -1})


def test_mixture_matches_weights_with_poisson_counts_in_shuffled_order(docs, capsys):
    mixed_df = mix_sources(
        docs,
        compute_sampling_rates(docs, {"hot": 0.5, "rare": 0.2, None: 0.3}, size="1"),
    )
    assert not any(
        keyword in physical_plan(mixed_df, capsys)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    mixed_pdf = mixed_df.fillna({"source": "null"}).toPandas()
    for subset in (mixed_pdf, mixed_pdf[:4000], mixed_pdf[-4000:]):
        proportions = subset.source.value_counts(normalize=True).to_dict()
        assert proportions == pytest.approx(
            {"hot": 0.5, "rare": 0.2, "null": 0.3}, abs=0.025
        )
    assert (
        mixed_pdf.shuffle_key.is_monotonic_increasing
        and not mixed_pdf.duplicated(["doc_id", "copy_no"]).any()
    )
    assert (mixed_pdf.doc_id.diff() == 0).mean() < 0.001
    copy_counts = mixed_pdf.doc_id.value_counts().reindex(
        range(0, 20_000, 20), fill_value=0
    )
    assert (copy_counts.mean(), copy_counts.var()) == pytest.approx((4, 4), rel=0.1)


def test_mixture_depends_on_seed_but_not_partitioning_or_join_strategy(
    docs, monkeypatch
):
    rates = compute_sampling_rates(docs)
    baseline = mix_sources(docs, rates).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        mix_sources(docs.repartition(7), rates).toArrow()
        == baseline
        != mix_sources(docs, rates, seed=1).toArrow()
    )


@pytest.mark.parametrize(
    ("doc_id", "text"), [("-1", "string(id)"), ("-1", "'same'"), ("NULL", "NULL")]
)
def test_hot_key_rows_are_sampled_independently_and_partitioned_evenly(
    spark, monkeypatch, doc_id, text
):
    monkeypatch.setattr(mixing, "REPEATS_PER_RUN", 700)
    skewed_df = spark.range(18_000).selectExpr(
        f"if(id % 3 = 0, {doc_id}, id) AS doc_id",
        f"if(id % 3 = 0, {text}, 'other') AS text",
        "if(id % 3 = 0, 'crowd', 'rest') AS source",
    )
    rates = compute_sampling_rates(skewed_df, {"crowd": 1, "rest": 1}, size="1")
    mixed_pdf = (
        mix_sources(skewed_df, rates)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    partition_counts = mixed_pdf[mixed_pdf.source == "crowd"].task.value_counts()
    assert partition_counts.sum() == pytest.approx(9000, rel=0.04)
    assert (
        len(partition_counts) == mixed_pdf.task.nunique() > 1
        and partition_counts.max() < 1.15 * partition_counts.min()
    )
    assert mixed_pdf.shuffle_key.is_unique

    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    assert (
        mix_sources(skewed_df.repartition(7), rates)
        .toPandas()
        .equals(mixed_pdf.drop(columns="task"))
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_samples_every_duplicate_row_regardless_of_other_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(mixing, "REPEATS_PER_RUN", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    duplicates_df = spark.range(13).selectExpr(
        "1 AS doc_id", "'x' AS text", "'web' AS source", "map('tag', id < 9) AS tags"
    )
    # The sampling rate is high enough that every row is sampled at least once.
    first_copies_df = mix_sources(
        duplicates_df, compute_sampling_rates(duplicates_df, epochs=50)
    ).where("copy_no = 1")
    assert_same_rows(
        first_copies_df.groupBy(col("tags")["tag"]).count(), [(True, 9), (False, 4)]
    )
