"""Mix sources to target weights with Poisson resampling, in pure Spark SQL.

A source with total size `S` and target share `w` of a mixture of size `T` is sampled at the rate `w T / S`. Each
document's number of copies is drawn from a Poisson distribution with that mean, by inverse transform sampling on a
hash of its id. Sampling needs no random state, so a retried task produces the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    isnull,
    lit,
    log,
    map_from_arrays,
    md5,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cardiosift.errors import InputError
from cardiosift.operators.joins import broadcast_ids_if_small, join_lookup
from cardiosift.sources.scratch import materialize

# Duplicates of a single row are distributed across tasks in chunks of this size.
REPEATS_PER_RUN = 10_000


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
) -> DataFrame:
    """Return one row per `source` with its `size`, its `target_share` of the mixture and the required sampling `rate`.

    `weights` gives the relative weight of each source; unlisted sources get 0. By default, a source's weight is its
    size to the power 1 / `temperature`, which upsamples small sources. The mixture is `epochs` times the size of the
    corpus. `size` is the SQL expression for a document's size; use `1` to mix by document count.

    A null source is treated like any other. Null and negative sizes count as 0. Sources that are missing or have
    size 0 get no share, and the remaining weights are renormalized.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise InputError(
            "The temperature must be positive, and weights and epochs finite and not negative."
        )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sizes = docs.groupBy("source").agg(
        expr(f"sum(greatest(double({size}), 0)) AS size")
    )
    sources = materialize(
        sizes.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = (
        total or 0.0 for total in sources.agg(F.sum("size"), F.sum("weight")).first()
    )
    share = coalesce(try_divide("weight", lit(total_weight)), lit(0.0))
    rate = coalesce(try_divide(share * epochs * total_size, col("size")), lit(0.0))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson count with its source's `rate` as the mean, then shuffle all copies.

    Adds `rate`, the document's number of `copies`, a 1-based `copy_no`, and the `shuffle_key` the result is sorted by.
    A document is dropped if it draws 0 copies or its source is missing from `rates`. The draw depends on `seed` and
    `doc_id`. Rows with the same id, including null, are sampled independently, even if they are exact duplicates.
    """
    added_cols = ("rate", "copies", "copy_no", "shuffle_key")
    # A fixed-width digest bounds the broadcast size, and coalescing it makes the join key null-safe.
    source_key = coalesce(md5(col("source").cast("string")), lit("")).alias(
        "source_key"
    )
    draw = xxhash64(lit(seed), "doc_id")
    keyed = docs.drop(*added_cols).select(
        struct("*").alias("document"), source_key, draw.alias("draw")
    )
    positive_rates = rates.select(source_key, "rate").where("rate > 0")
    with_rates = join_lookup(
        _redraw_duplicates(keyed), positive_rates, ["source_key"], spread_by="draw"
    )

    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(uniform, col("rate"))
    )
    copies = with_counts.withColumn(
        "copy_no", expr("explode(if(copies > 0, sequence(1, copies), array()))")
    )
    mixture = copies.withColumn("shuffle_key", xxhash64("draw", "copy_no")).select(
        "document.*", *added_cols
    )
    # The keys are uniform, so equal-width ranges give balanced partitions and the sort needs no sampling pass.
    n_partitions = _get_shuffle_partitions(docs)
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    return mixture.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`. `mean` must be positive.

    Terms are computed in log space, since the first ones underflow for a mean of 746 or more. The sum is truncated
    where the remaining tail is negligible in double precision.
    """

    def build_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("below"), count.alias("count")
        )

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_term"])
        next_state = build_state(acc["log_term"] + log(mean / count), cdf, count)
        return when(cdf < probability, next_state).otherwise(acc)

    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 10).cast("int"))
    return aggregate(
        counts, build_state(-mean, lit(0.0), lit(0)), add_term, lambda acc: acc["count"]
    )


def _redraw_duplicates(keyed: DataFrame) -> DataFrame:
    """Rehash rows with a duplicate `draw`, so a large group is neither dropped all at once nor skewed onto one task.

    Identical rows are indistinguishable, so they are counted and regenerated with sequence numbers. This makes the
    result independent of row order.
    """
    dup_draws = broadcast_ids_if_small(
        materialize(keyed.groupBy("draw").count().where("count > 1").select("draw"))
    )
    dup_counts = (
        keyed.join(dup_draws, "draw", "left_semi").groupBy(keyed.columns).count()
    )
    chunks = dup_counts.withColumn(
        "first", expr(f"explode(sequence(0, count - 1, {REPEATS_PER_RUN}))")
    )
    chunks = chunks.withColumn("draw", xxhash64("draw", to_json("document"), "first"))
    # Chunks are small until exploded, so set the partition count explicitly to stop AQE from coalescing them.
    chunks = chunks.repartition(_get_shuffle_partitions(chunks), "draw")
    exploded = chunks.withColumn(
        "number", expr(f"explode(sequence(1, least(count - first, {REPEATS_PER_RUN})))")
    )
    rehashed = exploded.withColumn("draw", xxhash64("draw", "number")).select(
        keyed.columns
    )
    return keyed.join(dup_draws, "draw", "left_anti").unionByName(rehashed)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    by_name = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = map_from_arrays(
        lit([*by_name]).cast("array<string>"),
        lit([*by_name.values()]).cast("array<double>"),
    )
    source_weight = coalesce(
        try_element_at(lookup, col("source").cast("string")), lit(0.0)
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(source_weight)
