"""Count tokens per document without materializing its token ids.

A tokenizer encodes each pre-token independently, so subword counts are computed once per distinct pre-token,
joined to each document's pre-token frequencies, and summed. The join is split in two to avoid skew. A bounded
number of the most frequent pre-tokens (the hot keys) are broadcast and summed map-side. Only the frequencies of
the remaining rare pre-tokens are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    inline,
    length,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from cardiosift.llm.bounded import select_most_frequent
from cardiosift.llm.pretokens import TokenizerFile
from cardiosift.llm.ragged import build_list_array
from cardiosift.llm.tasks import map_slices, share, sanitized_text, with_arrow_columns
from cardiosift.sources.scratch import materialize

MAX_BROADCAST_PRE_TOKEN_BYTES = 64

_FREQUENCIES_SCHEMA = (
    "frequent_tokens long, rare array<struct<pre_token: binary, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_pre_tokens: int = 300_000
) -> DataFrame:
    """Replace `text` with `n_bytes` (its UTF-8 size) and `n_tokens` (its token count).

    No BOS or EOS token is added, and a special token's string inside a text counts as one token. Null and
    empty texts give 0. Each row is counted independently, regardless of its id. `broadcast_pre_tokens` limits the
    size of the broadcast lookup table and does not affect the result.
    """
    spark = docs.sparkSession
    tokenizer = share(spark, TokenizerFile(tokenizer_path))
    subword_counts = materialize(_count_subwords(docs, tokenizer))
    broadcastable = subword_counts.where(
        length("pre_token") <= MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    hot_keys = share(
        spark,
        select_most_frequent(broadcastable, broadcast_pre_tokens)
        .drop("occurrences")
        .toArrow()
        .combine_chunks(),
    )

    def compute_frequencies(texts: pa.Array) -> dict:
        pre_tokens = tokenizer.value.split(texts)
        doc_codes, counts = pre_tokens.codes.tally()
        lookup_indices = pc.index_in(pre_tokens.distinct, hot_keys.value["pre_token"])
        n_subwords = (
            hot_keys.value["pieces"]
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()[doc_codes.values]
        )
        is_rare = n_subwords == 0
        rare_codes = doc_codes.where(is_rare)
        rare_pre_tokens = pre_tokens.distinct.take(rare_codes.values)
        return {
            "frequent_tokens": doc_codes.sums(counts * n_subwords),
            "rare": build_list_array(
                rare_codes.offsets, pre_token=rare_pre_tokens, frequency=counts[is_rare]
            ),
        }

    with_sizes = docs.drop("n_bytes", "n_tokens").withColumn(
        "n_bytes", octet_length(sanitized_text()).cast("long")
    )
    packed = with_sizes.select("text", struct("*").dropFields("text").alias("carried"))
    frequencies = with_arrow_columns(
        packed, compute_frequencies, _FREQUENCIES_SCHEMA, sanitized_text()
    ).drop("text")
    # Materialize so that the generated row ids stay stable across task retries.
    with_row_ids = materialize(
        frequencies.withColumn("row", monotonically_increasing_id())
    )
    rare_token_counts = (
        with_row_ids.select("row", inline("rare"))
        .join(subword_counts, "pre_token")
        .groupBy("row")
        .agg(expr("sum(frequency * pieces) AS rare_tokens"))
    )
    totals = with_row_ids.join(rare_token_counts, "row", "left")
    return totals.selectExpr(
        "carried.*", "frequent_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _count_subwords(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`occurrences`) and subword count (`pieces`)."""

    def count_occurrences(texts: pa.Array) -> dict:
        pre_tokens = tokenizer.value.split(texts)
        return {
            "pre_token": pre_tokens.distinct,
            "occurrences": pre_tokens.occurrences(),
        }

    def compute_encoded_lengths(pre_tokens: pa.Array) -> dict:
        return {"pieces": tokenizer.value.encode(pre_tokens).lengths}

    partial_counts = map_slices(
        docs.select(sanitized_text()),
        count_occurrences,
        "pre_token binary, occurrences long",
    )
    counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return with_arrow_columns(
        counts,
        compute_encoded_lengths,
        "pieces int",
        counts.pre_token,
        slice_bytes=256 << 10,
    )
