"""Select size-limited subsets of a corpus for model training: labelled samples and frequent words.

A plain `orderBy` and `limit` would send up to `limit` rows from every partition to a single task, so the input is
first filtered down to roughly the target size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, floor, log2, xxhash64

from cardiosift.llm.tasks import sanitized_text
from cardiosift.sources.scratch import materialize


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text`, `doc_id` and a binary `label` for at most `max_examples` documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels are resolved
    by majority vote, and tied documents are dropped. Rows that share an id are deduplicated to the maximum text.
    """
    label = col(label_col).cast("double")
    votes_df = (
        labels_df.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("share"))
    )
    majority_df = votes_df.where("share != 0.5").selectExpr(
        "doc_id", "int(share > 0.5) AS label"
    )
    matched_df = materialize(
        majority_df.join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = matched_df.where(
        sample_key * matched_df.count() <= 2 * max_examples + 100
    )
    sampled_df = materialize(
        candidates_df.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    examples_df = docs_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return (
        examples_df.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(sanitized_text(), "doc_id", "label")
    )


def select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` top rows by `occurrences` from a materialized table. Near ties are all kept or all dropped."""
    frequency_bucket = floor(32 * log2("occurrences"))
    cumulative_rows = 0
    for bucket, bucket_size in sorted(
        counts_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > limit:
            return counts_df.where(frequency_bucket > bucket)
    return counts_df
