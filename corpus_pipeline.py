"""A five-stage pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is materialized
as Parquet in shared storage and read back as the next stage's `docs`, so losing an executor only recomputes its
partitions of one stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size, struct

from cardiosift.functions.sql import quoted
from cardiosift.llm.bpe import encode_texts
from cardiosift.llm.mixing import mix_sources, compute_sampling_rates
from cardiosift.llm.pretokens import tokenizer_path
from cardiosift.llm.quality import fit_quality_model, score_quality
from cardiosift.llm.queries import TOKENIZER
from cardiosift.llm.secret_scan import scan_secrets, fit_default_secret_model
from cardiosift.llm.text_dedup import drop_near_duplicates
from cardiosift.sources.scratch import materialize
from cardiosift.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by heuristic rules and a tree model trained on `labels.quality`. Null and empty texts are dropped."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_pack_documents(docs, "text"), model)
        .where("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the lowest `doc_id`. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for modified texts. No rows are dropped."""
    scanned_df = scan_secrets(
        _pack_documents(docs, "text", "source"),
        fit_default_secret_model(docs),
        path="source",
    )
    overrides = {
        "text": "redacted",
        "n_chars": "if(n_secrets > 0, length(redacted), document.n_chars)",
    }
    return scanned_df.select(
        [
            expr(overrides.get(name, f"document.{quoted(name)}")).alias(name)
            for name in docs.columns
        ]
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its character count.

    Copies keep their `doc_id`. Null is treated as a separate source, and null texts count as zero characters.
    """
    return mix_sources(
        _pack_documents(docs, "doc_id", "source"), compute_sampling_rates(docs)
    ).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, token count and decoded text hash. Null texts yield no tokens."""
    encoded_df = encode_texts(docs, tokenizer_path(TOKENIZER), also_decode=True)
    derived_columns = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the token IDs for each document in the mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_documents(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select `input_columns` and nest the full row in a `document` struct so operator outputs can't overwrite it."""
    return docs.select(*input_columns, struct("*").alias("document"))
