"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory holds the Parquet tables `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`,
`quality`, `toxic`) and `embeddings` (`vec_id`, `embedding`, `label`). The tokenizer is loaded from `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cardiosift.llm.bpe import encode_texts
from cardiosift.llm.embedding_dedup import find_similar_embeddings
from cardiosift.llm.language import fit_language_model, identify_languages
from cardiosift.llm.mixing import mix_sources, compute_sampling_rates
from cardiosift.llm.pretokens import tokenizer_path
from cardiosift.llm.quality import fit_quality_model, score_quality
from cardiosift.llm.secret_scan import scan_secrets, fit_default_secret_model
from cardiosift.llm.text_dedup import find_near_duplicates
from cardiosift.llm.token_counts import count_tokens
from cardiosift.llm.token_files import read_token_files, write_token_files
from cardiosift.llm.toxicity import fit_toxicity_model, score_toxicity
from cardiosift.sources.scratch import create_scratch_dir
from cardiosift.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 2


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component, linking same-label vectors at cosine similarity >= 0.93."""
    return find_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        tokenizer_path(TOKENIZER),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on `labels.quality` and return each document's statistics, quality score and `kept` flag."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text, using `source` as the path column."""
    docs = _read_documents(spark, data_dir)
    scanned_df = scan_secrets(docs, fit_default_secret_model(docs), path="source")
    return scanned_df.select(
        "doc_id", "n_candidates", "n_secrets", "secrets", "redacted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts at five-word shingle Jaccard similarity >= 0.75."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting examples. A fifth of the labels is held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to indexed shards, then read back each document's offset, length and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_path(TOKENIZER), END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's character share proportional to the square root of its size."""
    docs = _read_documents(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and hashes of the ids and the decoded text."""
    return encode_texts(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER), also_decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language distribution. A quarter of the documents is held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
