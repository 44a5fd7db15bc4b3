"""End-to-end tests for the corpus queries and pipeline on typical, edge-case and empty datasets."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardiosift.llm import queries, queries_sql
from cardiosift.llm.token_counts import count_tokens
from cardiosift.sources.scratch import materialize
from cardiosift.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_texts,
    tokenizer_path,
    with_conflicting_columns,
)

PER_DOCUMENT_QUERIES = [
    queries.token_counts,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.stored_tokens,
    queries.token_round_trip,
    queries.document_languages,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(medium_data):
    docs, labels = (
        pd.read_parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, "left").set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def result(spark, medium_data):
    return (
        lambda query: query(spark, medium_data)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def hostile_corpus(spark, tmp_path_factory):
    """Write a corpus with edge-case texts, an all-null row, every row duplicated, and conflicting column names."""
    data_dir = tmp_path_factory.mktemp("hostile corpus")
    docs = documents(spark, [*EDGE_CASE_TEXTS, *generate_texts(20)])
    docs = docs.union(spark.createDataFrame([(None,) * 5], docs.schema))
    with_conflicting_columns(docs.union(docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = docs.selectExpr(
        "doc_id", "int(doc_id >= 12) AS quality", "int(nullif(doc_id % 3, 2)) AS toxic"
    )
    with_conflicting_columns(labels.union(labels)).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name in ("documents", "labels", "embeddings"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.embedding_duplicates]
)
def test_deduplication_queries_match_reference_sql(spark, medium_data, query):
    assert_matches_sql(
        query(spark, medium_data),
        getattr(queries_sql, query.__name__.upper()),
        medium_data,
    )


def test_token_counts_files_and_digests_match_reference_tokenizer(corpus, result):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            corpus.text.tolist(), add_special_tokens=False
        )
    ]
    counts, stored, digests = map(
        result, (queries.token_counts, queries.stored_tokens, queries.token_round_trip)
    )
    assert (
        counts.n_tokens.tolist() == digests.n_tokens.tolist() == list(map(len, encoded))
    )
    assert counts.over_limit.tolist() == [len(ids) > 2048 for ids in encoded]
    assert stored.ids_crc32.tolist() == [
        zlib.crc32(np.array([*ids, 2], "<u4").tobytes()) for ids in encoded
    ]
    assert (stored.start + stored.n_tokens).equals((counts.n_tokens + 1).cumsum())
    assert digests.ids_sha256.tolist() == [
        sha256(" ".join(map(str, ids))) for ids in encoded
    ]
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    assert digests.decoded_sha256.tolist() == list(map(sha256, decoded))


def test_quality_verdicts_match_labels(corpus, result):
    verdicts = result(queries.quality_verdicts)
    assert (
        list(map(tuple, verdicts.iloc[:, :5].to_numpy()))
        == corpus.text.map(brute_force.quality_counts).tolist()
    )
    assert (verdicts.kept == corpus.quality)[
        corpus.quality.notna() & ~verdicts.base_failed
    ].mean() > 0.99


def test_toxicity_and_language_predictions_on_held_out_docs(corpus, result):
    scores = result(queries.toxicity_scores)
    languages = result(queries.document_languages)
    checksums = np.array([zlib.crc32(str(doc_id).encode()) for doc_id in corpus.index])
    assert (scores.held_out == (checksums % 5 == 0)).all() and (
        languages.held_out == (checksums % 4 == 2)
    ).all()
    assert (languages.lang_pred == corpus.lang)[languages.held_out].mean() > 0.99
    positive_rates = scores[scores.held_out].predicted.groupby(corpus.toxic).mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] >= 0.6
    assert not scores.held_out[
        [neighbour["doc_id"] for evidence in scores.evidence for neighbour in evidence]
    ].any()


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_edge_case_row(spark, hostile_corpus, query):
    rows = query(spark, hostile_corpus).toPandas()
    assert len(rows) == read_table(spark, hostile_corpus, "documents").count()
    assert (
        rows.drop(columns=["doc_id", "component_id", "redacted"], errors="ignore")
        .notna()
        .all(axis=None)
    )


def test_extra_columns_pass_through_unless_overwritten_by_output(spark, hostile_corpus):
    counts_df = count_tokens(
        read_table(spark, hostile_corpus, "documents"), tokenizer_path()
    )
    mixture_df = queries.source_mixture(spark, hostile_corpus)
    for df, overwritten_columns in (
        (counts_df, {"n_tokens", "N_BYTES"}),
        (mixture_df, {"rate", "copies"}),
    ):
        preserved_columns = {
            name for name, value in df.first().asDict().items() if value == "own"
        }
        assert preserved_columns == {*CONFLICTING_COLUMN_NAMES} - overwritten_columns


@pytest.mark.parametrize(
    "query",
    [
        *PER_DOCUMENT_QUERIES,
        queries.embedding_duplicates,
        queries.source_mixture,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_pipeline_preserves_conflicting_input_columns(spark, hostile_corpus):
    rows = corpus_pipeline.run(spark, hostile_corpus).toPandas()
    assert len(rows) and rows.doc_id.min() >= len(EDGE_CASE_TEXTS)
    assert (rows[list({*CONFLICTING_COLUMN_NAMES} - {"ids", "n_tokens"})] == "own").all(
        axis=None
    )


def test_each_stage_consumes_previous_stage_output(spark, medium_data, result):
    docs = read_table(spark, medium_data, "documents")
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_data))
        outputs.append(docs.toPandas().set_index("doc_id").sort_index())
    filtered, deduplicated, redacted, mixed, encoded = outputs

    assert filtered.index.equals(result(queries.quality_verdicts).query("kept").index)
    assert deduplicated.index.tolist() == [
        row[0]
        for row in brute_force.near_duplicates(filtered.text.to_dict())
        if row[-1]
    ]
    masked = deduplicated.text.map(
        lambda text: re.sub("[0-9a-f]{40}", "[REDACTED]", text)
    )
    assert redacted.text.equals(masked) and not masked.equals(deduplicated.text)
    assert redacted.n_chars.tolist() == masked.str.len().tolist()
    assert mixed.equals(redacted.loc[mixed.index]) and mixed.index.has_duplicates
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert list(map(list, encoded.ids)) == [
        encoding.ids for encoding in tokenizer.encode_batch(mixed.text.tolist())
    ]
