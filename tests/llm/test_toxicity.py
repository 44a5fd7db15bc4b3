"""Tests for block-max search against a dense matrix product, and for toxicity scores on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardiosift.llm import block_max
from cardiosift.llm.block_max import BlockMaxIndex, SparseVectors
from cardiosift.llm.ragged import Ragged, lengths_to_offsets
from cardiosift.llm.toxicity import ToxicityConfig, fit_toxicity_model, score_toxicity
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_texts,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("blarg", "fnord", "quux", "zorch")


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        Ragged(lengths_to_offsets(np.count_nonzero(matrix, axis=1)), terms),
        matrix[rows, terms],
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of 500 texts in which every fifth is toxic and the first 400 are labelled."""
    rng = random.Random(0)
    texts = [
        " ".join([text, *rng.choices(INSULTS, k=0 if i % 5 else rng.randint(1, 4))])
        for i, text in enumerate(generate_texts(500, words=40))
    ]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    return texts, documents(spark, texts), labels_df


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity_model(*corpus[1:])


@pytest.mark.parametrize("indexed", [0, 3, 1000])
def test_search_is_exact_with_ties_and_small_batches(monkeypatch, indexed):
    monkeypatch.setattr(block_max, "BOUNDS_PER_GROUP", 2000)
    rng = np.random.default_rng(indexed)
    vectors, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4
        for n in (indexed, 200)
    )
    rows, scores = BlockMaxIndex(to_sparse_vectors(vectors)).search(
        to_sparse_vectors(queries), 5
    )
    for actual_rows, actual_scores, dot_products in zip(
        rows, scores, queries @ vectors.T, strict=True
    ):
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row]
        ]
        assert actual_rows.tolist() == expected_rows + [-1] * (5 - len(expected_rows))
        assert (
            actual_scores[: len(expected_rows)].tolist()
            == dot_products[expected_rows].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    scored_blocks = []
    score_blocks = BlockMaxIndex._score_blocks
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[2]) or score_blocks(*args),
    )
    index = BlockMaxIndex(
        to_sparse_vectors(np.linspace(0.1, 1, 10 * block_max.BLOCK_ROWS)[:, None])
    )
    index.search(to_sparse_vectors(np.ones((1, 1))), 5)
    assert scored_blocks == [9]


def test_held_out_docs_are_scored_by_exact_nearest_neighbours(corpus, model):
    texts, docs, _ = corpus
    assert tuple(model.terms.to_pylist()) == INSULTS
    counts = np.array([[text.count(word) for word in INSULTS] for text in texts])
    tfidf = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(501 / (1 + (counts > 0).sum(axis=0))))
    )
    unit_vectors = tfidf / np.maximum(
        np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-9
    )
    for row in score_toxicity(docs.where("doc_id >= 400"), model).collect():
        assert (
            row.predicted == (row.doc_id % 5 == 0)
            and abs(row.score - row.predicted) < 0.1
        )
        cosines = unit_vectors[:400] @ unit_vectors[row.doc_id]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:15]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
            and neighbour.label
            for neighbour in row.evidence
        )


def test_scoring_needs_only_text_column_and_does_not_truncate(spark, model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, f"{LONG_TEXT} FNORD!"]
    *non_toxic_rows, toxic_row = (
        score_toxicity(documents(spark, texts).select("text"), model)
        .drop("text")
        .collect()
    )
    assert {(row.predicted, row.vote, len(row.evidence)) for row in non_toxic_rows} == {
        (0, 0.0, 0)
    }
    assert toxic_row.predicted == 1


def test_calibration_excludes_self_matches(corpus, model):
    evidence = model.judge(pa.array(corpus[0]), pa.array(range(500)))[
        "evidence"
    ].to_pylist()
    assert all(
        neighbour["doc_id"] != doc_id
        for doc_id, neighbours in enumerate(evidence)
        for neighbour in neighbours
    )


def test_training_examples_are_deduplicated(spark, corpus):
    texts, _, labels_df = corpus
    duplicate_labels_df = labels(
        spark, "toxic", [(doc_id, 1) for doc_id in range(500, 750)]
    )
    fitted = fit_toxicity_model(
        documents(spark, [*texts, *[texts[0]] * 250]),
        labels_df.union(duplicate_labels_df),
    )
    assert tuple(fitted.terms.to_pylist()) == INSULTS and len(fitted.example_ids) == 80


def test_index_respects_max_postings(corpus):
    assert (
        0
        < len(
            fit_toxicity_model(
                *corpus[1:], recipe=ToxicityConfig(max_postings=20)
            ).example_ids
        )
        <= 20
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_are_constant_without_both_classes(spark, label):
    docs = documents(spark, generate_texts(40))
    fitted = fit_toxicity_model(
        docs, labels(spark, "toxic", [(doc_id, label) for doc_id in range(40)])
    )
    [(score, predicted)] = (
        score_toxicity(docs, fitted).select("score", "predicted").distinct().collect()
    )
    assert 0 < score < 1 and predicted == (label or 0)
