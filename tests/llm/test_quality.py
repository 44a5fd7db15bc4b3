"""Tests for text statistics against a Python reference, and for the tree-based quality models."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardiosift.llm.bounded import sample_labelled_docs
from cardiosift.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from cardiosift.llm.trees import fit_boosted_trees, fit_random_forest
from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_texts,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab é#\n\r\x0b\xa0", max_size=40) | st.text(), min_size=1, max_size=4
    )
)
def test_text_statistics_match_reference(texts):
    counts = compute_text_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS), strict=True)) == list(
        map(brute_force.quality_counts, texts)
    )


def test_heuristic_rules_apply_exact_thresholds_without_labels(spark):
    def make_text(n_unique, n_repeated):
        return " ".join([*(f"w{i}" for i in range(n_unique)), *["la"] * n_repeated])

    kept_by_text = {
        make_text(50, 0): True,
        make_text(49, 0): False,
        make_text(30, 30): True,
        make_text(30, 31): False,
        LONG_TEXT: False,
    }
    kept_by_text |= dict.fromkeys(EDGE_CASE_TEXTS, False)
    docs = documents(spark, list(kept_by_text))
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels(spark, "quality", []))
    )
    expected = [
        (*brute_force.quality_counts(text), not kept, kept, 0.5)
        for text, kept in kept_by_text.items()
    ]
    assert_same_rows(
        scored_df.select(*COUNT_COLUMNS, "base_failed", "kept", "quality_score"),
        expected,
    )


def test_model_rejects_unseen_low_quality_docs_that_pass_heuristic_rules(spark, capsys):
    transforms = (str, str, str.upper, lambda text: text.replace(" ", " | "))
    texts = [
        transforms[i % 4](text) for i, text in enumerate(generate_texts(120, words=60))
    ]
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs,
        labels(
            spark, "quality", [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(60)]
        ),
    )
    filtered_df = score_quality(docs, model).where("kept").select("doc_id", "n_words")
    assert_same_rows(
        filtered_df, [(doc_id, 60) for doc_id in range(120) if doc_id % 4 < 2]
    )
    plan = physical_plan(filtered_df, capsys)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    targets = (
        np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(int)
    constrained, unconstrained = (
        fit_boosted_trees(features, targets, constraints, 30, 5)
        for constraints in ((1, -1, 0), (0, 0, 0))
    )
    assert ((unconstrained.probability(features) > 0.5) == targets).mean() > 0.95
    for column, direction in enumerate((1, -1)):
        sweeps = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
        sweeps[:, :, column] = np.linspace(-1, 2, 100)
        rows = sweeps.reshape(-1, 3)
        constrained_diffs, unconstrained_diffs = (
            np.diff(model.probability(rows).reshape(50, -1))
            for model in (constrained, unconstrained)
        )
        assert (direction * constrained_diffs).min() >= -1e-12 > (
            direction * unconstrained_diffs
        ).min() and constrained_diffs.any()


def test_random_forest_learns_feature_interactions():
    features = np.random.default_rng(0).normal(size=(2000, 4))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    forest = fit_random_forest(features[:1500], targets[:1500], trees=20, depth=10)
    assert ((forest.probability(features[1500:]) > 0.5) == targets[1500:]).mean() > 0.93


def test_sampling_respects_limit_and_handles_duplicate_and_invalid_labels(spark):
    docs = documents(
        spark, ["a", "b", None, "d", "e", "f"], doc_id=[1, 1, 2, 3, 4, None]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (9, 1),
        (None, 1),
    ]
    labels_df = labels(spark, "quality", label_rows)
    assert_same_rows(
        sample_labelled_docs(docs, labels_df, "quality", 10), [("b", 1, 1), ("", 2, 0)]
    )
    assert sample_labelled_docs(docs, labels_df, "quality", 1).count() == 1
