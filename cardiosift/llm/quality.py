"""Quality filtering: two heuristic rules, then gradient-boosted trees over document statistics.

Scoring is a single pass with no shuffle. Only the features of the bounded training sample are collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardiosift.llm.bounded import sample_labelled_docs
from cardiosift.llm.ragged import Ragged, spans
from cardiosift.llm.tasks import sanitized_text, with_arrow_columns
from cardiosift.llm.trees import Ensemble, fit_boosted_trees
from cardiosift.llm.words import Words, factorize_tuples, tokenize_whitespace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# The character set counted by each statistic.
_COUNTED_CHARS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher ratio can never raise the score, so
# adding noise to a document can't get it past the filter; with 1 it can never lower it.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "word_chars", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, quality_score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 4,
) -> Ensemble:
    """Fit boosted trees on at most `max_examples` documents whose `label_col` in `labels` is 1 (good) or 0.

    With no training examples, every score is 0.5 and only the heuristic rules apply.
    """

    def extract_features(texts: pa.Array) -> dict:
        return {"features": _features(compute_text_statistics(texts)).tolist()}

    sample = sample_labelled_docs(docs, labels, label_col, max_examples)
    rows = (
        with_arrow_columns(
            sample, extract_features, "features array<double>", sample.text
        )
        .drop("text")
        .toArrow()
    )
    rows = rows.sort_by("doc_id")
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(FEATURES))
    constraints = [constraint for *_, constraint in FEATURES]
    return fit_boosted_trees(
        features, rows["label"].to_numpy(), constraints, num_trees, max_depth
    )


def score_quality(
    docs: DataFrame, model: Ensemble, min_score: float = 0.5
) -> DataFrame:
    """Add text statistics, `quality_score` and the `kept` flag to each document.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words`
    the words in any trigram that occurs more than once. `base_failed` flags documents with under 50 words or over half
    of their words repeated. A document is kept if it passes both rules and scores at least `min_score`.

    Null and empty texts have zero for every count and fail the filter.
    """

    def score_batch(texts: pa.Array) -> dict:
        stats = compute_text_statistics(texts)
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        scores = model.probability(_features(stats))
        return {
            **stats,
            "base_failed": failed,
            "kept": ~failed & (scores >= min_score),
            "quality_score": scores,
        }

    return with_arrow_columns(docs, score_batch, _RESULT_SCHEMA, sanitized_text())


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact word, line and character counts for each text in a batch."""
    words = tokenize_whitespace(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes.values]
    vocabulary, frequencies = words.codes.tally()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, vocabulary.owners, frequencies)

    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    nonblank_lines = lines.codes.where(has_word[lines.codes.values])

    text_bytes = Ragged.of_bytes(texts)
    byte_counts = np.bincount(
        text_bytes.owners << 8 | text_bytes.values, minlength=256 * len(texts)
    ).reshape(-1, 256)
    return {
        "n_words": words.codes.lengths,
        "word_chars": words.codes.sums(word_lengths),
        "n_short_words": words.codes.sums(word_lengths <= 3),
        "n_distinct_words": vocabulary.lengths,
        "n_top_word": top_word_counts,
        "n_repeat_words": _count_repeated_words(words.codes),
        "n_lines": nonblank_lines.lengths,
        "n_dup_lines": nonblank_lines.lengths - nonblank_lines.tally()[0].lengths,
        **{
            name: byte_counts[:, list(characters.encode())].sum(axis=1)
            for name, characters in _COUNTED_CHARS.items()
        },
    }


def _count_repeated_words(codes: Ragged) -> np.ndarray:
    starts = spans(codes.offsets[:-1], np.maximum(codes.lengths - REPEAT_WINDOW + 1, 0))
    ngram_ids = factorize_tuples(
        codes.owners[starts], *(codes.values[starts + i] for i in range(REPEAT_WINDOW))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(codes.values), bool)
    for i in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + i] = True
    return codes.sums(is_repeated)


def _features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [stats[numer] / np.maximum(stats[denom], 1) for numer, denom, _ in FEATURES],
        axis=1,
    )
