"""Secret detection and redaction: broad regexes find candidates, and a random forest filters out false positives.

The scan is a single pass with no shuffle. Only texts that pass an Arrow regex prefilter are processed in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from cardiosift.errors import InputError
from cardiosift.llm.bounded import select_most_frequent
from cardiosift.llm.secret_examples import generate_synthetic_findings
from cardiosift.llm.secret_features import (
    CANDIDATE_PATTERN,
    MIN_WORD_LETTERS,
    Lexicon,
    find_candidates,
    describe,
)
from cardiosift.llm.tasks import map_slices, share, sanitized_text, with_arrow_columns
from cardiosift.llm.trees import Ensemble, fit_random_forest
from cardiosift.llm.words import tokenize_letters
from cardiosift.sources.scratch import materialize

MAX_WORD_LETTERS = 30
CANDIDATES_PER_BATCH = 10_000

_RESULT_SCHEMA = (
    "n_candidates long, n_secrets long,"
    " secrets array<struct<start: int, end: int, kind: string, probability: double>>, redacted string"
)


@dataclass(frozen=True)
class SecretModel:
    lexicon: Lexicon
    forest: Ensemble


def build_corpus_lexicon(docs: DataFrame, max_words: int = 20_000) -> Lexicon:
    """Build a lexicon of up to `max_words` of the most frequent 4- to 30-letter words across all documents."""

    def count_words(texts: pa.Array) -> dict:
        words = tokenize_letters(texts)
        return {"word": words.distinct, "occurrences": words.occurrences()}

    partial_counts = map_slices(
        docs.select(sanitized_text()), count_words, "word string, occurrences long"
    )
    filtered_counts = partial_counts.where(
        length("word").between(MIN_WORD_LETTERS, MAX_WORD_LETTERS)
    )
    word_counts = materialize(
        filtered_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    )
    return Lexicon(
        sorted(
            select_most_frequent(word_counts, max_words).toArrow()["word"].to_pylist()
        )
    )


def fit_secret_model(
    findings: DataFrame,
    lexicon: Lexicon,
    max_examples: int = 50_000,
    num_trees: int = 48,
    max_depth: int = 14,
) -> SecretModel:
    """Fit a random forest on a hash-based sample of at most `max_examples` labelled findings.

    Each finding has `text`, the value's zero-based `start` and `end` code point offsets, a nullable `path`, and the
    label `is_secret`. Findings with a null label or an invalid span are ignored. Raises `InputError` if none remain.
    """

    def extract_features(*columns: pa.Array) -> dict:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return {"features": [list(map(float, describe(*row, lexicon))) for row in rows]}

    valid_df = findings.where(
        "is_secret IS NOT NULL AND 0 <= start AND start < `end` AND `end` <= length(text)"
    )
    inputs = (
        sanitized_text(),
        col("start"),
        col("end"),
        col("path").cast("string").alias("path"),
    )
    features_df = with_arrow_columns(
        valid_df, extract_features, "features array<double>", *inputs
    )
    hashed_df = features_df.selectExpr(
        "features", "int(is_secret) AS label", "xxhash64(text, start, features) AS draw"
    )
    rows = hashed_df.orderBy("draw", "label").limit(max_examples).toArrow()
    if not len(rows):
        raise InputError("There is no labelled finding to learn from.")
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)
    return SecretModel(
        lexicon,
        fit_random_forest(features, rows["label"].to_numpy(), num_trees, max_depth),
    )


def fit_default_secret_model(docs: DataFrame) -> SecretModel:
    """Fit a model using the corpus lexicon and synthetic findings, for corpora with no reviewed findings."""
    lexicon = build_corpus_lexicon(docs)
    return fit_secret_model(
        generate_synthetic_findings(docs.sparkSession, lexicon.words), lexicon
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_probability: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Detect secrets and add `n_candidates`, `n_secrets`, `secrets` and the masked text as `redacted`.

    Each secret has zero-based `start` and `end` code point offsets, a `kind` and a predicted `probability` of at
    least `min_probability`. Identical candidates within a text share their maximum probability, so a value detected
    in one place is masked in the others too. `path` names a nullable column holding each document's source path.
    Null and empty texts have no candidates and are returned unchanged.
    """
    model_bc = share(docs.sparkSession, model)

    def scan_batch(texts: pa.Array, paths: pa.Array) -> dict:
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PATTERN)
        ).to_pylist()
        row_texts = {i: texts[i].as_py() for i in matched_rows}
        row_paths = paths.to_pylist()
        candidates = [
            (i, candidate)
            for i, text in row_texts.items()
            for candidate in find_candidates(text)
        ]
        max_probabilities: dict[tuple[int, str], float] = {}
        for offset in range(0, len(candidates), CANDIDATES_PER_BATCH):
            batch = candidates[offset : offset + CANDIDATES_PER_BATCH]
            features = [
                describe(
                    row_texts[i], c.start, c.end, row_paths[i], model_bc.value.lexicon
                )
                for i, c in batch
            ]
            probabilities = model_bc.value.forest.probability(np.array(features, float))
            for (i, candidate), probability in zip(batch, probabilities, strict=True):
                key = (i, row_texts[i][candidate.start : candidate.end])
                max_probabilities[key] = max(
                    probability, max_probabilities.get(key, 0.0)
                )
        secrets: list[list[tuple]] = [[] for _ in row_paths]
        for i, candidate in candidates:
            if (
                probability := max_probabilities[
                    i, row_texts[i][candidate.start : candidate.end]
                ]
            ) >= min_probability:
                secrets[i].append((*candidate, probability))
        return {
            "n_candidates": np.bincount(
                np.array([i for i, _ in candidates], int), minlength=len(texts)
            ),
            "n_secrets": [len(spans) for spans in secrets],
            "secrets": secrets,
            "redacted": [
                _mask_secrets(row_texts[i], spans, mask) if spans else None
                for i, spans in enumerate(secrets)
            ],
        }

    path_col = (col(path) if path else lit(None)).cast("string").alias("path")
    scanned_df = with_arrow_columns(
        docs, scan_batch, _RESULT_SCHEMA, sanitized_text(), path_col
    )
    # The UDF only returns modified texts, so fall back to the original for the rest.
    return scanned_df.withColumn("redacted", coalesce("redacted", "text"))


def _mask_secrets(text: str, secrets: list[tuple], mask: str) -> str:
    starts, ends, *_ = zip(*secrets, strict=True)
    return mask.join(
        text[start:stop]
        for start, stop in zip((0, *ends), (*starts, len(text)), strict=True)
    )
