"""Language identification for documents that may mix languages (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over the byte n-grams of words, counted across all labelled documents. A
document is a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the shares.
Languages are selected greedily, largest share first, while each improves the likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardiosift.errors import InputError
from cardiosift.llm.ragged import Ragged, build_list_array, lengths_to_offsets, spans
from cardiosift.llm.tasks import (
    SLICE_BYTES,
    map_slices,
    share,
    sanitized_text,
    with_arrow_columns,
)
from cardiosift.llm.words import tokenize_letters

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
# N-grams are hashed into 2^17 bins, so the model takes half a megabyte per language regardless of corpus size.
BIN_BITS = 17
# Interpolation weight of the pooled distribution. Prevents an unseen n-gram from giving a language zero probability.
SMOOTHING = 0.01
# Cap on the log-likelihood ratio per word. Any word may be a name or a loanword, so none should be decisive alone.
MAX_WORD_EVIDENCE = 12
EM_STEPS = 12

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """`log_probabilities` has a row of n-gram bins for each of the `languages`, which are in ascending order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of likelihoods, relative to each word's most likely language."""
        offsets, bins = _ngram_bins(words)
        log_probs = np.stack(
            [
                np.add.reduceat(row[bins].sum(axis=0), offsets[:-1])
                for row in self.log_probabilities
            ]
        )
        # Each byte appears in an n-gram of every order, so average over the orders to avoid overcounting it.
        return np.exp(
            np.maximum(
                (log_probs - log_probs.max(axis=0)) / len(ORDERS), -MAX_WORD_EVIDENCE
            )
        )


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit the model from n-gram counts per `lang`. Documents with a null `lang` or no letters are ignored.

    Raises `InputError` if `lang` has more than `max_languages` distinct values, since the model is broadcast.
    """
    labelled = docs.select(sanitized_text(), col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(labels) > max_languages:
        raise InputError(f"The column lang has more than {max_languages} values.")

    def count_ngrams(texts: pa.Array, langs: pa.Array) -> dict:
        words = tokenize_letters(texts)
        lang_ids = (
            pc.index_in(langs, pa.array(labels, langs.type)).to_numpy().astype(np.int64)
        )
        lang_word_keys, counts = np.unique(
            lang_ids[words.codes.owners] << 32 | words.codes.values, return_counts=True
        )
        offsets, bins = _ngram_bins(words.distinct.take(lang_word_keys & 0xFFFFFFFF))
        cells = np.repeat(lang_word_keys >> 32 << BIN_BITS, np.diff(offsets)) | bins
        totals = np.bincount(
            cells.ravel(), np.tile(np.repeat(counts, np.diff(offsets)), len(ORDERS))
        )
        return {
            "cell": np.flatnonzero(totals),
            "count": totals[totals > 0].astype(np.int64),
        }

    cells = (
        map_slices(labelled, count_ngrams, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    collected = cells.toArrow()
    counts = np.zeros((len(labels), 1 << BIN_BITS), np.float32)
    counts.flat[collected["cell"].to_numpy()] = collected["count"].to_numpy()
    has_ngrams = counts.any(axis=1)
    probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    pooled_probs = (probs.sum(axis=0) + 0.5**BIN_BITS) / (len(probs) + 1)
    languages = tuple(
        label
        for label, has_letters in zip(labels, has_ngrams, strict=True)
        if has_letters
    )
    return LanguageModel(
        languages, np.log((1 - SMOOTHING) * probs + SMOOTHING * pooled_probs)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add each document's `languages` with their word shares, the dominant language as `lang_pred`, and a `score`.

    Each additional language must improve the log-likelihood by `penalty * log(1 + word count)`. The score is the
    share of `lang_pred` when all languages are allowed, so mixed and ambiguous texts score lower. Ties go to the
    language that sorts first. If the text is null or has no letters, or the model has no languages, the result is
    `und` with score 0 and an empty language list.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> dict:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        full_shares, selected_shares = np.zeros((2, len(texts), len(labels)))
        words = tokenize_letters(texts)
        if broadcast_model.value.languages and len(words.distinct):
            word_ids, counts = words.codes.tally()
            has_words = word_ids.lengths > 0
            likelihoods = broadcast_model.value.likelihoods(words.distinct).take(
                word_ids.values, axis=1
            )
            batch = _WordLikelihoods(
                word_ids.lengths[has_words], likelihoods, counts.astype(np.float32)
            )
            full_shares[has_words, :-1], selected_shares[has_words, :-1] = (
                x.T for x in _select_languages(batch, penalty)
            )

        ranking = np.argsort(-selected_shares, axis=1, kind="stable")
        shares = np.take_along_axis(selected_shares, ranking, axis=1)
        pred_idx = np.where(shares[:, 0] > 0, ranking[:, 0], len(labels) - 1)
        is_selected = shares > 0
        offsets = lengths_to_offsets(is_selected.sum(axis=1))
        return {
            "lang_pred": labels.take(pred_idx),
            "score": full_shares[np.arange(len(texts)), pred_idx],
            "languages": build_list_array(
                offsets,
                lang=labels.take(ranking[is_selected]),
                share=shares[is_selected],
            ),
        }

    slice_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // max(len(model.languages), 1))
    return with_arrow_columns(
        docs, predict_batch, _RESULT_SCHEMA, sanitized_text(), slice_bytes=slice_bytes
    )


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods (one row per language) and counts of each document's distinct words.

    `sizes` holds the number of distinct words per document.
    """

    sizes: np.ndarray
    likelihoods: np.ndarray
    counts: np.ndarray

    def of(self, doc_idx: np.ndarray) -> _WordLikelihoods:
        word_idx = spans(lengths_to_offsets(self.sizes)[doc_idx], self.sizes[doc_idx])
        return _WordLikelihoods(
            self.sizes[doc_idx],
            self.likelihoods.take(word_idx, axis=1),
            self.counts[word_idx],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.sizes)[:-1], axis=-1
        ).astype(np.float64)

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.totals(self.counts * np.log(self._joint(shares).sum(axis=0)))

    def fit(self, allowed: np.ndarray) -> np.ndarray:
        """Estimate the language-by-document shares with EM, initialized uniformly over the allowed languages."""
        shares = allowed / allowed.sum(axis=0)
        for _ in range(EM_STEPS):
            responsibilities = self._joint(shares)
            responsibilities *= self.counts / responsibilities.sum(axis=0)
            expected_counts = self.totals(responsibilities)
            # Zero out negligible shares so the float32 products don't become subnormal, which is slow.
            expected_counts[expected_counts < 1e-9] = 0
            shares = expected_counts / expected_counts.sum(axis=0)
        return shares

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return (
            np.repeat(shares.astype(np.float32), self.sizes, axis=1) * self.likelihoods
        )


def _select_languages(
    batch: _WordLikelihoods, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shares fitted over all languages and the shares fitted over each document's selected languages."""
    full_shares = batch.fit(np.ones((len(batch.likelihoods), len(batch.sizes))))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    selected_shares = (ranks == 0).astype(float)
    full_loglik = batch.log_likelihood(full_shares)
    selected_loglik = batch.log_likelihood(selected_shares)
    min_gains = penalty * np.log1p(batch.totals(batch.counts))
    active_docs = np.arange(len(batch.sizes))
    for n_languages in range(2, len(full_shares) + 1):
        # The likelihood over all languages is an upper bound, so most documents stop early without another fit.
        active_docs = active_docs[
            (full_loglik - selected_loglik > min_gains)[active_docs]
        ]
        if not len(active_docs):
            break
        active_batch = batch.of(active_docs)
        shares = active_batch.fit(ranks[:, active_docs] < n_languages)
        loglik = active_batch.log_likelihood(shares)
        improved = loglik - selected_loglik[active_docs] > min_gains[active_docs]
        active_docs = active_docs[improved]
        selected_shares[:, active_docs], selected_loglik[active_docs] = (
            shares[:, improved],
            loglik[improved],
        )
    return full_shares, selected_shares


def _ngram_bins(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offsets and, per order, the hash bin of the n-gram ending at each byte or end-of-word marker."""
    word_bytes = Ragged.of_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    positions = np.arange(len(word_bytes.values)) - np.repeat(
        word_bytes.offsets[:-1], word_bytes.lengths
    )
    byte_values = word_bytes.values.astype(np.uint32)
    ngrams, bins = byte_values.copy(), []
    for lag in range(1, max(ORDERS)):
        ngrams[lag:] |= byte_values[:-lag] * (positions[lag:] >= lag) << 8 * lag
        if lag + 1 in ORDERS:
            bins.append(
                (ngrams + np.uint32(lag << 28)) * np.uint32(0x9E3779B1) >> 32 - BIN_BITS
            )
    return word_bytes.offsets, np.array(bins, np.int64)
