"""k-nearest-neighbour toxicity classifier that returns the labelled neighbours as evidence for each score.

A few words can make a long text toxic, so neighbours over the full vocabulary would mostly reflect its topic. TF-IDF
features are therefore limited to words and stems associated with the toxic label. A block-max index finds the exact
nearest examples by cosine similarity, and a sigmoid calibrates their inverse-distance-weighted vote into a probability.
The sigmoid is fitted on examples held out from feature selection, each excluded from its own neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, log, when, xxhash64

from cardiosift.llm.block_max import BlockMaxIndex, SparseVectors
from cardiosift.llm.bounded import sample_labelled_docs
from cardiosift.llm.ragged import Ragged, build_list_array, lengths_to_offsets
from cardiosift.llm.tasks import map_slices, share, sanitized_text, with_arrow_columns
from cardiosift.llm.trees import sigmoid
from cardiosift.llm.words import Words, tokenize_letters
from cardiosift.sources.scratch import materialize

STEM_LETTERS = 5
# Added to each cosine distance, so that an identical example has a finite weight.
DISTANCE_FLOOR = 0.1
# Prior intercept and slope of the calibration sigmoid: a vote of 0.5 maps to a probability of 0.5.
PRIOR_SIGMOID = (-3.0, 6.0)
PRIOR_STRENGTH = 0.1

_CALIBRATION_FILTER = "pmod(xxhash64(doc_id, 'calibration'), 5) = 0"
_RESULT_SCHEMA = "score double, predicted int, vote double, evidence array<struct<doc_id: long, cosine: double, label: int>>"


@dataclass(frozen=True)
class ToxicityConfig:
    """The number of voting `neighbours`, model size limits and feature selection thresholds.

    Training uses at most `max_examples` labelled documents and indexes as many whole documents as fit within
    `max_postings` postings. A term must be over `min_lift` times as common in toxic examples as in clean ones, with a
    G statistic of at least `min_significance`. The `max_terms` most significant terms are selected.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_postings: int = 500_000
    max_terms: int = 20_000
    min_lift: float = 20.0
    min_significance: float = 15.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, IDF weights, indexed examples and sigmoid calibration coefficients."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    sigmoid: tuple[float, float] = PRIOR_SIGMOID

    def judge(self, texts: pa.Array, query_ids: pa.Array | None = None) -> dict:
        """Compute the `score_toxicity` columns for a batch. Pass `query_ids` to exclude self-matches."""
        rows, cosines = self.index.search(
            tf_idf(*term_counts(texts, self.terms), self.idf), self.neighbours + 1
        )
        mask = rows >= 0
        if query_ids is not None:
            mask[mask] = self.example_ids[rows[mask]] != np.repeat(
                query_ids.to_numpy(), mask.sum(axis=1)
            )
        mask &= mask.cumsum(axis=1) <= self.neighbours
        neighbours = Ragged(lengths_to_offsets(mask.sum(axis=1)), rows[mask])
        cosines = cosines[mask]
        labels = self.example_labels[neighbours.values]
        # Weights decay to 0 with the cosine. One extra non-toxic vote stops distant neighbours from deciding the result.
        weights = cosines / (1 - cosines + DISTANCE_FLOOR)
        vote = neighbours.sums(weights * labels) / (neighbours.sums(weights) + 1)
        scores = sigmoid(self.sigmoid[0] + self.sigmoid[1] * vote)
        evidence = build_list_array(
            neighbours.offsets,
            doc_id=self.example_ids[neighbours.values],
            cosine=cosines,
            label=labels,
        )
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "vote": vote,
            "evidence": evidence,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    recipe: ToxicityConfig | None = None,
) -> ToxicityModel:
    """Fit a model on documents whose `label_col` in `labels` is 1 (toxic) or 0. IDF is computed over all of `docs`.

    Identical texts are deduplicated into one example, labelled toxic if most of them are, so that a large duplicate
    group cannot bias feature selection. If either class is missing, no terms are selected and all texts score the same.
    """
    recipe = recipe or ToxicityConfig()
    by_text = sample_labelled_docs(
        docs, labels, label_col, recipe.max_examples
    ).groupBy("text")
    sample = materialize(
        by_text.agg(
            expr("min(doc_id) AS doc_id"), expr("int(avg(label) > 0.5) AS label")
        )
    )
    terms = _select_toxic_terms(sample.where(f"NOT ({_CALIBRATION_FILTER})"), recipe)
    idf = _compute_idf(docs, terms)
    examples = _select_index_examples(sample, terms, recipe.max_postings)
    vectors = tf_idf(
        Ragged.of_lists(examples["terms"]),
        Ragged.of_lists(examples["counts"]).values,
        idf,
    )

    # Sort examples by their highest-weighted term to tighten the index's per-block upper bounds.
    top_term_indices = np.lexsort((-vectors.weights, vectors.terms.owners))[
        vectors.terms.offsets[:-1]
    ]
    order = np.lexsort(
        (
            examples["draw"].to_numpy(),
            -vectors.weights[top_term_indices],
            vectors.terms.values[top_term_indices],
        )
    )
    example_ids, example_labels = (
        examples[name].to_numpy()[order] for name in ("doc_id", "label")
    )
    model = ToxicityModel(
        terms,
        idf,
        BlockMaxIndex(vectors.take(order)),
        example_ids,
        example_labels,
        recipe.neighbours,
    )

    calibration = (
        _apply_model(sample.where(_CALIBRATION_FILTER), model, col("doc_id"))
        .select("vote", "label")
        .toArrow()
    )
    calibration = calibration.sort_by([("vote", "ascending"), ("label", "ascending")])
    return replace(
        model,
        sigmoid=_fit_sigmoid(
            calibration["vote"].to_numpy(), calibration["label"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the toxicity probability), `predicted` (1 if `score` >= 0.5), the raw `vote` and `evidence`.

    `evidence` lists the voting neighbours, nearest first, with ties broken by index order. Scores depend only on
    the text. A text that is null, empty or has no vocabulary terms gets no evidence and a vote of 0.
    """
    return _apply_model(docs, model)


def term_counts(texts: pa.Array, terms: pa.Array) -> tuple[Ragged, np.ndarray]:
    """The positions in `terms` of those that each text has, in ascending order, and how often it has them."""
    tokenized = _extract_terms(texts)
    term_ids = (
        pc.index_in(tokenized.distinct, terms)
        .fill_null(-1)
        .to_numpy()[tokenized.codes.values]
    )
    return Ragged(tokenized.codes.offsets, term_ids).where(term_ids >= 0).tally()


def tf_idf(terms: Ragged, counts: np.ndarray, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors with weights (1 + ln count) * idf."""
    weights = (1 + np.log(counts)) * idf[terms.values]
    return SparseVectors(
        terms, weights / np.repeat(np.sqrt(terms.sums(weights**2)), terms.lengths)
    )


def _extract_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, adding a hyphen-suffixed stem after each word longer than `STEM_LETTERS`."""
    words = tokenize_letters(texts.cast(pa.string()))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS), "", "-"
    )
    stems = pc.if_else(
        pc.greater(pc.utf8_length(words.distinct), STEM_LETTERS), stems, ""
    )
    return words.split(
        pc.split_pattern(pc.binary_join_element_wise(words.distinct, stems, " "), " ")
    )


def _select_toxic_terms(sample: DataFrame, recipe: ToxicityConfig) -> pa.Array:
    """The terms that mark toxic examples, in ascending order."""

    def count_by_label(texts: pa.Array, labels: pa.Array) -> dict:
        tokenized = _extract_terms(texts)
        doc_terms = tokenized.codes.tally()[0]
        is_toxic = labels.to_numpy()[doc_terms.owners] == 1
        toxic_counts = np.bincount(
            doc_terms.values[is_toxic], minlength=len(tokenized.distinct)
        )
        return {
            "term": tokenized.distinct,
            "toxic": toxic_counts,
            "clean": np.bincount(doc_terms.values) - toxic_counts,
        }

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (toxic + clean))).otherwise(0.0)
            for count in (toxic, clean)
        )

    total_toxic, total_clean = map(
        lit, sample.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )
    partial_counts = map_slices(
        sample.select("text", "label"),
        count_by_label,
        "term string, toxic long, clean long",
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = counts.toxic, counts.clean
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    scored = counts.withColumn(
        "significance",
        2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)),
    )
    high_lift = scored.where(
        toxic * total_clean > recipe.min_lift * clean * total_toxic
    )
    ranked = high_lift.where(scored.significance >= recipe.min_significance).orderBy(
        desc("significance"), "term"
    )
    return pa.array(
        sorted(row.term for row in ranked.limit(recipe.max_terms).collect()),
        pa.string(),
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_docs_per_term(texts: pa.Array) -> dict:
        term_ids, doc_counts = np.unique(
            term_counts(texts, terms)[0].values, return_counts=True
        )
        return {"term": term_ids, "documents": doc_counts}

    partial_counts = map_slices(
        docs.select(sanitized_text()), count_docs_per_term, "term int, documents long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.bincount(
        totals["term"].to_numpy(), totals["documents"].to_numpy(), len(terms)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _select_index_examples(
    sample: DataFrame, terms: pa.Array, max_postings: int
) -> pa.Table:
    """Select examples that contain a vocabulary term, in hash order (`draw`), up to a total of `max_postings` postings."""

    def count_terms(texts: pa.Array) -> dict:
        term_ids, counts = term_counts(texts, terms)
        return {
            "terms": term_ids.to_arrow(),
            "counts": Ragged(term_ids.offsets, counts).to_arrow(),
        }

    with_counts = with_arrow_columns(
        sample, count_terms, "terms array<long>, counts array<long>", sample.text
    ).drop("text")
    examples = materialize(
        with_counts.where("size(terms) > 0").withColumn("draw", xxhash64("doc_id"))
    )
    sizes = (
        examples.selectExpr("draw", "size(terms) AS postings").toArrow().sort_by("draw")
    )
    overflow_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["postings"].to_numpy()) > max_postings
    ]
    return (
        examples.where(col("draw") < int(overflow_hashes[0]))
        if len(overflow_hashes)
        else examples
    ).toArrow()


def _apply_model(docs: DataFrame, model: ToxicityModel, *id_cols: Column) -> DataFrame:
    model_bc = share(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        lambda *columns: model_bc.value.judge(*columns),
        _RESULT_SCHEMA,
        sanitized_text(),
        *id_cols,
    )


def _fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit logistic regression with damped Newton steps. The prior keeps coefficients finite under perfect separation."""
    design = np.stack([np.ones(len(votes)), votes], axis=1)
    coefficients = np.array(PRIOR_SIGMOID)
    for _ in range(100):
        probabilities = sigmoid(design @ coefficients)
        gradient = design.T @ (probabilities - labels) + PRIOR_STRENGTH * (
            coefficients - PRIOR_SIGMOID
        )
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
