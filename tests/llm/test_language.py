"""Tests for language identification and language proportions, using three synthetic languages."""

import random

import pytest

from cardiosift import InputError
from cardiosift.llm.language import fit_language_model, identify_languages
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

SYLLABLES = {
    "aa": ("ta", "ne", "ri", "mo", "ku", "sa"),
    "bb": ("sch", "ung", "ver", "ei", "ne", "ä"),
    "cc": ("да", "ни", "ко", "ст", "ро"),
}


def generate_multilingual_text(seed=1, **words):
    rng = random.Random(seed)
    return " ".join(
        generate_text(rng, count, SYLLABLES[lang]) for lang, count in words.items()
    )


def predict_languages(spark, model, texts):
    return (
        identify_languages(documents(spark, texts).select("text"), model)
        .drop("text")
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 40 + ["bb"] * 8 + ["cc"] * 8
    texts = [
        generate_multilingual_text(seed, **{lang: 60})
        for seed, lang in enumerate(langs, start=10)
    ]
    return fit_language_model(
        documents(
            spark, [*texts, None, "123", texts[0]], lang=[*langs, "aa", "digits", None]
        )
    )


def test_detects_languages_and_proportions_in_multilingual_documents(spark, model):
    mixtures = [
        {"aa": 100},
        {"bb": 5},
        {"bb": 70, "aa": 30},
        {"cc": 50, "aa": 30, "bb": 20},
        {"aa": 400_000, "cc": 50},
    ]
    for row, word_counts in zip(
        predict_languages(
            spark,
            model,
            [generate_multilingual_text(**word_counts) for word_counts in mixtures],
        ),
        mixtures,
        strict=True,
    ):
        proportions = [
            count / sum(word_counts.values()) for count in word_counts.values()
        ]
        assert [entry.lang for entry in row.languages] == list(
            word_counts
        ) and row.lang_pred == next(iter(word_counts))
        assert [entry.share for entry in row.languages] == pytest.approx(
            proportions, abs=0.03
        )
        assert row.score == pytest.approx(proportions[0], abs=0.03)


def test_single_foreign_word_does_not_add_second_language(spark, model):
    [row] = predict_languages(spark, model, [generate_multilingual_text(aa=300, bb=1)])
    assert [tuple(entry) for entry in row.languages] == [("aa", 1.0)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 ... 🙂 ́ ½"]
    assert model.languages == ("aa", "bb", "cc")
    for row, text in zip(predict_languages(spark, model, texts), texts, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert tuple(row) == ("und", 0.0, [])


def test_ties_resolve_to_first_language_and_empty_model_predicts_und(spark):
    same_text_df = documents(spark, ["same words"] * 2, lang=["zz", "yy"])
    assert predict_languages(spark, fit_language_model(same_text_df), ["same"])[0][
        :2
    ] == ("yy", 0.5)
    assert tuple(
        predict_languages(spark, fit_language_model(same_text_df.limit(0)), ["same"])[0]
    ) == ("und", 0.0, [])
    with pytest.raises(InputError, match="more than 1 values"):
        fit_language_model(same_text_df, max_languages=1)
