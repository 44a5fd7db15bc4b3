"""Tests for pre-tokenization, token counts, the BPE automaton and its operators against `tokenizers`."""

import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardiosift import InputError
from cardiosift.llm import pretokens
from cardiosift.llm.automaton import START_STATE, TokenAutomaton
from cardiosift.llm.bpe import decode_ids, encode_texts
from cardiosift.llm.pretokens import EncodingCache, TokenizerFile, byte_alphabet
from cardiosift.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, physical_plan
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_texts,
    tokenizer_path,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def compiled(request):
    tokenizer_file = TokenizerFile(tokenizer_path(request.param))
    return (
        tokenizer_file,
        TokenAutomaton(tokenizer_file.definition),
        Tokenizer.from_str(tokenizer_file.definition),
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference(compiled, texts):
    tokenizer_file, automaton, tokenizer = compiled
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    for encode in (automaton.encode, tokenizer_file.encode):
        ids = EncodingCache().encode(
            tokenizer_file.split(pa.array(texts, pa.string())), encode
        )
        assert ids.to_arrow().to_pylist() == expected
    assert automaton.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def build_tokenizer_json(merges):
    tokens = [*byte_alphabet(), *(left + right for left, right in merges)]
    model = {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps({"model": model, "decoder": None, "added_tokens": []})


def test_edge_case_texts_match_reference(compiled):
    assert_matches_reference(compiled, [text or "" for text in EDGE_CASE_TEXTS])
    assert_matches_reference(compiled, ["", " "])


def test_code_points_below_u2100_match_reference_next_to_letters_digits_and_punctuation(
    compiled,
):
    assert_matches_reference(
        compiled, [f"a{c}B 1{c}2 .{c}{c}! '{c} {c}" for c in map(chr, range(0x2100))]
    )


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text() | st.text("aeinst' \n.É1"), min_size=1, max_size=5))
def test_arbitrary_texts_match_reference(compiled, texts):
    assert_matches_reference(compiled, texts)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_only_canonical_encodings_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            merges.append([left, right])
            tokens.append(left + right)
    automaton = TokenAutomaton(build_tokenizer_json(merges))
    tokenizer = Tokenizer.from_str(build_tokenizer_json(merges))
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    encoded = automaton.encode(pa.array(words).cast(pa.binary()))
    assert encoded.to_arrow().to_pylist() == [
        reference_token_ids(tokenizer, word) for word in words
    ]
    for pair in product(tokens, repeat=2):
        ids = np.array([tokenizer.token_to_id(token) for token in pair])
        accepted = automaton.has_arc(
            np.array([START_STATE, automaton.targets[ids[0]]]), ids
        ).all()
        assert accepted == (
            reference_token_ids(tokenizer, "".join(pair)) == ids.tolist()
        )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(InputError, match="before it is made"):
        TokenAutomaton(build_tokenizer_json([["ab", "a"], ["a", "b"]]))
    with pytest.raises(InputError, match="no JSON file"):
        TokenizerFile(tokenizer_path("piece_bpe_32k.model"))


def test_cache_overflow_does_not_change_token_ids(compiled, monkeypatch):
    monkeypatch.setattr(pretokens, "MEMO_ENTRIES", 150)
    (tokenizer_file, automaton, tokenizer), cache = compiled, EncodingCache()
    for text in generate_texts(8):
        assert cache.encode(
            tokenizer_file.split(pa.array([text])), automaton.encode
        ).values.tolist() == reference_token_ids(tokenizer, text)


def test_documents_are_encoded_and_decoded_without_a_shuffle(spark, library, capsys):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    decoded_df = decode_ids(
        encode_texts(documents(spark, texts), tokenizer_path()), tokenizer_path()
    )
    assert "Exchange" not in physical_plan(decoded_df, capsys)
    rows = decoded_df.toArrow().sort_by("doc_id")
    assert rows["ids"].to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]
    assert rows["decoded"].to_pylist() == library.decode_batch(
        rows["ids"].to_pylist(), skip_special_tokens=False
    )


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_ids(encoded_df, tokenizer_path()).collect()
    ] == ["", "", "a</w> <|endoftext|>"]


@pytest.mark.parametrize("broadcast", [0, 20, 10**6])
def test_token_counts_are_independent_of_broadcast_limit(spark, library, broadcast):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *generate_texts(3), "twice", "twice"]
    doc_ids = [*range(len(texts) - 4), None, None, 7, 7]
    counts_df = count_tokens(
        documents(spark, texts, doc_id=doc_ids).repartition(3),
        tokenizer_path(),
        broadcast,
    )
    sizes = [
        (len((text or "").encode()), len(reference_token_ids(library, text)))
        for text in texts
    ]
    expected = [(doc_id, *size) for doc_id, size in zip(doc_ids, sizes, strict=True)]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
