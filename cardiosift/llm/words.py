"""Tokenize batches of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardiosift.llm.ragged import Ragged, lengths_to_offsets

# Matches the separators between runs of letters. Combining marks stay with the preceding letter.
_NOT_LETTERS = r"^\PL+|[^\pL\pM]\PL*"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. `codes` has one row per text, holding each word's index in `distinct`."""

    codes: Ragged
    distinct: pa.Array

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Words:
        """Dictionary-encode one list of strings per text, dropping empty strings."""
        strings = word_lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        offsets = (
            Ragged(
                lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
                non_empty,
            )
            .where(non_empty)
            .offsets
        )
        encoded = (
            strings if non_empty.all() else strings.filter(non_empty)
        ).dictionary_encode()
        return cls(
            Ragged(offsets, encoded.indices.to_numpy().astype(np.int64)),
            encoded.dictionary,
        )

    def split(self, parts: pa.Array) -> Words:
        """Replace each word with its parts, given as a list of strings for each distinct word."""
        subwords = Words.of_lists(parts)
        return Words(self.codes.expand(subwords.codes), subwords.distinct)

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each distinct word in the batch."""
        return np.bincount(self.codes.values, minlength=len(self.distinct))


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return Words.of_lists(pc.ascii_split_whitespace(texts))


def tokenize_letters(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters."""
    words = tokenize_whitespace(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), _NOT_LETTERS, " "
    )
    return words.split(pc.ascii_split_whitespace(letters))


def factorize_tuples(*columns: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based code to each distinct row of the given non-negative integer columns."""
    codes = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if upper_bound * radix >= 2**63:
            codes, upper_bound = pd.factorize(codes)[0], len(codes)
        codes = codes * radix + column
        upper_bound = upper_bound * radix
    return pd.factorize(codes)[0]
