"""Compile BPE merge rules into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE produces (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). It starts as one state with a self-loop for each byte, and each merge
(u, v) is applied in rank order:

1. Wherever a transition u is followed by a transition v, add a transition uv to the state that the pair reaches.
2. Redirect the transitions u to a copy of their target state that has no transition v.

Exactly one path then matches any word, and its labels are the word's encoding. Merges aren't needed after compilation.

All transitions with the same label share a target state, so the table only has to record which transitions exist.
A transition uv exists wherever u did when uv was added. Columns are ordered so that each token is followed by the
tokens that extend it, latest first. Each merge thus removes one column range, and a row is a short list of such ranges.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardiosift.errors import InputError
from cardiosift.llm.pretokens import byte_alphabet
from cardiosift.llm.ragged import Ragged, lengths_to_offsets

START_STATE = 0
# Input symbols are a word's bytes. The last byte is offset by 256 if the vocabulary has an end-of-word suffix.
SYMBOLS = 512

MergeRule = tuple[int, int, int]


class TokenAutomaton:
    """A DFA compiled from a byte-level BPE tokenizer's JSON definition. Its size depends only on the vocabulary."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or decoder not in (None, "ByteLevel")
        ):
            raise InputError(
                "Only plain merges, with no decoder or the byte-level one, can be compiled."
            )
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._size = max((vocabulary | added_tokens).values()) + 1
        self._end_shift = 256 if word_suffix else 0
        self._added = pa.array(
            [content.encode() for content in added_tokens], pa.binary()
        )
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        alphabet = [
            character + suffix
            for suffix in dict.fromkeys(["", word_suffix])
            for character in byte_alphabet()
        ]
        if not vocabulary.keys() >= set(alphabet):
            raise InputError("The vocabulary must have a token for every byte.")
        token_symbols = {
            vocabulary[token]: (symbol,) for symbol, token in enumerate(alphabet)
        }
        self._apply_gadgets(
            _build_merge_rules(model["merges"], vocabulary, set(token_symbols)),
            token_symbols,
        )
        self._index_spellings(token_symbols)
        self._labels = _labels(
            vocabulary, added_tokens, self._size, as_bytes=bool(decoder)
        )
        self._separator = b"" if decoder else b" "

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition for the corresponding token."""
        cells = (states * self._size + self._columns[tokens]).astype(
            self._missing.dtype
        )
        return self._is_label[tokens] & (
            self._missing.searchsorted(cells, "right") & 1 == 0
        )

    def encode(self, pre_tokens: pa.Array) -> Ragged:
        """Encode each pre-token as the token ids along its DFA path, or as a single id if it is an added token."""
        paths = self._paths(Ragged.of_bytes(pre_tokens))
        added_indices = pc.index_in(pre_tokens, self._added).fill_null(-1).to_numpy()
        encodings = paths.followed_by(
            Ragged(np.arange(len(self._added) + 1), self._added_ids)
        )
        return encodings.take(
            np.where(
                added_indices < 0, np.arange(len(paths)), len(paths) + added_indices
            )
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < self._size))
        ids = Ragged(ids.offsets, ids.values.astype(np.int32, copy=False))
        ids = ids.where(
            self._labels.is_valid().to_numpy(zero_copy_only=False)[ids.values]
        )
        labels = pa.LargeListArray.from_arrays(
            ids.offsets, self._labels.take(ids.values)
        )
        joined_bytes = pc.binary_join(labels, pa.scalar(self._separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined_bytes.to_pylist()],
            pa.string(),
        )

    def _apply_gadgets(
        self,
        merge_rules: Sequence[MergeRule],
        token_symbols: dict[int, tuple[int, ...]],
    ) -> None:
        """Build the transition table, adding each token that gets a transition to `token_symbols` in place."""
        columns, widths = _compute_column_order(merge_rules, self._size)
        start_row = array("i")
        # Each token's target state, represented by the sorted bounds of the column ranges it has no transitions for.
        targets = [start_row] * self._size
        for (left, right, merged), width in zip(merge_rules, widths, strict=True):
            left_target = targets[left]
            column = columns[right]
            index = bisect_right(left_target, column)
            if left in token_symbols and right in token_symbols and index % 2 == 0:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                targets[merged] = targets[right]
                targets[left] = (
                    left_target[:index]
                    + array("i", (column, column + width))
                    + left_target[index:]
                )

        states = {start_row.tobytes(): START_STATE}
        self.targets = np.array(
            [states.setdefault(row.tobytes(), len(states)) for row in targets]
        )
        self._columns = np.array(columns)
        self._is_label = np.isin(np.arange(self._size), list(token_symbols))
        cell_dtype = np.min_scalar_type(len(states) * self._size)
        self._missing = np.concatenate(
            [
                np.frombuffer(row, np.intc).astype(cell_dtype) + state * self._size
                for row, state in states.items()
            ]
        )

    def _index_spellings(self, token_symbols: Mapping[int, tuple[int, ...]]) -> None:
        """Build a trie that maps symbol sequences to token ids. Its root is node 0."""
        edges: dict[int, int] = {}
        terminal_nodes = []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * SYMBOLS + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(edges))
        self._spelled = np.full(len(edges) + 1, -1, np.int32)
        self._spelled[terminal_nodes] = list(token_symbols)

    def _paths(self, words: Ragged) -> Ragged:
        """Run the DFA on all words at once, one symbol per step, then backtrack from each word's end to get its path.

        Of the tokens that end at a symbol, exactly one has a transition from the state at its start position.
        """
        depths = np.arange(len(words.values)) - np.repeat(
            words.offsets[:-1], words.lengths
        )
        starts, ends, tokens = self._spelled_labels(words)
        steps = depths[ends]
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        tokens = tokens[order]
        # Index -1 is a sentinel that stays at START_STATE and precedes the first symbol of every word.
        predecessors = np.where(depths[starts] > 0, starts - 1, -1)
        state_after = np.full(len(depths) + 1, START_STATE)
        backpointers = np.zeros(len(depths), np.int64)
        for low, high in pairwise(lengths_to_offsets(np.bincount(steps))):
            accepted = low + np.flatnonzero(
                self.has_arc(state_after[predecessors[low:high]], tokens[low:high])
            )
            state_after[ends[accepted]] = self.targets[tokens[accepted]]
            backpointers[ends[accepted]] = accepted

        on_path = np.zeros(len(depths), bool)
        positions = words.offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = predecessors[backpointers[positions]]
            positions = positions[positions >= 0]
        return Ragged(words.offsets, tokens[backpointers]).where(on_path)

    def _spelled_labels(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Return the start position, inclusive end position and id of every token match within a word."""
        is_word_end = np.zeros(len(words.values), bool)
        is_word_end[words.offsets[1:] - 1] = True
        symbols = words.values + self._end_shift * is_word_end
        ends = np.arange(len(symbols), dtype=np.int32)
        nodes = np.zeros(len(symbols), np.int64)
        matches = [(ends[:0],) * 3]
        while len(ends):
            nodes = self._branches.get_indexer(nodes * SYMBOLS + symbols[ends]) + 1
            tokens = self._spelled[nodes]
            terminal = np.flatnonzero(tokens >= 0)
            matches.append(
                (ends[terminal] - (len(matches) - 1), ends[terminal], tokens[terminal])
            )
            active = np.flatnonzero((nodes > 0) & ~is_word_end[ends])
            nodes, ends = nodes[active], ends[active] + 1
        return tuple(np.concatenate(column) for column in zip(*matches, strict=True))


def _build_merge_rules(
    merges: Sequence, vocabulary: Mapping[str, int], defined_ids: set[int]
) -> list[MergeRule]:
    """Validate the merges and return the (left, right, merged) token ids of each."""
    merge_rules = []
    for merge in merges:
        left_token, right_token = merge.split(" ") if isinstance(merge, str) else merge
        left = vocabulary[left_token]
        right = vocabulary[right_token]
        merged = vocabulary[left_token + right_token]
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise InputError(
                f"The merge {merge} uses a token before it is made, or makes one a second time."
            )
        defined_ids.add(merged)
        merge_rules.append((left, right, merged))
    return merge_rules


def _compute_column_order(
    merge_rules: Sequence[MergeRule], size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and, for each merge (u, v), the column count of v and its later extensions."""
    subtree_sizes = [1] * size
    offsets = {}
    widths = []
    for left, right, merged in reversed(merge_rules):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    columns = lengths_to_offsets(
        [0 if token in offsets else subtree_sizes[token] for token in range(size)]
    )[:-1].tolist()
    for left, _, merged in merge_rules:
        columns[merged] = columns[left] + offsets[merged]
    return columns, widths[::-1]


def _labels(
    vocabulary: Mapping[str, int],
    added_tokens: Mapping[str, int],
    size: int,
    as_bytes: bool,
) -> pa.Array:
    """Build the decoding table that maps each id to its vocabulary string or to the raw bytes it represents."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_alphabet())
    }
    labels: list[bytes | None] = [None] * size
    for token, token_id in {**vocabulary, **added_tokens}.items():
        is_byte_level = as_bytes and token not in added_tokens
        labels[token_id] = (
            token.translate(char_to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
    return pa.array(labels, pa.binary())
