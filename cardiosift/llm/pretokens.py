"""Load byte-level BPE files from the `tokenizers` library, and pre-tokenize and encode texts with them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardiosift.errors import InputError, SetupError
from cardiosift.llm.ragged import Ragged
from cardiosift.llm.words import Words, tokenize_whitespace

MEMO_ENTRIES = 400_000
MEMO_BYTES = 16 << 20

# Normalizer and pre-tokenizer config of word tokenizers. They drop whitespace, so words can be split independently.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Characters that fall back to `tokenizers`: all but the Latin, Cyrillic and punctuation characters that NFC leaves
# unchanged and that Arrow and `tokenizers` lowercase and classify identically, regardless of Unicode version.
_UNUSUAL = r"[^!-~\x{a1}-\x{12f}\x{131}-\x{17f}\x{400}-\x{45f}\x{2010}-\x{2027}]"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, otherwise the next code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class TokenizerFile:
    """A tokenizer's JSON definition, read once and shipped to the executors."""

    def __init__(self, path: str):
        if not path.endswith(".json"):
            raise InputError(f"{path} is no JSON file of the tokenizers library.")
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        splitters = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        added_tokens = config["added_tokens"]
        model = config["model"]
        if (
            model["type"] != "BPE"
            or model.get("dropout")
            or not splitters
            or splitters[-1]["type"] != "ByteLevel"
        ):
            raise InputError(f"{path} is no byte-level BPE without dropout.")
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise InputError(f"{path} has added tokens that aren't matched literally.")
        self._added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._splits_by_word = (
            splitters == _WORD_SPLITTERS
            and _flatten_steps(config["normalizer"], "normalizers") == _WORD_NORMALIZERS
            and not re.search(r"\s", "".join(self._added))
        )

    def split(self, texts: pa.Array) -> Words:
        """Split each text into normalized pre-tokens, as UTF-8 bytes. Each added token is a separate pre-token."""
        if not self._splits_by_word:
            return Words.of_lists(self._split_by_library(texts))
        words = tokenize_whitespace(texts)
        needs_fallback = pc.match_substring_regex(
            words.distinct, "|".join([_UNUSUAL, *map(re.escape, self._added)])
        )
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), WORD_PATTERN, r"\0 "
        ).cast(pa.binary())
        fallback = pc.binary_join(
            self._split_by_library(words.distinct.filter(needs_fallback)),
            pa.scalar(b" "),
        )
        return words.split(
            pc.split_pattern(
                pc.replace_with_mask(delimited, needs_fallback, fallback), " "
            )
        )

    def encode(self, pre_tokens: pa.Array) -> Ragged:
        """Encode each pre-token into token ids with the `tokenizers` library."""
        strings = pre_tokens.cast(pa.string()).to_pylist()
        encoding = self._model.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(strings) + 1)
        )
        return Ragged(offsets, np.array(encoding.ids, np.int32))

    def _split_by_library(self, texts: pa.Array) -> pa.Array:
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )

        def pre_tokenize(segment: str) -> list[bytes]:
            if segment in self._added:
                return [segment.encode()]
            normalizer = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            splits = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(segment) if normalizer else segment
            )
            return [
                token.translate(char_to_byte).encode("latin-1") for token, _ in splits
            ]

        rows = [
            [
                token
                for part in added_pattern.split(text)
                for token in pre_tokenize(part)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.binary()))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _model(self) -> Tokenizer:
        """The tokenizer with truncation, padding and the steps already applied by `split` disabled."""
        disabled_steps = dict.fromkeys(
            ["normalizer", "post_processor", "truncation", "padding"]
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(self.definition) | disabled_steps)
        )
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer


class EncodingCache:
    """Bounded cache of token ids for the first pre-tokens a task sees, which include all the frequent ones."""

    def __init__(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = Ragged(np.zeros(1, np.int64), np.zeros(0, np.int32))

    def encode(
        self, pre_tokens: Words, encode_fn: Callable[[pa.Array], Ragged]
    ) -> Ragged:
        """Return the token ids of each text, calling `encode_fn` on the cache misses."""
        batch_idx = (
            pc.index_in(self._known, pre_tokens.distinct).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(pre_tokens.distinct), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = pre_tokens.distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        ids = self._ids.followed_by(encode_fn(misses))
        if (
            len(ids) <= MEMO_ENTRIES
            and self._known.nbytes + misses.nbytes <= MEMO_BYTES
        ):
            self._known, self._ids = pa.concat_arrays([self._known, misses]), ids
        return pre_tokens.codes.expand(ids.take(cache_idx))


def _flatten_steps(config: dict | None, key: str) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer config, which may be missing, a single step or a sequence."""
    return config.get(key, [config]) if config else []
