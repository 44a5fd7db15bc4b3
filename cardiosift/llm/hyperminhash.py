"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A shingle's hash selects a register. Each register stores its minimum hash in floating-point form: the number of
leading zeros and the first bits after them. A register takes 16 bits:

    bit 15: densified    bits 14-10: leading zeros    bits 9-0: mantissa

Short texts leave some registers empty. These are densified by copying a filled register, in a probe order shared by
all texts (Shrivastava, "Optimal Densification", 2017), so two registers still match with probability equal to the
Jaccard similarity and LSH banding works at any text length. Similarity estimates exclude densified registers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cardiosift.llm.ragged import Ragged, lengths_to_offsets, splitmix64, spans
from cardiosift.llm.words import factorize_tuples, tokenize_whitespace

REGISTERS = 200
MANTISSA_BITS = 10
MAX_ZEROS = 31
DENSIFIED_FLAG = 1 << 15

_VALUE_BITS = MAX_ZEROS + 1 + MANTISSA_BITS
_EMPTY = 1 << _VALUE_BITS


def shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    """Return a 64-bit hash for each distinct shingle of each text. Hashes are stable across batches."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded, starts = _build_shingle_windows(
        words.codes, word_hashes[words.codes.values], width
    )
    rolling_hashes = padded.copy()
    for step in range(1, width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes[:-step] += padded[step:]
    hashes = splitmix64(rolling_hashes[starts.values])
    is_duplicate = pd.Index(hashes + starts.owners.astype(np.uint64)).duplicated()
    return Ragged(starts.offsets, hashes).where(~is_duplicate)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingles of each text as small integer ids that are collision-free within the batch."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    padded, starts = _build_shingle_windows(words.codes, words.codes.values + 1, width)
    shingle_ids = factorize_tuples(
        *(padded[starts.values + step] for step in range(width))
    )
    return Ragged(starts.offsets, shingle_ids).tally()[0]


def set_digests(hashes: Ragged) -> np.ndarray:
    """Return an order-independent 128-bit digest for each set of hashes."""
    halves = [
        hashes.sums(values.view(np.int64))
        for values in (hashes.values, splitmix64(hashes.values))
    ]
    return np.stack(halves, axis=1)


def sketch(hashes: Ragged) -> np.ndarray:
    """Build one row of registers for each set of hashes. The sketch of an empty set is undefined."""
    register_idx = (
        (hashes.values >> _VALUE_BITS) * REGISTERS >> 64 - _VALUE_BITS
    ).view(np.int64)
    minima = np.full(len(hashes) * REGISTERS, _EMPTY, np.int64)
    np.minimum.at(
        minima,
        hashes.owners * REGISTERS + register_idx,
        hashes.values.view(np.int64) & _EMPTY - 1,
    )
    fractions, exponents = np.frexp(np.clip(minima, 1 << MANTISSA_BITS, _EMPTY - 1))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (
        (_VALUE_BITS - exponents << MANTISSA_BITS | mantissas)
        .astype("<u2")
        .reshape(-1, REGISTERS)
    )

    filled = (minima < _EMPTY).reshape(-1, REGISTERS)
    rows, columns = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for source_idx in (
        splitmix64(np.arange(1, REGISTERS**2 + 1))
        .reshape(-1, REGISTERS)
        .argsort(axis=0)
    ):
        hits = filled[rows, source_idx[columns]]
        registers[rows[hits], columns[hits]] = (
            registers[rows[hits], source_idx[columns[hits]]] | DENSIFIED_FLAG
        )
        rows, columns = rows[~hits], columns[~hits]
    return registers


def estimate_jaccard(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one sketch to each of `others`, correcting for compression collisions."""
    filled = registers < DENSIFIED_FLAG
    matches = np.count_nonzero((others == registers) & filled, axis=1)
    filled_in_either = np.count_nonzero((others < DENSIFIED_FLAG) | filled, axis=1)
    return (matches - expected_collisions(size, other_sizes)) / filled_in_either


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between disjoint sets of the given sizes.

    A register's minimum is exponentially distributed. Two minima collide if they have the same number of leading
    zeros and fall into the same equal-width mantissa bin within that range.
    """
    unique_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    rate = size / REGISTERS
    other_rates = unique_sizes / REGISTERS
    lower_bounds = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    joint_survival = np.exp(-np.outer(rate + other_rates, lower_bounds))
    same_bin_factor = (
        (joint_survival - joint_survival**2) @ lower_bounds / (1 << MANTISSA_BITS)
    )
    return (REGISTERS * rate * other_rates / (rate + other_rates) * same_bin_factor)[
        inverse
    ]


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate at `threshold` within `miss_rate`."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


def min_jaccard_estimate(threshold: float, miss_rate: float) -> float:
    """Return the estimate cutoff that a pair at `threshold` misses with binomial probability at most `miss_rate`."""
    cdf = 0.0
    for matches in range(REGISTERS + 1):
        cdf += (
            math.comb(REGISTERS, matches)
            * threshold**matches
            * (1 - threshold) ** (REGISTERS - matches)
        )
        if cdf > miss_rate:
            break
    return (matches - 1) / REGISTERS


def _build_shingle_windows(
    codes: Ragged, values: np.ndarray, width: int
) -> tuple[np.ndarray, Ragged]:
    """Return the word values, zero-padded after each text, and the start index of each text's shingles in that array.

    A text with fewer than `width` words has one shingle, which extends into the padding.
    """
    padded = np.zeros(len(values) + width * len(codes), values.dtype)
    text_starts = codes.offsets[:-1] + width * np.arange(len(codes))
    padded[spans(text_starts, codes.lengths)] = values
    shingle_counts = np.maximum(codes.lengths - width + 1, codes.lengths > 0)
    return padded, Ragged(
        lengths_to_offsets(shingle_counts), spans(text_starts, shingle_counts)
    )
