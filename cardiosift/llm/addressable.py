"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length codes with random access.

Values are replaced by their frequency rank, and each rank is split into chunks, lowest bits first. Level 1 stores
the first chunk of every rank, level 2 the second chunk of those that have one, and so on. Each level has a bitmap
of continuation bits. The number of set bits before a position is its position on the next level, and a rank
directory gives that number in constant time. A lookup therefore reads a few bytes per level and decodes no other value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Bits per chunk on each level. Each width divides 8, and together they cover any 32-bit rank.
CHUNK_BITS = (8, 2, 2, 4, 8, 8)
# Number of 64-bit bitmap words per rank directory entry.
WORDS_PER_COUNT = 8

_LEVEL_ARRAYS = ("chunks", "bitmap", "directory")


@dataclass(frozen=True)
class Level:
    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def pack(cls, bits: int, chunks: np.ndarray, has_next: np.ndarray) -> Level:
        chunks_per_byte = 8 // bits
        chunks = np.pad(chunks.astype(np.uint8), (0, -len(chunks) % chunks_per_byte))
        packed = sum(
            chunks[slot::chunks_per_byte] << slot * bits
            for slot in range(chunks_per_byte)
        )
        continuation_bits = np.pad(
            has_next, (0, -len(has_next) % (64 * WORDS_PER_COUNT))
        )
        bitmap = np.packbits(continuation_bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, WORDS_PER_COUNT).sum(axis=1)
        return cls(bits, packed, bitmap, (popcounts.cumsum() - popcounts).astype("<u4"))

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        byte_index, slot = np.divmod(positions, 8 // self.bits)
        return self.chunks[byte_index] >> slot * self.bits & (1 << self.bits) - 1

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def marks_before(self, positions: np.ndarray) -> np.ndarray:
        block, word_offset = np.divmod(positions >> 6, WORDS_PER_COUNT)
        words = self.bitmap.reshape(-1, WORDS_PER_COUNT)[block]
        prefix_popcount = (
            np.bitwise_count(words)
            * (np.arange(WORDS_PER_COUNT) < word_offset[:, None])
        ).sum(axis=1)
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        word_popcount = np.bitwise_count(self.bitmap[positions >> 6] & low_bits_mask)
        return (self.directory[block] + prefix_popcount + word_popcount).astype(
            np.int64
        )

    def unpack(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all `count` chunks of this level and their continuation bits."""
        slots = [
            self.chunks >> shift & (1 << self.bits) - 1
            for shift in range(0, 8, self.bits)
        ]
        continuation_bits = np.unpackbits(
            self.bitmap.view(np.uint8), count=count, bitorder="little"
        )
        return np.stack(slots, axis=1).ravel()[:count], continuation_bits.view(bool)


@dataclass(frozen=True)
class AddressableCodes:
    """An encoded sequence of `count` token ids. `symbols` lists the distinct ids by descending frequency."""

    count: int
    symbols: np.ndarray
    levels: tuple[Level, ...]

    @classmethod
    def encode(cls, values: np.ndarray) -> AddressableCodes:
        frequencies = np.bincount(values)
        symbols = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        ranks = np.zeros(len(frequencies), np.uint32)
        ranks[symbols] = np.arange(len(symbols))
        remaining, levels = ranks[values], []
        while len(remaining):
            bits = CHUNK_BITS[len(levels)]
            has_next = remaining >= 1 << bits
            levels.append(Level.pack(bits, remaining & (1 << bits) - 1, has_next))
            remaining = remaining[has_next] >> bits
        return cls(len(values), symbols.astype("<u4"), tuple(levels))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Look up the values at the given positions, each from 0 to `count` - 1."""
        ranks = np.zeros(len(positions), np.int64)
        pending, shift = np.arange(len(positions)), 0
        for level in self.levels:
            ranks[pending] |= level.chunks_at(positions) << shift
            has_next = level.continues_at(positions)
            positions = level.marks_before(positions[has_next])
            pending = pending[has_next]
            shift += level.bits
        return self.symbols[ranks]

    def decode(self) -> np.ndarray:
        """Decode all values. This doesn't need the rank directory."""
        return self.symbols[self._ranks_from(0, self.count)]

    def to_arrays(self) -> dict[str, np.ndarray]:
        arrays = {"count": np.array([self.count], "<i8"), "symbols": self.symbols}
        arrays["bits"] = np.array([level.bits for level in self.levels], np.uint8)
        for index, level in enumerate(self.levels):
            arrays |= {f"{name}{index}": getattr(level, name) for name in _LEVEL_ARRAYS}
        return arrays

    @classmethod
    def of_arrays(cls, arrays: Mapping[str, np.ndarray]) -> AddressableCodes:
        levels = (
            Level(bits, *(arrays[f"{name}{index}"] for name in _LEVEL_ARRAYS))
            for index, bits in enumerate(arrays["bits"].tolist())
        )
        return cls(int(arrays["count"][0]), arrays["symbols"], tuple(levels))

    def _ranks_from(self, depth: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        chunks, has_next = self.levels[depth].unpack(count)
        ranks = chunks.astype(np.uint32)
        pending = np.flatnonzero(has_next)
        ranks[pending] |= (
            self._ranks_from(depth + 1, len(pending)) << self.levels[depth].bits
        )
        return ranks
