"""Ragged arrays stored as flat NumPy offsets and values, for vectorized batch processing without per-row loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_list_array(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list-of-structs array from offsets and the flat values of each field."""
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lengths_to_offsets(lengths),
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Build from the bytes of an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            offsets - offsets[0],
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(lengths_to_offsets(lengths), self.values[spans(starts, lengths)])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
            self.values[mask],
        )

    def followed_by(self, *others: Ragged) -> Ragged:
        parts = (self, *others)
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            lengths_to_offsets(lengths), np.concatenate([part.values for part in parts])
        )

    def expand(self, lookup: Ragged) -> Ragged:
        """Replace each value with the row of `lookup` at that index, flattening within each row."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.offsets[self.offsets], gathered.values)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Each row's distinct values in ascending order, and how often each occurs. For values from 0 to 2^32 - 1."""
        keys, counts = np.unique(self.owners << 32 | self.values, return_counts=True)
        return (
            Ragged(
                np.searchsorted(keys, np.arange(len(self) + 1) << 32), keys & 0xFFFFFFFF
            ),
            counts,
        )

    def to_arrow(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)
