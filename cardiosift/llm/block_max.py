"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are split into blocks of consecutive rows, and each term's posting list records its maximum weight
per block. This gives an upper bound on a query's dot product with any row in a block. Blocks are scored in descending
order of upper bound, and the search stops when every remaining bound is below the current k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardiosift.llm.ragged import Ragged, spans

BLOCK_ROWS = 64
# Queries are searched in vectorized batches of about this many partial bounds.
BOUNDS_PER_GROUP = 2_000_000
# Round scores so that ties don't depend on floating-point summation order.
DECIMALS = 12


@dataclass(frozen=True)
class SparseVectors:
    """Sparse row vectors, stored as each row's `terms` with a positive weight per term."""

    terms: Ragged
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def take(self, rows: np.ndarray) -> SparseVectors:
        return SparseVectors(
            self.terms.take(rows),
            Ragged(self.terms.offsets, self.weights).take(rows).values,
        )


class BlockMaxIndex:
    """Posting lists sorted by term and row. A *run* is the part of a term's posting list within one block."""

    def __init__(self, vectors: SparseVectors):
        self._blocks = len(vectors) // BLOCK_ROWS + 1
        order = np.argsort(vectors.terms.values, kind="stable")
        blocks, row_offsets = np.divmod(vectors.terms.owners[order], BLOCK_ROWS)
        self._places = row_offsets.astype(np.uint8)
        self._weights = vectors.weights[order]
        self._runs, starts = np.unique(
            vectors.terms.values[order] * self._blocks + blocks, return_index=True
        )
        self._run_offsets = np.append(starts, len(order))
        self._run_maxima = np.maximum.reduceat(self._weights, starts)

    def search(
        self, queries: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `count` rows by dot product, and their scores, in descending order.

        Ties go to the lower row index. If too few rows share a term with the query, pad with row -1 and score 0.
        """
        rows = np.full((len(queries), count), -1)
        scores = np.zeros((len(queries), count))
        nonempty_queries = np.flatnonzero(queries.terms.lengths)
        batch_ids = (
            queries.terms.offsets[nonempty_queries]
            * max(self._blocks, BLOCK_ROWS)
            // BOUNDS_PER_GROUP
        )
        for batch in np.split(nonempty_queries, np.flatnonzero(np.diff(batch_ids)) + 1):
            rows[batch], scores[batch] = self._search_group(queries.take(batch), count)
        return rows, scores

    def _search_group(
        self, queries: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.full((len(queries), count), -1)
        scores = np.zeros((len(queries), count))
        upper_bounds = self._bounds(queries)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, blocks[active]]
            active = active[
                (upper_bound > 0)
                & (upper_bound + 10.0**-DECIMALS >= scores[active, -1])
            ]
            if not len(active):
                break
            blocks = blocks[active]
            candidate_rows = np.hstack(
                [rows[active], blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)]
            )
            candidate_scores = np.hstack(
                [scores[active], self._score_blocks(queries.take(active), blocks)]
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, :count]
            rows[active] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Compute an upper bound on the dot product for each query and block."""
        starts = np.searchsorted(self._runs, queries.terms.values * self._blocks)
        lengths = (
            np.searchsorted(self._runs, (queries.terms.values + 1) * self._blocks)
            - starts
        )
        runs = spans(starts, lengths)
        cells = (
            np.repeat(queries.terms.owners * self._blocks, lengths)
            + self._runs[runs] % self._blocks
        )
        products = np.repeat(queries.weights, lengths) * self._run_maxima[runs]
        return np.bincount(cells, products, len(queries) * self._blocks).reshape(
            -1, self._blocks
        )

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every row in its block."""
        query_indices = queries.terms.owners
        run_keys = queries.terms.values * self._blocks + blocks[query_indices]
        starts, ends = (
            self._run_offsets[np.searchsorted(self._runs, run_keys, side)]
            for side in ("left", "right")
        )
        postings = spans(starts, ends - starts)
        cells = (
            np.repeat(query_indices * BLOCK_ROWS, ends - starts)
            + self._places[postings]
        )
        products = np.repeat(queries.weights, ends - starts) * self._weights[postings]
        return (
            np.bincount(cells, products, len(queries) * BLOCK_ROWS)
            .reshape(-1, BLOCK_ROWS)
            .round(DECIMALS)
        )
