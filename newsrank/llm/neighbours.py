"""Exact k-nearest-neighbour search over sparse vectors using a block-max inverted index.

Examples are partitioned into blocks, and each term's posting list stores its maximum weight per
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These give
an upper bound on a query's score in each block. Blocks are scored in descending bound order until
the next bound falls below the query's k-th best similarity. Queries run in vectorised batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsrank.functions.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    portions,
    concat_ranges,
    find_run_offsets,
)

_CELLS_PER_BATCH = 1 << 19
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """CSR-style sparse vectors: row i holds the next `counts[i]` terms (ascending) and weights."""

    terms: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entry_indices = concat_ranges(
            counts_to_offsets(self.counts)[row_indices], self.counts[row_indices]
        )
        return SparseRows(
            self.terms[entry_indices],
            self.weights[entry_indices],
            self.counts[row_indices],
        )

    def normalised(self) -> SparseRows:
        """Return L2-normalised rows, whose dot products are cosine similarities."""
        row_indices = counts_to_parent_indices(self.counts)
        norms = np.sqrt(np.bincount(row_indices, self.weights**2))
        return SparseRows(self.terms, self.weights / norms[row_indices], self.counts)


@dataclass(frozen=True)
class Neighbours:
    """Top-k example indices and dot products per query, padded with -1 and 0 respectively."""

    examples: np.ndarray
    similarities: np.ndarray
    blocks_scored: int


class BlockMaxIndex:
    """Inverted index over examples with positive weights and term ids below `n_terms`.

    Maxima are stored only for blocks containing the term, so size is linear in the posting count.
    """

    def __init__(
        self, examples: SparseRows, n_terms: int, block_size: int = 64
    ) -> None:
        row_indices = counts_to_parent_indices(examples.counts)
        non_empty_rows = np.flatnonzero(examples.counts)
        # Cluster examples by their highest-weighted term to keep other blocks' bounds low.
        top_entries = np.lexsort((-examples.weights, row_indices))[
            counts_to_offsets(examples.counts)[non_empty_rows]
        ]
        order = non_empty_rows[
            np.lexsort((-examples.weights[top_entries], examples.terms[top_entries]))
        ]
        positions = np.zeros(len(examples.counts), np.int64)
        positions[order] = np.arange(len(order))

        self.n_blocks = max(1, -(-len(order) // block_size))
        padding = self.n_blocks * block_size - len(order)
        self._examples = np.pad(order, (0, padding), constant_values=-1).reshape(
            -1, block_size
        )
        block_ids, slots = np.divmod(positions[row_indices], block_size)
        cell_keys = examples.terms * self.n_blocks + block_ids
        cell_order = np.argsort(cell_keys, kind="stable")
        self._slots = slots[cell_order]
        self._weights = examples.weights[cell_order]
        self._cells = cell_keys[cell_order]
        cell_offsets = find_run_offsets(self._cells)[:-1]
        term_ids, self._blocks = np.divmod(self._cells[cell_offsets], self.n_blocks)
        self._block_max = np.maximum.reduceat(self._weights, cell_offsets)
        self._first_block = counts_to_offsets(np.bincount(term_ids, minlength=n_terms))

    def search(self, queries: SparseRows, k: int) -> Neighbours:
        """Return each query's top `k` examples by positive dot product, lowest index first on ties."""
        n_queries, blocks_scored = len(queries.counts), 0
        examples = np.full((n_queries, k), -1)
        similarities = np.zeros((n_queries, k))
        non_empty_rows = np.flatnonzero(queries.counts)
        for batch_slice in portions(
            queries.counts[non_empty_rows] * max(self._examples.shape), _CELLS_PER_BATCH
        ):
            rows = non_empty_rows[batch_slice]
            upper_bounds = self._bounds(queries.take(rows))
            block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
            active = np.arange(len(rows))
            for block_ids in block_order.T:
                bound = upper_bounds[active, block_ids[active]]
                active = active[
                    (bound > 0)
                    & (bound + _ROUNDING_TOLERANCE >= similarities[rows[active], -1])
                ]
                if not len(active):
                    break
                active_rows = rows[active]
                active_blocks = block_ids[active]
                scores = np.hstack(
                    [
                        similarities[active_rows],
                        self._score(queries.take(active_rows), active_blocks),
                    ]
                )
                candidates = np.where(
                    scores > 0,
                    np.hstack([examples[active_rows], self._examples[active_blocks]]),
                    -1,
                )
                top_k = np.lexsort((candidates, -scores))[:, :k]
                examples[active_rows] = np.take_along_axis(candidates, top_k, axis=1)
                similarities[active_rows] = np.take_along_axis(scores, top_k, axis=1)
                blocks_scored += len(active)
        return Neighbours(examples, similarities, blocks_scored)

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        starts = self._first_block[queries.terms]
        block_counts = self._first_block[queries.terms + 1] - starts
        cell_indices = concat_ranges(starts, block_counts)
        n_blocks = self.n_blocks
        products = (
            np.repeat(queries.weights, block_counts) * self._block_max[cell_indices]
        )
        output_indices = (
            np.repeat(counts_to_parent_indices(queries.counts) * n_blocks, block_counts)
            + self._blocks[cell_indices]
        )
        return np.bincount(
            output_indices, products, len(queries.counts) * n_blocks
        ).reshape(-1, n_blocks)

    def _score(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with the examples in its corresponding block."""
        query_indices = counts_to_parent_indices(queries.counts)
        block_size = self._examples.shape[1]
        cell_keys = queries.terms * self.n_blocks + block_ids[query_indices]
        starts = np.searchsorted(self._cells, cell_keys)
        n_postings = np.searchsorted(self._cells, cell_keys, "right") - starts
        posting_indices = concat_ranges(starts, n_postings)
        products = (
            np.repeat(queries.weights, n_postings) * self._weights[posting_indices]
        )
        output_indices = (
            np.repeat(query_indices * block_size, n_postings)
            + self._slots[posting_indices]
        )
        return np.bincount(
            output_indices, products, len(block_ids) * block_size
        ).reshape(-1, block_size)
