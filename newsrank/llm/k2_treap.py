"""K2-treap: a sparse matrix stored as a quadtree in which each cell holds its maximum value.

Based on Brisaboa, de Bernardo, Konow and Navarro, "K2-Treaps: Range Top-k Queries in Compact
Space" (2014). Each cell stores its highest-valued point and partitions the remaining points among
its four quadrants, so each point is stored once. Queries return the top-k columns by weighted sum
over a set of rows. With terms as rows and documents as columns, these are the top-scoring
documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from newsrank.llm.bit_packing import PackedReader, pack, get_bit_width

# Minimum number of ranges to expand per search step, to amortise NumPy overhead.
_MIN_STEP = 256
# While the frontier holds more cells than this, the search expands the narrowest ranges first.
FRONTIER_CELLS = 1 << 20

_EMPTY, _ROOT = 0, 1


def compress(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> list[bytes]:
    """Encode distinct points as treap levels, root first. Values must be below 2**31.

    Each level has an occupancy bitmap with one bit per quadrant of each parent cell. For every
    occupied cell it stores the point's offset within the cell, which takes fewer bits in smaller
    cells, and its value, delta-encoded against the parent's.
    """
    rows, columns = rows.astype(np.int32), columns.astype(np.int32)
    priorities = (values.astype(np.int64) << 32) | np.arange(len(values))
    remaining_rows, remaining_columns = rows, columns
    parents = np.zeros(len(values), np.int32)
    parent_values = np.array([2**31 - 1])
    levels = []
    for height in range(max(get_bit_width(rows), get_bit_width(columns), 1), -1, -1):
        is_lower = (remaining_rows >> height) & 1
        is_right = (remaining_columns >> height) & 1
        quadrants = 4 * parents + 2 * is_lower + is_right
        max_priorities = np.full(4 * len(parent_values), -1)
        np.maximum.at(max_priorities, quadrants, priorities)
        occupied = max_priorities >= 0
        points = max_priorities[occupied] & 0xFFFFFFFF
        deltas = parent_values[np.flatnonzero(occupied) >> 2] - values[points]
        packed_offsets = (
            pack(axis[points] & ((1 << height) - 1), height) for axis in (rows, columns)
        )
        header = (
            bytes([get_bit_width(deltas)])
            + np.packbits(occupied, bitorder="little").tobytes()
        )
        levels.append(
            b"".join([header, pack(deltas, get_bit_width(deltas)), *packed_offsets])
        )

        remaining = np.flatnonzero(priorities != max_priorities[quadrants])
        parents = (np.cumsum(occupied, dtype=np.int32) - 1)[quadrants[remaining]]
        remaining_rows = remaining_rows[remaining]
        remaining_columns = remaining_columns[remaining]
        priorities = priorities[remaining]
        parent_values = values[points]
    return levels


@dataclass(frozen=True)
class K2Treap:
    """A decoded treap. Cells are numbered in level order; cell 0 is the sentinel for empty cells.

    `halves[2 * cell + lower]` holds the left and right quadrants of a cell's upper or lower half.
    """

    height: int
    n_columns: int
    halves: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    maxima: np.ndarray

    @classmethod
    def open(cls, levels: Sequence[bytes]) -> K2Treap:
        """Decode compressed levels into numbered cells with absolute coordinates and values."""
        row_starts = column_starts = np.zeros(1, np.int64)
        maxima, n_cells = np.array([2**31 - 1]), 1
        quadrants = []
        points = [(row_starts, column_starts, column_starts)]
        for height, level in zip(reversed(range(len(levels))), levels, strict=True):
            reader = PackedReader(level[1:])
            occupied = np.flatnonzero(reader.take(4 * len(maxima), 1))
            parents, n_occupied = occupied >> 2, len(occupied)
            quadrants.append(np.full(4 * len(maxima), _EMPTY, np.int32))
            quadrants[-1][occupied] = np.arange(
                n_cells, n_cells := n_cells + n_occupied
            )
            maxima = maxima[parents] - reader.take(n_occupied, level[0])
            row_starts = row_starts[parents] + (((occupied >> 1) & 1) << height)
            column_starts = column_starts[parents] + ((occupied & 1) << height)
            points.append(
                (
                    *(
                        starts + reader.take(n_occupied, height)
                        for starts in (row_starts, column_starts)
                    ),
                    maxima,
                )
            )
        quadrants[0][:] = _EMPTY
        rows, columns, maxima = (
            np.concatenate(axis, dtype=np.int32) for axis in zip(*points)
        )
        halves = np.concatenate(quadrants).reshape(-1, 2)
        return cls(
            len(levels) - 1, int(columns.max()) + 1, halves, rows, columns, maxima
        )

    def best_columns(
        self, rows: np.ndarray, weights: np.ndarray, k: int, existing_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns and scores that rank in the top `k` when merged with `existing_scores`.

        A column's score is its sum over the distinct `rows`, weighted by `weights`, and must be
        positive. All ties for k-th place are returned.

        The search is branch and bound over all rows at once. A column range has one cell on each
        row's path, and their weighted maxima bound what any column in it can still gain. Ranges
        with the highest bounds are split first; those below the current k-th best score are pruned.
        """
        partial_scores = np.zeros(self.n_columns + 1, np.int64)
        columns = scores = np.zeros(0, np.int64)
        frontier = _ColumnRanges.whole(self.height, len(rows))
        while len(frontier.starts):
            selected, deferred = frontier.most_promising()
            children = self._halve(selected, rows, weights, partial_scores)
            is_leaf = children.heights == 0
            columns = np.concatenate([columns, children.starts[is_leaf]])
            scores = np.concatenate([scores, children.bounds[is_leaf]])
            min_score = _get_kth_highest(np.concatenate([existing_scores, scores]), k)
            columns = columns[scores >= min_score]
            scores = scores[scores >= min_score]
            open_ranges = children.take(
                np.flatnonzero(~is_leaf & (children.bounds >= min_score))
            )
            frontier = open_ranges.plus(
                deferred.take(np.flatnonzero(deferred.bounds >= min_score))
            )
        return columns, scores

    def _halve(
        self,
        ranges: _ColumnRanges,
        rows: np.ndarray,
        weights: np.ndarray,
        partial_scores: np.ndarray,
    ) -> _ColumnRanges:
        """Split sorted ranges in half, adding visited points to `partial_scores` in place."""
        cells, heights = ranges.cells, ranges.heights - 1
        match_indices = np.flatnonzero(self.rows.take(cells) == rows)
        matched_cells = cells.ravel()[match_indices]
        np.add.at(
            partial_scores,
            self.columns[matched_cells],
            self.maxima[matched_cells] * weights[match_indices % len(rows)],
        )

        is_lower = (rows >> heights[:, None]) & 1
        quadrants = self.halves.take(2 * cells + is_lower, axis=0)
        quadrants = quadrants.transpose(0, 2, 1).reshape(-1, len(rows))
        edges = ranges.starts[:, None] + (np.arange(3) << heights[:, None])
        max_partial_scores = np.maximum.reduceat(
            partial_scores, np.minimum(edges, self.n_columns).ravel()
        )
        bounds = (
            max_partial_scores.reshape(-1, 3)[:, :2].ravel()
            + self.maxima.take(quadrants) @ weights
        )
        return _ColumnRanges(
            edges[:, :2].ravel(), np.repeat(heights, 2), bounds, quadrants
        )


@dataclass(frozen=True)
class _ColumnRanges:
    """Ranges of `2**height` columns, each with a score upper bound and one cell per query row."""

    starts: np.ndarray
    heights: np.ndarray
    bounds: np.ndarray
    cells: np.ndarray

    @classmethod
    def whole(cls, height: int, n_rows: int) -> _ColumnRanges:
        zero = np.zeros(1, np.int64)
        roots = np.full((1, n_rows), _ROOT, np.int32)
        return cls(zero, np.full(1, height, np.int32), zero, roots)

    def most_promising(self) -> tuple[_ColumnRanges, _ColumnRanges]:
        """Return the ranges to split next, sorted by start column, and the remaining ranges."""
        order = np.argsort(
            self.heights if self.cells.size > FRONTIER_CELLS else -self.bounds
        )
        max_ranges = max(FRONTIER_CELLS // (8 * self.cells.shape[1]), 1)
        n_promising = np.count_nonzero(self.bounds >= self.bounds.mean())
        selected = order[: min(max(n_promising, _MIN_STEP), max_ranges)]
        return self.take(selected[np.argsort(self.starts[selected])]), self.take(
            order[len(selected) :]
        )

    def take(self, indices: np.ndarray) -> _ColumnRanges:
        return _ColumnRanges(
            *(array.take(indices, axis=0) for array in vars(self).values())
        )

    def plus(self, other: _ColumnRanges) -> _ColumnRanges:
        return _ColumnRanges(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


def _get_kth_highest(scores: np.ndarray, k: int) -> int:
    return max(int(np.partition(scores, -k)[-k]), 1) if len(scores) >= k else 1
