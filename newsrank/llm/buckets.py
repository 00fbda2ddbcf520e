"""Compare bucket members pairwise in bounded-size tasks, without materializing the pairs.

Oversized buckets are split into blocks, and each pair of blocks is compared in its own tile. Each
task emits the edges it finds as a spanning forest, so its output is no larger than its input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.arrays import find_run_offsets
from newsrank.operators.skew import lookup_join, spread
from newsrank.sources.scratch import materialize

TILE_SIDE = 8_192

_ALONE, _LEFT, _RIGHT = 0, 1, 2


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replace `bucket` with `tile` and `side` so each pair of bucket members is compared once."""
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / TILE_SIDE).alias("strips")
    )
    oversized_buckets = materialize(block_counts.filter(F.col("strips") > 1))
    n_blocks = F.coalesce("strips", F.lit(1))
    replicated = lookup_join(members, oversized_buckets, "bucket", "left").select(
        *members.columns,
        F.pmod(F.xxhash64("member"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    block, other_block = F.col("own"), F.col("other")
    tile_cols = {
        "tile": F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ),
        "side": F.when(block == other_block, _ALONE)
        .when(block < other_block, _LEFT)
        .otherwise(_RIGHT),
    }
    return replicated.withColumns(tile_cols).drop("bucket", "own", "other")


def partition_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition as `get_comparison_ranges` requires."""
    return spread(tiles, "tile").sortWithinPartitions("tile", "side")


def get_comparison_ranges(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the `[start, end)` range of rows to compare each row with. Tiles must be complete."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    block_end, tile_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (find_run_offsets(tile, side), find_run_offsets(tile))
    )
    is_diagonal = side == _ALONE
    next_row = np.arange(1, len(tile) + 1)
    return np.where(is_diagonal, next_row, block_end), np.where(
        is_diagonal, block_end, tile_end
    )


class UnionFind:
    """Track connected components of a batch's members. A member may appear in multiple rows."""

    def __init__(self, members: np.ndarray) -> None:
        self.members, self.node_of_row = np.unique(members, return_inverse=True)
        self._parent = np.arange(len(self.members))

    def connect(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while (disjoint := self._parent[left] != self._parent[right]).any():
            left = self._parent[left[disjoint]]
            right = self._parent[right[disjoint]]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parent[self._parent], self._parent
            ):
                self._parent = grandparents

    def connect_block(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Merge the components connected by an adjacency matrix.

        The first edge of each row and column is applied up front, which leaves few edges to merge.
        """
        row_has_edge = adjacency.any(axis=1)
        col_has_edge = adjacency.any(axis=0)
        self.connect(
            rows[row_has_edge], columns[adjacency.argmax(axis=1)[row_has_edge]]
        )
        self.connect(
            rows[adjacency.argmax(axis=0)[col_has_edge]], columns[col_has_edge]
        )
        row_roots, col_roots = (
            self._parent[self.node_of_row[side]] for side in (rows, columns)
        )
        row, column = np.nonzero(adjacency & (row_roots[:, None] != col_roots))
        self.connect(rows[row], columns[column])

    @property
    def roots(self) -> np.ndarray:
        """The smallest member of each member's component, in `members` order."""
        return self.members[self._parent]
