"""Compress embeddings to a few bytes each using product quantisation and Orchard's algorithm.

Each vector is scaled to integers and split into subvectors (parts), and each subvector is encoded
as the index of the nearest centroid (entry) in its codebook. All arithmetic uses integers, so
codebooks and codes do not depend on row order or partitioning. Each training round scans all
vectors within their partitions; only codebook-sized partial sums are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    flatten_list_array,
    counts_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from newsrank.operators.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from newsrank.sources.scratch import materialize

_PARTIAL_SUMS_SCHEMA = "entry int, position int, total long, n_parts long"


@dataclass(frozen=True)
class Codebooks:
    """Per-subvector codebooks; `entries[part, index]` is an integer centroid in `1 / scale` units.

    They encode vectors of length `dimensions`, zero-padded to split evenly into subvectors.
    """

    entries: np.ndarray
    dimensions: int
    scale: int

    def sha256(self) -> str:
        """Hash all components as comma-separated decimals, ordered by part, entry and position."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance for each integer subvector."""
        subvectors = self.split(vectors).transpose(1, 0, 2)
        indices, distances = zip(
            *map(orchard_search, self.entries, subvectors), strict=True
        )
        return np.stack(indices, axis=1), np.stack(distances, axis=1)

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Split integer vectors into subvectors, indexed as `[vector, part, position]`."""
        return _split_subvectors(vectors, len(self.entries))


def orchard_search(
    entries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry index and squared distance; ties go to the lowest index.

    Implements Orchard, "A fast nearest-neighbor search algorithm" (1991), vectorised over points.
    Each entry has a neighbour list sorted by distance. For each point, the search scans the current
    best entry's list and switches lists whenever it finds a better entry, skipping visited ones.
    It stops when the next neighbour is more than twice as far from the best entry as the point is,
    since by the triangle inequality no later entry can be as close.
    """
    pairwise_distances = _squared_lengths(entries[:, None] - entries)
    neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
    sentinel = np.full((len(entries), 1), np.iinfo(np.int64).max)
    sorted_distances = np.hstack(
        [np.take_along_axis(pairwise_distances, neighbours, axis=1), sentinel]
    )

    medoid = int(pairwise_distances.sum(axis=1, dtype=np.float64).argmin())
    best = np.full(len(points), medoid)
    best_distances = _squared_lengths(points - entries[medoid])
    cursors = np.zeros(len(points), np.int64)
    active = np.arange(len(points))
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, medoid] = True
    while len(active):
        candidates = neighbours[best[active], cursors[active]]
        cursors[active] += 1
        unvisited = np.flatnonzero(~visited[active, candidates])
        point_indices = active[unvisited]
        candidates = candidates[unvisited]
        visited[point_indices, candidates] = True
        distances = _squared_lengths(
            points.take(point_indices, axis=0) - entries.take(candidates, axis=0)
        )
        improved = np.flatnonzero(
            distances
            < best_distances[point_indices] + (candidates < best[point_indices])
        )
        to_update = point_indices[improved]
        best[to_update], best_distances[to_update], cursors[to_update] = (
            candidates[improved],
            distances[improved],
            0,
        )
        next_distances = sorted_distances[best[active], cursors[active]]
        active = active[next_distances <= 4 * best_distances[active]]
    return best, best_distances


def fit_codebooks(
    embeddings: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train codebooks with k-means on all `(vec_id, embedding)` rows that `with_codes` can encode.

    Each component x is quantised to floor(scale * x). Centroids are initialised from the vectors
    with the smallest ids, with null ids last and ties broken by component values. With fewer than
    `n_entries` vectors the codebooks are smaller, and with empty input they are empty. Each round
    updates every centroid to the floored mean of its assigned subvectors; centroids of empty
    clusters are unchanged. Rows are not deduplicated. If vector lengths differ, only the most
    common length is encoded, with ties going to the shortest.
    """
    if not 0 < n_entries <= 256:
        raise ValueError(
            "a codebook has 1 to 256 entries, so that an index fits a byte"
        )
    rows = embeddings.select("vec_id", "embedding")
    quantize = partial(_quantize_vectors, scale=scale)
    quantized = with_computed_columns(rows, "embedding", quantize, "vector array<int>")
    valid_vectors = materialize(
        quantized.select("vec_id", "vector").filter(F.size("vector") > 0)
    )
    dimensions = valid_vectors.agg(
        F.mode(F.size("vector"), deterministic=True)
    ).first()[0]
    if dimensions is None:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), 0, scale)

    vectors = valid_vectors.filter(F.size("vector") == dimensions)
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(n_entries)
    entries = _split_subvectors(
        np.array([seed.vector for seed in seeds]), n_parts
    ).transpose(1, 0, 2)
    codebooks = Codebooks(entries, dimensions, scale)
    for _ in range(rounds):
        codebooks = Codebooks(
            _update_centroids(vectors.select("vector"), codebooks), dimensions, scale
        )
    return codebooks


def with_codes(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code` (one byte per subvector) and `error` (the squared reconstruction error).

    Drops rows whose `embedding` is null or has a null or non-finite component. Both columns are
    null if the vector is empty, does not match the codebooks' dimensions, or has components large
    enough that squared distances could overflow 64 bits. Existing columns with these names are
    overwritten.
    """

    def encode(lists: pa.Array) -> Columns:
        values, lengths = flatten_list_array(*_quantize_vectors(lists, codebooks.scale))
        is_encodable = (lengths == codebooks.dimensions) & (lengths > 0)
        if not is_encodable.any():
            return [None] * len(lists), [None] * len(lists)
        vectors = values[np.repeat(is_encodable, lengths)].reshape(
            -1, codebooks.dimensions
        )
        indices, distances = codebooks.nearest(vectors)
        codes = pa.array(map(bytes, indices.astype(np.uint8)), pa.binary())
        take_indices = pa.array(np.cumsum(is_encodable) - 1, mask=~is_encodable)
        return codes.take(take_indices), pa.array(distances.sum(axis=1)).take(
            take_indices
        )

    finite_embeddings = embeddings.filter(
        F.forall("embedding", lambda value: F.abs(value) < math.inf)
    )
    return with_computed_columns(
        finite_embeddings, "embedding", encode, "code binary, error long"
    )


def with_decoded(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `decoded`, the vector reconstructed from `code` at the original embedding scale."""
    n_parts = len(codebooks.entries)

    def decode(codes: pa.Array) -> Columns:
        has_code = codes.is_valid().to_numpy(zero_copy_only=False)
        indices = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
        subvectors = codebooks.entries[np.arange(len(indices)) % n_parts, indices]
        starts = np.arange(np.count_nonzero(has_code)) * n_parts * subvectors.shape[1]
        values = subvectors.ravel()[
            concat_ranges(starts, np.full(len(starts), codebooks.dimensions))
        ]
        vectors = to_list_array(
            values / codebooks.scale, has_code * codebooks.dimensions
        )
        return [vectors.take(pa.array(np.arange(len(codes)), mask=~has_code))]

    return with_computed_columns(encoded, "code", decode, "decoded array<double>")


def _quantize_vectors(lists: pa.Array, scale: int) -> Columns:
    """Scale vectors to integers, replacing any that cannot be encoded with an empty list."""
    values, lengths = flatten_list_array(lists.cast(pa.list_(pa.float64())))
    with np.errstate(over="ignore"):
        scaled = np.floor(values * scale)
        parent_indices = counts_to_parent_indices(lengths)
    # Bound the components so that four times any squared distance stays below 2**63.
    is_in_range = np.abs(scaled) < np.sqrt(2.0**58 / lengths[parent_indices])
    is_encodable = (
        np.bincount(parent_indices[~is_in_range], minlength=len(lengths)) == 0
    )
    return [
        to_list_array(
            scaled[is_encodable[parent_indices]].astype(np.int32),
            lengths * is_encodable,
        )
    ]


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros((subvector_dim, n_parts * n_entries), np.int64)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for batch in split_batches(batches, "vector"):
            matrix = flatten_list_array(batch["vector"])[0].reshape(len(batch), -1)
            entries = (
                codebooks.nearest(matrix)[0] + np.arange(n_parts) * n_entries
            ).ravel()
            counts += np.bincount(entries, minlength=len(counts))
            for total, components in zip(
                totals, codebooks.split(matrix).reshape(-1, subvector_dim).T
            ):
                np.add.at(total, entries, components)
        positions, entries = np.nonzero(np.broadcast_to(counts, totals.shape))
        yield entries, positions, totals[positions, entries], counts[entries]

    per_component = map_batches(
        vectors, compute_partial_sums, _PARTIAL_SUMS_SCHEMA
    ).groupBy("entry", "position")
    sums = per_component.agg(
        F.sum(F.col("total").cast("decimal(28)")), F.sum("n_parts")
    )
    centroids = codebooks.entries.reshape(-1, subvector_dim).copy()
    for entry, position, total, count in sums.collect():
        centroids[entry, position] = int(total) // count
    return centroids.reshape(n_parts, n_entries, subvector_dim)


def _split_subvectors(vectors: np.ndarray, n_parts: int) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.int64), [(0, 0), (0, -vectors.shape[1] % n_parts)]
    )
    return padded.reshape(len(vectors), n_parts, -1)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
