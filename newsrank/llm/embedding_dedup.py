"""Near-duplicate embedding detection using learned binary codes and cosine verification.

Iterative quantisation (Gong and Lazebnik, 2011) learns rotations under which the signs of the
centred vectors form balanced codes. Each code is split into substrings, one key per hash table
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Vectors that share
a key and have similar code prefixes are candidate pairs, verified against the original embeddings.

A hash table entry stores only the code prefix (`head`), so its size is independent of the number of
tables. Embeddings are joined back only for candidates, and their other keys are then recomputed.
Identical vectors are indexed once, and tasks emit counts and spanning forests instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    flatten_list_array,
    portions,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from newsrank.llm.buckets import (
    UnionFind,
    partition_by_tile,
    assign_tiles,
    get_comparison_ranges,
)
from newsrank.llm.selection import sample_by_hash
from newsrank.operators.batches import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_key,
    with_computed_columns,
)
from newsrank.operators.graphs import connected_components
from newsrank.operators.skew import lookup_join
from newsrank.sources.scratch import materialize

# Target number of vectors per bucket for the largest label; determines the key length.
BUCKET_SIZE = 32

_HEAD_BITS = 256
# Components are quantised at this scale so dot products are exact in any summation order.
_QUANTIZATION_SCALE = 2.0**24
_LARGE_TILE_THRESHOLD = 256
_BLOCK_SIDE = 512
_MAX_TABLES = 128
_MAX_KEY_BITS = 24
_ROTATION_BITS = 64
_ROTATION_STEPS = 20
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as one key of `key_bits` bits per hash table.

    `radius` is the maximum Hamming distance between the code prefixes of a candidate pair. `recall`
    is the recall measured during fitting on pairs exactly at the similarity threshold.
    """

    centre: np.ndarray
    projection: np.ndarray
    n_tables: int
    key_bits: int
    radius: int
    recall: float

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key in every table, deterministic across batches and machines."""
        bits = self._bits(vectors, self.n_tables * self.key_bits)
        bits_by_table = bits.reshape(len(vectors), self.n_tables, self.key_bits)
        return bits_by_table @ (1 << np.arange(self.key_bits, dtype=np.int32))

    def heads(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's code prefix as a row of 64-bit words."""
        return np.packbits(self._bits(vectors, _HEAD_BITS), axis=1).view(np.uint64)

    def _bits(self, vectors: np.ndarray, n_bits: int) -> np.ndarray:
        planes = np.rint(self.projection[:, :n_bits] * _QUANTIZATION_SCALE)
        return np.rint((vectors - self.centre) * _QUANTIZATION_SCALE) @ planes > 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 4_096,
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row.

    Two rows are linked if they have the same label and dimension, are retrieved as candidates, and
    have a double-precision cosine similarity of at least `threshold`. `recall` is the target recall
    for pairs exactly at the threshold; it is higher for closer pairs, and identical vectors are
    always found. The coder is fitted on at most `sample_rows` vectors, but all vectors are indexed.

    `component_id` is the smallest id in the connected component, and that row is marked `kept`. A
    row has no links if its id or label is null, or its vector is null, empty, zero, or contains a
    null or non-finite value. Duplicate rows link to each other like any identical vectors, rows
    with the same id share a component, and other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    content_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    rows_df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    rows_df = rows_df.withColumn("content", F.when(_is_valid_vector(), content_hash))
    distinct_df = materialize(
        rows_df.filter(F.col("content").isNotNull())
        .groupBy(
            "content",
            F.xxhash64("label", F.size("embedding")).alias("group"),
            "embedding",
        )
        .agg(F.min("vec_id").alias("member"), F.count("*").alias("copies"))
    )
    links_df = materialize(
        _find_similarity_links(distinct_df, threshold, recall, sample_rows)
    )
    roots_df = connected_components(links_df.select("member", "partner"))
    link_counts_df = links_df.groupBy("content").agg(F.sum("n_links").alias("n_others"))
    counts_df = lookup_join(
        distinct_df.select("content", "member", "copies"),
        link_counts_df,
        "content",
        "left",
    )
    components_df = lookup_join(
        counts_df, roots_df.withColumnRenamed("node", "member"), "member", "left"
    )
    component_id = F.coalesce("root", "member", "vec_id")
    return lookup_join(
        rows_df.select("vec_id", "content"), components_df, "content", "left"
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_others")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises binary quantisation error, from a random initialisation."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        signs = np.where(centred @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation to stabilise directions with no data.
        u, _, vt = np.linalg.svd(centred.T @ signs + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def fit_coder(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int
) -> BinaryCoder:
    """Fit codes on half of a sample of unit vectors and tune the table count on the other half.

    Each held-out probe is paired with two synthetic neighbours exactly at the threshold: one in a
    random direction, and one along the difference of two sample vectors. Tables are added until
    both kinds of pair reach the target `recall`. Keys are shortened if that needs too many tables.
    """
    rng = np.random.default_rng(0)
    training = sample[::2]
    probes = rng.choice(sample[min(1, len(sample) - 1) :: 2], 2_048)
    # Hyperplanes through a dominant cluster of duplicates would scatter it across buckets, so
    # cap the centre's norm at 0.5.
    centre = training.mean(axis=0) / max(1, 2 * np.linalg.norm(training.mean(axis=0)))
    centred = training - centre

    noise = rng.standard_normal(probes.shape)
    # Add jitter so the difference of two identical vectors still has a direction.
    differences = np.subtract(*rng.choice(sample, (2, len(probes)))) + 1e-9 * noise
    probes = np.vstack([probes, probes])
    directions = np.vstack([noise, differences])
    directions = _normalize_rows(
        directions - probes * (directions * probes).sum(axis=1, keepdims=True)
    )
    pairs = (
        np.stack(
            [probes, threshold * probes + math.sqrt(1 - threshold**2) * directions]
        )
        - centre
    )

    projection = np.empty((len(centre), 0))
    bit_flips = np.empty((len(probes), 0), bool)
    for n_bits in range(key_bits, -1, -1):
        is_retrieved = np.zeros(len(probes), bool)
        for n_tables in range(1, _MAX_TABLES + 1):
            while projection.shape[1] < max(
                code_length := n_bits * n_tables, _HEAD_BITS
            ):
                # Use a new random subspace per rotation so the codes cover all directions evenly.
                basis = np.linalg.qr(
                    rng.standard_normal((len(centre), _ROTATION_BITS))
                ).Q
                planes = basis @ learn_rotation(centred @ basis, rng)
                projection = np.hstack([projection, planes])
                bit_flips = np.hstack([bit_flips, np.not_equal(*(pairs @ planes > 0))])
            is_retrieved |= ~bit_flips[:, code_length - n_bits : code_length].any(
                axis=1
            )
            if (
                measured_recall := is_retrieved.reshape(2, -1).mean(axis=1).min()
            ) >= recall:
                distances = bit_flips[:, :_HEAD_BITS].sum(axis=1)
                radius = math.ceil(distances.max() + distances.std())
                fitted_params = n_tables, n_bits, radius, float(measured_recall)
                return BinaryCoder(
                    centre,
                    projection[:, : max(code_length, _HEAD_BITS)],
                    *fitted_params,
                )
    raise ValueError("the recall must be at most 1")


def build_hash_table_entries(vectors: DataFrame, coder: BinaryCoder) -> DataFrame:
    """Build a fixed-size `(content, group, member, head, table, bucket)` row per vector and table."""

    def encode(embeddings: pa.Array) -> Columns:
        unit_vectors = _to_unit_vectors(embeddings, len(coder.centre))
        codes = coder.heads(unit_vectors).view(np.int64), coder.keys(unit_vectors)
        return [
            to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
            for matrix in codes
        ]

    encoded_df = with_computed_columns(
        vectors, "embedding", encode, "head array<long>, keys array<int>"
    )
    return (
        materialize(encoded_df.select("content", "group", "member", "head", "keys"))
        .select("*", F.posexplode("keys").alias("table", "key"))
        .withColumn("bucket", F.xxhash64("group", "table", "key"))
        .drop("keys", "key")
    )


def _is_valid_vector() -> Column:
    # NaN sorts above infinity, so checking the min and max catches every non-finite value.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_finite_nonzero = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_nonzero
        & has_no_nulls
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return L2-normalised, double-precision vectors, zero-padded to `width`."""
    values, lengths = flatten_list_array(embeddings)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return _normalize_rows(matrix)


def _find_similarity_links(
    distinct_df: DataFrame, threshold: float, recall: float, sample_rows: int
) -> DataFrame:
    """Return partial link counts per distinct vector, each with a `partner` in its component."""
    group_sizes_df = distinct_df.groupBy(
        "group", F.size("embedding").alias("width")
    ).count()
    stats = group_sizes_df.agg(F.sum("count"), F.max("count"), F.max("width")).first()
    n_vectors, max_group_size, width = (value or 1 for value in stats)
    sample_table = sample_by_hash(
        distinct_df, F.xxhash64("content"), sample_rows, n_vectors
    ).toArrow()
    sample = (
        _to_unit_vectors(sample_table["embedding"], width)
        if len(sample_table)
        else np.ones((1, 1))
    )
    key_bits = min(
        max(math.ceil(math.log2(max_group_size / BUCKET_SIZE)), 1), _MAX_KEY_BITS
    )
    coder = fit_coder(sample, threshold, recall, key_bits)
    tiles = partition_by_tile(
        assign_tiles(build_hash_table_entries(distinct_df, coder))
    )
    candidates_df = map_batches(
        tiles, partial(_filter_candidate_rows, coder=coder), tiles.schema.toDDL()
    )
    candidate_vectors_df = lookup_join(
        candidates_df, distinct_df.select("content", "copies", "embedding"), "content"
    )
    schema = f"{distinct_df.select('content').schema.toDDL()}, member long, partner long, n_links long"
    return map_batches(
        partition_by_tile(candidate_vectors_df),
        partial(_rerank, coder=coder, threshold=threshold),
        schema,
    )


def _get_code_prefixes(tiles: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_list_array(tiles["head"])[0]
        .view(np.uint64)
        .reshape(len(tiles), _HEAD_BITS // 64)
    )


def _compute_hamming_distances(
    prefixes: np.ndarray, other_prefixes: np.ndarray
) -> np.ndarray:
    """Compute Hamming distances between code prefixes stored as words along the last axis."""
    xor_words = (
        prefixes[..., i] ^ other_prefixes[..., i] for i in range(prefixes.shape[-1])
    )
    return sum(np.bitwise_count(word).astype(np.int16) for word in xor_words)


def _candidates(
    tiles: pa.RecordBatch, coder: BinaryCoder
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of row index pairs that share a tile and are within the Hamming radius."""
    prefixes = _get_code_prefixes(tiles)
    group = tiles["group"].to_numpy()
    table = tiles["table"].to_numpy()
    starts, ends = get_comparison_ranges(tiles)
    rows = np.arange(len(tiles))
    counts = ends - starts
    for chunk in portions(
        counts, _VALUES_PER_BATCH // max(coder.n_tables, len(coder.centre))
    ):
        left = np.repeat(rows[chunk], counts[chunk])
        right = concat_ranges(starts[chunk], counts[chunk])
        is_candidate = (
            _compute_hamming_distances(prefixes[left], prefixes[right]) <= coder.radius
        )
        is_candidate &= (group[left] == group[right]) & (table[left] == table[right])
        yield left[is_candidate], right[is_candidate]


def _is_in_large_tile(tiles: pa.RecordBatch) -> np.ndarray:
    tile_sizes = np.diff(find_run_offsets(tiles["tile"].to_numpy()))
    return np.repeat(tile_sizes > _LARGE_TILE_THRESHOLD, tile_sizes)


def _iter_candidate_blocks(
    tiles: pa.RecordBatch, keys: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield `(rows, columns, candidate_mask)` for large tiles, skipping pairs in earlier tables."""
    prefixes = _get_code_prefixes(tiles)
    group = tiles["group"].to_numpy()
    table = tiles["table"].to_numpy()
    starts, ends = get_comparison_ranges(tiles)

    def split_range(start: int, end: int) -> list[np.ndarray]:
        return [
            np.arange(offset, min(offset + _BLOCK_SIDE, end))
            for offset in range(start, end, _BLOCK_SIDE)
        ]

    runs = pairwise(
        find_run_offsets(tiles["tile"].to_numpy(), tiles["side"].to_numpy(), table)
    )
    for rows in (rows for run in runs for rows in split_range(*run)):
        for columns in split_range(starts[rows[0]], ends[rows[0]]):
            is_new_pair = (columns >= starts[rows, None]) & (
                group[rows, None] == group[columns]
            )
            for earlier_keys in keys.T[: table[rows[0]]]:
                is_new_pair &= earlier_keys[rows, None] != earlier_keys[columns]
                if not is_new_pair.any():
                    break
            if is_new_pair.any():
                within_radius = (
                    _compute_hamming_distances(prefixes[rows, None], prefixes[columns])
                    <= radius
                )
                yield rows, columns, is_new_pair & within_radius


def _filter_candidate_rows(batches: Batches, coder: BinaryCoder) -> Iterator[Columns]:
    """Yield rows whose embedding is needed. Large tiles are kept whole, as nearly all qualify."""
    for tiles in rebatch_by_key(batches, "tile"):
        needs_embedding = _is_in_large_tile(tiles)
        small_tile_rows = np.flatnonzero(~needs_embedding)
        for left, right in _candidates(tiles.take(small_tile_rows), coder):
            needs_embedding[small_tile_rows[left]] = needs_embedding[
                small_tile_rows[right]
            ] = True
        yield tiles.filter(needs_embedding).columns


def _rerank(
    batches: Batches, coder: BinaryCoder, threshold: float
) -> Iterator[Columns]:
    for tiles in rebatch_by_key(batches, "tile"):
        in_large_tile = _is_in_large_tile(tiles)
        for mask, verify in (~in_large_tile, _verify_pairs), (
            in_large_tile,
            _verify_blocks,
        ):
            subset = tiles.filter(mask)
            forest = UnionFind(subset["member"].to_numpy())
            n_links = verify(subset, forest, coder, threshold)
            linked_rows = subset.filter(n_links > 0)
            partners = forest.roots[forest.node_of_row[n_links > 0]]
            yield linked_rows["content"], linked_rows["member"], partners, n_links[
                n_links > 0
            ]


def _verify_pairs(
    tiles: pa.RecordBatch, forest: UnionFind, coder: BinaryCoder, threshold: float
) -> np.ndarray:
    """Union candidate pairs that meet the cosine threshold and return each row's link count.

    A pair is counted only in the first table where it shares a key.
    """
    vectors = _to_unit_vectors(tiles["embedding"], len(coder.centre))
    copies = tiles["copies"].to_numpy()
    n_links = np.zeros(len(tiles), np.int64)
    keys = coder.keys(vectors)
    table = tiles["table"].to_numpy()
    for left, right in _candidates(tiles, coder):
        is_first_collision = (keys[left] == keys[right]).argmax(axis=1) == table[left]
        left = left[is_first_collision]
        right = right[is_first_collision]
        is_similar = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= threshold
        left, right = left[is_similar], right[is_similar]
        forest.connect(left, right)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
    return n_links


def _verify_blocks(
    tiles: pa.RecordBatch, forest: UnionFind, coder: BinaryCoder, threshold: float
) -> np.ndarray:
    """Verify candidates like `_verify_pairs`, using matrix products to avoid materialising pairs."""
    vectors = _to_unit_vectors(tiles["embedding"], len(coder.centre))
    copies = tiles["copies"].to_numpy().astype(float)
    n_links = np.zeros(len(tiles))
    for rows, columns, is_candidate in _iter_candidate_blocks(
        tiles, coder.keys(vectors), coder.radius
    ):
        is_linked = is_candidate & (vectors[rows] @ vectors[columns].T >= threshold)
        forest.connect_block(rows, columns, is_linked)
        n_links[rows] += is_linked @ copies[columns]
        n_links[columns] += copies[rows] @ is_linked
    return n_links.astype(np.int64)
