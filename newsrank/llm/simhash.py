"""Near-duplicate document detection using SimHash and bit-sliced fingerprint comparison.

Fingerprints are deduplicated first, so a group of exact copies costs one comparison. They are then
bucketed by the pigeonhole principle (Manku et al., "Detecting Near-Duplicates for Web Crawling",
2007), which has no false negatives. Within a bucket, fingerprints are stored as bit planes, so one
machine word updates the Hamming distances from a fingerprint to 64 others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsrank.functions.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    portions,
    concat_ranges,
)
from newsrank.llm.buckets import (
    UnionFind,
    partition_by_tile,
    assign_tiles,
    get_comparison_ranges,
)
from newsrank.llm.words import (
    NON_WHITESPACE,
    Words,
    is_oversized_text,
    iter_text_chunks,
)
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

HASH_SEED = 42

# Comparing a fingerprint with this many others costs about as much as shuffling it once more.
BUCKET_SIZE = 2_048
_MAX_TABLES = 256

_SHINGLES_PER_BATCH = 1 << 16
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` row.

    Documents match if their fingerprints are within Hamming distance `radius`, and `component_id`
    is the smallest id in the connected component. Null and blank texts have fingerprint 0 and are
    matched normally. Duplicate rows are preserved, and rows sharing an id share a component.
    Rows with a null id match nothing and get a null component. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(
        fingerprints.select(F.col("doc_id").cast("long"), "fingerprint")
    )
    has_doc_id = F.col("doc_id").isNotNull()
    distinct_fingerprints = materialize(
        fingerprints.filter(has_doc_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("member"))
    )
    roots = connected_components(_find_spanning_edges(distinct_fingerprints, radius))
    components = lookup_join(
        distinct_fingerprints,
        roots.withColumnRenamed("node", "member"),
        "member",
        "left",
    )
    return lookup_join(fingerprints, components, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.when(has_doc_id, F.coalesce("root", "member")).alias("component_id"),
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a `fingerprint` column holding the 64-bit SimHash of `text` as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. Each bit is set by
    strict majority vote over the hashes, so ties give 0. Oversized texts are processed in
    overlapping chunks of about 1 MB, with identical results.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, "text", compute, "fingerprint long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    votes, n_shingles = (
        _count_bit_votes_by_slice if is_oversized_text(texts) else _count_bit_votes
    )(texts, shingle_words)
    majority_bits = 2 * votes > n_shingles[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def _count_bit_votes_by_slice(
    text: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `_count_bit_votes` to one text in chunks, carrying incomplete shingles forward."""
    partial_counts, carryover = [], []
    for chunk in iter_text_chunks(text[0]):
        extended_chunk = b" ".join([*carryover, chunk])
        carryover = extended_chunk.rsplit(None, shingle_words - 1)
        if len(carryover) == shingle_words:
            partial_counts.append(
                _count_bit_votes(pa.array([extended_chunk], pa.string()), shingle_words)
            )
            del carryover[0]
    if not partial_counts:
        return _count_bit_votes(
            pa.array([b" ".join(carryover)], pa.string()), shingle_words
        )
    return tuple(map(sum, zip(*partial_counts, strict=True)))


def _count_bit_votes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of shingle hashes setting each bit and the shingle count."""
    words = Words.split(pc.ascii_lower(texts), NON_WHITESPACE)
    joined_words, word_offsets = _join_words(words)
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    parent_indices = counts_to_parent_indices(n_shingles)
    shingle_starts = concat_ranges(words.first[:-1], n_shingles)

    votes = np.zeros((len(texts), 8, 8))
    for start in range(0, len(parent_indices), _SHINGLES_PER_BATCH):
        text_indices, start_words = (
            values[start : start + _SHINGLES_PER_BATCH]
            for values in (parent_indices, shingle_starts)
        )
        end_words = np.minimum(
            start_words + shingle_words, words.first[text_indices + 1]
        )
        spans = zip(
            word_offsets[start_words].tolist(),
            (word_offsets[end_words] - 1).tolist(),
            strict=True,
        )
        shingles = [joined_words[begin:end] for begin, end in spans]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_indices)
        )
        row_offsets = (text_indices - text_indices[0]) * 256
        n_rows = text_indices[-1] - text_indices[0] + 1
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                row_offsets + values, minlength=n_rows * 256
            ).reshape(n_rows, 256)
            votes[text_indices[0] : text_indices[-1] + 1, byte_index] += (
                histogram.astype(float) @ _BITS_OF_BYTE
            )
    return votes.reshape(-1, 64), n_shingles


def _join_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Concatenate words, each with one trailing space, and return the bytes and word offsets."""
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = np.frombuffer(words.data.translate(NON_WHITESPACE), bool).copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return data[keep_mask].tobytes(), counts_to_offsets(words.ends - words.starts + 1)


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one.

    The bits are split into bands, of which all but `radius` must match. More bands give more and
    wider masks, so only enough are used to keep the average bucket small.
    """
    n_bands = radius + 1
    while (
        n_fingerprints > BUCKET_SIZE * 2 ** (64 * (n_bands - radius) / n_bands)
        and math.comb(n_bands + 1, radius) <= _MAX_TABLES
    ):
        n_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return [
        sum(matching_bands)
        for matching_bands in combinations(band_masks, n_bands - radius)
    ]


def _find_spanning_edges(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return a reduced edge list with the same connected components as the full match graph."""
    masks = (
        np.array(build_bucket_masks(distinct_fingerprints.count(), radius), np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = distinct_fingerprints.select(
        "*", F.explode(F.array(*bucket_keys)).alias("bucket")
    )

    def find_partition_edges(batches: Batches) -> Iterator[Columns]:
        for tiles in rebatch_by_key(batches, "tile"):
            union_find = UnionFind(tiles["member"].to_numpy())
            fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
            for left, right in find_pairs_within_radius(
                fingerprints, *get_comparison_ranges(tiles), radius
            ):
                union_find.connect(left, right)
            is_non_root = union_find.roots != union_find.members
            yield union_find.members[is_non_root], union_find.roots[is_non_root]

    return map_batches(
        partition_by_tile(assign_tiles(members)),
        find_partition_edges,
        "member long, partner long",
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs `(i, j)` within Hamming `radius`, with j in `starts[i]:ends[i]`."""
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(ends > starts, (ends + 63) // 64 - starts // 64, 0)
    for batch_slice in portions(n_blocks, _BLOCKS_PER_BATCH):
        probe_indices = (
            counts_to_parent_indices(n_blocks[batch_slice]) + batch_slice.start
        )
        block_ids = concat_ranges(starts[batch_slice] // 64, n_blocks[batch_slice])
        lane_starts, lane_ends = (
            np.clip(bound[probe_indices] - 64 * block_ids, 0, 64)
            for bound in (starts, ends)
        )
        lane_masks = _LOW_LANE_MASKS[lane_ends] & ~_LOW_LANE_MASKS[lane_starts]
        probe_indices, block_ids, lane_masks = _filter_lanes_by_radius(
            fingerprints, planes, probe_indices, block_ids, lane_masks, radius
        )
        matches = np.flatnonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little")
        )
        yield probe_indices[matches // 64], 64 * block_ids[matches // 64] + matches % 64


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where bit j of `planes[p, b]` is bit p of fingerprint `64*b + j`."""
    padded = (
        np.pad(fingerprints, (0, -len(fingerprints) % 64)).view(np.uint8).reshape(-1, 8)
    )
    bits = np.unpackbits(padded, axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _filter_lanes_by_radius(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probe_indices: np.ndarray,
    block_ids: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes more than `radius` bits from their probe, and drop blocks with no lanes left."""
    # Bias the counters so that any distance above the radius overflows.
    n_counter_bits = radius.bit_length()
    bias = (1 << n_counter_bits) - 1 - radius
    counter_bits = [
        np.full(len(probe_indices), _LOW_LANE_MASKS[64 * (bias >> bit & 1)])
        for bit in range(n_counter_bits)
    ]
    for first_plane in range(0, 64, _PLANES_PER_CHECK):
        probe_fingerprints = fingerprints[probe_indices]
        differences = [
            planes[plane][block_ids] ^ -(probe_fingerprints >> plane & 1)
            for plane in range(first_plane, first_plane + _PLANES_PER_CHECK)
        ]
        lane_masks = lane_masks & ~_carry_save_add(counter_bits, differences)
        active = np.flatnonzero(lane_masks)
        probe_indices, block_ids, lane_masks, *counter_bits = (
            values[active]
            for values in (probe_indices, block_ids, lane_masks, *counter_bits)
        )
    return probe_indices, block_ids, lane_masks


def _carry_save_add(
    counter_bits: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit planes to the vertical counters in place and return the lane overflow mask."""
    for bit in range(len(counter_bits)):
        carries = []
        for left, right in zip_longest(addends[::2], addends[1::2], fillvalue=0):
            partial_sum = left ^ right
            carries.append((left & right) | (partial_sum & counter_bits[bit]))
            counter_bits[bit] = counter_bits[bit] ^ partial_sum
        addends = carries
    return reduce(np.bitwise_or, addends)
