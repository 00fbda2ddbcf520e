"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from newsrank.llm import buckets, embedding_dedup
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vectors_at_cosine(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def is_candidate_pair(coder, vectors, neighbors):
    has_shared_key = (coder.keys(vectors) == coder.keys(neighbors)).any(axis=1)
    distances = np.bitwise_count(coder.heads(vectors) ^ coder.heads(neighbors)).sum(
        axis=1
    )
    return has_shared_key & (distances <= coder.radius)


def test_finds_links_with_high_recall_and_no_false_positives(spark, monkeypatch):
    rng = np.random.default_rng(0)
    bases = normalize_rows(rng.standard_normal((600, 48)) + 0.4)
    neighbors = generate_vectors_at_cosine(
        bases, rng.uniform(0.92, 0.95, (600, 1)), rng
    )
    cluster = generate_vectors_at_cosine(np.repeat(-bases[:1], 300, axis=0), 0.995, rng)
    vectors = np.vstack([bases, neighbors, cluster, cluster[:100]])
    labels = np.array([*range(2)] * 600 + [0] * 400)
    labels[:20] = 7
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    true_counts = adjacency.sum(axis=1) - 1

    monkeypatch.setattr(buckets, "TILE_SIDE", 100)
    monkeypatch.setattr(embedding_dedup, "BUCKET_SIZE", 1)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result_df = embedding_dedup.find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    ids, counts, components, is_kept = map(
        np.array, zip(*sorted(result_df.collect()), strict=True)
    )

    assert (counts <= true_counts).all() and (counts[1_200:] == 399).all()
    assert counts[:1_200].sum() >= 0.97 * true_counts[:1_200].sum() > 600
    assert (components == np.where(counts > 0, adjacency.argmax(axis=1), ids)).all()
    assert (is_kept == (ids == components)).all()


def test_dense_tiles_give_same_links_in_matrix_and_pairwise_modes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = np.repeat(
        normalize_rows(rng.standard_normal((2, 32))), [1_500, 700], axis=0
    )
    # Cosine similarities within the two clusters fall on both sides of the threshold.
    vectors = generate_vectors_at_cosine(
        centroids, rng.uniform(0.9, 0.999, (2_200, 1)), rng
    )
    vectors = np.vstack([vectors, vectors[:50]])
    true_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    vectors_df = create_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )

    results = {}
    for tile_side in (80, 700):
        monkeypatch.setattr(buckets, "TILE_SIDE", tile_side)
        results[tile_side] = sorted(
            embedding_dedup.find_near_duplicate_vectors(vectors_df).collect()
        )
    counts = np.array([row.n_links for row in results[700]])
    assert results[80] == results[700]
    assert (counts <= true_counts).all() and counts.sum() >= 0.97 * true_counts.sum()


def test_invalid_vectors_have_no_links(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    isolated_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [(2, [1.0, 0.0], 1), (2, [1.0, -0.0], 1)]
    linked_rows += [(1, [1e300, 0.0], 1), (3, [1e-300, 1e-302], 1)]
    vectors_df = create_df(
        spark, [*isolated_rows, *linked_rows, (None, [1.0, 0.0], 1)], EMBEDDINGS_SCHEMA
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(
        with_conflicting_columns(vectors_df, "content", "kept", "n_links")
    )
    assert collect_sorted(result_df) == sort_rows(
        [
            *((n, 0, n, True) for n, *_ in isolated_rows),
            *((n, 3, 1, n == 1) for n, *_ in linked_rows),
            (None, 0, None, True),
        ]
    )


def test_learned_rotation_quantizes_better_than_random_and_balances_bits():
    rng = np.random.default_rng(1)
    centered = rng.standard_normal((2_000, 16)) * np.geomspace(3, 0.3, 16)
    learned_rotation = embedding_dedup.learn_rotation(centered, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16))).Q
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(16))
    assert (
        np.abs(centered @ learned_rotation).mean()
        > np.abs(centered @ random_rotation).mean()
    )
    assert (centered @ learned_rotation > 0).mean(axis=0) == pytest.approx(
        0.5, abs=0.05
    )


@pytest.mark.parametrize("key_bits", [6, 14, 22])
def test_recall_holds_for_long_hash_keys(key_bits):
    rng = np.random.default_rng(2)
    sample, held_out = (
        normalize_rows(rng.standard_normal((1_000, 96)) + 0.3) for _ in range(2)
    )
    coder = embedding_dedup.fit_coder(sample, 0.93, 0.99, key_bits)
    assert (
        is_candidate_pair(
            coder, held_out, generate_vectors_at_cosine(held_out, 0.93, rng)
        ).mean()
        > 0.97
    )


@pytest.mark.parametrize(
    "key_bits, n_differing", [(6, 768), (14, 768), (22, 768), (14, 32)]
)
def test_recall_holds_for_high_dimensional_anisotropic_vectors(key_bits, n_differing):
    rng = np.random.default_rng(4)
    std_devs = np.arange(1, 769) ** -0.5
    sample, bases, noise = (
        normalize_rows(rng.standard_normal((1_000, 768)) * std_devs) for _ in range(3)
    )
    noise[:, n_differing:] = 0
    noise = normalize_rows(noise - bases * (noise * bases).sum(axis=1, keepdims=True))
    vectors = np.vstack([bases, 0.9301 * bases + math.sqrt(1 - 0.9301**2) * noise])
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= 0.93, 1))

    coder = embedding_dedup.fit_coder(sample, 0.93, 0.99, key_bits)
    assert is_candidate_pair(coder, vectors[left], vectors[right]).mean() > 0.97


def test_entry_size_is_independent_of_hash_table_count(spark):
    sample = normalize_rows(np.random.default_rng(5).standard_normal((200, 64)))
    rows = [(n, 0, n, vector) for n, vector in enumerate(sample.tolist())]
    vectors_df = create_df(
        spark, rows, "content long, group long, member long, embedding array<double>"
    )
    small_coder, large_coder = (
        embedding_dedup.fit_coder(sample, 0.93, 0.99, bits) for bits in (4, 22)
    )
    small_index, large_index = (
        embedding_dedup.build_hash_table_entries(vectors_df, coder).toArrow()
        for coder in (small_coder, large_coder)
    )
    assert len(large_index) == 200 * large_coder.n_tables > 10 * len(small_index)
    assert large_index.nbytes / len(large_index) == pytest.approx(
        small_index.nbytes / len(small_index), rel=0.02
    )


def test_keys_of_vectors_on_hyperplanes_are_independent_of_batching():
    sample = normalize_rows(np.random.default_rng(6).standard_normal((300, 64)))
    coder = embedding_dedup.fit_coder(sample, 0.93, 0.99, 8)
    hyperplanes = coder.projection[:, :32]
    boundary_vectors = coder.centre + sample - sample @ hyperplanes @ hyperplanes.T
    unbatched_keys = np.vstack(
        [coder.keys(vector[None]) for vector in boundary_vectors]
    )
    assert (coder.keys(boundary_vectors) == unbatched_keys).all()
