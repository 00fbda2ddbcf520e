"""Test product quantisation against a brute-force Python reference implementation."""

import hashlib
import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from newsrank.llm import vector_codes
from newsrank.llm.queries import embedding_codes
from newsrank.llm.vector_codes import (
    fit_codebooks,
    orchard_search,
    with_codes,
    with_decoded,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_codes(rows):
    def find_nearest(subvector, codebook):
        distances = [
            sum((a - b) ** 2 for a, b in zip(subvector, centroid))
            for centroid in codebook
        ]
        return distances.index(min(distances)), min(distances)

    valid_rows = sorted(
        (vec_id, [math.floor(4096 * x) for x in vector], str(label))
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    width = len(valid_rows[0][1]) // 8
    codebook_values = []
    assignments = []
    for start in range(0, 8 * width, width):
        subvectors = [vector[start : start + width] for _, vector, _ in valid_rows]
        codebook = subvectors[:16]
        for _ in range(6):
            indexes = [find_nearest(subvector, codebook)[0] for subvector in subvectors]
            for index in set(indexes):
                cluster = [
                    subvector
                    for subvector, assigned in zip(subvectors, indexes)
                    if assigned == index
                ]
                codebook[index] = [
                    sum(components) // len(cluster) for components in zip(*cluster)
                ]
        codebook_values += [
            str(component) for centroid in codebook for component in centroid
        ]
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )

    codes = [
        "".join(f"{index:02x}" for index, _ in matches) for matches in zip(*assignments)
    ]
    errors = [sum(distance for _, distance in matches) for matches in zip(*assignments)]
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    return sort_rows(
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(valid_rows, codes, errors)
    )


def assert_codes_match_brute_force(spark, folder):
    rows = zip(*pq.read_table(f"{folder}/embeddings.parquet").to_pydict().values())
    assert collect_sorted(embedding_codes(spark, str(folder))) == brute_force_codes(
        rows
    )


@pytest.mark.parametrize("spread", [2, 4, 5_000])
@pytest.mark.parametrize(("n_entries", "width"), [(1, 3), (16, 1), (16, 8), (256, 2)])
def test_orchard_search_returns_nearest_centroid_with_lowest_index(
    spread, n_entries, width
):
    rng = np.random.default_rng(spread)
    centroids, points = (
        rng.integers(-spread, spread, (n, width)) for n in (n_entries, 2_000)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest, min_distances = orchard_search(centroids, points)
    assert (nearest == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_orchard_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 10_000, (256, 2))
    points = rng.integers(0, 10_000, (1_000, 2))
    squared_lengths = vector_codes._squared_lengths
    with mock.patch.object(
        vector_codes, "_squared_lengths", wraps=squared_lengths
    ) as spy:
        orchard_search(centroids, points)
    assert sum(len(call.args[0]) for call in spy.mock_calls) < 0.1 * len(
        centroids
    ) * len(points)


def test_sample_codes_match_brute_force(spark, sample):
    assert_codes_match_brute_force(spark, sample)


@pytest.mark.parametrize("n_vectors", [2, 150])
def test_edge_case_codes_match_brute_force(spark, tmp_path, as_if_large, n_vectors):
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-3, 3, (n_vectors, 16)) / 5_000).tolist()
    vectors = (
        [vectors[0]] * 3 + vectors + [vectors[1]] * (n_vectors // 2) + [[0.0] * 16]
    )
    vectors[1:1] = [
        None,
        *([invalid] + [0.5] * 15 for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [(n - 4, vector, [None, 7, 7, n][n % 4]) for n, vector in enumerate(vectors)]
    df = create_df(spark, rows + rows[8:10], EMBEDDINGS_SCHEMA).repartition(3)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_codes_match_brute_force(spark, tmp_path)


def test_valid_vectors_round_trip_and_invalid_vectors_yield_null(spark):
    valid_vectors = [[0.5, -0.25, 1.0], [0.0, 2.0, -1.0], [0.75, 0.0, 0.0]]
    vectors = [*valid_vectors, [], [1.0], [1e30, 0.0, 0.0]]
    df = create_df(
        spark,
        [(None, vector, n) for n, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    df = with_conflicting_columns(df, "vector", "code", "error", "decoded")
    codebooks = fit_codebooks(df, n_parts=2, rounds=1)
    decoded_df = with_decoded(with_codes(df, codebooks), codebooks).orderBy("label")
    actual = [
        tuple(row) for row in decoded_df.select("decoded", "error", "vector").collect()
    ]
    assert (
        actual
        == [(vector, 0, "extra") for vector in valid_vectors]
        + [(None, None, "extra")] * 3
    )


def test_codebooks_fitted_on_empty_input_yield_null_codes(spark):
    codebooks = fit_codebooks(create_df(spark, [], EMBEDDINGS_SCHEMA))
    encoded_df = with_codes(
        create_df(spark, [(1, [0.5] * 8, 1), (2, [], 1)], EMBEDDINGS_SCHEMA), codebooks
    )
    assert (
        collect_sorted(with_decoded(encoded_df, codebooks).select("code", "decoded"))
        == [(None, None)] * 2
    )
