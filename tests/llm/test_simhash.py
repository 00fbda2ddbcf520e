"""Test SimHash duplicate groups against brute-force fingerprints and Hamming distances."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsrank.llm import buckets, simhash
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted, session_settings


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_duplicate_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(
        [doc_id for doc_id in fingerprints if doc_id is not None], 2
    ):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 4:
            to_merge = component[left_id], component[right_id]
            component |= {
                key: min(to_merge) for key in component if component[key] in to_merge
            }
    return sort_rows(
        (doc_id, fingerprints[doc_id], component[doc_id]) for doc_id, _ in rows
    )


def test_groups_match_brute_force_with_tiled_buckets(spark, as_if_large, monkeypatch):
    generator = TextGenerator()
    texts = [None, "", " \n", "Uno", "uno", "ÉL a\u00a0b", "él a b", "a  b\tc\x1cd"]
    mutated_words = generator.words(400)
    for step in range(60):
        mutated_words[step * 6] = "changed"
        texts += [" ".join(mutated_words), generator.text(30)]
    texts += [texts[-1].upper()] * 40 + [generator.text(70_000)]
    rows = [*enumerate(texts, -5), (0, texts[5]), (None, texts[20])]

    monkeypatch.setattr(buckets, "TILE_SIDE", 3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        docs = with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint", "component_id", "member"
        )
        actual = collect_sorted(simhash.find_near_duplicate_groups(docs))
    expected = brute_force_duplicate_groups(rows)
    assert sort_rows((row[0], row[1] % 2**64, row[2]) for row in actual) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    fingerprints_df = simhash.with_fingerprint(
        create_documents_df(spark, [(1, "año de la ley")])
    )
    assert (
        fingerprints_df.filter(F.col("fingerprint") == F.xxhash64("text")).count() == 1
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    flips = rng.random((300, 64)) < (radius + 1) / 128
    fingerprints = np.packbits(flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0xF0123456789ABCDE
    )
    starts, ends = rng.integers(0, 301, (2, 300))
    batches = simhash.find_pairs_within_radius(fingerprints, starts, ends, radius)
    expected = [
        (left, right)
        for left in range(300)
        for right in range(starts[left], ends[left])
        if int(fingerprints[left] ^ fingerprints[right]).bit_count() <= radius
    ]
    assert (
        expected
        and [pair for batch in batches for pair in zip(*batch, strict=True)] == expected
    )


@pytest.mark.parametrize(("size", "n_masks"), [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_four_bit_flips_preserve_at_least_one_bucket_key(size, n_masks):
    masks = np.array(simhash.build_bucket_masks(size, 4), np.uint64)
    bits = [1 << bit for bit in range(44, 64)]
    flips = np.array([*map(sum, combinations(bits, 4))], np.uint64)
    assert len(masks) == n_masks and (flips[:, None] & masks == 0).any(axis=1).all()
