"""Tests that detect exact, edited and partial copies of benchmark items, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from newsrank.llm import decontamination
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_alignment_matches_smith_waterman_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(0, 4, rng.integers(0, 20)) for _ in range(2))
        score, item_end, passage_end = decontamination.align(item, passage)
        assert score == reference_alignment_score(item, passage)
        assert score == reference_alignment_score(
            item[:item_end], passage[:passage_end]
        )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1_500])
def test_contamination_flags_match_brute_force_alignment(
    spark, monkeypatch, shard_bytes
):
    generator = TextGenerator()
    items = [
        ["which", "of", "these", "is", "true", *generator.words(35)] for _ in range(10)
    ]
    edited = [word if i % 4 else "edited" for i, word in enumerate(items[1])]
    gapped = [*items[2][:15], "and", "so", "on", *items[2][15:30], *items[2][33:]]
    injected = [
        items[0],
        edited,
        gapped,
        items[3][20:34],
        items[4][:10],
        items[5] + items[6],
        [],
    ]
    docs = [[*generator.words(30), *words, *generator.words(30)] for words in injected]
    expected = []
    for words in docs:
        scores = [reference_alignment_score(item, words) for item in items]
        n_items = sum(score >= 26 for score in scores)
        expected.append(
            (n_items, max(scores) / 80, np.argmax(scores)) if n_items else (0, 0, None)
        )

    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    result_df = decontamination.flag_contamination(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
    )
    assert [row[2:5] for row in sorted(result_df.collect())] == expected
    assert [n_items for n_items, *_ in expected] == [1, 1, 1, 1, 0, 2, 0]


def test_handles_edge_case_rows_and_item_skew(spark):
    generator = TextGenerator(1)
    item = generator.text(20)
    reformatted = item.upper().replace(" ", ",\n")
    long_text = f"{generator.text(200_000)} {item}"
    texts = [None, "", "yes", item[:30], item[30:60], f"«É» {reformatted}!", long_text]
    rows = [*enumerate(texts), (None, item), *[(7, item)] * 300]
    items = [
        (9, item),
        (4, item),
        (4, item),
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, "x y z"),
    ]
    results = decontamination.flag_contamination(
        with_conflicting_columns(create_documents_df(spark, rows), "item_id", "score"),
        with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA), "doc_id"),
    ).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.contaminated} == {5, 6, 7, None}
    assert by_id[7][2:5] == (2, 1.0, 4)
    assert [texts[n][by_id[n].start : by_id[n].end] for n in (5, 6)] == [
        reformatted,
        item,
    ]


def test_duplicate_items_are_searched_once_and_all_counted(spark):
    generator = TextGenerator(2)
    item = generator.text(20)
    other_item = generator.text(20)
    docs_df = create_documents_df(
        spark, [(n, f"{item} {generator.text(30)} {other_item}") for n in range(200)]
    )
    items_df = create_df(
        spark,
        [*((n, item) for n in range(5, 5_005)), (1, other_item)],
        BENCHMARK_SCHEMA,
    )
    match_counts_df = (
        decontamination.find_benchmark_matches(docs_df, items_df)
        .groupBy("item_id", "n_copies")
        .count()
    )
    assert sorted(match_counts_df.collect()) == [(1, 1, 200), (5, 5_000, 200)]
    assert {
        row.n_items
        for row in decontamination.flag_contamination(docs_df, items_df).collect()
    } == {5_001}


def test_repeated_template_yields_one_match_per_item(spark):
    template = TextGenerator(3).text(20)
    items_df = create_df(
        spark, [(n, f"{template} case{n}") for n in range(100)], BENCHMARK_SCHEMA
    )
    docs_df = create_documents_df(
        spark, [(1, " ".join([template] * 2_000) + " case42")]
    )
    matches_df = decontamination.find_benchmark_matches(docs_df, items_df).select(
        "item_id", "score"
    )
    assert sorted(matches_df.collect()) == [
        (n, 1.0 if n == 42 else 20 / 21) for n in range(100)
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3_000])
def test_shared_context_matches_every_item(spark, monkeypatch, shard_bytes):
    generator = TextGenerator(4)
    context = generator.words(60)
    items = [[*context, *generator.words(25)] for _ in range(12)]
    docs = [
        [*generator.words(20), *words, *generator.words(20)]
        for words in (context, context[:8])
    ]
    scores = {
        (doc_id, item_id): reference_alignment_score(items[item_id], docs[doc_id])
        for doc_id, item_id in np.ndindex(2, 12)
    }
    expected = [(*pair, score / 170) for pair, score in scores.items() if score >= 26]

    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
    )
    assert sorted(matches_df.select("doc_id", "item_id", "score").collect()) == expected
    assert len(expected) == 12


@pytest.mark.parametrize("n_quoted, edit_every", [(28, 99), (40, 6), (40, 4)])
def test_detects_partial_or_edited_copy_in_one_third_of_rows(
    spark, n_quoted, edit_every
):
    generator = TextGenerator(5)
    # The item and its corrupted copies are synthetic.
    item = [f"term{n}" for n in range(40)]
    leaked_words = [
        word if i % edit_every else "edited"
        for i, word in enumerate(item[:n_quoted], 1)
    ]
    contaminated_doc = [*generator.words(30), *leaked_words, *generator.words(30)]
    # The other rows repeat the leaked words in reverse, making them frequent even in a few rows.
    rows = [
        (n, " ".join(leaked_words[::-1] * 4 if n % 3 else contaminated_doc))
        for n in range(1_500)
    ]
    items_df = create_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, rows), items_df
    )
    score = reference_alignment_score(item, contaminated_doc) / 80
    expected = [(n, score) for n in range(0, 1_500, 3)]
    assert sorted(matches_df.select("doc_id", "score").collect()) == expected


def test_common_word_matches_agree_with_brute_force_alignment(spark):
    rng = np.random.default_rng(6)
    items, docs = (
        [
            "".join(rng.choice(list("abcdefghijkl"), rng.integers(3, length_limit)))
            for _ in range(60)
        ]
        for length_limit in (14, 40)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if reference_alignment_score(item, doc) >= len(item)
    }
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
        decontamination.MatchConfig(seed_words=1, rare_window=1, min_words=0),
    )
    assert set(matches_df.select("doc_id", "item_id").collect()) == expected


def test_short_items_require_near_exact_match_in_any_script(spark):
    items = [
        "What is the capital of France?",
        "法国的首都是哪一座城市？",
        "東京は日本のしゅとですか",
    ]
    texts = [
        "Nobody knows what is the best way to cook rice.",
        "So what is the capital of Spain?",
        "Quiz: what is the CAPITAL of France, then?",
        "老师问我们abc法国的首都是哪一座城市然后下课了。",
        "中国的首都是北京。",
        "はい、東京は日本のしゅとですかと聞いた",
    ]
    matches = decontamination.find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    ).collect()
    assert sorted(
        (row.doc_id, texts[row.doc_id][row.start : row.end]) for row in matches
    ) == [
        (2, "what is the CAPITAL of France"),
        (3, "法国的首都是哪一座城市"),
        (5, "東京は日本のしゅとですか"),
    ]


def test_common_seeds_match_only_in_pairs_regardless_of_batch_size(monkeypatch):
    generator = TextGenerator(7)
    items = [
        f"one of the {generator.text(12)} as well as {generator.text(3)}"
        for _ in range(50)
    ]
    table = pa.table({"item_id": range(50), "n_copies": [1] * 50, "text": items})
    index = decontamination._build_seed_index(table, decontamination.MatchConfig())
    filler = " unrelated" * 13
    texts = [f"one of the{filler * 3} as well as", f"one of the{filler} as well as"]
    texts += ["one of the", f"{filler} as well as", " ".join(items[9].split()[3:13])]
    hashed_texts = decontamination._HashedTexts(pa.array(texts))
    for postings_per_batch in (1, 10**6):
        monkeypatch.setattr(decontamination, "_POSTINGS_AT_ONCE", postings_per_batch)
        passages = np.hstack(
            [*decontamination._iter_seeded_passages(hashed_texts, index, 3)]
        )
        assert sorted(zip(*passages[:2])) == [
            *((1, item_id) for item_id in range(50)),
            (4, 9),
        ]
