"""Tests for chunked encoding against whole-text SentencePiece, and Viterbi against brute force."""

import itertools
import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from newsrank.llm import piece_encoding
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def model():
    return piece_encoding.read_model()


def build_unigram_model(scores):
    """Serialize a synthetic model with one protobuf message (text, score, type) per piece."""
    pieces = [("<unk>", 0, 2), *((text, score, 1) for text, score in scores.items())]
    messages = [
        b"\x0a%c%b" % (len(text.encode()), text.encode())
        + b"\x15%b\x18%c" % (struct.pack("<f", score), piece_type)
        for text, score, piece_type in pieces
    ]
    return b"".join(b"\x0a%c%b" % (len(message), message) for message in messages)


def test_viterbi_path_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for n_boundaries in [*range(7)] * 5:
        sizes = [1, *rng.integers(1, 4, n_boundaries), 1]
        matrices = [rng.random(shape) for shape in itertools.pairwise(sizes)]
        scores = {
            path: sum(matrix[path[i : i + 2]] for i, matrix in enumerate(matrices))
            for path in itertools.product(*map(range, sizes))
        }
        assert tuple(piece_encoding.find_viterbi_path(matrices)) == max(
            scores, key=scores.get
        )


def test_chunked_encoding_matches_whole_text_encoding(spark, model):
    rng, generator = random.Random(0), TextGenerator()
    parts = ["the", "ation", "information", "  ", "<s>", *"a \né📈\0𝐀1="]
    texts = [
        *("".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(60)),
        *(
            unit * length
            for unit in ("a", " ", "th", "=", "𝐀")
            for length in (36, 37, 74, 301)
        ),
        *(generator.text(3_000, "bb"), "", " ", None),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, texts[2]), (None, texts[3])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "chunk_no", "window"
    )
    reference_encode = SentencePieceProcessor(model_proto=model).encode
    expected = [
        (n, text and reference_encode(text), len(reference_encode(text or "")), True)
        for n, text in rows
    ]
    expected = [(n, [] if ids == "" else ids, *rest) for n, ids, *rest in expected]
    assert collect_sorted(
        piece_encoding.encode(docs_df, model, chunk_chars=37)
    ) == sort_rows(expected)


def test_chunked_encoding_matches_unigram_viterbi_score(spark):
    rng = random.Random(1)
    char_sequences = (itertools.product("ab", repeat=size) for size in range(2, 6))
    pieces = [
        "▁",
        "a",
        "b",
        *rng.sample([*map("".join, itertools.chain(*char_sequences))], 30),
    ]
    scores = {text: -rng.randint(16, 160) / 16 for text in pieces}
    texts = ["".join(rng.choices("ab ", [9, 9, n % 2], k=400)) + "a" for n in range(20)]
    processor = SentencePieceProcessor(model_proto=build_unigram_model(scores))

    def compute_viterbi_score(text):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            suffixes = (piece for piece in scores if text.endswith(piece, 0, end))
            best_scores.append(
                max(best_scores[end - len(piece)] + scores[piece] for piece in suffixes)
            )
        return best_scores[-1]

    docs_df = create_documents_df(spark, enumerate(texts))
    for row in piece_encoding.encode(
        docs_df, build_unigram_model(scores), chunk_chars=11
    ).collect():
        normalized = processor.normalize(texts[row.doc_id])
        assert "".join(processor.id_to_piece(row.ids)) == normalized
        assert sum(map(processor.get_score, row.ids)) == compute_viterbi_score(
            normalized
        )


def test_unknown_character_run_encodes_to_one_id_across_chunk_boundaries(spark):
    model = build_unigram_model({"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -3.0})
    texts = ["ab" + "x" * length + "ab" for length in range(1, 30)] + [
        "x" * 20 + " " + "y" * 20
    ]
    encoded_df = piece_encoding.encode(
        create_documents_df(spark, enumerate(texts)), model, chunk_chars=7
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert [row.ids for row in sorted(encoded_df.collect())] == expected


def test_decoding_round_trips_or_flags_data_loss(spark, model):
    texts = [" dos  espacios\n📈 ", "", None, "a▁b", "a▁b" * 20]
    encoded_df = piece_encoding.encode(
        create_documents_df(spark, enumerate(texts)), model, chunk_chars=32
    )
    decoded = sorted(
        piece_encoding.decode(
            with_conflicting_columns(encoded_df, "text"), model
        ).collect()
    )
    assert [row.text for row in decoded] == [*texts[:3], "a b", "a b" * 20]
    assert [row.lossless for row in decoded] == [True, True, True, False, False]

    malformed_df = create_df(
        spark, [([5, None],), ([-1],), ([10**6],), ([258],)], "ids array<int>"
    )
    decoded = piece_encoding.decode(malformed_df, model).collect()
    assert [row.text for row in decoded] == [None, None, None, "\ufffd"]


def test_rejects_chunk_size_smaller_than_two_pieces(spark, model):
    with pytest.raises(ValueError, match="twice as long"):
        piece_encoding.encode(create_documents_df(spark, []), model, chunk_chars=8)
