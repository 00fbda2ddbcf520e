"""Test compressed token files for lossless round trips and parity with unchunked tokenization."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from newsrank.llm import bit_packing, re_pair, token_encoding, token_store
from newsrank.llm.queries import token_round_trip
from newsrank.llm.token_encoding import read_tokenizer
from newsrank.llm.token_format import TokenReader, TokenWriter
from newsrank.llm.token_store import TokenStoreLayout
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted

RNG = np.random.default_rng(0)
SEQUENCES = {
    "empty": [],
    "one id": [0],
    "odd run": [7] * 1_001,
    "even run": [7] * 1_024,
    "alternating": [1, 2] * 500,
    "short runs": [3, 3, 3, 5] * 50,
    "two ids": RNG.integers(0, 2, 5_000),
    "like words": RNG.zipf(1.3, 50_000) % 40_000,
    "copies": np.tile(RNG.integers(0, re_pair.MAX_IDS, 700), 30),
    "ascending copies": np.tile(np.arange(20_000), 5),
}


def tokenize_unchunked(texts, tokenizer):
    encodings = Tokenizer.from_str(tokenizer).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("width", range(33))
def test_bit_packing_round_trip(width):
    for count in (0, 1, 7, 8, 33, 1_000):
        values = np.random.default_rng(count).integers(0, 1 << width, count)
        packed = bit_packing.pack(values, width)
        assert len(packed) == bit_packing.packed_size(count, width)
        assert bit_packing.unpack(packed, count, width).tolist() == values.tolist()


@pytest.mark.parametrize("name", SEQUENCES)
def test_re_pair_round_trips_and_replaces_all_frequent_pairs(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    grammar, symbols = re_pair.compress(ids)

    def expand_symbol(symbol):
        if (rule := symbol - grammar.n_terminals) < 0:
            return [symbol]
        return expand_symbol(grammar.lefts[rule]) + expand_symbol(grammar.rights[rule])

    assert [
        token_id for symbol in symbols for token_id in expand_symbol(symbol)
    ] == ids.tolist()
    assert grammar.expand(symbols).tolist() == ids.tolist()
    for start, stop in np.sort(
        np.random.default_rng(1).integers(0, len(ids) + 1, (20, 2))
    ):
        assert grammar.expand(symbols, start, stop).tolist() == ids[start:stop].tolist()
    pair_counts = Counter(
        pair for pair in itertools.pairwise(symbols) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < re_pair.MIN_COUNT


def test_repeated_sequence_compresses_to_about_one_copy():
    grammar, symbols = re_pair.compress(SEQUENCES["copies"])
    assert len(symbols) + len(grammar.lengths) < 720


def test_short_span_reads_small_fraction_of_file():
    class CountingFile(pa.BufferReader):
        n_read = 0

        def read_at(self, n_bytes, offset):
            self.n_read += n_bytes
            return super().read_at(n_bytes, offset)

    ids = np.random.default_rng(2).zipf(1.2, 400_000) % 50_000
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink, shard_ids=100_000)
    writer.add_ids(ids)
    writer.add_documents(pa.array([5]), np.array([len(ids)]))
    writer.finish()
    content = sink.getvalue()
    reader = TokenReader(file := CountingFile(content))
    assert reader.read(250_000, 250_100).tolist() == ids[250_000:250_100].tolist()
    assert file.n_read < content.size / 20 and content.size < 2 * len(ids)
    assert reader.read(99_999, 300_001).tolist() == ids[99_999:300_001].tolist()
    with pytest.raises(ValueError, match="not a whole file"):
        TokenReader(pa.BufferReader(content[:-3]))


@pytest.mark.parametrize(
    "file", [token_encoding.DEFAULT_TOKENIZER, "byte_bpe_50k.json"]
)
def test_encode_matches_unchunked_tokenization(file, monkeypatch):
    monkeypatch.setattr(token_encoding, "REMEMBERED_WORDS", 3_000)
    rng = random.Random(3)
    tokenizer = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{file}")
    parts = [
        *"aJsİΣé.,:?'7<|>_  \n\t\x0b\x1c\x00\x85\xa0\u0301\u030c\u2003市📈",
        "The",
        "'re",
        "cat",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "$$", "-", "'"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(8_000)]
    texts += [f"{char} a{char}{char}," for char in map(chr, range(0x600))] * 2
    actual = []
    for start in range(0, len(texts), 500):
        [(counts, ids)] = token_encoding.encode(
            pa.array(texts)[start : start + 500], tokenizer
        )
        actual += [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ]
    assert actual == tokenize_unchunked(texts, tokenizer)


def test_edge_cases_round_trip_in_order_by_document_and_by_span(
    spark, tmp_path, as_if_large
):
    generator = TextGenerator(1)
    tokenizer = read_tokenizer()
    large_text = (generator.text(2_000) + ".\n") * 80 + " " * 2_200_000 + "Último"
    texts = [None, "", " \n", large_text, "x" * 3_000, *[generator.text(40)] * 30]
    texts += [generator.text(length, "cc") for length in range(60)]
    rows = [*enumerate(texts, -2), (93, "twice"), (93, "twice"), (None, "no id")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows[::-1]), "start", "ids", "path"
    ).repartition(4)
    layout = TokenStoreLayout(end_id=49_407, shard_ids=50_000, file_ids=1_000)
    token_store.write_tokens(docs, str(tmp_path / "a store"), tokenizer, layout)
    # A partial file left by a failed task is not in the manifest, so it must be ignored.
    (tmp_path / "a store" / "part-00000-000-dead.tokens").write_bytes(b"half a file")
    store = token_store.open_tokens(spark, str(tmp_path / "a store"))
    assert store.count() > 3

    encoded = tokenize_unchunked([text or "" for _, text in rows], tokenizer)
    tokens_per_doc = [[*ids, layout.end_id] for ids in encoded]
    starts = list(itertools.accumulate(map(len, tokens_per_doc), initial=0))
    doc_spans = [
        (doc_id, start, len(ids))
        for (doc_id, _), start, ids in zip(rows, starts, tokens_per_doc)
    ]
    assert collect_sorted(token_store.list_documents(store)) == sort_rows(doc_spans)
    expected_docs = sort_rows(
        (*span, ids_to_bytes(ids)) for span, ids in zip(doc_spans, tokens_per_doc)
    )
    assert collect_sorted(token_store.read_documents(store)) == expected_docs

    stream = list(itertools.chain(*tokens_per_doc))
    end = starts[-1]
    spans = [(start - 2, 9) for start in starts] + [
        (0, end),
        (49_990, 2_048),
        (end - 1, 10**15),
    ]
    empty_spans = [(end, 5), (7, 0), (7, -1), (None, 3), (-9, 9)]
    spans_df = create_df(spark, spans * 2 + empty_spans, "start long, n_tokens long")
    assert collect_sorted(token_store.read_spans(store, spans_df)) == sort_rows(
        (start, length, ids_to_bytes(stream[max(start, 0) : start + length]))
        for start, length in spans
    )


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    write_args = (
        create_documents_df(spark, []),
        str(tmp_path / "store"),
        read_tokenizer(),
    )
    store = token_store.write_tokens(*write_args)
    assert token_store.read_documents(store).isEmpty()
    spans_df = create_df(spark, [(0, 1)], "start int, n_tokens int")
    assert token_store.read_spans(store, spans_df).isEmpty()
    with pytest.raises(FileExistsError):
        token_store.write_tokens(*write_args)


def test_sample_round_trip_matches_tokenizer(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    tokens_per_doc = [
        [*ids, 1]
        for ids in tokenize_unchunked(docs["text"].to_pylist(), read_tokenizer())
    ]
    starts = itertools.accumulate(map(len, tokens_per_doc), initial=0)
    assert collect_sorted(token_round_trip(spark, sample)) == sort_rows(
        (doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for doc_id, start, ids in zip(
            docs["doc_id"].to_pylist(), starts, tokens_per_doc
        )
    )
