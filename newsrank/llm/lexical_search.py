"""Ranked lexical search using integer BM25 over a K2-treap index.

Each index shard covers documents that are adjacent in the input, so neither texts nor postings are
shuffled. A shard is a sparse term-document matrix with one row per term and one column per
document. Each entry is the term's impact score for the document: its saturated term frequency,
normalised by document length. Term weights are only applied at query time.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    to_list_array,
)
from newsrank.functions.columns import union_batches
from newsrank.llm import k2_treap
from newsrank.llm.words import iter_word_batches
from newsrank.operators.batches import Batches, Columns, map_batches, split_batches
from newsrank.operators.ordering import top_k
from newsrank.operators.skew import split_into_blocks, fits_broadcast, lookup_join
from newsrank.sources.scratch import materialize

# A shard is flushed once its term-document matrix reaches this many entries.
SHARD_POINTS = 1 << 20
# Query items are broadcast in blocks of roughly this size.
ITEM_BLOCK_BYTES = 16 << 20

_TERM_BYTES = bytes(
    bytes([value]).lower()[0] if value > 127 or bytes([value]).isalnum() else 32
    for value in range(256)
)
_SHARD_SCHEMA = "doc_ids array<long>, terms array<string>, n_holding array<int>, levels array<binary>"
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with `k1` in tenths and `b` in percent to allow integer-only arithmetic."""

    k1_tenths: int = 12
    b_percent: int = 25

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length norms: the term frequency at half the maximum impact, in thousandths."""
        # The product can exceed 64 bits in a large corpus, although the quotient cannot.
        relative_lengths = (
            self.b_percent * doc_lengths.astype(object) * n_documents // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def index_documents(docs: DataFrame, params: BM25Params = BM25Params()) -> DataFrame:
    """Build and materialize an index of all terms in `(doc_id, text)` rows, one row per shard.

    The index can be written and read like any table. Other columns are ignored. Rows with a null id
    or no terms (such as null or empty text) are excluded from the index and its statistics. Rows
    with a duplicate id or text are indexed as separate documents. Very long texts are tokenized one
    megabyte at a time, and empty input produces an empty index.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    length_stats = map_batches(
        texts.select("text"), _compute_length_stats, "n_documents long, n_terms long"
    )
    n_documents, n_terms = length_stats.agg(
        F.sum("n_documents"), F.sum("n_terms")
    ).first()
    norms = partial(params.norms, n_documents=n_documents, n_terms=n_terms)
    return materialize(map_batches(texts, partial(_shards, norms=norms), _SHARD_SCHEMA))


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Return the exact top `k` documents per `(item_id, text)` as `(item_id, rank, doc_id, score)`.

    The score is the sum of weight times impact over the item's terms, including repeats, and must
    be positive. Ties are broken by ascending `doc_id`. Distinct texts that share an id, including a
    null id, form one item. Items with no indexed terms produce no rows, and the result is empty if
    either input is empty. Other columns are ignored.
    """
    queries = materialize(_weight_query_terms(index, items))
    query_bytes = F.octet_length(F.array_join("terms", "")) + 16 * (F.size("terms") + k)
    blocks = split_into_blocks(queries, F.col("item_id"), query_bytes, ITEM_BLOCK_BYTES)
    return union_batches(
        *(_search_block(index, block.toArrow(), k) for block in blocks)
    )


def _compute_length_stats(batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text"):
        doc_lengths = sum(
            counts for counts, _ in iter_word_batches(chunk["text"], _TERM_BYTES)
        )
        yield [np.count_nonzero(doc_lengths)], [doc_lengths.sum()]


@dataclass(frozen=True)
class _Postings:
    """Term frequencies: `terms[codes[i]]` occurs `counts[i]` times in text `texts[i]`."""

    terms: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, text_offset: int = 0) -> _Postings:
        """Build postings for `texts`, numbering the texts from `text_offset`."""
        parts = []
        for n_words, words in iter_word_batches(texts, _TERM_BYTES):
            encoded = words.dictionary_encode()
            keys = (
                (counts_to_parent_indices(n_words) + text_offset) << 32
            ) | encoded.indices.to_numpy()
            parts.append(
                cls._from_keys(encoded.dictionary, *np.unique(keys, return_counts=True))
            )
        if len(parts) == 1:
            return parts[0]
        merged = cls.joined(parts)
        keys, inverse = np.unique(
            (merged.texts << 32) | merged.codes, return_inverse=True
        )
        return cls._from_keys(
            merged.terms, keys, np.bincount(inverse, merged.counts).astype(np.int64)
        )

    @classmethod
    def joined(cls, parts: list[_Postings]) -> _Postings:
        """Concatenate postings, re-encoding them against a shared term dictionary."""
        terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
        offsets = counts_to_offsets([len(part.terms) for part in parts])
        codes = np.concatenate(
            [part.codes + offset for part, offset in zip(parts, offsets)]
        )
        texts, counts = map(
            np.concatenate, zip(*((part.texts, part.counts) for part in parts))
        )
        return cls(terms.dictionary, terms.indices.to_numpy()[codes], texts, counts)

    @classmethod
    def _from_keys(
        cls, terms: pa.Array, keys: np.ndarray, counts: np.ndarray
    ) -> _Postings:
        return cls(terms, keys & 0xFFFFFFFF, keys >> 32, counts)


def _shards(batches: Batches, norms: partial) -> Iterator[Columns]:
    doc_ids, parts = [], []
    for chunk in split_batches(batches, "text"):
        postings = _Postings.of(chunk["text"], sum(map(len, doc_ids)))
        if len(postings.counts):
            parts.append(postings)
            doc_ids.append(chunk["doc_id"].to_numpy().copy())
        if (
            sum(len(part.counts) for part in parts) + sum(map(len, doc_ids))
            >= SHARD_POINTS
        ):
            yield _build_shard(np.concatenate(doc_ids), _Postings.joined(parts), norms)
            doc_ids, parts = [], []
    if parts:
        yield _build_shard(np.concatenate(doc_ids), _Postings.joined(parts), norms)


def _build_shard(doc_ids: np.ndarray, postings: _Postings, norms: partial) -> Columns:
    """Build the index row for one shard.

    Terms are sorted by document frequency and documents by length. This puts similar impacts in the
    same treap cell, which makes the cell's maximum a tighter upper bound.
    """
    codes = postings.codes
    texts = postings.texts
    counts = postings.counts
    doc_lengths = np.bincount(texts, counts).astype(np.int64)
    doc_freqs = np.bincount(codes)
    impacts = 1_000_000_000 * counts // (1_000 * counts + norms(doc_lengths)[texts])
    term_order = np.argsort(-doc_freqs, kind="stable")
    doc_order = np.argsort(-doc_lengths, kind="stable")
    rows = np.argsort(term_order)[codes]
    columns = np.argsort(doc_order)[texts]
    levels = pa.array(k2_treap.compress(rows, columns, impacts))
    indexed_ids = doc_ids[doc_order[: np.count_nonzero(doc_lengths)]]
    shard_fields = (
        indexed_ids,
        postings.terms.take(term_order),
        doc_freqs[term_order],
        levels,
    )
    return [to_list_array(values, [len(values)]) for values in shard_fields]


def _weight_query_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """Return `(item_id, terms, weights)`, where each weight is IDF times query term frequency."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, "text"):
            postings = _Postings.of(chunk["text"])
            yield chunk["item_id"].take(postings.texts), postings.terms.take(
                postings.codes
            ), postings.counts

    texts = items.select(F.col("item_id").cast("long"), "text").distinct()
    query_terms = materialize(
        map_batches(texts, count_terms, "item_id long, term string, repeats long")
        .groupBy("item_id", "term")
        .agg(F.sum("repeats").alias("repeats"))
    )
    index_terms = index.select(
        F.inline(F.arrays_zip(F.col("terms").alias("term"), "n_holding"))
    )
    if fits_broadcast(query_terms, "term"):
        index_terms = index_terms.join(
            F.broadcast(query_terms.select("term")), "term", "left_semi"
        )
    n_documents = index.agg(F.sum(F.size("doc_ids"))).scalar()
    idf = F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * F.col("df") + 1)))
    return (
        lookup_join(
            query_terms,
            index_terms.groupBy("term").agg(F.sum("n_holding").alias("df")),
            "term",
        )
        .withColumn("weight", idf * F.col("repeats"))
        .filter(F.col("weight") > 0)
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("own"))
        .select(
            "item_id",
            F.col("own.term").alias("terms"),
            F.col("own.weight").alias("weights"),
        )
    )


def _search_block(index: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    broadcast_queries = index.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        yield _search_shards_top_k(batches, broadcast_queries.value, k)

    hits = map_batches(index.drop("n_holding"), search_partition, _HITS_SCHEMA)
    top_hits = top_k(hits, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, "rank")
    ranked = materialize(
        top_hits.select("item_id", F.col("rank").cast("int"), "doc_id", "score")
    )
    broadcast_queries.destroy()
    return ranked


def _search_shards_top_k(batches: Batches, queries: pa.Table, k: int) -> Columns:
    """Return each item's top `k` documents across shards, using earlier hits to prune each shard."""
    terms = pc.list_flatten(queries["terms"]).combine_chunks().dictionary_encode()
    codes = terms.indices.to_numpy()
    weights = pc.list_flatten(queries["weights"]).to_numpy()
    spans = list(
        itertools.pairwise(
            counts_to_offsets(pc.list_value_length(queries["terms"]).to_numpy())
        )
    )
    top_hits = [np.zeros((2, 0), np.int64)] * len(spans)
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        treap = k2_treap.K2Treap.open(shard["levels"].as_py())
        doc_ids = shard["doc_ids"].values.to_numpy()
        rows = (
            pc.index_in(terms.dictionary, shard["terms"].values)
            .fill_null(-1)
            .to_numpy()[codes]
        )
        for item_index, (start, stop) in enumerate(spans):
            matched_terms = start + np.flatnonzero(rows[start:stop] >= 0)
            if len(matched_terms):
                columns, scores = treap.best_columns(
                    rows[matched_terms],
                    weights[matched_terms],
                    k,
                    top_hits[item_index][1],
                )
                hits = np.hstack([top_hits[item_index], [doc_ids[columns], scores]])
                top_hits[item_index] = hits[:, np.lexsort([hits[0], -hits[1]])[:k]]
    item_indices = counts_to_parent_indices(
        np.array([hits.shape[1] for hits in top_hits], np.int64)
    )
    item_ids = queries["item_id"].combine_chunks().take(item_indices)
    return item_ids, *np.hstack([np.zeros((2, 0), np.int64), *top_hits])
