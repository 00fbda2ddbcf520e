"""Find near-synonyms of lexicon terms from word co-occurrence in the news.

Embeddings are built with reflective random indexing (Cohen, Schvaneveldt and Widdows, 2010). Each
word has a fixed random index vector, an article vector is the weighted sum of its words' index
vectors, and a word's embedding is the mean of its article vectors. This only requires sums, so no
single node has to hold a model.

The two NumPy steps are nested functions, so executors need not have this package installed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.analytics.wording import with_rarity, word_counts, word_rarity
from newsrank.functions.columns import union_batches
from newsrank.functions.text import words
from newsrank.learning.features import Weight
from newsrank.operators.ordering import top_k
from newsrank.operators.skew import split_into_blocks, lookup_join
from newsrank.operators.term_search import build_term_search
from newsrank.sources.scratch import materialize

DIMENSIONS = 128

# Number of words per block of terms sent to the tasks. One block's embeddings take 10 MB.
WORDS_PER_BLOCK = 20_000

Batches = Iterator[pa.RecordBatch]


def build_word_embeddings(news: DataFrame) -> DataFrame:
    """Compute and materialize each word's embedding (`meaning`) and article count (`n`).

    An empty token is appended to every article, so its embedding is the mean article vector.
    """
    counts = word_counts(news)
    vocabulary = word_rarity(counts, news).withColumn(
        "rarity", F.col("rarity") * _compute_reliability_weight(F.col("n_articles"))
    )
    empty_token = F.struct(F.lit("").alias("word"), F.lit(0.0).alias("rarity"))
    tokens = F.array_append(F.collect_list(F.struct("word", "rarity")), empty_token)
    articles = with_rarity(counts, materialize(vocabulary)).groupBy("new_id")
    per_word = _sum_vectors_per_batch(
        articles.agg(tokens.alias("words")).select("words")
    ).groupBy("word")
    # One built-in sum per dimension is much faster than aggregating whole vectors.
    total = F.array(*(F.expr(f"sum(total[{index}])") for index in range(DIMENSIONS)))
    sums = per_word.agg(F.sum("n").alias("n"), total.alias("total"))
    embedding = F.transform("total", lambda x: (x / F.col("n")).cast("float"))
    return materialize(sums.select("word", "n", embedding.alias("meaning")))


def find_term_neighbours(news: DataFrame, lexicon: DataFrame, k: int = 5) -> DataFrame:
    """Return each lexicon term's `k` nearest words, excluding those the lexicon already matches.

    A phrase's embedding is the mean of its word embeddings. `similarity` is the cosine similarity
    times the neighbour's reliability weight. A term is omitted only if none of its words appear in
    the news.
    """
    search = build_term_search(lexicon)
    embeddings = build_word_embeddings(news)
    term_words = search.terms.withColumn("word", F.explode(words("term")))
    terms = materialize(
        lookup_join(term_words, embeddings, "word")
        .groupBy("topic", "term")
        .agg(
            F.collect_list("word").alias("words"),
            F.collect_list("meaning").alias("meanings"),
        )
    )
    centroid_row = embeddings.where(F.col("word") == "").first()
    centroid = np.array(centroid_row.meaning if centroid_row else 0)
    unmatched = search.unmatched(embeddings.where(F.col("word") != ""), "word")

    def find_neighbours(block: DataFrame) -> DataFrame:
        candidates = _find_nearest_per_batch(unmatched, block.toArrow(), centroid, k)
        neighbours = candidates.where(
            ~F.array_contains("words", F.col("neighbour"))
        ).drop("words")
        return top_k(
            neighbours, ["topic", "term"], [F.desc("similarity"), F.asc("neighbour")], k
        )

    blocks = split_into_blocks(
        terms, F.struct("topic", "term"), F.size("words"), WORDS_PER_BLOCK
    )
    return union_batches(*(materialize(find_neighbours(block)) for block in blocks))


def _compute_reliability_weight(n_articles: Weight) -> Weight:
    """Down-weight words that appear in few articles, since their statistics are mostly noise."""
    return n_articles / (n_articles + 5)


def _sum_vectors_per_batch(articles: DataFrame) -> DataFrame:
    """Compute each word's article count and sum of article vectors within each batch."""

    def build_index_vectors(tokens: list[str]) -> np.ndarray:
        digests = (
            hashlib.shake_128(token.encode()).digest(DIMENSIONS // 8)
            for token in tokens
        )
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, DIMENSIONS
        )
        return bits * np.float32(2) - 1

    def sum_vectors(batches: Batches) -> Batches:
        for batch in batches:
            flat_words = batch["words"].flatten()
            codes = flat_words.field("word").dictionary_encode().indices.to_numpy()
            _, first_indices, n_articles = np.unique(
                codes, return_index=True, return_counts=True
            )
            tokens, rarities = flat_words.take(first_indices).flatten()
            weighted_vectors = build_index_vectors(tokens.to_pylist())
            weighted_vectors *= rarities.to_numpy()[:, None]
            totals = np.zeros_like(weighted_vectors)
            for article_codes in np.split(
                codes, np.cumsum(batch["words"].value_lengths())[:-1]
            ):
                vector = weighted_vectors[article_codes].sum(axis=0)
                totals[article_codes] += vector / (np.linalg.norm(vector) or 1)
            yield pa.record_batch(
                {"word": tokens, "n": n_articles, "total": list(totals)}
            )

    return articles.mapInArrow(sum_vectors, "word string, n bigint, total array<float>")


def _find_nearest_per_batch(
    embeddings: DataFrame, terms: pa.Table, centroid: np.ndarray, k: int
) -> DataFrame:
    """Find each term's `k` nearest words per batch, plus extras so its own words can be dropped.

    Vectors are centred on `centroid`, the mean embedding; otherwise all words would look similar.
    """
    n_candidates = k + max(map(len, terms["words"]), default=0)

    def centre_and_normalize(vectors: list[np.ndarray]) -> np.ndarray:
        centred = np.stack(vectors) - centroid
        return centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), 1e-9
        )

    def find_nearest(batches: Batches) -> Batches:
        for batch in batches:
            candidates = centre_and_normalize(list(batch["meaning"].to_pandas()))
            candidates *= batch["reliability"].to_numpy()[:, None]
            for term_batch in filter(len, terms.to_batches(max_chunksize=500)):
                term_vectors = [
                    np.mean(vectors, axis=0)
                    for vectors in term_batch["meanings"].to_pylist()
                ]
                similarities = centre_and_normalize(term_vectors) @ candidates.T
                nearest = np.argsort(-similarities, axis=1)[:, :n_candidates]
                rows = np.repeat(np.arange(len(nearest)), nearest.shape[1])
                columns = nearest.ravel()
                result = term_batch.drop_columns("meanings").take(rows)
                result = result.append_column("neighbour", batch["word"].take(columns))
                yield result.append_column(
                    "similarity", pa.array(similarities[rows, columns])
                )

    schema = "topic string, term string, words array<string>, neighbour string, similarity double"
    return embeddings.withColumn(
        "reliability", _compute_reliability_weight(F.col("n"))
    ).mapInArrow(find_nearest, schema)
