"""Unsupervised topic modelling to find news topics outside the predefined categories.

Implements latent Dirichlet allocation (LDA) with batch variational inference (Blei, Ng and Jordan,
2003). Each pass reads every word of every article, whereas Spark's online LDA samples the corpus.
Feature hashing keeps the broadcast topic-word matrix at a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.analytics.wording import (
    WordFacts,
    map_tallies,
    with_rarity,
    word_rarity,
    word_rows,
    word_tallies,
)
from newsrank.functions.arrays import (
    flatten_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    to_list_array,
)
from newsrank.learning.features import SEED, NUM_WORD_FEATURES, compute_subject_weight
from newsrank.operators.batches import Batches, Columns, map_batches, split_batches
from newsrank.operators.cleaning import deduplicate_articles
from newsrank.operators.ordering import top_k
from newsrank.operators.skew import lookup_join, spread
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

MODEL_NAME = "discovered_topics"

_MIXTURE_PRIOR = 0.1
_WORD_PRIOR = 0.01
_STEPS_PER_ARTICLE = 8
_WORDS_AT_ONCE = 1 << 16


def discover_topics(
    warehouse: Warehouse,
    articles: DataFrame,
    k: int = 12,
    n_top: int = 10,
    passes: int = 12,
) -> DataFrame:
    """Fit `k` topics and save the topic-word probabilities as a table.

    Returns one row per article and topic, with the topic's `share` of the article, its top words
    and their probabilities. Shares sum to 1 and are uniform for an article with no words. Each
    word is weighted by `compute_subject_weight` times (1 + ln(term frequency)).
    """
    vectors, word_masses = _build_weighted_vectors(articles)
    topics = (
        np.random.default_rng(SEED)
        .gamma(10, size=(k, NUM_WORD_FEATURES))
        .astype(np.float32)
    )
    for _ in range(passes):
        topics = _update_topics(vectors, topics)

    model = warehouse.replace(
        MODEL_NAME, _compute_word_probabilities(word_masses, topics)
    )
    top_words = top_k(
        model, ["topic_id"], [F.desc("probability"), F.asc("word")], n_top
    )
    ranked_words = F.sort_array(
        F.collect_list(F.struct("place", "word", "probability"))
    )
    # Small enough to broadcast: one row per topic.
    topic_summaries = F.broadcast(
        top_words.groupBy("topic_id").agg(ranked_words.alias("top"))
    )
    return (
        _infer_topic_mixtures(vectors, topics)
        .select("new_id", F.posexplode("mixture").alias("topic_id", "share"))
        .join(topic_summaries, "topic_id", "left")
        .select(
            *("new_id", "topic_id", "share"),
            F.coalesce("top.word", F.array()).alias("top_words"),
            F.coalesce("top.probability", F.array()).alias("word_probabilities"),
        )
    )


def _build_weighted_vectors(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized sparse article vectors and each word's hash `slot` and total `mass`."""
    term_counts = word_tallies(deduplicate_articles(articles))
    count_rows = word_rows(term_counts)
    rarity = F.col("rarity")
    weight = (
        compute_subject_weight(rarity, F.exp(-rarity), max(term_counts.count(), 1))
        + 0.01
    )
    features = {
        "slot": F.pmod(F.hash("word"), F.lit(NUM_WORD_FEATURES)),
        "weight": weight,
    }
    vocabulary = materialize(
        word_rarity(count_rows, term_counts).withColumns(features).drop("rarity")
    )
    schema = "new_id string, slots array<int>, weights array<float>"
    vectors = spread(
        map_tallies(term_counts, vocabulary, _compute_word_weights, schema), "new_id"
    )
    mass = F.sum(((1 + F.ln("n")) * F.col("weight")).cast("float"))
    word_masses = (
        with_rarity(count_rows, vocabulary)
        .groupBy("word", "slot")
        .agg(mass.alias("mass"))
    )
    return materialize(vectors.sortWithinPartitions("new_id")), word_masses


def _compute_word_weights(articles: pa.RecordBatch, facts: WordFacts) -> Columns:
    """Compute hash slots and weights per article. Empty articles get one zero-weight slot."""
    term_freqs, counts = flatten_list_array(articles["times"])
    empty_offsets = counts_to_offsets(counts)[:-1][counts == 0]
    counts = np.maximum(counts, 1)
    slots = np.insert(facts["slot"], empty_offsets, 0)
    weights = np.insert(
        (1 + np.log(term_freqs)) * facts["weight"], empty_offsets, 0
    ).astype(np.float32)
    order = np.lexsort(
        (weights, counts_to_parent_indices(counts) * NUM_WORD_FEATURES + slots)
    )
    return (
        articles["new_id"],
        to_list_array(slots[order], counts),
        to_list_array(weights[order], counts),
    )


def _compute_topic_assignments(
    articles: pa.RecordBatch, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight assigned to each topic, per word and per article (the E-step)."""
    (slots, counts), (weights, _) = flatten_list_array(
        articles["slots"]
    ), flatten_list_array(articles["weights"])
    likelihoods = topics.take(slots, axis=1)
    offsets = counts_to_offsets(counts)[:-1]
    totals = np.ones((len(topics), len(counts)), np.float32)
    for _ in range(_STEPS_PER_ARTICLE):
        # Approximates exp(digamma(total + prior)), which favours sparse topic mixtures.
        topic_weights = (totals + _MIXTURE_PRIOR) ** 2 / (totals + _MIXTURE_PRIOR + 0.5)
        assignments = np.repeat(topic_weights, counts, axis=1) * likelihoods
        assignments *= weights / assignments.sum(axis=0)
        totals = np.add.reduceat(assignments, offsets, axis=1)
    return assignments, totals


def _update_topics(vectors: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Run one pass over all articles and return the updated topic-word matrix."""
    topics_bc = vectors.sparkSession.sparkContext.broadcast(topics)
    k = len(topics)

    def sum_assignments(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros((k, NUM_WORD_FEATURES), np.float32)
        for articles in split_batches(batches, "slots", _WORDS_AT_ONCE):
            slots, _ = flatten_list_array(articles["slots"])
            assignments, _ = _compute_topic_assignments(articles, topics_bc.value)
            for total, weights in zip(totals, assignments, strict=True):
                np.add.at(total, slots, weights)
        nonzero_slots = np.flatnonzero(totals.any(axis=0))
        yield nonzero_slots, *totals[:, nonzero_slots]

    topic_cols = [f"topic_{topic_id}" for topic_id in range(k)]
    schema = ", ".join(["slot int", *(f"{name} float" for name in topic_cols)])
    sums = (
        map_batches(vectors.drop("new_id"), sum_assignments, schema)
        .groupBy("slot")
        .sum(*topic_cols)
    )
    slots, *totals = (column.to_numpy() for column in sums.toArrow().columns)
    topics_bc.destroy()
    # Unused slots get no prior mass, only a small floor to avoid zero probabilities.
    updated_topics = np.full(topics.shape, 1e-12, np.float32)
    updated_topics[:, slots] = np.add(totals, _WORD_PRIOR)
    return updated_topics / updated_topics.sum(axis=1, keepdims=True)


def _infer_topic_mixtures(vectors: DataFrame, topics: np.ndarray) -> DataFrame:
    topics_bc = vectors.sparkSession.sparkContext.broadcast(topics)

    def infer_mixtures(batches: Batches) -> Iterator[Columns]:
        for articles in split_batches(batches, "slots", _WORDS_AT_ONCE):
            totals = (
                _compute_topic_assignments(articles, topics_bc.value)[1].T.astype(float)
                + _MIXTURE_PRIOR
            )
            shares = totals / totals.sum(axis=1, keepdims=True)
            yield articles["new_id"], to_list_array(
                shares.ravel(), np.full(*shares.shape)
            )

    return map_batches(vectors, infer_mixtures, "new_id string, mixture array<double>")


def _compute_word_probabilities(masses: DataFrame, topics: np.ndarray) -> DataFrame:
    """Return `(topic_id, word, probability)`, splitting each slot among its words by mass."""
    topics_bc = masses.sparkSession.sparkContext.broadcast(topics)
    masses = materialize(masses)
    totals = masses.groupBy("slot").agg(F.sum("mass").alias("total"))
    fractions = lookup_join(masses, totals, "slot").selectExpr(
        "word", "slot", "mass / total AS part"
    )

    def compute_probabilities(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            probs = (
                topics_bc.value[:, batch["slot"].to_numpy()] * batch["part"].to_numpy()
            ).T
            yield batch["word"], to_list_array(probs.ravel(), np.full(*probs.shape))

    word_probs = map_batches(
        fractions, compute_probabilities, "word string, found array<double>"
    )
    return word_probs.select(
        "word", F.posexplode("found").alias("topic_id", "probability")
    )
