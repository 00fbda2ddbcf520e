"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. A few words can make a long text
toxic, and over the full vocabulary its neighbours would only share its language and topic. Vectors
are therefore restricted to discriminative terms: words and prefixes that are significantly more
common in toxic examples. An extra background dimension represents the rest of the text, so a long
text with a single discriminative word matches non-toxic examples that also have one. Votes are
distance-weighted and calibrated on examples held out from both term selection and voting.

`TrainingConfig.plain_weight` also includes all other terms of the examples. Every text then has
neighbours and a duplicate of an example ranks it first, but no index blocks can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    flatten_list_array,
    counts_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    to_list_array,
)
from newsrank.llm.neighbours import BlockMaxIndex, Neighbours, SparseRows
from newsrank.llm.selection import sample_by_hash
from newsrank.llm.words import (
    Words,
    hash_ngrams,
    hash_spans,
    split_oversized_text,
    is_oversized_text,
)
from newsrank.operators.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from newsrank.sources.scratch import materialize

# Prefix lengths in bytes, used as a language-independent approximation of stemming.
STEM_BYTES = (4, 6)

# The background weight is this factor times sqrt(word count), so it scales like a vector norm.
_BACKGROUND_TERM_WEIGHT = 0.35

_NUM_FOLDS = 5
_SHINGLE_SIZE = 5
# Smoothing term: a neighbour's weight is similarity / (distance + _MIN_DISTANCE).
_MIN_DISTANCE = 0.1
# Weight of the non-toxic prior. Neighbours with this total weight account for half of the vote.
_PRIOR_WEIGHT = 1.0

_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Limits and thresholds for training.

    Labelled rows are sampled by a hash of their id, up to `max_examples` rows or `max_bytes` of
    text. The model only stores terms from these texts, so both limits also bound its size. A term
    is discriminative if its G statistic is at least `significance` and its rate in toxic examples
    is at least `lift` times its rate in non-toxic ones. All discriminative terms are used.

    If `plain_weight` is positive, all other terms are also used, with their TF-IDF weights scaled
    by that factor. They replace the background dimension.
    """

    max_examples: int = 20_000
    max_bytes: int = 64 << 20
    significance: float = 14.0
    lift: float = 10.0
    neighbours: int = 15
    plain_weight: float = 0.0

    def term_weights(
        self, idf: np.ndarray, is_discriminative: np.ndarray
    ) -> np.ndarray:
        """Return each term's single-occurrence weight, followed by the base background weight."""
        background_weight = 0.0 if self.plain_weight else _BACKGROUND_TERM_WEIGHT
        return np.append(
            idf * np.where(is_discriminative, 1.0, self.plain_weight), background_weight
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted vocabulary, term weights, example index and calibration parameters."""

    terms: pd.Index
    weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return unit vectors weighted by (1 + ln count) * IDF, with the background term last."""
        return _compute_tfidf_vectors(_term_counts(texts, self.terms), self.weights)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the `(doc_id, text)` rows labelled 0 or 1 in `(doc_id, toxic)`.

    Document frequencies are computed over all of `docs`. Null labels and ids are ignored,
    conflicting labels resolve to toxic, and an id with several texts uses the minimum text. Exact
    and near duplicates with the same label are deduplicated. With no examples, all texts score 0.
    """
    examples = _examples(docs, labels, config)
    candidates = _select_discriminative_terms(examples, config)
    terms = pd.Index(candidates["term"].to_numpy())
    *fold_masks, overall_mask = (
        flatten_list_array(candidates["telling"])[0].reshape(-1, _NUM_FOLDS + 1).T
    )
    idf = _inverse_document_frequencies(docs, terms)

    def count_terms(texts: pa.Array) -> Columns:
        rows = _term_counts(texts, terms)
        return to_list_array(rows.terms, rows.counts), to_list_array(
            rows.weights, rows.counts
        )

    with_counts = with_computed_columns(
        examples, "text", count_terms, "terms array<long>, counts array<int>"
    )
    table = (
        with_counts.drop("text")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("fold", "ascending")])
    )
    doc_ids, toxic, folds = (
        table[name].to_numpy() for name in ("doc_id", "toxic", "fold")
    )
    counts = SparseRows(
        flatten_list_array(table["terms"])[0], *flatten_list_array(table["counts"])
    )

    votes = np.zeros(len(toxic))
    for fold, term_mask in enumerate(fold_masks):
        vectors = _compute_tfidf_vectors(counts, config.term_weights(idf, term_mask))
        holdout = np.flatnonzero(folds == fold)
        train = np.flatnonzero(folds != fold)
        index = BlockMaxIndex(vectors.take(train), len(terms) + 1)
        votes[holdout] = _compute_weighted_votes(
            index.search(vectors.take(holdout), config.neighbours), toxic[train]
        )
    weights = config.term_weights(idf, overall_mask)
    index = BlockMaxIndex(_compute_tfidf_vectors(counts, weights), len(terms) + 1)
    voting_params = doc_ids, toxic, config.neighbours, _fit_calibration(votes, toxic)
    return ToxicityModel(terms, weights, index, *voting_params)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a row's whole `text` is toxic, and its `evidence`.

    The evidence lists the nearest neighbours by descending similarity, with ties broken by id.
    Null texts, empty texts and texts without a discriminative term have no evidence and score the
    toxic base rate of such examples. No other column is read, duplicate rows get identical results,
    and existing columns with these names are replaced. Empty input returns no rows. Very long texts
    are processed in 1 MB chunks, both here and in training, without affecting the result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, "text", lambda texts: _score(texts, broadcast_model.value), _RESULT_SCHEMA
    )


def _score(texts: pa.Array, model: ToxicityModel) -> Columns:
    neighbours = model.index.search(model.vectors(texts), model.neighbours)
    is_valid = neighbours.examples >= 0
    indices = neighbours.examples[is_valid]
    evidence = pa.StructArray.from_arrays(
        [
            model.doc_ids[indices],
            neighbours.similarities[is_valid],
            model.labels[indices],
        ],
        ["doc_id", "similarity", "toxic"],
    )
    intercept, slope = model.calibration
    scores = _logistic(
        intercept + slope * _compute_weighted_votes(neighbours, model.labels)
    )
    return scores, to_list_array(evidence, is_valid.sum(axis=1))


def _compute_weighted_votes(neighbours: Neighbours, labels: np.ndarray) -> np.ndarray:
    weights = neighbours.similarities / (1 - neighbours.similarities + _MIN_DISTANCE)
    toxic = np.append(labels, 0)[neighbours.examples]
    return (weights * toxic).sum(axis=1) / (weights.sum(axis=1) + _PRIOR_WEIGHT)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_calibration(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope. Smoothed targets keep both finite."""
    n_toxic = toxic.sum()
    n_nontoxic = len(toxic) - toxic.sum()
    if not n_toxic:
        return np.array([-np.inf, 0.0])
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _logistic(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - scores)).clip(
            -2, 2
        )
    return coefficients


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and prefix occurrence."""
    lengths = words.ends - words.starts
    doc_indices = counts_to_parent_indices(words.counts)
    index_arrays = [doc_indices]
    hashes = [words.hashes()]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        index_arrays.append(doc_indices[eligible])
        hashes.append(
            ~hash_spans(
                words.data, words.starts[eligible], np.full(len(eligible), size)
            )
        )
    return np.concatenate(index_arrays), np.concatenate(hashes).view(np.int64)


def _term_counts(texts: pa.Array, terms: pd.Index) -> SparseRows:
    """Return each text's term frequencies, with its word count as the background term."""
    if not is_oversized_text(texts):
        return _count_terms_in_batch(texts, terms)
    totals = np.zeros(len(terms) + 1, np.int64)
    for chunk in split_oversized_text(texts):
        chunk_counts = _count_terms_in_batch(chunk, terms)
        totals[chunk_counts.terms] += chunk_counts.weights
    term_ids = np.append(np.flatnonzero(totals[:-1]), len(terms))
    return SparseRows(term_ids, totals[term_ids], np.array([len(term_ids)]))


def _count_terms_in_batch(texts: pa.Array, terms: pd.Index) -> SparseRows:
    words, n_terms = Words.plain(texts), len(terms)
    doc_indices, hashes = _terms(words)
    term_ids = terms.get_indexer(hashes)
    in_vocab = np.flatnonzero(term_ids >= 0)
    keys = [
        doc_indices[in_vocab] * (n_terms + 1) + term_ids[in_vocab],
        np.arange(len(texts)) * (n_terms + 1) + n_terms,
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    doc_indices, term_ids = np.divmod(keys, n_terms + 1)
    counts[term_ids == n_terms] = words.counts
    return SparseRows(term_ids, counts, np.bincount(doc_indices))


def _compute_tfidf_vectors(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
    """Build unit vectors over positively weighted terms. A text with none gets an empty vector."""
    doc_indices = counts_to_parent_indices(counts.counts)
    is_background = counts.terms == len(term_weights) - 1
    weights = (
        (1 + np.log(np.maximum(counts.weights, 1)))
        * term_weights[counts.terms]
        * ~is_background
    )
    has_term = np.bincount(doc_indices, weights) > 0
    weights[is_background] = (
        term_weights[-1] * np.sqrt(counts.weights[is_background]) * has_term
    )
    is_positive = weights > 0
    lengths = np.bincount(doc_indices[is_positive], minlength=len(counts.counts))
    return SparseRows(
        counts.terms[is_positive], weights[is_positive], lengths
    ).normalised()


def _examples(docs: DataFrame, labels: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample and deduplicate `(doc_id, text, toxic, fold)` training examples.

    Near duplicates would otherwise count as independent evidence.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    valid_labels = typed_labels.dropna().where(F.col("toxic").isin(0, 1))
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    id_hash = F.xxhash64("doc_id")
    sample = F.broadcast(
        sample_by_hash(
            resolved_labels, id_hash, config.max_examples, valid_labels.count()
        )
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id")
    sampled_docs = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    sizes = sampled_docs.select(
        "doc_id", F.zeroifnull(F.octet_length("text")).alias("size")
    )
    running_totals = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy(id_hash))
    )
    within_budget = running_totals.where(F.col("total") <= config.max_bytes)
    labelled_docs = sampled_docs.join(F.broadcast(within_budget), "doc_id", "left_semi")
    return materialize(
        with_computed_columns(
            labelled_docs, "text", _compute_minhash_signatures, "signature long"
        )
        .groupBy("signature", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select(
            "first.*", "toxic", F.pmod("signature", F.lit(_NUM_FOLDS)).alias("fold")
        )
    )


def _compute_minhash_signatures(texts: pa.Array) -> Columns:
    """Compute the MinHash of each text's word shingles, which near duplicates tend to share."""
    hash_sums = np.zeros(len(texts), np.uint64)
    overlap = np.zeros(0, np.uint64)
    min_hashes = ~hash_sums
    for words in map(Words.plain, split_oversized_text(texts)):
        hashes = np.concatenate([overlap, words.hashes()])
        np.add.at(
            hash_sums, counts_to_parent_indices(words.counts), hashes[len(overlap) :]
        )
        n_shingles = np.maximum(words.counts + len(overlap) - _SHINGLE_SIZE + 1, 0)
        shingles = hash_ngrams(hashes, _SHINGLE_SIZE)[
            concat_ranges(words.first[:-1], n_shingles)
        ]
        np.minimum.at(min_hashes, counts_to_parent_indices(n_shingles), mix64(shingles))
        overlap = hashes[1 - _SHINGLE_SIZE :]
    return [np.minimum(hash_sums, min_hashes).view(np.int64)]


def _extract_document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `_terms` for a batch of texts, deduplicating the terms of an oversized text."""
    if not is_oversized_text(texts):
        return _terms(Words.plain(texts))
    chunk_hashes = (
        _terms(Words.plain(chunk))[1] for chunk in split_oversized_text(texts)
    )
    hashes = reduce(lambda acc, x: pd.unique(np.concatenate([acc, x])), chunk_hashes)
    return np.zeros(len(hashes), np.int64), hashes


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    """Yield per-batch document frequencies by term, fold and label."""
    for batch in split_batches(batches, "text"):
        doc_indices, hashes = _extract_document_terms(batch["text"])
        term_ids, unique_hashes = pd.factorize(hashes)
        postings = np.sort(term_ids * len(batch) + doc_indices)
        term_ids, doc_indices = np.divmod(
            postings[find_run_offsets(postings)[:-1]], len(batch)
        )
        group_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        keys, counts = np.unique(
            term_ids * 2 * _NUM_FOLDS + group_ids[doc_indices], return_counts=True
        )
        yield unique_hashes[
            keys // (2 * _NUM_FOLDS)
        ], keys // 2 % _NUM_FOLDS, keys % 2, counts


def _select_discriminative_terms(
    examples: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Return each candidate `term` with `telling`, an array of flags marking it as discriminative.

    There is one flag per held-out fold, followed by one for the full training set.
    """
    group_sizes = examples.groupBy("fold", "toxic").count().collect()
    doc_freqs = map_batches(
        examples, _count_document_frequencies, "term long, fold int, toxic int, n long"
    )

    def compute_g_statistic(holdout_fold: int) -> Column:
        def get_class_counts(label: int) -> tuple[Column, int]:
            is_included = (F.col("toxic") == label) & (F.col("fold") != holdout_fold)
            class_size = sum(
                n
                for fold, toxic, n in group_sizes
                if toxic == label and fold != holdout_fold
            )
            return F.sum(F.when(is_included, F.col("n")).otherwise(0)), max(
                class_size, 1
            )

        (toxic, n_toxic), (nontoxic, n_nontoxic) = get_class_counts(
            1
        ), get_class_counts(0)
        alt_log_likelihood = _log_likelihood(toxic, n_toxic) + _log_likelihood(
            nontoxic, n_nontoxic
        )
        statistic = 2 * (
            alt_log_likelihood - _log_likelihood(toxic + nontoxic, n_toxic + n_nontoxic)
        )
        has_min_lift = toxic / n_toxic >= config.lift * nontoxic / n_nontoxic
        return F.when(has_min_lift, statistic).otherwise(0.0)

    statistics = F.array(*map(compute_g_statistic, range(_NUM_FOLDS + 1))).alias(
        "statistics"
    )
    is_discriminative = F.transform(
        "statistics", lambda value: value >= config.significance
    )
    return (
        doc_freqs.groupBy("term")
        .agg(statistics)
        .where(
            F.array_contains(is_discriminative, True) | F.lit(config.plain_weight > 0)
        )
        .select("term", is_discriminative.alias("telling"))
        .toArrow()
        .sort_by("term")
    )


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the binomial log-likelihood of a sample at its observed rate."""
    success_term, failure_term = (
        F.zeroifnull(n * F.log(n / trials)) for n in (successes, trials - successes)
    )
    return success_term + failure_term


def _inverse_document_frequencies(docs: DataFrame, terms: pd.Index) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        # Every text has the background term, so the last slot holds the document count.
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(doc_freqs, _term_counts(batch["text"], terms).terms, 1)
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts = map_batches(
        docs.select("text"), count_partition, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(terms) + 1)
    counts[totals["slot"].to_numpy()] += totals["n"].to_numpy()
    return 1 + np.log(counts[-1] / counts[:-1])
