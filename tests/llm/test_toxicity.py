"""Test nearest-neighbour search against brute force, and toxicity scoring on synthetic insults."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsrank.functions.arrays import counts_to_parent_indices
from newsrank.llm.neighbours import BlockMaxIndex, SparseRows
from newsrank.llm.toxicity import TrainingConfig, fit_toxicity, with_toxicity
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df

INSULTS = ["blorf", "snargle", "vexoid"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def to_sparse(matrix):
    return SparseRows(
        np.nonzero(matrix)[1], matrix[matrix > 0], np.count_nonzero(matrix, axis=1)
    )


def to_dense(rows, n_terms):
    matrix = np.zeros((len(rows.counts), n_terms))
    matrix[counts_to_parent_indices(rows.counts), rows.terms] = rows.weights
    return matrix


def test_block_max_search_is_exact_with_block_pruning():
    rng = np.random.default_rng(0)
    # Small integer weights produce many exact ties.
    examples, queries = (
        rng.choice([1.0, 2.0, 8.0], (size, 40)) * (rng.random((size, 40)) < 0.06)
        for size in (900, 200)
    )
    index = BlockMaxIndex(to_sparse(examples), 40, block_size=8)
    result = index.search(to_sparse(queries), 5)

    dot_products = queries @ examples.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert (
        result.similarities == np.take_along_axis(dot_products, top_k, axis=1)
    ).all()
    assert (result.examples == np.where(result.similarities > 0, top_k, -1)).all()
    assert result.blocks_scored < 0.4 * len(queries) * index.n_blocks


def test_unseen_texts_are_scored_by_exact_nearest_neighbours(spark):
    generator = TextGenerator()

    def generate_text(is_toxic):
        insults = (
            generator.dice.choices(INSULTS, k=generator.dice.randint(1, 4))
            if is_toxic
            else []
        )
        return " ".join(generator.words(60) + insults)

    rows = [(n, generate_text(n % 4 == 0)) for n in range(600)]
    long_text = " ".join([generator.text(200_000), *INSULTS * 2_000]).upper()
    edge_cases = [(600, None), (601, ""), (None, "Snargles!"), (602, long_text)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (401, None),
        (None, 1),
        (600, 0),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + edge_cases + rows[:3]),
        "score",
        "toxic",
        "fold",
    )
    model = fit_toxicity(
        docs, with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text")
    )
    scored = {row.doc_id: row for row in with_toxicity(docs, model).collect()}

    assert all(abs(scored[n].score - (n % 4 == 0)) < 0.1 for n in range(400, 600))
    assert [round(scored[n].score) for n, _ in edge_cases] == [0, 0, 1, 1]
    assert scored[600].evidence == [] and list(model.doc_ids) == [*range(400), 600]

    vectors = to_dense(
        model.vectors(pa.array([text for _, text in rows])), len(model.terms) + 1
    )
    for n in range(400, 600, 4):
        cosines = vectors[:400] @ vectors[n]
        evidence = scored[n].evidence
        assert [hit.similarity for hit in evidence] == pytest.approx(
            np.sort(cosines)[:-16:-1]
        )
        assert all(
            hit.similarity == pytest.approx(cosines[hit.doc_id]) for hit in evidence
        )
        assert evidence == sorted(
            evidence, key=lambda hit: (-hit.similarity, hit.doc_id)
        )


def test_single_ambiguous_word_in_long_text_is_not_toxic(spark):
    generator = TextGenerator(2)
    templates = [(20, " blorf blorf", 1), (900, " blorf", 0), *[(20, "", 0)] * 18]
    rows = [
        (n, generator.text(size) + suffix)
        for n, (size, suffix, _) in enumerate(templates * 31)
    ]
    labels = [(n, toxic) for n, (*_, toxic) in enumerate(templates * 30)]
    model = fit_toxicity(
        create_documents_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    )
    scored = with_toxicity(create_documents_df(spark, rows[600:603]), model).collect()
    assert [row.score for row in scored] == pytest.approx([1, 0, 0], abs=0.1)


def test_duplicate_toxic_texts_do_not_bias_feature_selection(spark):
    generator = TextGenerator(1)
    rows = [
        (n, generator.text(40) if n % 2 else "the vexoid weather report")
        for n in range(200)
    ]
    labels = create_df(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    model = fit_toxicity(
        create_documents_df(spark, rows), labels, TrainingConfig(max_examples=150)
    )
    assert len(model.terms) == 0 and 50 < len(model.doc_ids) < 100


def test_training_sample_is_deduplicated_by_id_and_respects_max_bytes(spark):
    generator = TextGenerator(3)
    rows = [(min(n, 100), generator.text(40)[:100]) for n in range(1_000)]
    labels = create_df(spark, [(n, n % 2) for n in range(101)], LABELS_SCHEMA)
    docs = create_documents_df(spark, rows)
    assert list(fit_toxicity(docs, labels).doc_ids) == [*range(101)]
    assert (
        len(fit_toxicity(docs, labels, TrainingConfig(max_bytes=3_050)).doc_ids) == 30
    )


def test_feature_selection_keeps_all_discriminative_terms(spark):
    generator = TextGenerator(4)
    insults = [f"blorf{n}" for n in range(12_000)]
    toxic_texts = [
        " ".join(generator.dice.sample(insults, len(insults))) for _ in range(10)
    ]
    texts = toxic_texts + [generator.text(20) for _ in range(100)]
    labels = create_df(spark, [(n, int(n < 10)) for n in range(110)], LABELS_SCHEMA)
    model = fit_toxicity(create_documents_df(spark, enumerate(texts)), labels)
    assert len(np.unique(model.vectors(pa.array(insults)).terms)) > len(insults)


def test_full_vocabulary_evidence_matches_reference_tf_idf(spark):
    generator = TextGenerator(5)
    texts = [generator.text(30 + n % 40) + " blorf" * (n % 4 == 0) for n in range(260)]
    texts += texts[:8]
    labels = create_df(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA)
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity(docs, labels, TrainingConfig(plain_weight=1.0))
    evidence = {
        row.doc_id: row.evidence for row in with_toxicity(docs, model).collect()
    }

    def count_terms(text):
        stems = [
            f"{word[:size]}-"
            for word in text.split()
            for size in (4, 6)
            if len(word) >= size
        ]
        return Counter(text.split() + stems)

    term_counts = list(map(count_terms, texts))
    doc_freq = Counter(term for terms in term_counts for term in terms)
    vocab = set().union(*term_counts[:200])

    def vectorize(terms):
        idf = {
            term: 1 + math.log((len(texts) + 1) / (doc_freq[term] + 1))
            for term in vocab & set(terms)
        }
        weights = {term: (1 + math.log(terms[term])) * idf[term] for term in idf}
        return Counter(
            {term: weights[term] / math.hypot(*weights.values()) for term in weights}
        )

    vectors = list(map(vectorize, term_counts))
    for n, query in enumerate(vectors[200:], 200):
        cosines = [
            sum(query[term] * example[term] for term in query)
            for example in vectors[:200]
        ]
        nearest = sorted(range(200), key=lambda doc_id: -cosines[doc_id])[:15]
        assert [hit.doc_id for hit in evidence[n]] == nearest
        assert [hit.similarity for hit in evidence[n]] == pytest.approx(
            np.take(cosines, nearest)
        )
    assert [evidence[260 + n][0].doc_id for n in range(8)] == list(range(8))
