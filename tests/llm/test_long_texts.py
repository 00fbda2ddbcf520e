"""Tests that slicing synthetic texts preserves results and bounds memory use on long inputs."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from newsrank.llm import (
    decontamination,
    languages,
    line_templates,
    simhash,
    toxicity,
    words,
)
from tests.llm.corpus import TextGenerator

MODEL = languages.LanguageModel(
    ("aa", "bb", "cc", "dd"),
    np.random.default_rng(0)
    .uniform(-30, -5, (4, 1 << languages.BUCKET_BITS))
    .astype(np.float32),
)


def compute_fingerprints(text):
    return [simhash._compute_fingerprints(text, length)[0].item() for length in (1, 4)]


def mixture(text):
    langs, scores, shares = languages._identify_languages(text, MODEL, 2.0)
    return [
        langs[0].as_py(),
        scores[0],
        *(x for share in shares[0].as_py() for x in share.values()),
    ]


def run_task_function(task_fn, text, **kwargs):
    """Run a task function on a single text and yield each output batch as an Arrow table."""
    row = {"text": text, "doc_id": [1], "row_key": [2], "fold": [3], "toxic": [1]}
    for columns in task_fn([pa.record_batch(row)], **kwargs):
        yield pa.table(list(columns), names=list(map(str, range(len(columns)))))


def to_sorted_row_strings(tables):
    return sorted(str(row) for table in tables for row in table.to_pylist())


def lines(text):
    return list(
        run_task_function(
            line_templates._iter_line_occurrences,
            text,
            tree=line_templates.TemplateConfig(),
        )
    )


def line_tokens(text):
    return list(
        run_task_function(
            line_templates._iter_distinct_lines,
            text,
            tree=line_templates.TemplateConfig(),
        )
    )


def toxicity_inputs(text):
    terms = pd.Index(
        np.unique(
            toxicity._terms(words.Words.plain(pa.array([TextGenerator().text(5)])))[1]
        )
    )
    counts = [
        values.tolist() for values in vars(toxicity._term_counts(text, terms)).values()
    ]
    doc_frequencies = to_sorted_row_strings(
        run_task_function(toxicity._count_document_frequencies, text)
    )
    return (
        counts,
        toxicity._compute_minhash_signatures(text)[0].tolist(),
        doc_frequencies,
    )


def leaks(text, items=(" ".join(3 * word for word in TextGenerator().words(9)),)):
    table = pa.table(
        {"text": items, "item_id": range(len(items)), "n_copies": [1] * len(items)}
    )
    index = decontamination._build_seed_index(table, decontamination.MatchConfig())
    return sorted(decontamination._copies(decontamination._HashedTexts(text), index, 3))


def make_edge_case_texts():
    generator = TextGenerator()
    parts = [
        *generator.words(9),
        *generator.words(9, "cc"),
        "É",
        "漢字",
        "📈",
        "7,",
        *" \n\t \xa0" * 4,
    ]
    texts = [
        "".join(generator.dice.choices(parts, k=size))
        for size in (*range(1, 40), 300, 900)
    ]
    texts += [
        None,
        "",
        " " * 500,
        "x" * 500,
        f"a{' ' * 500}b{' ' * 500}",
        "12 " * 200 + "z",
    ]
    texts += ["\n" * 300, "12 " * 200 + "\n\n3 z\n"]
    return [pa.array([text], pa.string()) for text in texts]


@pytest.mark.parametrize("slice_bytes", [1, 13, 200])
def test_slicing_preserves_fingerprints_and_language_mixtures(monkeypatch, slice_bytes):
    texts = make_edge_case_texts()
    expected = [
        (compute_fingerprints(text), pytest.approx(mixture(text))) for text in texts
    ]
    monkeypatch.setattr(words, "PIECE_BYTES", slice_bytes)
    monkeypatch.setattr(languages, "_WINDOWS_AT_ONCE", 2)
    assert [(compute_fingerprints(text), mixture(text)) for text in texts] == expected


@pytest.mark.parametrize("slice_bytes", [1, 13, 200])
def test_slicing_preserves_lines_and_terms(monkeypatch, slice_bytes):
    def compute_results():
        return [
            (
                to_sorted_row_strings(lines(text)),
                set(to_sorted_row_strings(line_tokens(text))),
                toxicity_inputs(text),
            )
            for text in make_edge_case_texts()
        ]

    expected = compute_results()
    monkeypatch.setattr(words, "PIECE_BYTES", slice_bytes)
    monkeypatch.setattr(line_templates, "_TOKENS_AT_ONCE", 3)
    assert compute_results() == expected


@pytest.mark.parametrize("slice_bytes", [1, 13, 200])
def test_slicing_preserves_contamination_scores_and_spans(monkeypatch, slice_bytes):
    generator = TextGenerator(1)
    cjk_text = "".join(chr(0x4E00 + 7 * n) for n in range(30))
    items = [generator.text(30), generator.text(20, "cc"), cjk_text]
    edited = " ".join(word for n, word in enumerate(items[0].split()) if n % 7 != 3)
    quotes = [*items, edited, items[0]]
    text = "".join(f"{generator.text(300, 'bb')} 📈 {quote}.\n" for quote in quotes)
    expected = leaks(pa.array([text]), items)
    assert sorted(text[start:end] for *_, start, end in expected) == sorted(quotes)
    monkeypatch.setattr(words, "PIECE_BYTES", slice_bytes)
    monkeypatch.setattr(decontamination, "_WORDS_AT_ONCE", slice_bytes)
    assert leaks(pa.array([text]), items) == expected


@pytest.mark.parametrize(
    ("measure", "line_end"),
    [
        (lambda text: simhash._compute_fingerprints(text, 4), "\n"),
        *(
            (measure, "\n")
            for measure in (mixture, toxicity_inputs, leaks, line_tokens)
        ),
        (line_tokens, " "),
    ],
)
def test_peak_allocation_is_under_100_mb_for_20_mb_text(measure, line_end):
    paragraph = " ".join(3 * word for word in TextGenerator().words(1_000)) + line_end
    text = pa.array([paragraph * (20_000_000 // len(paragraph))])
    tracemalloc.start()
    measure(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100_000_000
