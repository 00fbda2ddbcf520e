"""Tests for language mixture detection on held-out texts in synthetic languages."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from newsrank.llm import languages
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identify(spark):
    generator = TextGenerator()
    rows = [(generator.text(300, lang), lang) for lang in SYLLABLES for _ in range(5)]
    edge_cases = [(None, "aa"), ("", "xx"), ("12 ?", "xx"), ("kaki", None), rows[0]]
    model = languages.fit_language_model(
        with_conflicting_columns(
            create_df(spark, rows + edge_cases, LABELLED_SCHEMA), "bucket", "n"
        )
    )
    assert model.languages == ("aa", "bb", "cc")

    def predict(*texts):
        docs_df = with_conflicting_columns(
            create_documents_df(spark, enumerate(texts)),
            "score",
            "LANG_PRED",
            "languages",
        )
        return sorted(languages.with_languages(docs_df, model).collect())

    return predict


def test_monolingual_text_yields_single_language(identify):
    generator = TextGenerator(1)
    cases = [(lang, size) for lang in SYLLABLES for size in (3, 200, 150_000)]
    predictions = identify(
        *(generator.text(size, lang).upper() for lang, size in cases)
    )
    assert [row.languages for row in predictions] == [
        [(lang, 1.0)] for lang, _ in cases
    ]
    assert all(
        row.score > 0.99 and row.lang_pred == row.languages[0].lang
        for row in predictions
    )


def test_estimates_proportions_and_ignores_single_foreign_word(identify):
    generator = TextGenerator(2)
    parts = {
        "aa": generator.text(600),
        "bb": generator.text(250, "bb"),
        "cc": generator.text(80, "cc"),
    }
    mixed_row, foreign_word_row = identify(
        " ".join(parts.values()), f"{parts['aa']} einberung {parts['aa']}"
    )
    total_bytes = sum(len(part.encode()) for part in parts.values())
    shares = {lang: len(part.encode()) / total_bytes for lang, part in parts.items()}
    assert dict(mixed_row.languages) == pytest.approx(shares, abs=0.02)
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "aa",
        pytest.approx(shares["aa"], abs=0.02),
    )
    assert foreign_word_row.languages == [("aa", 1.0)]


def reference_ngram_hashes(text):
    data = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), "  "]).encode()
    return [
        [
            int.from_bytes(data[i : i + n], "little") * 0x9E3779B1 % 2**32 >> 14
            for n in (2, 4)
        ]
        for i in range(len(data) - 3)
    ]


def brute_force_language_shares(text, counts):
    """Return the EM-fitted shares of the language subset with the highest penalized likelihood."""
    ngrams = reference_ngram_hashes(text)
    langs = sorted(counts)
    windows = [sum(ngrams[i : i + 24], []) for i in range(0, len(ngrams), 24)]

    def compute_log_likelihoods(ngram_counts, total):
        return [
            sum(math.log(0.99 * ngram_counts[g] / total + 0.01 / 2**18) for g in w)
            for w in windows
        ]

    log_probs = np.array(
        [compute_log_likelihoods(counts[lang], counts[lang].total()) for lang in langs]
    )
    likelihoods = dict(
        zip(
            langs,
            np.maximum(np.exp((log_probs - log_probs.max(axis=0)) / 6), 1e-4),
            strict=True,
        )
    )

    def fit_mixture(subset):
        subset_likelihoods = np.array([likelihoods[lang] for lang in subset])
        shares = np.ones(len(subset)) / len(subset)
        for _ in range(200):
            shares = shares * (subset_likelihoods / (shares @ subset_likelihoods)).mean(
                axis=1
            )
        penalty = len(subset) * (8 + math.log(len(windows)) / 2)
        return np.log(shares @ subset_likelihoods).sum() - penalty, dict(
            zip(subset, shares, strict=True)
        )

    subsets = (
        subset for size in range(len(langs)) for subset in combinations(langs, size + 1)
    )
    return max(map(fit_mixture, subsets), key=lambda fit: fit[0])[1]


def test_mixtures_match_brute_force_search(spark):
    generator = TextGenerator(4)
    training_texts = {lang: generator.text(1_500, lang) for lang in SYLLABLES}
    counts = {
        lang: Counter(ngram for pair in reference_ngram_hashes(text) for ngram in pair)
        for lang, text in training_texts.items()
    }
    texts = [
        ", 7 ".join(
            generator.text(generator.dice.choice([1, 1, 4, 12, 60]), lang)
            for lang in SYLLABLES
        )
        for _ in range(60)
    ]
    model = languages.fit_language_model(
        create_df(spark, [row[::-1] for row in training_texts.items()], LABELLED_SCHEMA)
    )
    predictions = sorted(
        languages.with_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert {len(row.languages) for row in predictions} == {1, 2, 3}
    for row in predictions:
        expected = brute_force_language_shares(row.text, counts)
        assert dict(row.languages) == pytest.approx(expected, abs=0.005)


def test_long_text_is_not_truncated(identify):
    generator = TextGenerator(3)
    [row] = identify(f"{generator.text(20_000)} {generator.text(40_000, 'bb')}")
    assert [lang for lang, _ in row.languages] == ["bb", "aa"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(identify):
    *non_alpha_rows, unknown_script, duplicate = identify(
        None, "", " 12, 3 ", "📈 — ²", "漢字", "漢字"
    )
    assert {
        (row.lang_pred, row.score, len(row.languages)) for row in non_alpha_rows
    } == {("und", 0, 0)}
    assert (unknown_script.lang_pred, unknown_script.score) == (
        "aa",
        pytest.approx(1 / 3),
    )
    assert unknown_script[1:] == duplicate[1:] and unknown_script.row == "extra"


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        languages.fit_language_model(
            create_df(spark, [("a", "aa"), ("b", "bb")], LABELLED_SCHEMA)
        )
