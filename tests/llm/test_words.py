"""Test word splitting and hashing against Python's built-in string methods."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrank.llm.words import NON_WHITESPACE, Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1cé\0📈", max_size=60), min_size=1
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_words_and_hashes_are_consistent_with_builtin_split(texts):
    texts = [*texts, " ".join("x" * length for length in range(1, 50))]
    words = Words.split(pa.array([None, *texts], pa.string())[1:], NON_WHITESPACE)
    actual = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    expected = [(text or "").encode().split() for text in texts]
    assert actual == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )
    word_hash_pairs = set(zip(actual, words.hashes(), strict=True))
    assert len(word_hash_pairs) == len(set(actual)) == len(set(words.hashes()))


def test_plain_words_ignore_case_and_punctuation():
    first, second = (
        Words.plain(pa.array([text])) for text in ("«ÉTÉ»—Да, 42!", "été да 42")
    )
    assert list(first.hashes()) == list(second.hashes())
    assert first.characters_before(0, first.starts[1]) == 6
