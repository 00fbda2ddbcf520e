"""Safely match arbitrary names and descriptions as regular expressions.

Patterns come from the input data, so they must not be able to fail or hang a job. Matching uses
RE2, which ships with Arrow, never backtracks, and finds a match in time linear in the text length.
It supports standard regex syntax except lookarounds and backreferences. Matching is
case-insensitive. The digit, whitespace and word classes are Unicode-aware, but word boundaries are
ASCII-only.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    counts_to_parent_indices,
    find_run_offsets,
    to_list_array,
)
from newsrank.operators.batches import ship_package

# Match modes. Only `PATTERN` is matched as a regex. `LITERAL` terms have no metacharacters, and
# the other two modes mark unusable regexes, which fall back to literal matching.
LITERAL, PATTERN = "literal", "pattern"
INVALID = "invalid pattern"
MATCHES_EMPTY = "matches empty text"

_REGEX_METACHARS = r"[\\.^$*+?()\[\]{}|]"
_CLASS_MEMBERS = {r"\d": r"\p{Nd}", r"\s": r"\s\v\pZ", r"\w": r"\pL\pN_"}
_ESCAPES = {
    **{escape: f"[{members}]" for escape, members in _CLASS_MEMBERS.items()},
    **{escape.upper(): f"[^{members}]" for escape, members in _CLASS_MEMBERS.items()},
    r"\Z": r"\z",
}
_ESCAPE = re.compile(r"\\.", re.DOTALL)
_CLASS_OR_ESCAPE = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*+\]|\\.", re.DOTALL)


def detect_match_mode(spark: SparkSession, term: Column) -> Column:
    """Return a term's match mode, or null if the term is null or empty.

    Each distinct term is validated once per batch.
    """
    ship_package(spark)
    return F.arrow_udf(_classify_patterns, "string")(term)


def match_counts(
    spark: SparkSession, patterns: Column, texts: Sequence[Column]
) -> Column:
    """Count non-overlapping matches of a row's `patterns` in `texts`, ordered by pattern then text.

    Null patterns yield null counts. A pattern repeated within a row is searched once, and one
    shared across rows is compiled once per batch. Texts of rows without patterns stay in the JVM.
    """
    ship_package(spark)
    has_patterns = F.exists(patterns, F.isnotnull)
    texts_to_search = F.array(*(F.when(has_patterns, text) for text in texts))
    return F.arrow_udf(count_listed, "array<bigint>")(patterns, texts_to_search)


def count_listed(patterns: pa.Array, texts: pa.Array) -> pa.Array:
    """Compute `match_counts` for one batch. Every row must have the same number of texts."""
    n_rows, flat_texts = len(texts), texts.flatten()
    n_texts = len(flat_texts) // max(n_rows, 1)
    n_patterns = patterns.value_lengths().to_numpy()
    encoded = patterns.flatten().dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)
    unique_pairs, inverse = np.unique(
        codes * n_rows + counts_to_parent_indices(n_patterns), return_inverse=True
    )
    pattern_indices, row_indices = np.divmod(unique_pairs, n_rows)
    text_indices = row_indices[:, None] * n_texts + np.arange(n_texts)

    counts = np.zeros((len(unique_pairs), n_texts), np.int64)
    for start, stop in itertools.pairwise(find_run_offsets(pattern_indices)):
        if pattern_indices[start] >= 0:
            run_texts = flat_texts.take(text_indices[start:stop].ravel())
            n_matches = count_matches(
                run_texts, encoded.dictionary[pattern_indices[start]].as_py()
            )
            counts[start:stop] = n_matches.reshape(-1, n_texts)
    flat_counts = pa.array(counts[inverse].ravel(), mask=np.repeat(codes < 0, n_texts))
    return to_list_array(flat_counts, n_patterns * n_texts)


def count_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Count non-overlapping matches of a pattern in each text, returning 0 for null texts."""
    # Arrow's built-in count treats the text after each match as a new string, so anchors rematch.
    marked = pc.replace_substring_regex(texts, _translate_to_re2(pattern), r"\0 ")
    return (
        pc.subtract(pc.binary_length(marked), pc.binary_length(texts))
        .fill_null(0)
        .to_numpy()
    )


def _classify_patterns(terms: pa.Array) -> pa.Array:
    default_modes = pc.if_else(pc.not_equal(terms, ""), LITERAL, None)
    regex_terms = terms.filter(
        pc.match_substring_regex(terms, _REGEX_METACHARS)
    ).unique()
    regex_modes = pa.array(map(_classify_pattern, regex_terms.to_pylist()), pa.string())
    return pc.coalesce(regex_modes.take(pc.index_in(terms, regex_terms)), default_modes)


def _classify_pattern(pattern: str) -> str:
    try:
        return MATCHES_EMPTY if count_matches(pa.array([""]), pattern)[0] else PATTERN
    except pa.ArrowInvalid:
        return INVALID


def _translate_to_re2(pattern: str) -> str:
    """Build a case-insensitive RE2 pattern, expanding ASCII-only character classes to Unicode."""

    def expand_token(match: re.Match) -> str:
        if match[0].startswith("["):
            return _ESCAPE.sub(
                lambda escape: _CLASS_MEMBERS.get(escape[0], escape[0]), match[0]
            )
        return _ESCAPES.get(match[0], match[0])

    return "(?i)" + _CLASS_OR_ESCAPE.sub(expand_token, pattern)
