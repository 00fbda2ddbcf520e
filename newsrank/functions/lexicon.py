"""Matching a topic lexicon against text.

A hit is a case-insensitive, whole-word match of a term with an optional allowed suffix. Within a
topic, hits are found left to right without overlap and the first listed term takes precedence.
Topics are matched independently.

`TermMatcher` compiles a small lexicon. One regex per topic would scan every text once per topic.
Instead, a single pass extracts the short spans where any term may begin (`excerpt`), and the exact
per-topic regexes scan only those. The hits are the same as for the full text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrank.functions.text import ACCENTED_VOWELS, PLAIN_VOWELS, strip_accents

# Plural suffixes allowed after a term.
PLURAL_ENDINGS = ("s", "es", "ses")

WORD_CHARACTER = r"[\p{L}\p{N}_]"
# Java lookbehind steps by code point only if the pattern contains a non-BMP character.
_NOT_INSIDE_WORD = r"(?<![\p{L}\p{N}_" + "\N{MATHEMATICAL BOLD CAPITAL A}])"
_UNACCENT = str.maketrans(ACCENTED_VOWELS, PLAIN_VOWELS)

Terms = Mapping[str, Iterable[str | None]]


@dataclass(frozen=True)
class TermRules:
    """Term matching rules: the allowed suffixes and whether to ignore accents."""

    endings: tuple[str, ...] = PLURAL_ENDINGS
    fold_accents: bool = False

    def normalize(self, term: str) -> str:
        """Normalize a term for comparison with `folded` text."""
        return term.lower().translate(_UNACCENT) if self.fold_accents else term.lower()

    def folded(self, lower_text: Column) -> Column:
        """Strip accents from lowercase text if `fold_accents` is set."""
        return strip_accents(lower_text) if self.fold_accents else lower_text

    def forms(self, term: str) -> list[str]:
        """Return a term's variants. Every hit of the term shares its `key` with one of them."""
        return [self.normalize(term) + ending for ending in ("", *self.endings)]

    def key(self, form: Column) -> Column:
        """Return the join key that matches a hit to one of its term's `forms`."""
        return form

    def unlisted_forms(self, term: str) -> str | None:
        """Return a regex for the hits that `forms` does not list, or None if it lists them all."""
        return None

    def pattern(self, term: str) -> str:
        """Return the regex for a normalized term, excluding the optional final suffix."""
        return re.escape(term)

    def prefix(self, term: str) -> str:
        """Return the literal prefix shared by all hits of a normalized term."""
        return term

    def longest_hit(self, term: str) -> int:
        """Return an upper bound on the hit length of a normalized term, in characters."""
        return len(term) + max(map(len, self.endings), default=0)


class TermMatcher:
    """Builds the expressions that match each topic's terms. Null and empty terms are ignored."""

    def __init__(self, terms: Terms, rules: TermRules = TermRules()):
        self.rules = rules
        self.terms = {
            topic: list(dict.fromkeys(term for term in topic_terms if term))
            for topic, topic_terms in terms.items()
        }

    def excerpt(self, lower_text: Column) -> Column:
        """Prefilter lowercase text to the spans that may contain a hit.

        A span starts one character before a candidate and extends past the longest possible hit,
        preserving both word boundaries. Each span is prefixed with an uppercase separator, which no
        lowercased term contains, so a hit cannot cross spans or start at a span's first character.
        """
        rules = self.rules
        terms = [
            rules.normalize(term)
            for topic_terms in self.terms.values()
            for term in topic_terms
        ]
        if not terms:
            return F.lit("")
        window_size = max(map(rules.longest_hit, terms)) + 1
        prefixes = set(map(rules.prefix, terms))
        start = f"[^a-z]{_build_prefix_lookahead(prefixes)}(?={_build_prefix_alternation(prefixes)})"
        span_pattern = (
            f"(?s){start}(?:.{{0,{window_size}}}?{start})*+.{{0,{window_size}}}"
        )
        text = F.concat(F.lit(" "), rules.folded(lower_text))
        spans = F.regexp_extract_all(text, F.lit(span_pattern), 0)
        return F.concat_ws("X", F.lit(""), spans)

    def hits(self, excerpt: Column | str, topic: str) -> Column:
        """Extract the topic's hits from an `excerpt`; an unknown topic gives an empty array."""
        rules = self.rules
        terms = [rules.normalize(term) for term in self.terms.get(topic, [])]
        if not terms:
            return F.array().cast("array<string>")
        start = (
            _build_prefix_lookahead(set(map(rules.prefix, terms))) + _NOT_INSIDE_WORD
        )
        forms = "|".join(map(rules.pattern, terms))
        endings = "|".join(rules.endings)
        pattern = f"{start}(?:{forms})(?:{endings})?(?!{WORD_CHARACTER})"
        return F.regexp_extract_all(excerpt, F.lit(pattern), 0)

    def count(self, excerpt: Column | str, topic: str) -> Column:
        """Count the topic's hits in an `excerpt`."""
        return F.size(self.hits(excerpt, topic)).cast("bigint")

    def hits_any_topic(self, lower_text: Column) -> Column:
        """Return whether a short, lowercase text contains a hit for any topic."""
        text = self.rules.folded(lower_text)
        return (
            F.array_max(
                F.array(F.lit(0), *(self.count(text, name) for name in self.terms))
            )
            > 0
        )


def _build_prefix_lookahead(prefixes: Iterable[str]) -> str:
    """Build a cheap lookahead on the next few characters that rules out most positions."""
    chars_by_position = itertools.islice(zip(*prefixes, strict=False), 6)
    char_classes = (
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
    )
    return f"(?={''.join(char_classes)})"


def _build_prefix_alternation(prefixes: Iterable[str], depth: int = 2) -> str:
    """Build a trie-style regex alternation, so that few prefixes are compared in full."""
    prefixes = sorted(prefixes)
    if depth == 0 or len(prefixes) == 1:
        branches = [re.escape(prefix) for prefix in prefixes]
    else:
        branches = [
            re.escape(letter)
            + _build_prefix_alternation([prefix[1:] for prefix in group], depth - 1)
            for letter, group in itertools.groupby(
                prefixes, key=lambda prefix: prefix[:1]
            )
        ]
    return f"(?:{'|'.join(branches)})"
