"""Licence detection by sentence matching.

Texts that contain legal wording are normalised and split into sentences, and each sentence is
mapped to the ids of the known sentences it contains. Rules then consume sequences of ids, most
specific rule first (German et al., "A Sentence-Matching Method for Automatic License
Identification", 2010). The sentence patterns and rules are defined in `license_rules`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from newsrank.llm.license_rules import (
    ALTERNATIVE,
    CATEGORIES,
    FAMILIES,
    LEGAL_WORDING,
    NEGATION,
    RULES,
    SENTENCE_PATTERNS,
    SPELLINGS,
)
from newsrank.operators.batches import Columns, with_computed_columns

UNKNOWN = "unknown"
_OTHER, _DENIED = "other", "denied"

_COMMENT_MARKS = re.compile(r"(?m)^[ \t]*(?:<!--|[/*#;%!|>=-]+)")
_SENTENCE_END = re.compile(
    r"(?<!\bv)(?<!\bver)(?<!\binc)(?<!\bltd)[.!?][\"')]*(?:\s|$)|\n\s*\n"
)
_PUNCTUATION = re.compile(r"(?:[^\w.+]|_|\.(?!\d)|(?<!\d)\.)+")
_SPDX_TAG = re.compile(
    r"spdx-license-identifier:[ \t(]*([\w.+-]+(?:[ )]+(?:or|and|with)[ (]+[\w.+-]+)*)"
)
_LICENSE_LABEL = re.compile(r"\blicen[cs]e[\"']?\s*[:=]")
_NEGATION = re.compile(NEGATION)
_ALTERNATIVE = re.compile(ALTERNATIVE)
_NEGATION_WINDOW_CHARS = 120
_GRANTS = ("_grant", "unlicense", "public_domain")
_LEGAL_WORDING_RE = re.compile(LEGAL_WORDING)
_KNOWN_SENTENCE_RE = re.compile(
    "|".join(
        rf"\b(?P<{name}>{pattern})\b" for name, pattern in SENTENCE_PATTERNS.items()
    )
)
_SPELLINGS = [
    (re.compile(rf"\b(?:{variants})"), canonical)
    for variants, canonical in SPELLINGS.items()
]
_RULES = [
    (rule, re.compile(re.sub(r"([a-z]\w*)", r"(?:<\1>)", rule.ids), re.X))
    for rule in RULES
]

_RESULT_SCHEMA = (
    "license string, category string, licenses array<string>, sentence_ids array<string>,"
    " n_unknown int"
)


@dataclass(frozen=True)
class _Sentence:
    """A sentence id, with the licence name and version extracted from the sentence."""

    id: str
    name: str = ""
    version: str = ""


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add columns describing the licences declared anywhere in each row's `text`.

    - `licenses`: distinct SPDX ids, sorted from most to least restrictive and then by name;
    - `license` and `category`: the first of those ids, and its category from `CATEGORIES`;
    - `sentence_ids`: ids of the legal sentences in order, of which `n_unknown` were unrecognised.

    If no licence is found, as with null or empty text, `license` is null and `category` is `none`,
    or `unknown` if there are legal sentences that match no rule. Duplicate rows get identical
    results, empty input produces no rows, and existing columns with these names are replaced.
    """
    return with_computed_columns(docs, "text", _scan_licenses, _RESULT_SCHEMA)


def _scan_licenses(texts: pa.Array) -> Columns:
    detected: list[set[tuple[str, str]]] = [set() for _ in texts]
    sentence_ids: list[list[str]] = [[] for _ in detected]
    has_legal_wording = pc.match_substring_regex(
        texts, LEGAL_WORDING, ignore_case=True
    ).fill_null(False)
    for i in np.flatnonzero(has_legal_wording):
        detected[i], sentence_ids[i] = _detect_licenses(texts[i].as_py())
    sorted_licenses = [
        sorted(licenses, key=lambda pair: (CATEGORIES.index(pair[1]), pair))
        for licenses in detected
    ]
    primary_licenses = [
        licenses[0] if licenses else (None, UNKNOWN if ids else "none")
        for licenses, ids in zip(sorted_licenses, sentence_ids, strict=True)
    ]
    names = [[name for name, _ in licenses] for licenses in sorted_licenses]
    return (
        *map(list, zip(*primary_licenses, strict=True)),
        names,
        sentence_ids,
        [ids.count(UNKNOWN) for ids in sentence_ids],
    )


def _detect_licenses(text: str) -> tuple[set[tuple[str, str]], list[str]]:
    """Return a text's `(licence, category)` pairs and the ids of its legal sentences."""
    sentences = [
        matched
        for sentence in _SENTENCE_END.split(_COMMENT_MARKS.sub("", text).lower())
        for matched in _match_known_sentences(sentence)
    ]
    unmatched_ids = "".join(f"<{sentence.id}>" for sentence in sentences)
    licenses = set()
    citing_title_indices: dict[str, int] = {}
    for rule, pattern in _RULES:
        start_index = char_offset = 0
        for match in pattern.finditer(unmatched_ids):
            start_index, char_offset = (
                start_index + unmatched_ids.count("<", char_offset, match.start()),
                match.start(),
            )
            matched_sentences = sentences[
                start_index : start_index + match[0].count("<")
            ]
            version = next(
                (
                    sentence.version
                    for sentence in matched_sentences
                    if sentence.version
                ),
                "",
            )
            name = rule.license.format(name=matched_sentences[0].name, version=version)
            cited_families = tuple(
                family
                for family, title_index in citing_title_indices.items()
                if title_index < start_index
            )
            if rule.cites or not name.startswith(cited_families):
                licenses.add(_classify_license(name))
            for family in rule.cites:
                citing_title_indices[family] = min(
                    start_index, citing_title_indices.get(family, start_index)
                )
        unmatched_ids = pattern.sub(
            lambda match: "<>" * match[0].count("<"), unmatched_ids
        )
    return licenses, [sentence.id for sentence in sentences if sentence.id != _OTHER]


def _match_known_sentences(sentence: str) -> Iterator[_Sentence]:
    """Yield the known sentences found in `sentence`.

    There can be several, since a heading without a full stop merges with the text that follows it.
    """
    if not _LEGAL_WORDING_RE.search(sentence):
        if re.search(r"[^\W\d]{2}", sentence):
            yield _Sentence(_OTHER)
        return
    for expression in _SPDX_TAG.findall(sentence):
        for name in re.split(r"[ ()]+(?:or|and)[ (]+", expression):
            yield _Sentence("spdx_tag", name.split()[0].rstrip(".)"))
    unlabelled = _LICENSE_LABEL.sub(" licensed under ", _SPDX_TAG.sub(" ", sentence))
    normalised = _PUNCTUATION.sub(" ", unlabelled).strip()
    for variants, canonical in _SPELLINGS:
        normalised = variants.sub(canonical, normalised)
    matches = list(_KNOWN_SENTENCE_RE.finditer(normalised))
    if not matches and _LEGAL_WORDING_RE.search(normalised):
        yield _Sentence(UNKNOWN)
    for match, next_match in zip(matches, [*matches[1:], None], strict=False):
        preceding_text = normalised[
            max(match.start() - _NEGATION_WINDOW_CHARS, 0) : match.start()
        ]
        if match.lastgroup.endswith(_GRANTS) and _NEGATION.search(preceding_text):
            yield _Sentence(_DENIED)
        else:
            yield from _expand_alternatives(
                match, next_match.start() if next_match else len(normalised)
            )


def _expand_alternatives(match: re.Match | None, end: int) -> Iterator[_Sentence]:
    """Yield the matched sentence and any other grants up to `end`, as in 'under the MIT or GPL'."""
    while match:
        text = match.string[:end]
        separator = _ALTERNATIVE.match(match.string, match.end(), end)
        next_match = None
        if separator and match.lastgroup.endswith(_GRANTS):
            remainder = f"licensed under {text[separator.end() :]}"
            next_match = _KNOWN_SENTENCE_RE.match(
                remainder
            ) or _KNOWN_SENTENCE_RE.match(remainder, len("licensed "))
        clause = text[match.start() : separator.end() if next_match else end]
        yield _Sentence(
            match.lastgroup,
            _parse_creative_commons_terms(match[0]),
            _get_version_suffix(match.lastgroup, clause),
        )
        match = next_match
        end = next_match and len(next_match.string)


def _parse_creative_commons_terms(text: str) -> str:
    words = text.upper().split()
    return "-".join(term for term in ("CC", "BY", "NC", "ND", "SA") if term in words)


def _get_version_suffix(sentence_id: str, text: str) -> str:
    """Return the SPDX id suffix for the version in `text`, or an empty string if there is none."""
    version_match = re.search(
        r"(?:version|gpl|apache|license) (\d)\b(?!\.)|\b(\d\.\d)\b", text
    )
    if not version_match:
        return ""
    suffix = f"-{version_match[2] or f'{version_match[1]}.0'}"
    if "gpl" not in sentence_id and "gfdl" not in sentence_id:
        return suffix
    or_later_match = re.search(
        r"any later version|or (?:later|newer|higher)|\d\+", text
    )
    return suffix + ("-or-later" if or_later_match else "-only")


@lru_cache(maxsize=1_024)
def _classify_license(license_id: str) -> tuple[str, str]:
    """Return the canonical licence id and its category."""
    for prefix, category in FAMILIES.items():
        if re.match(rf"(?i){re.escape(prefix)}(?:-|$)", license_id):
            return prefix + license_id[len(prefix) :], category
    return license_id.upper(), UNKNOWN
