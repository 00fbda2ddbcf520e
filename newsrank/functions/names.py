"""Normalization of company legal names for matching against article text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrank.functions.text import strip_accents

# Legal forms that `clean_name` removes anywhere after the first word of a name.
DELETED_LEGAL_FORMS = ("sa", "ltd", "ltda")

# Normalized legal forms that mark the end of a trade name.
LEGAL_FORM_SUFFIXES = ("sa", "s a", "sas", "ltd", "ltda", "y cia")


def clean_name(name: Column | str) -> Column:
    """Lower-case a name and delete its legal forms: 'ZORVA SA NORTE' gives 'zorva norte'."""
    forms = "|".join(DELETED_LEGAL_FORMS)
    pattern = r"\p{IsWhite_Space}" + f"(?:{forms})" + r"(?![\p{L}\p{N}_])"
    return F.regexp_replace(F.lower(name), pattern, "")


def normalize_for_matching(text: Column | str) -> Column:
    """Normalize text to lowercase, unaccented alphanumeric tokens separated by single spaces."""
    return F.trim(
        F.regexp_replace(strip_accents(F.lower(text)), r"[^\p{L}\p{N}]+", " ")
    )


def folded_words(text: Column | str) -> Column:
    """Return the tokens of `normalize_for_matching(text)` as an array."""
    return F.regexp_extract_all(
        strip_accents(F.lower(text)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def normalize_and_join(*texts: Column | str) -> Column:
    """Normalize and join texts for `contains_name`. Double spaces prevent matches across texts."""
    return F.concat(*(_pad_with_spaces(normalize_for_matching(text)) for text in texts))


def contains_name(normalized_text: Column | str, name: Column | str) -> Column:
    """Check `normalize_and_join` output for a whole-word trade name; false if `name` is null."""
    return F.coalesce(F.contains(normalized_text, _pad_with_spaces(name)), F.lit(False))


def trade_name(name: Column | str) -> Column:
    """Return the normalized name truncated at its first legal form, or null if that is empty.

    'Zorvón & Tel S.A.S. EN LIQUIDACION' becomes 'zorvon tel'. The first word is always kept.
    """
    forms = "|".join(LEGAL_FORM_SUFFIXES)
    return F.nullif(
        F.regexp_replace(normalize_for_matching(name), f" (?:{forms})(?: .*)?$", ""),
        F.lit(""),
    )


def _pad_with_spaces(text: Column | str) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))
