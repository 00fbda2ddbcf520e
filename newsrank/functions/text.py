"""Searching and splitting text with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish accented vowels and their plain forms. The letter ñ is not an accented n.
ACCENTED_VOWELS = "áéíóúü"
PLAIN_VOWELS = "aeiouu"

# Shorter words are nearly all articles, pronouns and prepositions.
MIN_CONTENT_WORD_LENGTH = 4


def strip_accents(lowered: Column) -> Column:
    """Turn the accented vowels of lower-case text into plain ones."""
    # Six byte-wise replacements are faster than one `translate`, which decodes every character.
    for accented, plain in zip(ACCENTED_VOWELS, PLAIN_VOWELS, strict=True):
        lowered = F.replace(lowered, F.lit(accented), F.lit(plain))
    return lowered


def words(*texts: Column | str, min_length: int = 1) -> Column:
    """The lower-cased runs of letters in the texts, in order. No word spans two texts."""
    run = r"\p{L}" + f"{{{min_length},}}"
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(run), 0)


def is_blank(text: Column | str) -> Column:
    """Whether the text is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def count_literal(text: Column, term: Column) -> Column:
    """Non-overlapping occurrences of `term` in `text`; 0 for a null or empty term."""
    removed = F.octet_length(text) - F.octet_length(F.replace(text, term))
    occurs = (term != "") & F.contains(text, term)
    return F.when(occurs, removed / F.octet_length(term)).otherwise(0).cast("bigint")
