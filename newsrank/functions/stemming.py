"""Matching lexicon terms by their Spanish stem.

Only the terms are stemmed. Each word is singularized and classified by its suffix, and its stem
matches only with the endings of that class. Articles are therefore searched with the same built-in
expressions as for plain terms, and no article text is processed in Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrank.functions.lexicon import TermRules

# Unaccented Spanish suffixes: gender and number, then the verb forms common in news and the
# derived nouns, grouped into -ar verbs and -er/-ir verbs.
GENDER_AND_NUMBER = ("a", "e", "o", "as", "es", "os", "amente", "emente")
AR_FAMILY = (
    *GENDER_AND_NUMBER,
    *("ar", "ando", "ado", "ada", "ados", "adas"),
    *("an", "en", "amos", "aron", "aba", "aban", "ara", "aran"),
    *("acion", "aciones", "amiento", "amientos", "ador", "adora", "adores", "adoras"),
)
ER_IR_FAMILY = (
    *GENDER_AND_NUMBER,
    *("er", "ir", "iendo", "ido", "ida", "idos", "idas"),
    *(
        "an",
        "en",
        "emos",
        "imos",
        "io",
        "ieron",
        "ia",
        "ian",
        "era",
        "eran",
        "ira",
        "iran",
    ),
    *("eres", "imiento", "imientos"),
)

# Singular suffixes that identify a word's class, most specific first.
WORD_CLASSES = (
    (("amiento", "acion", "adora", "ador", "ando", "ado", "ada", "ar"), AR_FAMILY),
    (("imiento", "iendo", "ido", "ida", "er", "ir"), ER_IR_FAMILY),
    (("a", "e", "o"), AR_FAMILY),
)

# A shorter stem would match unrelated words, so such a word is inflected for number only.
MIN_STEM_LENGTH = 4

_LETTERS = re.compile(r"([^\W\d_]+)")


def stem(word: str) -> tuple[str, tuple[str, ...]]:
    """Return the stem of a lowercase, unaccented word and the endings allowed after it."""
    if len(word) < 3:
        return word, ("",)
    if word.endswith("z"):
        return word[:-1], ("z", "ces")
    # The singular is ambiguous from spelling alone: 'jueces' vs. 'indices', 'leyes' vs. 'cines'.
    if re.search(".[aeiou]ces$", word):
        return word[:-3], ("z", "ce", "ces")
    if re.search("(?:on|dor|dad)es$", word):
        return stem(word[:-2])
    if re.search(".[aeiou][djlnrsy]es$", word):
        return word[:-2], ("", "e", "es")
    singular = word[:-1] if re.search("...[aeo]s$", word) else word
    for class_suffixes, endings in WORD_CLASSES:
        for suffix in class_suffixes:
            if (
                singular.endswith(suffix)
                and len(singular) - len(suffix) >= MIN_STEM_LENGTH
            ):
                return singular.removesuffix(suffix), endings
    return singular, ("", "s") if singular[-1] in "aeo" else ("", "s", "es", "mente")


@dataclass(frozen=True)
class StemRules(TermRules):
    """Term rules that also match inflected forms, ignoring accents.

    'regulacion' also matches 'regulaciones', 'regulado' and 'reguló', and 'leyes' matches 'ley'.
    Every word in a phrase may be inflected, except short ones such as 'de'. The original term
    always matches, with or without a plural suffix.
    """

    fold_accents: bool = True

    def forms(self, term: str) -> list[str]:
        """Return variants that inflect only the first word; a whole phrase has too many to list."""
        pieces = _LETTERS.split(self.normalize(term))
        first_word_idx = next(
            (i for i, piece in enumerate(pieces) if piece.isalpha()), 0
        )
        head = "".join(pieces[:first_word_idx])
        tail = "".join(pieces[first_word_idx + 1 :])
        root, suffixes = _get_inflections(pieces[first_word_idx])
        endings = ("", *self.endings)
        return [
            head + root + suffix + tail + ending
            for suffix in suffixes
            for ending in endings
        ]

    def key(self, form: Column) -> Column:
        """Truncate each word after the first to two letters, which no inflection changes."""
        return F.regexp_replace(form, r"(\A\P{L}*+\p{L}++)|(\p{L}{2})\p{L}*+", "$1$2")

    def unlisted_forms(self, term: str) -> str | None:
        if len(_LETTERS.findall(term := self.normalize(term))) < 2:
            return None
        return rf"\A{self.pattern(term)}(?:{'|'.join(self.endings)})?\z"

    def pattern(self, term: str) -> str:
        inflections = map(_get_inflections, filter(None, _LETTERS.split(term)))
        return "".join(
            f"{re.escape(root)}(?:{'|'.join(endings)})" for root, endings in inflections
        )

    def prefix(self, term: str) -> str:
        head, *rest = _LETTERS.split(term)
        return (head + stem(rest[0])[0]) if rest else term

    def longest_hit(self, term: str) -> int:
        max_ending_length = max(map(len, AR_FAMILY + ER_IR_FAMILY))
        return (
            super().longest_hit(term) + len(_LETTERS.findall(term)) * max_ending_length
        )


def _get_inflections(piece: str) -> tuple[str, list[str]]:
    """Return a word's stem and all its endings; non-alphabetic tokens are left unchanged."""
    if not piece.isalpha():
        return piece, [""]
    root, endings = stem(piece)
    return root, list(dict.fromkeys([piece.removeprefix(root), *endings]))
