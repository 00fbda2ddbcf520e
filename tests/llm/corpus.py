"""Synthetic text for the corpus tests."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "ti", "mu", "na", "wa", "pi"],
    "bb": ["sch", "ein", "ber", "ung", "ör", "lich", "ge", "zer"],
    "cc": ["да", "ров", "ски", "не", "ло", "жи", "ту"],
}


class TextGenerator:
    """Generates text in the `SYLLABLES` languages, deterministically for a given seed."""

    def __init__(self, seed=0):
        self.dice = random.Random(seed)

    def words(self, n_words, lang="aa"):
        lengths = (self.dice.randint(2, 4) for _ in range(n_words))
        return [
            "".join(self.dice.choices(SYLLABLES[lang], k=length)) for length in lengths
        ]

    def text(self, n_words, lang="aa"):
        return " ".join(self.words(n_words, lang))


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *names):
    """Add extra columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "_route", "key", "row")}
    )
