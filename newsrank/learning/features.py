"""Article tokenization and term weighting for the text models."""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.functions.text import words
from newsrank.operators.cleaning import TEXT_COLUMNS

SEED = 2022

# Words are hashed into this many features, so model size does not depend on the corpus.
NUM_WORD_FEATURES = 1 << 17

_RARE_WORD_DOC_FREQ = 60

Weight = TypeVar("Weight", np.ndarray, Column)


def with_words(articles: DataFrame) -> DataFrame:
    """Add a `words` column with the title and body tokens, plus an empty token.

    The empty token guarantees a nonzero feature vector for every article, regardless of its text.
    """
    tokens = words(*TEXT_COLUMNS)
    return articles.withColumn("words", F.concat(tokens, F.lit([""])))


def compute_subject_weight(
    idf: Weight, doc_fraction: Weight, n_articles: int
) -> Weight:
    """Weight a word by how well it indicates a subject, given the fraction of articles it is in.

    `idf`, which is -ln(doc_fraction), downweights common words. Very rare words are downweighted
    too, as they cannot represent a subject, but no word is filtered out.
    """
    return idf * doc_fraction / (doc_fraction + _RARE_WORD_DOC_FREQ / n_articles)
