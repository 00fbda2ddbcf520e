"""Helpers that compute pipeline stages for reports without publishing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsrank.config import Settings
from newsrank.operators.classification import classify, with_relevance
from newsrank.operators.counting import count_links, count_mentions
from newsrank.operators.ranking import with_scores
from newsrank.operators.signals import signal_input_columns, with_signals
from newsrank.schemas import Inputs
from newsrank.sources.scratch import materialize


def links_with_relevance(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return valid links with mention counts, source, date and relevance level, but no topics."""
    return with_relevance(count_mentions(inputs, settings))


def classified_links(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the classified links as a lazily evaluated DataFrame."""
    return classify(count_links(inputs, settings), settings)


def link_facts(inputs: Inputs, settings: Settings, *extra_columns: str) -> DataFrame:
    """Materialize each link's scoring inputs, plus `extra_columns` from the count table.

    Computing signals reads the links several times. Materializing this narrow projection avoids
    repeating the text search.
    """
    classified = classified_links(inputs, settings)
    return materialize(
        classified.select(*signal_input_columns(settings), *extra_columns)
    )


def score_links(classified: DataFrame, settings: Settings) -> DataFrame:
    """Return a materialized classified table's relevant links with signals and scores, unranked."""
    return with_scores(with_signals(classified, settings), settings)


def scored_links(inputs: Inputs, settings: Settings, *extra_columns: str) -> DataFrame:
    """Classify the links in the raw inputs and score them with `score_links`."""
    return score_links(link_facts(inputs, settings, *extra_columns), settings)
