"""Topic counts, intensities and the dominant topic of articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import NO_TOPIC, Settings
from newsrank.functions.columns import computed_once
from newsrank.functions.lexicon import PLURAL_ENDINGS, TermRules
from newsrank.operators.term_search import TermSearch, build_term_search


def build_lexicon_search(
    lexicon: DataFrame, settings: Settings, all_topics: bool = False
) -> TermSearch:
    """Build a search over a `(topic, terms)` table, by default for the configured topics only."""
    if not all_topics:
        lexicon = lexicon.filter(
            F.col("topic").isin([topic.key for topic in settings.topics])
        )
    return build_term_search(
        lexicon, TermRules(PLURAL_ENDINGS if settings.plurals else ())
    )


def with_topic_flags(counted: DataFrame, settings: Settings) -> DataFrame:
    """Add a flag per category: 1 if it occurs in the title or body, otherwise 0."""
    return counted.withColumns(
        {
            topic.flag: (F.greatest(topic.title_count, topic.body_count) > 0).cast(
                "int"
            )
            for topic in settings.topics
        }
    )


def intensity_expressions(settings: Settings) -> dict[str, Column]:
    """Return an intensity expression per category: weighted title hits plus body hits."""
    return {
        topic.intensity: settings.title_weight * F.col(topic.title_count)
        + F.col(topic.body_count)
        for topic in settings.topics
    }


def with_dominant_topic(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add `categoria_2`: the label of the highest-intensity topic, or `NO_TOPIC` if all are 0."""
    max_intensity = F.greatest(
        F.lit(1), *(topic.intensity for topic in settings.topics)
    )
    labels = [
        F.when(F.col(topic.intensity) == max_intensity, topic.label)
        for topic in sorted(settings.topics, key=lambda topic: topic.tie_order)
    ]
    return rows.withColumn("categoria_2", F.coalesce(*labels, F.lit(NO_TOPIC)))


def with_article_topic(
    articles: DataFrame, search: TermSearch, settings: Settings
) -> DataFrame:
    """Add the intensities and the dominant topic, dropping the intermediate count columns."""
    with_intensities = computed_once(
        search.with_counts(articles, settings.topics), intensity_expressions(settings)
    )
    return with_dominant_topic(with_intensities, settings).drop(
        *topic_count_columns(settings)
    )


def topic_count_columns(settings: Settings) -> list[str]:
    """Return the names of the columns added by `TermSearch.with_counts`."""
    return [
        name
        for topic in settings.topics
        for name in (topic.title_count, topic.body_count)
    ]
