"""Classify links by client relevance and topic, based on their mention and topic counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import (
    CLIENT,
    DISCARDED,
    NO_TOPIC,
    OTHER,
    SECTOR,
    UNRELATED,
    Settings,
)
from newsrank.operators.counting import has_mention
from newsrank.operators.topics import (
    intensity_expressions,
    with_dominant_topic,
    with_topic_flags,
)

LABEL_COLUMNS = ["categoria_1", "categoria_2", "categoria_2_f"]


def is_relevant() -> Column:
    """Return whether a link's article mentions its client or the client's sector."""
    return F.col("categoria_1") != UNRELATED


def with_relevance(link_counts: DataFrame) -> DataFrame:
    """Add the relevance level `categoria_1`. Only the mention counts are required."""
    level = F.when(has_mention("name"), CLIENT).when(
        has_mention("sect") | has_mention("ciiu"), SECTOR
    )
    return link_counts.withColumn("categoria_1", level.otherwise(UNRELATED))


def category_for_topic(topic: Column) -> Column:
    """Map a relevant link's dominant topic to its category."""
    return F.when(topic == NO_TOPIC, OTHER).otherwise(topic)


def final_category(topic: Column) -> Column:
    """Map a link's dominant topic to its category, or to `DISCARDED` if the link is unrelated."""
    return F.when(is_relevant(), category_for_topic(topic)).otherwise(DISCARDED)


def classify(link_counts: DataFrame, settings: Settings) -> DataFrame:
    """Add relevance level, topic flags, intensities, dominant topic and final category."""
    return (
        with_relevance(link_counts)
        .transform(with_topic_flags, settings)
        .withColumns(intensity_expressions(settings))
        .transform(with_dominant_topic, settings)
        .withColumn("categoria_2_f", final_category(F.col("categoria_2")))
    )


def with_public_labels(classified: DataFrame) -> DataFrame:
    """Rename the relevance level and final category columns to their output names."""
    return classified.withColumnsRenamed(
        {"categoria_1": "participacion", "categoria_2_f": "categoria"}
    )


def build_categorization(classified: DataFrame, settings: Settings) -> DataFrame:
    """Build the first deliverable: relevance and category per link, including discarded links."""
    return with_public_labels(classified).select(
        F.lit(settings.team).alias("nombre_equipo"),
        "nit",
        "new_id",
        "participacion",
        "categoria",
    )
