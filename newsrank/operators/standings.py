"""Incrementally maintain each client's top links without rescanning all previous links.

A new link can change every score through source volumes, the maximum age and topic percentiles.
Two state tables are enough for exact results: a histogram of all links, from which those signals
are derived, and the candidates, which are the links that could still rank top as more data arrives.

Links with the same client, source, relevance level and category form a candidate group. Regardless
of the histogram and weights, newer links in a group rank higher, with ties broken by intensity.
Only the top few per group are retained, so neither table grows directly with the number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.functions.columns import lookup_value
from newsrank.functions.dates import age_in_days, article_date, recency_score
from newsrank.operators import signals
from newsrank.operators.classification import is_relevant, with_public_labels
from newsrank.operators.ordering import top_k
from newsrank.operators.ranking import with_scores
from newsrank.operators.skew import lookup_join
from newsrank.schemas import LINK_KEY

_CANDIDATE_GROUP_COLUMNS = [
    "nit",
    "fuente",
    "categoria_1",
    "categoria_2_f",
    "coming_day",
]
_HISTOGRAM_COLUMNS = ["fuente", "news_date", "_topic", "_intensity"]

CANDIDATE_KEY = [*_CANDIDATE_GROUP_COLUMNS, "place"]


def build_link_histogram(
    classified: DataFrame, settings: Settings, previous: DataFrame | None = None
) -> DataFrame:
    """Count links (`n_links`) per source, per date and, for relevant links, per topic intensity.

    Adds the counts from a `previous` histogram, which must cover a disjoint set of links.
    """
    intensities = signals.topic_intensities(classified.filter(is_relevant()), settings)
    dates = classified.select(article_date("news_final_date").alias("news_date"))
    entries = (
        intensities.select("_topic", "_intensity")
        .unionByName(classified.select("fuente"), allowMissingColumns=True)
        .unionByName(dates, allowMissingColumns=True)
        .dropna("all")
        .withColumn("n_links", F.lit(1))
    )
    if previous is not None:
        entries = entries.unionByName(previous.select(entries.columns))
    return entries.groupBy(_HISTOGRAM_COLUMNS).agg(F.sum("n_links").alias("n_links"))


def select_candidates(
    classified: DataFrame,
    settings: Settings,
    previous: DataFrame | None = None,
    k: int = 3,
) -> DataFrame:
    """Return relevant links that could still reach their client's top `k`, by `CANDIDATE_KEY`.

    `previous` candidates are ranked alongside new links, and replaying a link is a no-op. A rank
    may be reassigned to another link but is never removed. Between calls the weights may change,
    and `settings.as_of` may advance.
    """
    news_date = article_date("news_final_date")
    # If no article predates `as_of`, ages are scaled by a non-positive maximum age and newer links
    # do not score higher. Articles dated on or after `as_of` are therefore also grouped by date.
    links = classified.filter(is_relevant()).select(
        *signals.signal_input_columns(settings),
        news_date.alias("news_date"),
        F.when(news_date >= F.lit(settings.as_of), news_date).alias("coming_day"),
    )
    if previous is not None:
        new_links = lookup_join(links, previous.select(LINK_KEY), LINK_KEY, "left_anti")
        links = new_links.unionByName(previous.drop("place"))
    intensities = {topic.label: F.col(topic.intensity) for topic in settings.topics}
    category_intensity = lookup_value(F.col("categoria_2_f"), intensities)
    order = [F.desc_nulls_last("news_date"), category_intensity.desc(), F.asc("new_id")]
    return top_k(links, _CANDIDATE_GROUP_COLUMNS, order, k)


def score_candidates(
    candidates: DataFrame, histogram: DataFrame, settings: Settings
) -> DataFrame:
    """Add signals and scores to `candidates`, relative to all links in a materialized histogram."""
    age = age_in_days("news_date", F.lit(settings.as_of))
    n_links = F.col("n_links")
    volumes = histogram.select("fuente", n_links.alias("cnt_noticias")).dropna()
    intensities = histogram.dropna(subset="_topic")
    return (
        candidates.withColumn(
            "ind_reciente", recency_score(age, histogram.agg(F.max(age)).scalar())
        )
        .transform(
            signals.with_percentiles_among, intensities, settings, weight=n_links
        )
        .transform(
            signals.with_source_reliability, signals.reliability_from_volumes(volumes)
        )
        .transform(with_public_labels)
        .transform(with_scores, settings)
    )
