"""Exploratory queries on the inputs and the stage tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.operators.classification import LABEL_COLUMNS, is_relevant
from newsrank.operators.cleaning import clean_articles, company_profiles
from newsrank.operators.ordering import top_k
from newsrank.operators.ranking import ranking_order, top_k_per_client
from newsrank.operators.skew import semi_join
from newsrank.operators.topics import build_lexicon_search, with_article_topic
from newsrank.schemas import INDUSTRY_COLUMNS, LINK_KEY, Inputs
from newsrank.sources.scratch import materialize

_LINK_DISPLAY_COLUMNS = ["nit", "nombre", "new_id", "fuente", "news_title"]


def preview(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows in the given order. Each task emits at most `n` rows."""
    return df.orderBy(*order).limit(n)


def top_recommendations(scored: DataFrame, k: int = 3, n: int = 300) -> DataFrame:
    """Return the first `n` rows of the per-client top `k` links, with their score components."""
    return preview(top_k_per_client(scored, k), ["nit", "recomendacion"], n).select(
        *_LINK_DISPLAY_COLUMNS,
        *("participacion", "categoria", "rank_fiabilidad_fuente", "ind_reciente"),
        *("peso_participacion", "peso_categoria", "score1", "peso_intra_categoria"),
        "recomendacion",
    )


def ranking_preview(scored: DataFrame, n: int = 300) -> DataFrame:
    """Return the first `n` rows by client and rank. Ranks are computed only for those rows."""
    head = top_k(
        preview(scored, ["nit", *ranking_order()], n), ["nit"], ranking_order(), n
    )
    return head.select(
        *_LINK_DISPLAY_COLUMNS,
        *("participacion", "categoria", "score1", "peso_intra_categoria"),
        F.col("place").alias("recomendacion"),
    ).orderBy("nit", "recomendacion")


def label_drilldown(
    classified: DataFrame, relevance: str, topic: str, category: str, n: int = 100
) -> DataFrame:
    """Return the first `n` links that match all three labels, ordered by client and article."""
    matching_links = classified.filter(
        F.array(*LABEL_COLUMNS) == F.lit([relevance, topic, category])
    )
    return preview(matching_links, LINK_KEY, n)


def label_distribution(classified: DataFrame) -> DataFrame:
    """Count links and distinct clients for each combination of the three labels."""
    return classified.groupBy(LABEL_COLUMNS).agg(
        F.count("*").alias("cnt"), F.count_distinct("nit").alias("n_clients")
    )


def client_coverage(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row of company counts: with a relevant link, with any valid link, and in total."""
    relevance_flags = links.select("nit", is_relevant().alias("relevant")).unionByName(
        companies.select("nit").dropna(), allowMissingColumns=True
    )
    per_company = relevance_flags.groupBy("nit").agg(
        F.bool_or("relevant").alias("relevant")
    )
    return per_company.agg(
        F.count_if("relevant").alias("n_clients"),
        F.count("relevant").alias("n_linked"),
        F.count("*").alias("n_companies"),
    )


def get_searched_names(inputs: Inputs) -> DataFrame:
    """Return the distinct cleaned names of companies with a valid link. No article text is read."""
    links = semi_join(inputs.links, inputs.news, "new_id")
    return (
        semi_join(company_profiles(inputs.companies), links, "nit")
        .select("nombre")
        .distinct()
    )


def industry_vocabulary(companies: DataFrame) -> DataFrame:
    """Return the sorted, distinct industry descriptions across all three levels."""
    terms = companies.select(F.explode(F.array(*INDUSTRY_COLUMNS)).alias("term"))
    return terms.dropna().distinct().orderBy("term")


def get_most_linked_client(links: DataFrame) -> Column:
    """Return a scalar subquery for the tax id with the most raw links (the smallest id on ties)."""
    link_counts = links.filter(F.col("nit").isNotNull()).groupBy("nit").count()
    return preview(link_counts, [F.desc("count"), "nit"], 1).select("nit").scalar()


def get_client_links(links: DataFrame, nit: Column | int) -> DataFrame:
    """Return the raw links of one client."""
    return links.filter(F.col("nit") == nit)


def client_candidates(
    inputs: Inputs, nit: Column | int, settings: Settings
) -> DataFrame:
    """Return a client's candidates with title and dominant topic (null for missing articles)."""
    candidates = materialize(
        get_client_links(inputs.links, nit)
        .filter(F.col("new_id").isNotNull())
        .groupBy(LINK_KEY)
        .agg(F.count("*").alias("n_copies"))
    )
    articles = clean_articles(
        semi_join(inputs.news, candidates, "new_id"), settings.null_text
    )
    article_topics = with_article_topic(
        articles, build_lexicon_search(inputs.lexicon, settings), settings
    )
    return candidates.join(article_topics.hint("merge"), "new_id", "left").select(
        *LINK_KEY, "n_copies", "news_title", "categoria_2"
    )
