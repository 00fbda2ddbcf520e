"""Queries for each recommender stage, from input cleaning to the two final outputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.operators import classification, cleaning, counting, ranking, signals
from newsrank.operators.skew import semi_join
from newsrank.plans import model
from newsrank.plans.stages import classified_links, link_facts, scored_links
from newsrank.queries import SETTINGS
from newsrank.queries.inputs import read_inputs, read_table
from newsrank.schemas import LINK_KEY
from newsrank.sources.warehouse import Warehouse

_DESCRIPTION_COLUMNS = ("nombre", "news_url_absolute", "news_init_date", "news_title")


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per tax ID, with the cleaned name and sector terms used for matching."""
    return cleaning.company_profiles(read_table(spark, folder, "companies"))


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per article, with non-null text, its source site and its parsed date."""
    return cleaning.clean_articles(read_table(spark, folder, "news"))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of the client's name, subsector and industry in each link's title and body."""
    counts = counting.count_mentions(read_inputs(spark, folder), SETTINGS)
    return counts.select(*LINK_KEY, *counting.MENTION_COLUMNS)


def mention_counts_as_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions using names and descriptions as regexes, and report each match mode used."""
    settings = replace(SETTINGS, names_as_patterns=True)
    counts = counting.count_mentions(read_inputs(spark, folder), settings)
    return counts.select(*LINK_KEY, *counting.MENTION_COLUMNS, *counting.MODE_COLUMNS)


def count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the count table: mention counts and topic counts for every valid link."""
    return model.publish_counts(
        Warehouse.fresh(spark), read_inputs(spark, folder), SETTINGS
    )


def classify_links(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every link with its relevance level, topic intensities and category."""
    classified = classified_links(read_inputs(spark, folder), SETTINGS)
    return model.publish(Warehouse.fresh(spark), model.CLASSIFIED, classified)


def categorization(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and export the categorization table: each link's relevance and category."""
    classified = classified_links(read_inputs(spark, folder), SETTINGS)
    categorized = classification.build_categorization(classified, SETTINGS)
    return model.publish_and_export(
        Warehouse.fresh(spark), model.CATEGORIZATION, categorized
    )


def source_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's valid link count and its percentile by that count."""
    inputs = read_inputs(spark, folder)
    companies = inputs.companies.select("nit").distinct()
    links = counting.valid_links(
        inputs.links, companies, cleaning.extract_article_metadata(inputs.news)
    )
    return signals.source_reliability(links)


def article_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each linked article's age in days and its recency relative to the oldest one."""
    inputs = read_inputs(spark, folder)
    links = semi_join(inputs.links, inputs.companies, "nit")
    articles = semi_join(
        cleaning.extract_article_metadata(inputs.news), links, "new_id"
    )
    return signals.with_recency(articles.drop("fuente"), F.lit(SETTINGS.as_of))


def link_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every relevant link with its source reliability, recency and topic percentiles."""
    facts = link_facts(read_inputs(spark, folder), SETTINGS, *_DESCRIPTION_COLUMNS)
    links_with_signals = signals.link_signals(facts, SETTINGS)
    return model.publish(Warehouse.fresh(spark), model.SIGNALS, links_with_signals)


def rank_links(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every relevant link with its score, score components and rank."""
    facts = link_facts(read_inputs(spark, folder), SETTINGS, *_DESCRIPTION_COLUMNS)
    ranked = ranking.rank_links(signals.link_signals(facts, SETTINGS), SETTINGS)
    return model.publish(Warehouse.fresh(spark), model.RANKED, ranked)


def recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and export the recommendation table: each client's relevant articles, ranked."""
    ranked = ranking.with_ranks(scored_links(read_inputs(spark, folder), SETTINGS))
    recommendations = ranking.build_recommendation(ranked, SETTINGS)
    return model.publish_and_export(
        Warehouse.fresh(spark), model.RECOMMENDATION, recommendations
    )


def recommendation_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return recommendations with each article repeated once per link, as in legacy outputs."""
    facts = link_facts(read_inputs(spark, folder), SETTINGS)
    return ranking.build_recommendation(
        ranking.rank_with_fanout(facts, SETTINGS), SETTINGS
    )


def fanout_rank_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per link with the first and last rank of its duplicates in legacy outputs."""
    ranges = ranking.fanout_ranges(
        link_facts(read_inputs(spark, folder), SETTINGS), SETTINGS
    )
    return ranges.select(
        "nit", "new_id", "participacion", "categoria", "first_rank", "last_rank"
    )


def rebuild_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the count table, rebuild the five model tables from it and report their sizes."""
    warehouse = Warehouse.fresh(spark)
    model.publish_counts(warehouse, read_inputs(spark, folder), SETTINGS)
    return model.stage_report(model.rebuild_model(warehouse, SETTINGS, model.COUNTS))
