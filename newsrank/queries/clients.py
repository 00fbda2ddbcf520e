"""Queries for client news coverage, name matching and co-mention networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.analytics import coverage, inspection, names, network, wording
from newsrank.operators.counting import count_mentions
from newsrank.plans.stages import classified_links
from newsrank.queries import SETTINGS
from newsrank.queries.inputs import read_inputs, read_table


def company_news_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each company's links by relevance and category, including companies with no links."""
    inputs = read_inputs(spark, folder)
    classified = classified_links(inputs, SETTINGS)
    return coverage.company_news_profile(classified, inputs.companies, SETTINGS)


def sector_topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count relevant articles by week, subsector and category."""
    inputs = read_inputs(spark, folder)
    return coverage.sector_topic_trend(
        classified_links(inputs, SETTINGS), inputs.companies
    )


def coverage_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a client's mentions spike relative to the previous two weeks."""
    return coverage.coverage_spikes(
        count_mentions(read_inputs(spark, folder), SETTINGS)
    )


def trade_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's commercial name, and how many others share it."""
    return names.trade_names(read_table(spark, folder, "companies"))


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every article that holds a company's commercial name, candidate link or not."""
    return names.discover_links(read_inputs(spark, folder))


def name_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report differences between substring and whole-word name matching for each client."""
    return names.name_match_audit(read_inputs(spark, folder), SETTINGS)


def pattern_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Report the links gained and lost when each name or description is matched as a regex."""
    return names.analyze_pattern_matching(read_inputs(spark, folder), SETTINGS)


def subsector_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count company mentions by article and subsector."""
    inputs = read_inputs(spark, folder)
    return names.count_subsector_mentions(inputs.companies, inputs.news)


def sector_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text similarity between each linked article and the client's industry descriptions."""
    return wording.sector_similarity(read_inputs(spark, folder))


def co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of clients mentioned in the same article."""
    classified = classified_links(read_inputs(spark, folder), SETTINGS)
    return network.co_mentions(network.get_mention_links(classified, "categoria_2"))


def client_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies co-mentioned with the most-linked client."""
    inputs = read_inputs(spark, folder)
    mention_links = network.get_mention_links(
        classified_links(inputs, SETTINGS), "categoria_2"
    )
    return network.get_co_mentioned_companies(
        mention_links, inspection.get_most_linked_client(inputs.links)
    )


def alliance_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of clients co-mentioned in alliance news."""
    inputs = read_inputs(spark, folder)
    mention_links = network.get_mention_links(
        classified_links(inputs, SETTINGS), "categoria_2"
    )
    return network.find_alliance_groups(mention_links, inputs.companies)


def company_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's centrality in the co-mention graph."""
    mention_counts = count_mentions(read_inputs(spark, folder), SETTINGS)
    return network.company_influence(network.get_mention_links(mention_counts))
