"""Queries for news source location, relevance, reach and authority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.analytics import sites
from newsrank.operators.cleaning import extract_article_metadata
from newsrank.plans.stages import links_with_relevance
from newsrank.queries import SETTINGS
from newsrank.queries.inputs import read_inputs, read_table

DOMESTIC_TLD = "example"


def foreign_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles and relevant links per host, and flag foreign hosts."""
    articles = extract_article_metadata(read_table(spark, folder, "news"))
    return sites.flag_foreign_sources(
        articles, _load_links_with_relevance(spark, folder), DOMESTIC_TLD
    )


def source_relevance_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the smoothed fraction of relevant links for each source."""
    return sites.compute_smoothed_relevance_rate(
        _load_links_with_relevance(spark, folder)
    )


def approx_source_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct clients with relevant news by source and month."""
    return sites.estimate_source_reach(_load_links_with_relevance(spark, folder))


def source_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Score each source's authority by its mentions of companies that authoritative sources cover."""
    return sites.source_authority(_load_links_with_relevance(spark, folder))


def _load_links_with_relevance(spark: SparkSession, folder: str) -> DataFrame:
    return links_with_relevance(read_inputs(spark, folder), SETTINGS)
