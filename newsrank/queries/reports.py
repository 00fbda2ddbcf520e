"""Reports on input data, labels and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.analytics import alternatives, audit, evaluation, inspection
from newsrank.config import CLIENT, NO_TOPIC, OTHER
from newsrank.operators.ranking import top_k_per_client, with_ranks
from newsrank.plans import model
from newsrank.plans.stages import classified_links, links_with_relevance, scored_links
from newsrank.queries import SETTINGS
from newsrank.queries.inputs import read_inputs, read_table
from newsrank.sources.warehouse import Warehouse


def input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the raw inputs for missing or duplicate keys, orphaned links and invalid values."""
    return audit.input_audit(read_inputs(spark, folder))


def column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the count table with statistics and report them for each column."""
    warehouse = Warehouse.fresh(spark)
    model.publish_counts(warehouse, read_inputs(spark, folder), SETTINGS)
    return audit.profile_table(warehouse, model.COUNTS)


def industry_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct industry descriptions in the company table."""
    return inspection.industry_vocabulary(read_table(spark, folder, "companies"))


def distinct_client_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cleaned client names used for matching."""
    return inspection.get_searched_names(read_inputs(spark, folder))


def client_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most-linked client's candidate articles and topics, including missing articles."""
    inputs = read_inputs(spark, folder)
    return inspection.client_candidates(
        inputs, inspection.get_most_linked_client(inputs.links), SETTINGS
    )


def label_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 links that mention their client but match no topic."""
    classified = classified_links(read_inputs(spark, folder), SETTINGS)
    return inspection.label_drilldown(classified, CLIENT, NO_TOPIC, OTHER)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count links and clients by relevance level, dominant topic and category."""
    return inspection.label_distribution(
        classified_links(read_inputs(spark, folder), SETTINGS)
    )


def client_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clients with at least one relevant article."""
    inputs = read_inputs(spark, folder)
    return inspection.client_coverage(
        links_with_relevance(inputs, SETTINGS), inputs.companies
    )


def top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's top three articles with score components, limited to 300 rows."""
    return inspection.top_recommendations(
        _load_scored_links(spark, folder, "nombre", "news_title")
    )


def ranking_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 300 rows of the ranking, with names, titles, labels and scores."""
    return inspection.ranking_preview(
        _load_scored_links(spark, folder, "nombre", "news_title")
    )


def export_top_news_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each client's top three articles to CSV and return the rows read back from it."""
    scored = _load_scored_links(
        spark, folder, "nombre", "news_url_absolute", "news_title"
    )
    top_news = top_k_per_client(scored).select(
        *("nit", "recomendacion", "nombre", "new_id"),
        *("news_url_absolute", "news_title", "categoria", "score1"),
    )
    warehouse = Warehouse.fresh(spark)
    warehouse.export_csv("top_news", top_news)
    return warehouse.read_export("top_news", top_news.schema)


def sector_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend top subsector articles to clients with fewer than three recommendations."""
    companies = read_table(spark, folder, "companies")
    return alternatives.sector_fallback(_load_scored_links(spark, folder), companies)


def diverse_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's top three articles from distinct categories."""
    return alternatives.diverse_recommendations(
        with_ranks(_load_scored_links(spark, folder))
    )


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure changes to each client's top three without reliability, recency or category weights."""
    return alternatives.weight_sensitivity(_load_scored_links(spark, folder))


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each client's ranking against the account managers' ratings."""
    ratings = read_table(spark, folder, "link_ratings")
    return evaluation.ranking_quality(_load_scored_links(spark, folder), ratings)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quantiles per category to help choose thresholds for sending articles."""
    return evaluation.compute_score_quantiles(_load_scored_links(spark, folder))


def _load_scored_links(spark: SparkSession, folder: str, *carried: str) -> DataFrame:
    return scored_links(read_inputs(spark, folder), SETTINGS, *carried)
