"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.queries import SETTINGS
from newsrank.session import tune
from newsrank.sources.warehouse import Warehouse
from newsrank.streaming import articles, ingest, links
from newsrank.streaming.jobs import start_streaming_job
from newsrank.streaming.runner import BATCH_COLUMN


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest files into one table per kind as they arrive, and return the load log."""
    return _final_table(spark, folder, ingest.LOAD_LOG, appended=True)


def stream_categorization(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize candidate links as they arrive."""
    return _final_table(spark, folder, links.LIVE_CATEGORIZATION, appended=True)


def stream_top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Update each client's top three recommendations as candidate links arrive."""
    return _final_table(spark, folder, links.LIVE_TOP)


def stream_late_article_links(spark: SparkSession, folder: str) -> DataFrame:
    """Match pending links to the first fetch of their late-arriving article."""
    return _final_table(spark, folder, links.LATE_MATCHES)


def stream_daily_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily article counts per topic as news arrives."""
    return _final_table(spark, folder, articles.DAILY_TOPICS)


def stream_recrawl_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Update each recrawled article's dominant topic, handling out-of-order versions."""
    return _final_table(spark, folder, articles.RECRAWL_TOPICS)


def _final_table(
    spark: SparkSession, folder: str, table: str, appended: bool = False
) -> DataFrame:
    warehouse = Warehouse.fresh(tune(spark))
    start_streaming_job(table, folder, warehouse, SETTINGS).awaitTermination()
    return (
        warehouse.read_partitions(table).drop(BATCH_COLUMN)
        if appended
        else warehouse.read(table)
    )
