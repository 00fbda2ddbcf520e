"""Streaming jobs over a folder of append-only Parquet tables, selected by output table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from newsrank.config import Settings
from newsrank.sources.tables import read_inputs, stream_table
from newsrank.sources.warehouse import Warehouse
from newsrank.streaming import articles, ingest, links

STREAMING_TABLES = (
    ingest.LOAD_LOG,
    links.LIVE_CATEGORIZATION,
    links.LIVE_TOP,
    links.LATE_MATCHES,
    articles.DAILY_TOPICS,
    articles.RECRAWL_TOPICS,
)


def start_streaming_job(
    table: str,
    folder: str,
    warehouse: Warehouse,
    settings: Settings,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume the streaming job that maintains `table`."""
    inputs = read_inputs(warehouse.spark, folder)
    read_stream = partial(
        stream_table, warehouse.spark, folder, files_per_batch=files_per_batch
    )
    match table:
        case ingest.LOAD_LOG:
            return ingest.ingest_deliveries(
                read_stream("csv_files"), warehouse, interval
            )
        case links.LIVE_CATEGORIZATION:
            streaming_inputs = replace(inputs, links=read_stream("company_news"))
            return links.categorize_links(
                streaming_inputs, warehouse, settings, interval
            )
        case links.LIVE_TOP:
            streaming_inputs = replace(inputs, links=read_stream("company_news"))
            return links.track_top_recommendations(
                streaming_inputs, warehouse, settings, interval
            )
        case links.LATE_MATCHES:
            sources = (
                read_stream("company_news"),
                read_stream("news_recrawls"),
                inputs.news,
            )
            return links.match_late_articles(*sources, warehouse, interval)
        case articles.DAILY_TOPICS:
            sources = read_stream("news"), inputs.lexicon
            return articles.count_daily_topics(*sources, warehouse, settings, interval)
        case articles.RECRAWL_TOPICS:
            sources = read_stream("news_recrawls"), inputs.lexicon
            return articles.track_recrawl_topics(
                *sources, warehouse, settings, interval
            )
    raise ValueError(
        f"no streaming job keeps {table}; choose from {', '.join(STREAMING_TABLES)}"
    )
