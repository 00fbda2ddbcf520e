"""Streaming jobs over articles. Article text is never kept in streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank import schemas
from newsrank.config import Settings
from newsrank.operators.cleaning import TEXT_COLUMNS, with_source_and_date
from newsrank.operators.merging import merge_versions
from newsrank.operators.topics import build_lexicon_search, with_article_topic
from newsrank.plans.updates import NEWS_VERSION, read_rows_by_key
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse
from newsrank.streaming.runner import start

DAILY_TOPICS = "daily_topics"
RECRAWL_TOPICS = "recrawl_topics"
RECRAWL_VERSIONS = "recrawl_versions"
RECRAWL_FETCHES = "recrawl_fetches"


def count_daily_topics(
    news_df: DataFrame,
    lexicon_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of distinct matching articles and headlines per day and topic."""
    articles_df = with_source_and_date(news_df.fillna(settings.null_text, TEXT_COLUMNS))
    valid_df = articles_df.dropna(subset=["new_id", "news_date"])
    search = build_lexicon_search(lexicon_df, settings, all_topics=True)
    matches_df = search.occurrences(valid_df, "new_id", "news_date")
    # A title match contributes to both counts, so emit one row for each.
    headline_flags = F.when(F.col("in_title"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    group_keys = ["news_date", "topic"]
    daily_counts_df = (
        matches_df.select(
            *group_keys, "new_id", F.explode(headline_flags).alias("headlines")
        )
        .dropDuplicates()
        .groupBy(group_keys)
        .agg(
            F.count_if(~F.col("headlines")).alias("n_articles"),
            F.count_if("headlines").alias("n_headlines"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.upsert(DAILY_TOPICS, batch_df, group_keys)

    return start(daily_counts_df, process_batch, warehouse, DAILY_TOPICS, interval)


def track_recrawl_topics(
    recrawls_df: DataFrame,
    lexicon_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each article's latest fetch, that version's dominant topic and the fetch count.

    The query itself is stateless. Each micro-batch is merged with the stored versions and fetch
    times of its articles, so timestamp ties are broken the same way as in the batch jobs.
    """
    search = build_lexicon_search(lexicon_df, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.select(schemas.RECRAWLS.names)
        existing_df = batch_df.limit(0)
        if warehouse.exists(RECRAWL_VERSIONS):
            existing_df = read_rows_by_key(
                warehouse, RECRAWL_VERSIONS, batch_df, "new_id"
            )
        latest_df = materialize(
            merge_versions(existing_df, batch_df, "new_id", NEWS_VERSION).drop(
                "outcome"
            )
        )
        fetch_keys = ["new_id", "fetched_at"]
        warehouse.upsert(RECRAWL_VERSIONS, latest_df, ["new_id"])
        warehouse.upsert(
            RECRAWL_FETCHES, batch_df.select(fetch_keys).distinct(), fetch_keys
        )

        fetches_by_article = read_rows_by_key(
            warehouse, RECRAWL_FETCHES, latest_df, "new_id"
        ).groupBy("new_id")
        filled_df = latest_df.fillna(settings.null_text, TEXT_COLUMNS)
        topics_df = with_article_topic(filled_df, search, settings)
        updates_df = topics_df.select(*fetch_keys, "categoria_2").join(
            fetches_by_article.agg(F.count("*").alias("n_fetches")), "new_id"
        )
        warehouse.upsert(RECRAWL_TOPICS, updates_df, ["new_id"])

    return start(recrawls_df, process_batch, warehouse, RECRAWL_TOPICS, interval)
