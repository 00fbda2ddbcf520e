"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import os
import random
import time
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsrank import read_inputs
from newsrank.queries import SETTINGS
from newsrank.sources import deliveries
from newsrank.sources.tables import TABLE_SCHEMAS, stream_table
from newsrank.streaming import articles, ingest, links
from newsrank.streaming.runner import BATCH_COLUMN
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_sorted,
    session_settings,
    run_reference_sql,
    stopping_at,
)

N_BATCHES = 3


@pytest.fixture
def replay(spark, tmp_path):
    """Replay shuffled input tables in batches, restarting the job for each batch.

    Each batch's files have a modification time 30 days earlier than the previous batch's. The second
    batch is interrupted just before its write to `target_table` completes, then retried.
    """

    def run(source_tables, target_table, start_job):
        rows_by_table = {
            name: generate_edge_case_tables()[name] for name in source_tables
        }
        for name in source_tables:
            random.Random(name).shuffle(rows_by_table[name])
            (tmp_path / f"{name}.parquet").mkdir()
        for batch_index in range(N_BATCHES):
            for name in source_tables:
                path = tmp_path / f"{name}.parquet" / f"{batch_index}.parquet"
                pq.write_table(
                    create_arrow_table(
                        rows_by_table[name][batch_index::N_BATCHES], TABLE_SCHEMAS[name]
                    ),
                    path,
                )
                mtime = time.time() - batch_index * timedelta(days=30).total_seconds()
                os.utime(path, (mtime, mtime))
            streams = [
                stream_table(spark, str(tmp_path), name) for name in source_tables
            ]
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="Stopped"
                ), stopping_at(target_table):
                    start_job(*streams).awaitTermination()
            start_job(*streams).awaitTermination()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


@pytest.fixture
def inputs(spark, awkward):
    return read_inputs(spark, awkward)


@pytest.fixture
def assert_as_stated(awkward):
    def assert_matches_reference(actual_df, query_name):
        assert_same_rows(
            collect_sorted(actual_df.drop(BATCH_COLUMN)),
            run_reference_sql(awkward, query_name),
        )

    return assert_matches_reference


def test_ingests_each_file_exactly_once(replay, warehouse, assert_as_stated):
    replay(
        ["csv_files"],
        ingest.LOAD_LOG,
        lambda file_stream: ingest.ingest_deliveries(file_stream, warehouse),
    )
    assert_as_stated(warehouse.read_partitions(ingest.LOAD_LOG), "stream_csv_ingest")
    assert_as_stated(
        warehouse.read_partitions(ingest.INGEST_QUARANTINE), "delivery_quarantine"
    )
    for kind in deliveries.SCHEMA_BY_KIND:
        assert_as_stated(
            warehouse.read_partitions(ingest.get_target_table(kind)), f"read_{kind}_csv"
        )


def test_categorizes_each_link_exactly_once(
    replay, warehouse, inputs, assert_as_stated
):
    def start_job(link_stream):
        return links.categorize_links(
            replace(inputs, links=link_stream), warehouse, SETTINGS
        )

    replay(["company_news"], links.LIVE_CATEGORIZATION, start_job)
    assert_as_stated(
        warehouse.read_partitions(links.LIVE_CATEGORIZATION), "categorization"
    )
    assert warehouse.generation(f"{links.LIVE_CATEGORIZATION}_articles") == 1


def test_new_links_trigger_rescoring_of_existing_links(
    replay, warehouse, inputs, assert_as_stated
):
    def start_job(link_stream):
        return links.track_top_recommendations(
            replace(inputs, links=link_stream), warehouse, SETTINGS
        )

    replay(["company_news"], links.LIVE_TOP, start_job)
    assert_as_stated(warehouse.read(links.LIVE_TOP), "stream_top_recommendations")


def test_joins_links_to_late_articles_in_any_arrival_order(
    replay, warehouse, inputs, assert_as_stated
):
    def start_job(link_stream, recrawl_stream):
        return links.match_late_articles(
            link_stream, recrawl_stream, inputs.news, warehouse
        )

    replay(["company_news", "news_recrawls"], links.LATE_MATCHES, start_job)
    assert_as_stated(warehouse.read(links.LATE_MATCHES), "stream_late_article_links")


def test_counts_late_and_duplicate_articles_once(
    replay, warehouse, inputs, assert_as_stated
):
    def start_job(news_stream):
        return articles.count_daily_topics(
            news_stream, inputs.lexicon, warehouse, SETTINGS
        )

    replay(["news"], articles.DAILY_TOPICS, start_job)
    assert_as_stated(warehouse.read(articles.DAILY_TOPICS), "stream_daily_topics")


def test_stale_recrawl_does_not_overwrite_newer_version(
    replay, warehouse, inputs, assert_as_stated
):
    def start_job(recrawl_stream):
        return articles.track_recrawl_topics(
            recrawl_stream, inputs.lexicon, warehouse, SETTINGS
        )

    replay(["news_recrawls"], articles.RECRAWL_TOPICS, start_job)
    assert_as_stated(warehouse.read(articles.RECRAWL_TOPICS), "stream_recrawl_topics")
