"""Streaming jobs over candidate links."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank.config import Settings
from newsrank.operators import standings
from newsrank.operators.classification import build_categorization, classify
from newsrank.operators.cleaning import clean_articles, deduplicate_links
from newsrank.operators.counting import count_mentions, count_table_columns
from newsrank.operators.ranking import top_k_per_client
from newsrank.operators.signals import signal_input_columns
from newsrank.operators.skew import semi_join, anti_join, lookup_join
from newsrank.operators.topics import build_lexicon_search, topic_count_columns
from newsrank.plans.updates import read_rows_by_key
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse
from newsrank.streaming.runner import BATCH_COLUMN, start

LIVE_CATEGORIZATION = "live_categorization"
LIVE_LINK_COUNTS = "live_link_tally"
LIVE_CANDIDATES = "live_contenders"
LIVE_TOP = "live_top_recommendations"
UNMATCHED_ARRIVALS = "unmatched_arrivals"
LATE_MATCHES = "late_article_links"


def categorize_links(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate the `inputs.links` stream and append the categorization of each new link."""
    classify_batch = _build_batch_classifier(
        inputs, warehouse, LIVE_CATEGORIZATION, settings
    )

    def process_batch(links_df: DataFrame, batch_id: int) -> None:
        categorized_df = build_categorization(classify_batch(links_df), settings)
        warehouse.write_partition(
            LIVE_CATEGORIZATION, BATCH_COLUMN, batch_id, categorized_df
        )

    unique_links_df = deduplicate_links(inputs.links)
    return start(
        unique_links_df, process_batch, warehouse, LIVE_CATEGORIZATION, interval
    )


def track_top_recommendations(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top three links per client from the `inputs.links` stream.

    Text is searched once, when a link first arrives. See `update_top_recommendations` for ranking.
    """
    classify_batch = _build_batch_classifier(inputs, warehouse, LIVE_TOP, settings)

    def process_batch(links_df: DataFrame, batch_id: int) -> None:
        update_top_recommendations(
            classify_batch(links_df), batch_id, warehouse, settings
        )

    return start(
        deduplicate_links(inputs.links),
        process_batch,
        warehouse,
        LIVE_CANDIDATES,
        interval,
    )


def update_top_recommendations(
    classified_df: DataFrame, batch_id: int, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Apply a micro-batch of new classified links and write the top three per client.

    The batch is added to the link histogram and merged with its clients' existing candidates, and
    only changed ranks are upserted. Any score may change, so all candidates are then rescored, but
    no other earlier links are stored or read. The latest batch is safe to retry after a failure at
    any point.
    """
    signal_inputs_df = materialize(classified_df.select(signal_input_columns(settings)))
    histogram_df = (
        warehouse.read(LIVE_LINK_COUNTS) if warehouse.exists(LIVE_LINK_COUNTS) else None
    )
    if (
        histogram_df is None
        or histogram_df.filter(F.col(BATCH_COLUMN) == batch_id).isEmpty()
    ):
        new_histogram_df = standings.build_link_histogram(
            signal_inputs_df, settings, histogram_df
        ).withColumn(BATCH_COLUMN, F.lit(batch_id))
        histogram_df = warehouse.replace(LIVE_LINK_COUNTS, new_histogram_df)

    if warehouse.exists(LIVE_CANDIDATES):
        existing_df = materialize(
            read_rows_by_key(warehouse, LIVE_CANDIDATES, signal_inputs_df, "nit")
        )
        merged_df = standings.select_candidates(signal_inputs_df, settings, existing_df)
        updates_df = lookup_join(
            merged_df, existing_df, [*LINK_KEY, "place"], "left_anti"
        )
    else:
        updates_df = standings.select_candidates(signal_inputs_df, settings)
    candidates_df = warehouse.upsert(
        LIVE_CANDIDATES, updates_df, standings.CANDIDATE_KEY
    )

    top_links_df = top_k_per_client(
        standings.score_candidates(candidates_df, histogram_df, settings)
    )
    output_df = top_links_df.select(*LINK_KEY, "categoria", "score1", "recomendacion")
    return warehouse.replace(LIVE_TOP, output_df)


def match_late_articles(
    links_df: DataFrame,
    recrawls_df: DataFrame,
    news_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Match streamed links to articles that are missing from `news_df` but arrive in `recrawls_df`.

    Either side may arrive first, so both are buffered in a table. A stream-stream join would put
    all links of a hot article in one task and pair each with every fetch. Instead, fetches are
    aggregated to the earliest per article before the join.
    """
    events_df = links_df.select(LINK_KEY).dropna()
    events_df = events_df.unionByName(recrawls_df.select("new_id", "fetched_at"), True)
    min_fetched_at = F.min("fetched_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy(LINK_KEY).agg(
            min_fetched_at.alias("fetched_at")
        )
        updates_df = materialize(anti_join(deduplicated_df, news_df, "new_id"))
        if warehouse.exists(UNMATCHED_ARRIVALS):
            buffered_df = read_rows_by_key(
                warehouse, UNMATCHED_ARRIVALS, updates_df, "new_id"
            )
            events_by_link = updates_df.unionByName(buffered_df).groupBy(LINK_KEY)
            updates_df = materialize(
                events_by_link.agg(min_fetched_at.alias("fetched_at"))
            )
        warehouse.upsert(UNMATCHED_ARRIVALS, updates_df, ["new_id", "nit"])
        first_fetches_df = (
            updates_df.groupBy("new_id")
            .agg(min_fetched_at.alias("first_fetched_at"))
            .dropna()
        )
        matches_df = lookup_join(
            deduplicate_links(updates_df), first_fetches_df, "new_id"
        )
        warehouse.upsert(
            LATE_MATCHES, matches_df.select(*LINK_KEY, "first_fetched_at"), LINK_KEY
        )

    return start(events_df, process_batch, warehouse, LATE_MATCHES, interval)


def _build_batch_classifier(
    inputs: Inputs, warehouse: Warehouse, job_name: str, settings: Settings
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that classifies a batch of links, reading only their articles' files.

    Cleaned articles and their topic counts are persisted first, unless a previous run already did
    so for the same inputs and settings.
    """
    table = f"{job_name}_articles"
    (lexicon_hash,) = inputs.lexicon.agg(
        F.bit_xor(F.xxhash64("topic", "terms"))
    ).first()
    search_config = (
        lexicon_hash,
        settings.plurals,
        topic_count_columns(settings),
        settings.null_text,
    )
    cache_key = repr((_fingerprint_table_files(inputs.news), search_config))
    if warehouse.read_note(table, "edition") != cache_key:
        articles_df = clean_articles(inputs.news, settings.null_text)
        article_counts_df = build_lexicon_search(inputs.lexicon, settings).with_counts(
            articles_df, settings.topics
        )
        warehouse.replace(table, article_counts_df, ["new_id"])
        warehouse.write_note(table, "edition", cache_key)

    def classify_batch(links_df: DataFrame) -> DataFrame:
        links_df = materialize(links_df)
        companies_df = semi_join(inputs.companies, links_df, "nit")
        news_df = read_rows_by_key(warehouse, table, links_df, "new_id")
        batch_inputs = replace(
            inputs, companies=companies_df, news=news_df, links=links_df
        )
        topic_counts_df = news_df.select("new_id", *topic_count_columns(settings))
        link_counts_df = lookup_join(
            count_mentions(batch_inputs, settings), topic_counts_df, "new_id"
        )
        return classify(link_counts_df.select(count_table_columns(settings)), settings)

    return classify_batch


def _fingerprint_table_files(df: DataFrame) -> int | None:
    """Hash the paths, sizes, modification times and row counts of a table's files.

    Return a random value if `df` has no file metadata.
    """
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    try:
        files_df = df.select(*(f"_metadata.{field}" for field in metadata_fields))
    except AnalysisException:
        return uuid.uuid4().int
    return (
        files_df.groupBy(*metadata_fields)
        .count()
        .agg(F.bit_xor(F.xxhash64(*metadata_fields, "count")))
        .first()[0]
    )
