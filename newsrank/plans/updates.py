"""Jobs that update warehouse tables incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.config import Settings
from newsrank.operators.classification import classify
from newsrank.operators.cleaning import deduplicate_articles, deduplicate_companies
from newsrank.operators.counting import count_links
from newsrank.operators.merging import UNCHANGED, merge_versions
from newsrank.operators.ranking import build_recommendation, with_ranks
from newsrank.operators.skew import semi_join
from newsrank.plans import model
from newsrank.plans.intake import quarantine_rejected
from newsrank.plans.model import (
    COUNTED_RECRAWLS,
    COUNTS,
    OLD_RANKING,
    RECOMMENDATION,
    publish_and_export,
)
from newsrank.plans.stages import score_links
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources import deliveries
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

NEWS_TABLE = "news"
COMPANY_TABLE = "companies"
RANK_MOVES = "rank_moves"

# Ordering columns that determine the latest version of an article or company.
NEWS_VERSION = ["fetched_at"]
COMPANY_VERSION = ["sent_at", "file_id"]


def merge_news(
    warehouse: Warehouse, initial: DataFrame, recrawls: DataFrame
) -> DataFrame:
    """Merge recrawls into the news table, seeding it from `initial` if it does not exist.

    Keeps the latest fetch of each article. `outcome` holds each row's result for this merge.
    """
    changes = recrawls.select(schemas.RECRAWLS.names)
    seed_rows = deduplicate_articles(initial)
    return _merge_into_table(
        warehouse, NEWS_TABLE, seed_rows, changes, "new_id", NEWS_VERSION
    )


def merge_companies(
    warehouse: Warehouse, initial: DataFrame, files: DataFrame
) -> DataFrame:
    """Merge client files into the company table, seeding it from `initial` if it does not exist.

    Keeps the most recently sent version. `outcome` holds each row's result for this merge.
    """
    parsed = quarantine_rejected(
        warehouse, deliveries.parse(files.filter(F.col("kind") == "companies"))
    )
    seed_rows = deduplicate_companies(initial)
    return _merge_into_table(
        warehouse,
        COMPANY_TABLE,
        seed_rows,
        company_changes(parsed),
        "nit",
        COMPANY_VERSION,
    )


def company_changes(parsed: DataFrame) -> DataFrame:
    """Return the accepted client records from parsed deliveries, with their version columns."""
    accepted = deliveries.get_accepted_records(parsed, "companies", "sent_at")
    return accepted.select(*schemas.COMPANIES.names, *COMPANY_VERSION)


def read_rows_by_key(
    warehouse: Warehouse, table_name: str, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Read the rows whose key is in `lookup_keys`, scanning only the files that contain them."""
    return warehouse.read(table_name, lookup_keys.select(key))


def init_merge_table(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    """Create a table for `upsert_merged` without repartitioning. Keys in `df` must be unique."""
    warehouse.replace(
        table_name,
        df.withColumn("merge_no", F.lit(warehouse.generation(table_name) + 1)),
    )


def upsert_merged(
    warehouse: Warehouse, table_name: str, merged: DataFrame, key: str
) -> DataFrame:
    """Upsert the result of `merge_versions` and return the table with this merge's outcomes.

    Rows outside the merge are not rewritten, so a row's stored outcome refers to the merge
    identified by its `merge_no`.
    """
    merge_no = warehouse.generation(table_name) + 1
    updated_table = warehouse.upsert(
        table_name, merged.withColumn("merge_no", F.lit(merge_no)), [key]
    )
    outcome = F.when(F.col("merge_no") == merge_no, F.col("outcome")).otherwise(
        UNCHANGED
    )
    return updated_table.withColumn("outcome", outcome).drop("merge_no")


def recommend_from_counts(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Rebuild the recommendation table from the stored count table.

    Intermediate tables are rebuilt only if any already exist, since they would otherwise be stale.
    """
    if _has_stage_tables(warehouse):
        return model.rebuild_model(warehouse, settings)[RECOMMENDATION]
    ranked = with_ranks(
        score_links(classify(warehouse.read(COUNTS), settings), settings)
    )
    return publish_and_export(
        warehouse, RECOMMENDATION, build_recommendation(ranked, settings)
    )


def refresh_after_recrawl(
    warehouse: Warehouse, inputs: Inputs, recrawls: DataFrame, settings: Settings
) -> DataFrame:
    """Refresh the stored tables for recrawled articles, then write and return the rank changes.

    `inputs` must be the inputs used to publish the count table. Article versions counted by later
    refreshes are tracked in a separate table. Only links to new or updated articles are recounted.
    All links are reranked because source volumes, maximum age and percentiles affect every score.

    Rank changes are relative to a snapshot taken before the last refresh that detected a change.
    The snapshot is written first and the counted versions last, so restarting at any point
    produces the same result.
    """
    counted_articles = deduplicate_articles(semi_join(inputs.news, recrawls, "new_id"))
    if warehouse.exists(COUNTED_RECRAWLS):
        previous_recrawls = read_rows_by_key(
            warehouse, COUNTED_RECRAWLS, recrawls, "new_id"
        )
        counted_articles = _merge_recrawls(counted_articles, previous_recrawls)
    latest_articles = materialize(_merge_recrawls(counted_articles, recrawls))
    changed = latest_articles.filter(F.col("outcome") != UNCHANGED)

    refresh_no = warehouse.generation(COUNTED_RECRAWLS) + 1
    snapshot_refresh_no = warehouse.read_note(OLD_RANKING, model.REFRESH_NOTE)
    if snapshot_refresh_no is None or (
        snapshot_refresh_no != refresh_no and not changed.isEmpty()
    ):
        warehouse.replace(OLD_RANKING, warehouse.read(RECOMMENDATION))
        warehouse.write_note(OLD_RANKING, model.REFRESH_NOTE, refresh_no)

    affected_inputs = replace(
        inputs, news=changed, links=semi_join(inputs.links, changed, "new_id")
    )
    updated_counts = count_links(affected_inputs, settings)
    if _has_stage_tables(warehouse):
        new_ranking = model.update_model(warehouse, updated_counts, settings)[
            RECOMMENDATION
        ]
    else:
        warehouse.upsert(COUNTS, updated_counts, LINK_KEY)
        new_ranking = recommend_from_counts(warehouse, settings)
    rank_changes = warehouse.replace(
        RANK_MOVES, rank_moves(warehouse.read(OLD_RANKING), new_ranking)
    )
    warehouse.upsert(COUNTED_RECRAWLS, latest_articles, ["new_id"])
    return rank_changes


def rank_moves(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Return each link's old and new category and rank, with nulls where a ranking lacks it."""
    old_ranks, new_ranks = (
        ranking.select(
            *LINK_KEY,
            F.col("categoria").alias(f"{prefix}_categoria"),
            F.col("recomendacion").alias(f"{prefix}_rank"),
        )
        for prefix, ranking in (("old", old_ranking), ("new", new_ranking))
    )
    return old_ranks.join(new_ranks, LINK_KEY, "full")


def _has_stage_tables(warehouse: Warehouse) -> bool:
    stage_tables = (model.CLASSIFIED, model.CATEGORIZATION, model.SIGNALS, model.RANKED)
    return any(map(warehouse.exists, stage_tables))


def _merge_recrawls(articles: DataFrame, recrawls: DataFrame) -> DataFrame:
    versions = recrawls.select(schemas.RECRAWLS.names)
    return merge_versions(articles, versions, "new_id", NEWS_VERSION)


def _merge_into_table(
    warehouse: Warehouse,
    table_name: str,
    seed_rows: DataFrame,
    changes: DataFrame,
    key: str,
    version_columns: Sequence[str],
) -> DataFrame:
    target = (
        read_rows_by_key(warehouse, table_name, changes, key)
        if warehouse.exists(table_name)
        else seed_rows
    )
    return upsert_merged(
        warehouse,
        table_name,
        merge_versions(target, changes, key, version_columns),
        key,
    )
