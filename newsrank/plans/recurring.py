"""Incremental pipeline that applies newly delivered files to the warehouse tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.config import Settings
from newsrank.functions.columns import union_batches
from newsrank.operators.cleaning import (
    deduplicate_stored_articles,
    deduplicate_companies,
    deduplicate_links,
)
from newsrank.operators.counting import count_links
from newsrank.operators.merging import UNCHANGED, merge_versions
from newsrank.operators.skew import build_key_filter, anti_join
from newsrank.plans import intake, model, updates
from newsrank.plans.updates import COMPANY_TABLE, NEWS_TABLE
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources import deliveries
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

APPLIED_FILES = "applied_files"
LEXICON_TABLE = "lexicon"


def is_initialized(warehouse: Warehouse) -> bool:
    """Return whether `initialize_warehouse` has completed."""
    return warehouse.exists(APPLIED_FILES)


def initialize_warehouse(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> dict[str, DataFrame]:
    """Write the input tables that deliveries will update, then build the count and model tables."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    unchanged = F.lit(UNCHANGED)
    companies = deduplicate_companies(inputs.companies).withColumns(
        {
            "sent_at": null_timestamp,
            "file_id": F.lit(None).cast("bigint"),
            "outcome": unchanged,
        }
    )
    news = deduplicate_stored_articles(inputs.news).withColumns(
        {"fetched_at": null_timestamp, "outcome": unchanged}
    )
    intake.init_link_table(warehouse, inputs.links)
    for name, df in ((COMPANY_TABLE, companies), (NEWS_TABLE, news)):
        if not warehouse.exists(name):
            updates.init_merge_table(warehouse, name, df)
    stored_inputs = Inputs(
        companies=warehouse.read(COMPANY_TABLE),
        news=warehouse.read(NEWS_TABLE),
        links=warehouse.read_partitions(intake.LINK_TABLE),
        lexicon=warehouse.replace(LEXICON_TABLE, inputs.lexicon),
    )
    model.publish_counts(warehouse, stored_inputs, settings)
    tables = model.rebuild_model(warehouse, settings)
    warehouse.replace(APPLIED_FILES, warehouse.spark.range(0).toDF("file_id"))
    return tables


def apply_deliveries(
    files: DataFrame, warehouse: Warehouse, settings: Settings
) -> dict[str, DataFrame]:
    """Apply `schemas.CSV_FILES` rows to an initialized warehouse and return the model tables.

    Conflicts resolve to the most recently sent version of a client and the smallest version of an
    article. Links are appended. Counts are computed only for new links and links whose client or
    article is new or updated. The resulting model tables and both exports match a full rebuild.
    For clients, articles, links, counts and labels, only the changes are written.

    Write order makes restarts safe: counts are written before the inputs, and the applied file
    list last. Any row that a restart sees as unchanged has therefore already been counted, and
    applying a file is idempotent.
    """
    new_files = anti_join(files, warehouse.read(APPLIED_FILES), "file_id")
    parsed = intake.quarantine_rejected(warehouse, deliveries.parse(new_files))
    company_updates = updates.company_changes(parsed)
    incoming_links = deliveries.get_accepted_records(parsed, "links")
    news_updates = deliveries.get_accepted_records(parsed, "news").select(
        *schemas.NEWS.names, F.lit(None).cast("timestamp_ntz").alias("fetched_at")
    )
    company_merge = _PendingMerge(
        warehouse, COMPANY_TABLE, company_updates, "nit", updates.COMPANY_VERSION
    )
    news_merge = _PendingMerge(
        warehouse, NEWS_TABLE, news_updates, "new_id", updates.NEWS_VERSION
    )

    new_links = incoming_links.select(LINK_KEY)
    links = (
        warehouse.read_partitions(intake.LINK_TABLE)
        .select(LINK_KEY)
        .unionByName(new_links)
    )
    existing_counts = updates.read_rows_by_key(
        warehouse, model.COUNTS, new_links, "new_id"
    )
    uncounted = new_links.join(existing_counts, LINK_KEY, "left_anti")
    affected = materialize(
        deduplicate_links(
            union_batches(
                uncounted, company_merge.affecting(links), news_merge.affecting(links)
            )
        )
    )
    lexicon = warehouse.read(LEXICON_TABLE)
    affected_inputs = Inputs(
        company_merge.named_by(affected),
        news_merge.named_by(affected),
        affected,
        lexicon,
    )
    tables = model.update_model(
        warehouse, count_links(affected_inputs, settings), settings
    )

    model.report_unusable_patterns(warehouse, company_merge.store(), settings)
    news_merge.store()
    intake.append_links(warehouse, incoming_links)
    applied_file_ids = parsed.filter(F.col("record_no") == 0).select("file_id")
    warehouse.upsert(APPLIED_FILES, applied_file_ids, ["file_id"])
    return tables


class _PendingMerge:
    """Incoming changes merged with the existing rows but not yet written to the target table."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        changes: DataFrame,
        key: str,
        version: list[str],
    ):
        self._warehouse = warehouse
        self._name = name
        self._key = key
        existing_rows = updates.read_rows_by_key(warehouse, name, changes, key)
        self._merged = materialize(merge_versions(existing_rows, changes, key, version))

    def affecting(self, links: DataFrame) -> DataFrame:
        """Return the links that reference an inserted or updated row."""
        return build_key_filter(
            self._merged.filter(F.col("outcome") != UNCHANGED), self._key
        )(links)

    def named_by(self, links: DataFrame) -> DataFrame:
        """Return the post-merge version of each row referenced by `links`."""
        referenced_keys = links.select(self._key).distinct()
        unmatched_keys = materialize(
            anti_join(referenced_keys, self._merged, self._key)
        )
        existing_rows = updates.read_rows_by_key(
            self._warehouse, self._name, unmatched_keys, self._key
        )
        merged_rows = build_key_filter(links, self._key)(self._merged)
        return existing_rows.select(self._merged.columns).unionByName(merged_rows)

    def store(self) -> DataFrame:
        """Upsert the changes and return the updated table."""
        return updates.upsert_merged(
            self._warehouse, self._name, self._merged, self._key
        )
