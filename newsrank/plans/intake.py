"""Ingestion jobs for delivered files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.operators.skew import anti_join, lookup_join
from newsrank.plans.model import publish_counts, rebuild_model
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources import deliveries, lexicons
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
REJECTED_LEXICONS = "rejected_lexicons"
LINK_TABLE = "links"
LINK_LEDGER = "link_ledger"


@dataclass(frozen=True)
class DeliveryFolders:
    """Input folders for each kind of CSV file and for the JSON lexicon revisions."""

    companies: str
    news: str
    links: str
    lexicon: str


def quarantine_rejected(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Materialize parsed deliveries and write rejected records to the quarantine table.

    Reloading a file replaces its quarantine entries; entries from other files are preserved.
    """
    parsed = materialize(parsed)
    rejected = deliveries.get_rejected_records(parsed)
    if not warehouse.exists(QUARANTINE):
        warehouse.replace(QUARANTINE, rejected)
        return parsed
    files = parsed.filter(F.col("record_no") == 0)
    file_key = ["file_id", "kind"]
    existing = warehouse.read(QUARANTINE)
    if lookup_join(existing, files, file_key, "left_semi").isEmpty():
        warehouse.upsert(QUARANTINE, rejected, [*file_key, "record_no"])
    else:
        other_file_entries = lookup_join(existing, files, file_key, "left_anti")
        warehouse.replace(QUARANTINE, rejected.unionByName(other_file_entries))
    return parsed


def load_csv_folder(warehouse: Warehouse, folder: str, kind: str) -> DataFrame:
    """Load the accepted records from a folder of CSV files of one kind and quarantine the rest."""
    parsed = deliveries.parse_folders(warehouse.spark, {kind: folder})
    return deliveries.get_accepted_records(quarantine_rejected(warehouse, parsed), kind)


def load_lexicon_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load a folder of JSON lexicon revisions and record invalid ones in `REJECTED_LEXICONS`."""
    revisions = materialize(lexicons.read_files(warehouse.spark, folder))
    warehouse.replace(REJECTED_LEXICONS, lexicons.get_rejected_revisions(revisions))
    return revisions


def run_from_files(
    folders: DeliveryFolders, warehouse: Warehouse, settings: Settings
) -> dict[str, DataFrame]:
    """Run the recommender end to end, from delivered files to six tables and two CSV exports.

    Combines all files of each kind and uses the latest valid lexicon. Every output is overwritten,
    so the job is safe to rerun after an interruption. Returns the model tables by name.
    """
    folder_by_kind = {
        kind: getattr(folders, kind) for kind in deliveries.SCHEMA_BY_KIND
    }
    parsed = quarantine_rejected(
        warehouse, deliveries.parse_folders(warehouse.spark, folder_by_kind)
    )
    inputs = Inputs(
        companies=deliveries.get_accepted_records(parsed, "companies"),
        news=deliveries.get_accepted_records(parsed, "news"),
        links=deliveries.get_accepted_records(parsed, "links"),
        lexicon=lexicons.get_latest_lexicon(
            load_lexicon_folder(warehouse, folders.lexicon)
        ),
    )
    publish_counts(warehouse, inputs, settings)
    return rebuild_model(warehouse, settings)


def append_link_files(
    warehouse: Warehouse, initial: DataFrame, files: DataFrame
) -> DataFrame:
    """Append delivered link files to the link table, seeding it with `initial` on the first run.

    Each run adds one partition containing only files not yet ingested, so appends are idempotent.
    A partition left incomplete by an interrupted run is rewritten by the next run.
    """
    init_link_table(warehouse, initial)
    new_files = _filter_new_files(warehouse, files.filter(F.col("kind") == "links"))
    links = deliveries.get_accepted_records(
        quarantine_rejected(warehouse, deliveries.parse(new_files)), "links"
    )
    return append_links(warehouse, links)


def init_link_table(warehouse: Warehouse, initial: DataFrame) -> None:
    """Write the first partition of the link table if it does not exist."""
    if not warehouse.partitions(LINK_TABLE):
        null_file_id = F.lit(None).cast("bigint").alias("file_id")
        _append_batch(warehouse, initial.select(*LINK_KEY, null_file_id))


def append_links(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Append links from files not yet ingested and return the full link table."""
    new_links = _filter_new_files(warehouse, links)
    if not new_links.isEmpty():
        _append_batch(warehouse, new_links)
    return warehouse.read_partitions(LINK_TABLE).select(*LINK_KEY, "file_id")


def read_link_ledger(warehouse: Warehouse) -> DataFrame:
    """Return `(file_id, n_links, batch)` for each file with rows in the link table.

    Appends check only this ledger, so their cost does not grow with the number of stored links.
    """
    n_batches = len(warehouse.partitions(LINK_TABLE))
    return warehouse.read_partitions(LINK_LEDGER).filter(F.col("batch") < n_batches)


def _append_batch(warehouse: Warehouse, links: DataFrame) -> None:
    """Write a batch's ledger entries, then its links. Writing the links commits the entries."""
    batch_id = len(warehouse.partitions(LINK_TABLE))
    entries = (
        links.dropna(subset="file_id")
        .groupBy("file_id")
        .agg(F.count("*").alias("n_links"))
    )
    warehouse.write_partition(LINK_LEDGER, "batch", batch_id, entries)
    warehouse.write_partition(LINK_TABLE, "batch", batch_id, links)


def _filter_new_files(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return anti_join(df, read_link_ledger(warehouse), "file_id")
