"""Streaming ingestion of delivered CSV files.

Valid records are appended to the table for the file's kind, invalid ones are quarantined, and the
file is recorded in the load log. The log is written last, so any file it lists is fully ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank.sources import deliveries, folders
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse
from newsrank.streaming.runner import BATCH_COLUMN, start

LOAD_LOG = "load_log"
INGEST_QUARANTINE = "ingest_quarantine"

# Cap the files per micro-batch because their paths are collected to the driver.
_FILES_PER_BATCH = 5_000


def get_target_table(kind: str) -> str:
    """Return the name of the table that stores accepted records for a delivery kind."""
    return f"ingested_{kind}"


def ingest_deliveries(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of `schemas.CSV_FILES` rows, one row per incoming file."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(warehouse, deliveries.parse(batch_df), batch_id)

    return start(files_df, process_batch, warehouse, LOAD_LOG, interval)


def ingest_folder(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest `*.csv` files of any size as they are moved into `<folder>/<kind>/`."""
    kind = F.split_part("path", F.lit("/"), F.lit(-2))

    def find_unlogged_empty_files(batch_id: int) -> DataFrame:
        """Find unlogged zero-byte files, which trigger a micro-batch but add no rows to it."""
        empty_files_df = folders.FileListing(
            warehouse.spark, f"{folder}/*", "csv"
        ).empty_files()
        empty_files_df = deliveries.as_deliveries(empty_files_df, kind)
        if not warehouse.partitions(LOAD_LOG):
            return empty_files_df
        logged_df = warehouse.read_partitions(LOAD_LOG).filter(
            F.col(BATCH_COLUMN) != batch_id
        )
        return empty_files_df.join(logged_df, ["file_id", "kind"], "left_anti")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths_by_kind = dict(
            batch_df.groupBy(kind).agg(F.collect_list("path")).collect()
        )
        parsed_df = deliveries.parse(find_unlogged_empty_files(batch_id))
        if paths_by_kind:
            parsed_df = parsed_df.unionByName(
                deliveries.parse_folders(warehouse.spark, paths_by_kind)
            )
        _write_batch(warehouse, parsed_df, batch_id)

    paths_df = folders.stream_file_paths(
        warehouse.spark, f"{folder}/*", "csv", _FILES_PER_BATCH
    )
    return start(paths_df, process_batch, warehouse, LOAD_LOG, interval)


def _write_batch(warehouse: Warehouse, parsed_df: DataFrame, batch_id: int) -> None:
    parsed_df = materialize(parsed_df)
    for kind in deliveries.SCHEMA_BY_KIND:
        accepted_df = deliveries.get_accepted_records(parsed_df, kind)
        warehouse.write_partition(
            get_target_table(kind), BATCH_COLUMN, batch_id, accepted_df
        )
    warehouse.write_partition(
        INGEST_QUARANTINE,
        BATCH_COLUMN,
        batch_id,
        deliveries.get_rejected_records(parsed_df),
    )
    warehouse.write_partition(
        LOAD_LOG, BATCH_COLUMN, batch_id, deliveries.load_log(parsed_df)
    )
