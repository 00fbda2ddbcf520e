"""Job output storage: named Parquet tables, CSV exports, models and streaming checkpoints."""

from __future__ import annotations

import itertools
import json
import logging
import posixpath
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsrank.sources import files, layers
from newsrank.sources.scratch import materialize, generate_unique_path

_log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GENERATION_PREFIX = "_generation_"
_COMPLETION_MARKER = "_complete"


class Warehouse:
    """Single-writer store for tables under `root`, cataloged as `<database>.<name>`.

    A job can fail at any point, so a write is committed only once its marker file exists. Each
    write goes to a folder the current version does not use, so that version stays readable and can
    be an input to the next. Upserts are stored as delta layers (see `layers`). Partitioned tables
    are written one whole partition at a time, and each partition can be overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "newsrank"):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = _validate_identifier(database)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse in the cluster's shared folder."""
        return cls(
            spark,
            generate_unique_path(spark, "warehouse"),
            f"newsrank_{uuid.uuid4().hex}",
        )

    def path(self, subdir: str, name: str) -> str:
        """Return the folder path of a table, export, model or stream."""
        return f"{self.root}/{subdir}/{_validate_identifier(name)}"

    def catalog_name(self, name: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.database}.{_validate_identifier(name)}"

    def generation(self, name: str) -> int:
        """Return the number of committed writes to a table."""
        return self._live(name)[0]

    def exists(self, name: str) -> bool:
        """Return whether a table has at least one committed write."""
        return self.generation(name) > 0

    def read(self, name: str, key_filter_df: DataFrame | None = None) -> DataFrame:
        """Read the latest committed version of a table, regardless of which application wrote it.

        If given, `key_filter_df` holds values of one key column, and only matching rows are read.
        """
        keys, folders = self._layers(name)
        if not folders:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        layer_dfs = [self.spark.read.parquet(folder) for folder in folders]
        if key_filter_df is not None:
            return layers.merge_layers(
                layers.filter_layers_by_key(layer_dfs, key_filter_df), keys
            )
        is_large = (
            len(folders) > 1
            and files.size(self.spark, folders[0]) > layers.PREFILTER_THRESHOLD_BYTES
        )
        return layers.merge_layers(layer_dfs, keys, sifted=is_large)

    def replace(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Create or overwrite the table with `df` and return the stored rows.

        If `keys` is given, rows are sorted by key so that key lookups read only a few files.
        """
        return self._write(name, materialize(df) if keys else df, keys, below=[])

    def upsert(
        self, name: str, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert `updates_df`, replacing rows with matching keys and inserting the rest.

        Keys must be unique in `updates_df`. The updates are written as a new layer, merged with any
        layers due for compaction; other layers are untouched. `updates_df` is evaluated once, and
        the operation is idempotent.
        """
        _, folders = self._layers(name)
        if not folders:
            return self.replace(name, updates_df, keys)
        updates_df = materialize(
            self.spark.read.parquet(folders[-1]).limit(0).unionByName(updates_df)
        )
        n_retained = layers.count_layers_to_keep(
            [files.size(self.spark, folder) for folder in folders]
        )
        layers_to_compact = [
            self.spark.read.parquet(folder) for folder in folders[n_retained:]
        ]
        merged_df = layers.merge_layers([*layers_to_compact, updates_df], keys)
        return self._write(name, merged_df, keys, below=folders[:n_retained])

    def compact(self, name: str) -> DataFrame:
        """Merge all layers of a table into one. Useful before repeated full scans."""
        df, (keys, folders) = self.read(name), self._layers(name)
        return self._write(name, df, keys, below=[]) if len(folders) > 1 else df

    def analyze(self, name: str, columns: Sequence[str] | None = None) -> None:
        """Compute table size, row count and statistics for `columns` (all by default).

        The catalog may not outlive the application, so the results are also persisted in the
        table's `statistics` metadata.
        """
        columns_clause = (
            f"COLUMNS {', '.join(map(_validate_identifier, columns))}"
            if columns
            else "ALL COLUMNS"
        )
        self.spark.sql(
            f"ANALYZE TABLE {self.catalog_name(name)} COMPUTE STATISTICS FOR {columns_clause}"
        )
        state = self.spark._jsparkSession.sessionState()
        table = state.sqlParser().parseTableIdentifier(self.catalog_name(name))
        table_stats = state.catalog().getTableMetadata(table).stats().get()
        column_stats = {}
        for column in table_stats.colStats().keys().mkString(" ").split():
            stats_text = (
                table_stats.colStats().apply(column).toMap(column).mkString("\n")
            )
            column_stats[column] = dict(
                re.findall(r"(?m)^\w+\.(?!version)(\w+) -> (.*)$", stats_text)
            )
        sizes = {
            "n_rows": table_stats.rowCount().get(),
            "n_bytes": table_stats.sizeInBytes(),
        }
        totals = {metric: int(str(size)) for metric, size in sizes.items()}
        self.write_note(name, "statistics", totals | {"columns": column_stats})

    def write_note(self, name: str, metadata_key: str, value: object) -> None:
        """Attach a small JSON metadata value to a table, valid until the table is next written."""
        self._write_note(self._live(name)[1], metadata_key, value)

    def read_note(self, name: str, metadata_key: str) -> Any:
        """Return the metadata stored by `write_note`, or None."""
        generation, folder = self._live(name)
        content = (
            files.read_bytes(self.spark, _metadata_path(folder, metadata_key))
            if generation
            else b""
        )
        return json.loads(content) if content.endswith(b"\n") else None

    def write_partition(
        self, name: str, column: str, value: object, df: DataFrame
    ) -> None:
        """Write `df` as the partition `column=value`, overwriting only that partition."""
        folder = f"{self.path('tables', name)}/{column}={value}"
        df.drop(column).write.mode("overwrite").parquet(folder)
        files.touch(self.spark, f"{folder}/{_COMPLETION_MARKER}")
        _log.info("stored partition %s", folder)

    def partitions(self, name: str) -> list[str]:
        """List the folders of a table's committed partitions."""
        markers = files.glob(
            self.spark, f"{self.path('tables', name)}/*/{_COMPLETION_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]

    def read_partitions(self, name: str) -> DataFrame:
        """Read all committed partitions of a table, including the partition column."""
        folders = self.partitions(name)
        if not folders:
            raise FileNotFoundError(f"no partitions of {name} under {self.root}")
        return self.spark.read.option("basePath", self.path("tables", name)).parquet(
            *folders
        )

    def export_csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV files with headers, overwriting any previous export."""
        writer = df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="")
        writer.csv(self.path("exports", name))
        _log.info("exported %s", self.path("exports", name))

    def read_export(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV export. Empty strings and nulls are indistinguishable; both read as null."""
        reader = self.spark.read.schema(schema).options(**_CSV_OPTIONS)
        return reader.csv(self.path("exports", name), multiLine=True, mode="FAILFAST")

    def _live(self, name: str) -> tuple[int, str]:
        """Return the generation number and folder of a table's latest committed write."""
        markers = files.glob(
            self.spark, f"{self.path('tables', name)}/*/{_GENERATION_PREFIX}*"
        )
        commits = (
            (int(marker.rpartition("_")[2]), posixpath.dirname(marker))
            for marker in markers
        )
        return max(commits, default=(0, ""))

    def _layers(self, name: str) -> tuple[list[str], list[str]]:
        """Return a table's key columns and its layer folders, oldest first."""
        generation, latest_folder = self._live(name)
        metadata = self.read_note(name, "layers") or {"keys": [], "below": []}
        older_folders = [
            f"{self.path('tables', name)}/{folder}" for folder in metadata["below"]
        ]
        return metadata["keys"], [*older_folders, latest_folder] if generation else []

    def _write(
        self, name: str, df: DataFrame, keys: Sequence[str], below: Sequence[str]
    ) -> DataFrame:
        """Write `df` to an unused folder and commit it as a new layer on top of `below`."""
        _, active_folders = self._layers(name)
        candidate_folders = (
            f"{self.path('tables', name)}/layer_{index}" for index in itertools.count()
        )
        folder = next(
            candidate
            for candidate in candidate_folders
            if candidate not in active_folders
        )
        output_df = (
            df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
        )
        output_df.write.mode("overwrite").parquet(folder, compression="zstd")
        if keys:
            metadata = {
                "keys": list(keys),
                "below": list(map(posixpath.basename, below)),
            }
            self._write_note(folder, "layers", metadata)
        files.touch(
            self.spark, f"{folder}/{_GENERATION_PREFIX}{self.generation(name) + 1}"
        )
        _log.info("stored table %s in %s", name, folder)

        table = self._free_in_catalog(name)
        if not below:
            return self.spark.catalog.createTable(table, folder, "parquet", df.schema)
        self.spark.sql(
            f"CREATE VIEW {table} AS {layers.build_merge_view_sql([*below, folder], keys)}"
        )
        return self.read(name)

    def _write_note(self, folder: str, metadata_key: str, value: object) -> None:
        content = json.dumps(value).encode() + b"\n"
        files.write_bytes(self.spark, _metadata_path(folder, metadata_key), content)

    def _free_in_catalog(self, name: str) -> str:
        """Drop a table's catalog entry, keeping its files, and return its qualified name."""
        table = self.catalog_name(name)
        catalog = self.spark.catalog
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :root",
            {"root": self.root},
        )
        if catalog.tableExists(table):
            object_type = (
                "VIEW" if catalog.getTable(table).tableType == "VIEW" else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {table}")
        return table


def _metadata_path(folder: str, metadata_key: str) -> str:
    return f"{folder}/_{_validate_identifier(metadata_key)}.json"


def _validate_identifier(name: str) -> str:
    """Require a plain identifier, since names are interpolated into paths and SQL."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name
