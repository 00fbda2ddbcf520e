"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsrank import Warehouse
from newsrank.analytics import names, network
from newsrank.operators import counting, ordering, skew, term_search
from newsrank.queries.sql import build_statement
from newsrank.sources import deliveries, files
from newsrank.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def get_sample_folder(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the shared session's runtime configuration."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def engine_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set SparkConf entries for local tasks. The keys must not already be set."""
    conf = spark.sparkContext._jsc.sc().conf()
    for key, value in settings.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            conf.remove(key)


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: disable broadcasts, split keys and files."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with (
        session_settings(spark, settings),
        mock.patch.object(counting, "SEARCHED_LINKS_PER_TASK", 8),
        mock.patch.object(counting, "LINKS_PER_BUNDLE", 5),
        mock.patch.object(ordering, "SORTED_ROWS_PER_TASK", 8),
        mock.patch.object(skew, "BROADCAST_BYTES", 1_500),
        mock.patch.object(deliveries, "WHOLE_FILE_BYTES", 600),
        mock.patch.object(names, "FILTER_SLOTS", 16),
        mock.patch.object(network, "LISTED_PARTNERS", 2),
    ):
        yield


@contextmanager
def lexicons_as_tables() -> Iterator[None]:
    """Force the large-lexicon code path on small lexicons and split texts into short chunks."""
    with (
        mock.patch.object(term_search, "COMPILED_CHARACTERS", -1),
        mock.patch.object(term_search, "WORDS_PER_STRETCH", 7),
    ):
        yield


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Simulate a crash after a table's files are written but before they are marked complete."""
    touch = files.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if f"/tables/{table}/" in path:
            raise Stopped(table)
        touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_fail):
        yield


@contextmanager
def stopping_once_at_each_write() -> Iterator[list[str]]:
    """Simulate one crash per output, before a table is committed or partway through an export.

    Retrying until the job succeeds exercises every write. Yields the outputs in failure order.
    """
    touch = files.touch
    export_csv = Warehouse.export_csv
    failed_outputs = []

    def fail_once(output_name: str) -> None:
        if output_name not in failed_outputs:
            failed_outputs.append(output_name)
            raise Stopped(output_name)

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        fail_once(path.rpartition("/tables/")[2].partition("/")[0])
        touch(spark, path)

    def export_or_fail(warehouse: Warehouse, name: str, df: DataFrame) -> None:
        export_csv(
            warehouse, name, df if f"{name}.csv" in failed_outputs else df.limit(1)
        )
        fail_once(f"{name}.csv")

    with (
        mock.patch.object(files, "touch", touch_or_fail),
        mock.patch.object(Warehouse, "export_csv", export_or_fail),
    ):
        yield failed_outputs


def get_data_file_sizes(warehouse: Warehouse, table: str) -> dict[Path, int]:
    """Return the size in bytes of each of a table's data files. Rewritten files get new names."""
    folder = Path(warehouse.path("tables", table).removeprefix("file:"))
    return {file: file.stat().st_size for file in folder.rglob("*.parquet")}


def bytes_written_ratio(before: dict[Path, int], after: dict[Path, int]) -> float:
    """Return bytes written between two `get_data_file_sizes` snapshots, divided by initial size."""
    return sum(size for file, size in after.items() if file not in before) / sum(
        before.values()
    )


@contextmanager
def moved_bytes(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count bytes `shuffled`, `spilled` and `written` by the block's jobs. Populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["shuffled"] += stage.shuffleWriteBytes()
        metrics["spilled"] += stage.diskBytesSpilled()
        metrics["written"] += stage.outputBytes()


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return (
        stdout.getvalue().rpartition("\n+- == Initial Plan ==")[0] or stdout.getvalue()
    )


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance for summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `folder`."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return conn


def run_reference_sql(folder: str, query_name: str, columns: str = "*") -> list[tuple]:
    """Run the named query's reference SQL against the tables in `folder` and return its rows."""
    with connect(folder) as conn:
        return conn.sql(
            f"SELECT {columns} FROM ({build_statement(query_name)})"
        ).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query."""
    with connect(folder) as conn:
        expected = conn.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(collect_sorted(df), expected.fetchall())
