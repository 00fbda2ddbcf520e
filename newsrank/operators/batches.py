"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsrank.functions.arrays import portions
from newsrank.sources import files
from newsrank.sources.scratch import generate_unique_path

# This chunk size keeps a task's temporary arrays small enough to fit in the CPU cache.
PIECE_BYTES = 1 << 20
_ROW_BYTES = 512

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the application's current and future executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if sc not in _shipped_contexts and package_dir.is_dir():
            sc.addPyFile(_zip_package(spark, package_dir))
            _shipped_contexts.add(sc)


def _zip_package(spark: SparkSession, package_dir: Path) -> str:
    """Zip a package into the shared directory and return the path, which is deleted on exit."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{generate_unique_path(spark, 'package')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    fs, hadoop_path = files.resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return files.qualify_path(spark, path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield the columns of `schema` per output batch."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def with_computed_columns(
    df: DataFrame, input_col: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns of `schema` by applying `func` to chunks of `input_col`.

    Only the input column leaves the JVM. Existing columns with the same names are replaced.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(values[chunk]), arrow_schema)
            for chunk in _slice_by_size(values)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Use a generator because Spark would duplicate a plain projection in each downstream filter.
    output_cols = F.inline(
        F.array(F.arrow_udf(compute_columns, spark_schema)(input_col))
    )
    return df.drop(*spark_schema.names).select("*", output_cols)


def split_batches(
    batches: Batches, column: str, size: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `size` bytes or elements of a string or list column."""
    for batch in batches:
        for chunk in _slice_by_size(batch[column], size):
            yield batch[chunk]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def _slice_by_size(values: pa.Array, size: int = PIECE_BYTES) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return portions(
        length_func(values).fill_null(0).to_numpy() + np.int64(_ROW_BYTES), size
    )


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)
