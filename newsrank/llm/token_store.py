"""Store a corpus as a single stream of token ids in grammar-compressed, random-access files.

A store is a folder of `token_format` files plus a Parquet `manifest` table that lists them in
order. Only files in the manifest belong to the store, and Spark commits the manifest from
successful tasks only, so task failures and speculative execution are safe. Token ids are returned
as binary values of little-endian unsigned 32-bit integers, which a trainer can consume directly.
"""

from __future__ import annotations

import itertools
import operator
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.arrays import counts_to_offsets, portions
from newsrank.llm import re_pair, token_encoding
from newsrank.llm.token_format import TokenReader, TokenWriter
from newsrank.operators.batches import (
    PIECE_BYTES,
    Batches,
    Columns,
    map_batches,
    split_batches,
)
from newsrank.operators.ordering import with_running_total
from newsrank.operators.skew import lookup_join, spread
from newsrank.sources import files
from newsrank.sources.scratch import materialize

_SAMPLES_PER_PARTITION = 100
_WRITE_RESULT_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)


@dataclass(frozen=True)
class TokenStoreLayout:
    """The end-of-document token id, the shard size and the file rollover threshold in tokens."""

    end_id: int = 1
    shard_ids: int = re_pair.MAX_LENGTH
    file_ids: int = 128 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> DataFrame:
    """Eagerly tokenize `(doc_id, text)` rows into a new store and return its `open_tokens` result.

    `tokenizer` is the content of a tokenizer JSON file. Documents are sorted by ascending id, nulls
    last. Rows with duplicate ids are all written, ordered by a hash of their text. A null or empty
    text produces only the end-of-document token. A very long text is encoded in 1 MB chunks and may
    span any number of shards. Other columns are ignored, and empty input creates a store with no
    token files. Raises `FileExistsError` if the folder already contains a store.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.glob(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds tokens already")
    sorted_docs = _sort_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    write = partial(
        _write_partition, folder=folder, tokenizer=broadcast_tokenizer, layout=layout
    )
    file_stats = materialize(
        map_batches(sorted_docs, write, _WRITE_RESULT_SCHEMA).withColumn(
            "store", F.lit(0)
        )
    )
    broadcast_tokenizer.destroy()

    manifest = with_running_total(
        file_stats, "store", ["part", "number"], F.col("n_tokens"), "stop"
    )
    start = (F.col("stop") - F.col("n_tokens")).alias("start")
    manifest.select("file", start, "n_tokens", "n_documents", "n_bytes").write.parquet(
        f"{folder}/manifest"
    )
    return open_tokens(spark, folder)


def open_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(path, start, n_tokens, n_documents, n_bytes)` for each file in a store.

    Paths are resolved against `folder`, so the store can be relocated.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select(
        F.concat(F.lit(f"{folder}/"), "file").alias("path"), "*"
    ).drop("file")


def list_documents(store: DataFrame) -> DataFrame:
    """Return each document's `(doc_id, start, n_tokens)` in the stream, without decoding tokens."""

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for reader, file_start in _iter_readers(batches):
            yield reader.doc_ids, file_start + reader.offsets[:-1], np.diff(
                reader.offsets
            )

    return map_batches(
        spread(store, "path"), read_partition, "doc_id long, start long, n_tokens long"
    )


def read_documents(store: DataFrame) -> DataFrame:
    """Return the `list_documents` columns plus `ids`, including the end-of-document token."""

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for reader, file_start in _iter_readers(batches):
            offsets = reader.offsets
            lengths = np.diff(reader.offsets)
            for doc_slice in portions(lengths, PIECE_BYTES):
                ids = reader.read(offsets[doc_slice.start], offsets[doc_slice.stop])
                span_columns = file_start + offsets[doc_slice], lengths[doc_slice]
                yield reader.doc_ids[doc_slice], *span_columns, _as_binary(
                    ids, lengths[doc_slice]
                )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(spread(store, "path"), read_partition, schema)


def read_spans(store: DataFrame, spans: DataFrame) -> DataFrame:
    """Read `(start, n_tokens, ids)` for each distinct `(start, n_tokens)` using random access.

    A span, such as a training sample, may cross document and file boundaries. Spans are clipped to
    the bounds of the stream, and those that contain no tokens are dropped.
    """
    # Bin positions by the average file size to turn the range join into an equi-join.
    bin_size = store.agg(F.ceil(F.avg("n_tokens"))).first()[0] or 1
    total_tokens = store.agg(F.sum("n_tokens")).scalar()

    def explode_bins(df: DataFrame, start: str, stop: str) -> DataFrame:
        bins = F.sequence(
            F.expr(f"{start} div {bin_size}"), F.expr(f"({stop} - 1) div {bin_size}")
        )
        return df.filter(F.col(start) < F.col(stop)).withColumn("bin", F.explode(bins))

    start = F.col("start")
    stop = F.col("start") + F.col("n_tokens")
    file_ranges = store.select("path", start.alias("first"), stop.alias("last"))
    requested = (
        spans.select(start.cast("long"), F.col("n_tokens").cast("long"))
        .dropna()
        .distinct()
    )
    requested = requested.withColumns(
        {"low": F.greatest(start, F.lit(0)), "high": F.least(stop, total_tokens)}
    )
    low = F.greatest("low", "first")
    high = F.least("high", "last")
    segments = (
        lookup_join(
            explode_bins(requested, "low", "high"),
            explode_bins(file_ranges, "first", "last"),
            "bin",
        )
        .withColumns({"low": low, "high": high})
        .filter(f"low < high AND low div {bin_size} = bin")
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    decoded = map_batches(
        segments, _read_span_segments, "start long, n_tokens long, low long, ids binary"
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("low", "ids")))["ids"]
    span_ids = F.aggregate(
        sorted_segments, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return decoded.groupBy("start", "n_tokens").agg(span_ids.alias("ids"))


def _sort_by_id(docs: DataFrame) -> DataFrame:
    """Sort documents by id across all shuffle partitions, breaking ties by a hash of the text.

    Spark's built-in range partitioning would read every text just to sample the ids. The sample
    only affects partition balance. A skewed id that spans several partitions is salted by the hash.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(_SAMPLES_PER_PARTITION * n_partitions / max(docs.count(), 1), 1.0)
    sample = docs.select("doc_id").sample(fraction, seed=0).toArrow()["doc_id"].sort()
    bounds = sample.take(
        np.arange(1, n_partitions if len(sample) else 0) * len(sample) // n_partitions
    )
    bounds_col = F.from_json(F.lit(str(bounds.drop_null().to_pylist())), "array<long>")
    steps = F.lit([1 << power for power in reversed(range(n_partitions.bit_length()))])

    def count_preceding_bounds(precedes: Callable[[Column, Column], Column]) -> Column:
        def binary_search_step(count: Column, step: Column) -> Column:
            should_advance = precedes(
                F.get(bounds_col, count + step - 1), F.col("doc_id")
            )
            return F.when(should_advance, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), binary_search_step)

    is_null_id = F.isnull("doc_id")
    text_hash = F.xxhash64("text")
    first = F.when(is_null_id, F.size(bounds_col)).otherwise(
        count_preceding_bounds(operator.lt)
    )
    last = F.when(is_null_id, len(bounds)).otherwise(
        count_preceding_bounds(operator.le)
    )
    partition_id = first + F.shiftright(
        (F.shiftright(text_hash, 32) + 2**31) * (last - first + 1), 32
    )
    partitioned = docs.repartitionById(n_partitions, partition_id.cast("int"))
    return partitioned.sortWithinPartitions(F.asc_nulls_last("doc_id"), text_hash)


def _write_partition(
    batches: Batches, folder: str, tokenizer: Broadcast[str], layout: TokenStoreLayout
) -> Iterator[Columns]:
    batch_iter = split_batches(batches, "text")
    partition_id = TaskContext.get().partitionId()
    for file_index, first_batch in enumerate(batch_iter):
        filename = f"part-{partition_id:05d}-{file_index:03d}-{uuid.uuid4().hex}.tokens"
        fs, path = files.resolve_arrow_path(f"{folder}/{filename}")
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path) as stream:
            writer = TokenWriter(stream, layout.shard_ids)
            for batch in itertools.chain([first_batch], batch_iter):
                _write_batch(writer, batch, tokenizer.value, layout.end_id)
                if writer.n_ids >= layout.file_ids:
                    break
            writer.finish()
            n_bytes = stream.tell()
        yield [partition_id], [file_index], [filename], [writer.n_documents], [
            writer.n_ids
        ], [n_bytes]


def _write_batch(
    writer: TokenWriter, docs: pa.RecordBatch, tokenizer: str, end_id: int
) -> None:
    lengths = np.ones(len(docs), np.int64)
    n_terminated = 0
    for counts, ids in token_encoding.encode(docs["text"], tokenizer):
        # The last document with tokens in this chunk may continue in the next chunk.
        last_doc = int(np.flatnonzero(counts).max(initial=n_terminated))
        writer.add_ids(np.insert(ids, np.cumsum(counts)[n_terminated:last_doc], end_id))
        lengths, n_terminated = lengths + counts, last_doc
    writer.add_ids(np.full(len(docs) - n_terminated, end_id, np.uint32))
    writer.add_documents(docs["doc_id"], lengths)


@contextmanager
def _opened(address: str) -> Iterator[TokenReader]:
    fs, path = files.resolve_arrow_path(address)
    with fs.open_input_file(path) as file:
        yield TokenReader(file)


def _iter_readers(batches: Batches) -> Iterator[tuple[TokenReader, int]]:
    for batch in batches:
        for row in batch.to_pylist():
            with _opened(row["path"]) as reader:
                yield reader, row["start"]


def _read_span_segments(batches: Batches) -> Iterator[Columns]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for path, file_segments in itertools.groupby(
        segments, lambda segment: segment["path"]
    ):
        with _opened(path) as reader:
            for segment in file_segments:
                ids = reader.read(
                    segment["low"] - segment["first"],
                    segment["high"] - segment["first"],
                )
                key_columns = (
                    [segment["start"]],
                    [segment["n_tokens"]],
                    [segment["low"]],
                )
                yield *key_columns, _as_binary(ids, [len(ids)])


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = (4 * counts_to_offsets(lengths)).astype(np.int32), ids.astype(
        "<u4", copy=False
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )
