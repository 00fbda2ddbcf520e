"""Read and write WARC 1.1 archives using a table of record chunks.

A record is never stored as a single value. It spans the chunk table rows that share its
`record_id`: chunk 0 holds the WARC `headers` and, in `data`, the HTTP header block if present;
chunks 1, 2, ... hold the payload. The reader and writer stream these rows, so a task holds only a
few chunks in memory regardless of record size. The reader also reports the cumulative payload
length and digest at each chunk.

Archives can be on any filesystem `pyarrow.fs` supports: a local mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.llm import gzip_members
from newsrank.operators.batches import (
    PIECE_BYTES,
    Batches,
    Columns,
    map_batches,
    split_batches,
)
from newsrank.operators.skew import lookup_join, spread
from newsrank.sources import files
from newsrank.sources.scratch import materialize

CHUNK_BYTES = 64 << 10
FILE_BYTES = 1 << 30

PAGE_ID = "WARC-Page-ID"

# Constants defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_RECORD_END = b"\r\n\r\n"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_HEAD_BYTES = 16 << 20

_CHUNK_SCHEMA = (
    "archive string, record_no long, record_id string, chunk_no int, headers map<string, string>,"
    " data binary, payload_bytes long, payload_digest string, is_last boolean, problem string"
)


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in an archive is malformed or truncated."""


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per `(page_id, url, html)`, using `html` as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the largest
    page id is stored as a response and the rest as revisits, with ties broken by record id. Null
    `html` becomes an empty payload, a null URL or id omits that header, and line breaks in URLs are
    percent-encoded. Rows identical in all three columns produce one record. Extra columns are
    ignored.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select(
        _deterministic_uuid("page_id", "url", F.xxhash64("html")).alias("record_id"),
        "page_id",
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias(
            "url"
        ),
        html.cast("binary").alias("payload"),
    )
    size = F.length("payload")
    metadata = materialize(
        records.withColumns({"size": size, "digest": F.sha1("payload")}).drop("payload")
    )
    canonical_record = F.max(F.struct("page_id", "record_id", "url"))
    originals = (
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(canonical_record.alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    header_chunks = lookup_join(metadata, originals, "digest", "left").select(
        "record_id",
        F.lit(0).alias("chunk_no"),
        _page_headers(captured_at).alias("headers"),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("data"),
    )
    starts = F.sequence(F.lit(1), size, F.lit(chunk_bytes))
    chunks = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    exploded = records.select(
        "record_id", F.posexplode(F.when(size > 0, chunks)).alias("n", "data")
    )
    payload_chunks = exploded.select(
        "record_id", (F.col("n") + 1).alias("chunk_no"), "data"
    )
    return header_chunks.unionByName(payload_chunks, allowMissingColumns=True)


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Eagerly write a chunk table to `.warc.gz` files and return `(path, n_records, n_bytes)`.

    Each record is a separate gzip member, and files roll over after `file_bytes`. Files are renamed
    into place only when complete, and a retried task overwrites its files with identical ones.
    Duplicate chunks are written once, and revisit payloads are omitted. The job fails if a record's
    size does not match its `Content-Length`. Empty input writes no files. Raises `FileExistsError`
    if `folder` already contains `part-*.warc.gz` files.
    """
    output_dir = files.qualify_path(chunks.sparkSession, folder)
    if files.glob(chunks.sparkSession, f"{output_dir}/part-*.warc.gz"):
        raise FileExistsError(f"{folder} holds archives already")
    partitioned = spread(
        chunks.select("record_id", "chunk_no", "headers", "data"), "record_id"
    )
    sorted_chunks = partitioned.sortWithinPartitions("record_id", "chunk_no")
    write = partial(_write_partition, folder=output_dir, file_bytes=file_bytes)
    return materialize(
        map_batches(sorted_chunks, write, "path string, n_records long, n_bytes long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc` and `.warc.gz` file under `folder`."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the compressed or uncompressed archives listed in the `path` column into a chunk table.

    Records are numbered from 0 within each `archive`. `payload_bytes` and `payload_digest` (hex
    SHA-1) are cumulative through the current chunk, so the `is_last` row covers the full payload.
    Values of repeated headers are joined with commas. Null paths are skipped.

    A corrupt or truncated record ends with a row that reports the error in `problem`. Reading
    resumes at the next gzip member that starts a record, and all skipped bytes count as that one
    corrupt record. In an uncompressed file, reading stops at the first corruption, because payload
    text could be mistaken for a record.
    """
    paths = spread(archives.select("path").dropna(), "path")
    return map_batches(
        paths, partial(_read_partition, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Aggregate the output of `read_archives` to one row per record and resolve revisits.

    `payload_bytes` and `payload_digest` are computed from the record itself or, for a revisit, from
    the referenced record, whose headers are in `original_headers`. Both are null if that record is
    missing or has a `problem`. `verified` is whether the computed digest matches the declared one.
    """
    payload_stats = F.when(
        F.col("is_last"), F.struct("payload_bytes", "payload_digest")
    )
    records = materialize(
        chunks.groupBy("archive", "record_no").agg(
            F.max("record_id").alias("record_id"),
            F.first("headers", ignorenulls=True).alias("headers"),
            F.max("chunk_no").alias("n_chunks"),
            F.max(payload_stats).alias("own"),
            F.max("problem").alias("problem"),
        )
    )
    is_revisit = get_header("headers", "WARC-Type").eqNullSafe("revisit")
    originals = (
        records.filter(~is_revisit & F.col("own").isNotNull())
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.min_by(
                F.struct("headers", "own"), F.struct("archive", "record_no")
            ).alias("found")
        )
    )
    refers_to = get_header("headers", "WARC-Refers-To")
    revisits = records.filter(is_revisit).withColumn("refers_to", refers_to)
    resolved = lookup_join(revisits, originals, "refers_to", "left").withColumns(
        {"own": F.col("found.own"), "original_headers": F.col("found.headers")}
    )
    declared_digest = F.substring_index(
        F.lower(get_header("headers", "WARC-Payload-Digest")), "sha1:", -1
    )
    computed_digest = F.col("own.payload_digest")
    return (
        records.filter(~is_revisit)
        .unionByName(resolved, allowMissingColumns=True)
        .select(
            "archive",
            "record_no",
            "record_id",
            get_header("headers", "WARC-Type").alias("record_type"),
            "headers",
            "original_headers",
            "n_chunks",
            "own.*",
            declared_digest.isin(computed_digest, _base32(computed_digest)).alias(
                "verified"
            ),
            "problem",
        )
    )


def get_header(headers_col: str, name: str) -> Column:
    """Look up a header in a map column by case-insensitive name."""
    matches = F.map_filter(headers_col, lambda key, _: F.lower(key) == name.lower())
    return F.coalesce(
        F.try_element_at(headers_col, F.lit(name)), F.get(F.map_values(matches), 0)
    )


def _base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 to Base32, as most crawlers use; 5 hex digits map to 4 characters."""
    groups = (
        F.conv(F.substring(hex_digest, start, 5), 16, 32) for start in range(1, 41, 5)
    )
    digits = F.concat(*(F.lpad(group, 4, "0") for group in groups))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "abcdefghijklmnopqrstuvwxyz234567"
    )


def _deterministic_uuid(*cols: Column | str) -> Column:
    """Build a name-based UUID so that record ids are stable across task retries."""
    digest = F.md5(F.to_json(F.struct(*cols)))
    groups = (
        F.substring(digest, *span)
        for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    return F.format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *groups)


def _page_headers(captured_at: datetime) -> Column:
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = F.col("original.record_id") != F.col("record_id")
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size").cast("long"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        PAGE_ID: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit(_HTTP_RESPONSE),
        "Content-Length": F.length(F.format_string(_HTTP_HEAD, "size")) + stored_bytes,
    }
    pairs = ((F.lit(name), value.cast("string")) for name, value in headers.items())
    return F.map_filter(
        F.create_map(*chain(*pairs)), lambda _, value: value.isNotNull()
    )


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a filesystem and path."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = uri.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def _write_partition(
    batches: Batches, folder: str, file_bytes: int
) -> Iterator[Columns]:
    rows = (
        row for batch in split_batches(batches, "data") for row in batch.to_pylist()
    )
    records = (chunks for _, chunks in groupby(rows, itemgetter("record_id")))
    for file_no, first_record in enumerate(records):
        filename = f"part-{TaskContext.get().partitionId():05d}-{file_no:04d}.warc.gz"
        fs, directory = _resolve_path(folder)
        fs.create_dir(directory)
        temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.open"
        n_records = 0
        with fs.open_output_stream(temp_path, None, buffer_size=PIECE_BYTES) as stream:
            for record in chain([first_record], records):
                _write_record(stream, record)
                n_records += 1
                if (n_bytes := stream.tell()) >= file_bytes:
                    break
        fs.move(temp_path, f"{directory}/{filename}")
        yield [f"{folder}/{filename}"], [n_records], [n_bytes]


def _write_record(stream: BinaryIO, rows: Iterable[dict]) -> None:
    chunks = (
        next(duplicates) for _, duplicates in groupby(rows, itemgetter("chunk_no"))
    )
    header_chunk = next(chunks)
    headers = dict(header_chunk["headers"] or ())
    lines = [_VERSION, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=gzip_members.FORMAT)
    bytes_written = 0
    stream.write(compressor.compress("\r\n".join(lines).encode()))
    for chunk in chain(
        [header_chunk],
        () if _get_header_value(headers, "WARC-Type") == "revisit" else chunks,
    ):
        stream.write(compressor.compress(data := chunk["data"] or b""))
        bytes_written += len(data)
    if _get_header_value(headers, "Content-Length") != str(bytes_written):
        raise ValueError(
            f"record {header_chunk['record_id']} has {bytes_written} bytes, not its Content-Length"
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def _get_header_value(headers: dict[str, str], name: str) -> str:
    matches = (value for key, value in headers.items() if key.lower() == name.lower())
    return headers.get(name) or next(matches, "")


def _read_partition(batches: Batches, chunk_bytes: int) -> Iterator[Columns]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    buffered_rows, buffered_bytes = [], 0
    for row in chain.from_iterable(stream_archive(path, chunk_bytes) for path in paths):
        buffered_rows.append(row)
        buffered_bytes += len(row[5]) + 1_024
        if buffered_bytes >= 4 * PIECE_BYTES:
            yield [*map(list, zip(*buffered_rows, strict=True))]
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield [*map(list, zip(*buffered_rows, strict=True))]


def stream_archive(uri: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Yield the chunk rows of a single archive, as described in `read_archives`."""
    fs, path = _resolve_path(uri)
    with io.BufferedReader(fs.open_input_file(path), PIECE_BYTES) as raw_file:
        gzip_reader = (
            gzip_members.GzipMemberReader(raw_file)
            if _is_compressed(raw_file, path)
            else None
        )
        stream = (
            io.BufferedReader(gzip_reader, CHUNK_BYTES) if gzip_reader else raw_file
        )
        for record_no in count():
            record_id, chunk_no, member_start = None, 0, None
            try:
                if gzip_reader:
                    while stream.peek(1)[:1].isspace():
                        stream.read(1)
                    # A wrong Content-Length can overrun into later members, which must be reread.
                    member_start = gzip_reader.start
                if (headers := _read_headers(stream)) is None:
                    return
                record_id = _get_header_value(headers, "WARC-Record-ID") or None
                for chunk in _read_block(stream, headers, chunk_bytes):
                    yield uri, record_no, record_id, chunk_no, headers, *chunk, None
                    headers, chunk_no = None, chunk_no + 1
            except (CorruptArchiveError, EOFError, zlib.error) as error:
                empty_fields = None, b"", None, None, False
                yield uri, record_no, record_id, chunk_no, *empty_fields, str(error)
                if gzip_reader is None:
                    return
                corrupt_offset = (
                    gzip_reader.start if member_start is None else member_start
                )
                gzip_members.seek_member(raw_file, corrupt_offset + 1, b"WARC/")
                gzip_reader = gzip_members.GzipMemberReader(raw_file)
                stream = io.BufferedReader(gzip_reader, CHUNK_BYTES)


def _is_compressed(raw_file: io.BufferedReader, path: str) -> bool:
    """Detect gzip from the magic bytes, falling back to the file extension if inconclusive."""
    prefix = raw_file.peek(8)
    is_gzip_by_extension = path.endswith(".gz") and not prefix.lstrip().startswith(
        b"WARC/"
    )
    return is_gzip_by_extension or prefix.startswith(gzip_members.MAGIC)


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block through the first blank line, up to `max_bytes`."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at the end of the archive."""
    while (header_block := _read_head(stream, _MAX_HEAD_BYTES)).isspace():
        pass
    if not header_block:
        return None
    if not (
        header_block.startswith(b"WARC/")
        and header_block.endswith((b"\n\r\n", b"\n\n"))
    ):
        raise CorruptArchiveError("no whole record header")
    headers: dict[str, str] = {}
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_block.decode(errors="replace"))
    for line in unfolded.split("\n")[1:-2]:
        name, _, value = line.partition(":")
        value = value.strip(" \t\r")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_block(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[tuple]:
    """Yield `(data, payload_bytes, payload_digest, is_last)` for the header and payload chunks."""
    if not re.fullmatch(
        r"[0-9]{1,18}", content_length := _get_header_value(headers, "Content-Length")
    ):
        raise CorruptArchiveError("no valid Content-Length")
    is_http = (
        _get_header_value(headers, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    data = (
        _read_head(stream, min(int(content_length), _MAX_HEAD_BYTES))
        if is_http
        else b""
    )
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    payload_size = int(content_length) - len(data)
    while bytes_read < payload_size:
        yield data, bytes_read, digest.hexdigest(), False
        if not (data := stream.read(min(chunk_bytes, payload_size - bytes_read))):
            raise CorruptArchiveError("the record is cut off")
        digest.update(data)
        bytes_read += len(data)
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptArchiveError("the record does not end after its Content-Length")
    yield data, bytes_read, digest.hexdigest(), True
