"""Test WARC round trips of synthetic pages and reads of handcrafted or corrupted archives."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from newsrank.llm import warc
from tests.llm.corpus import TextGenerator, with_conflicting_columns
from tests.support import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2022, 8, 15, tzinfo=UTC)


def sha1(content):
    return hashlib.sha1(content).hexdigest()


def record(block, *headers):
    lines = ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    duplicate_text = "é" * 500
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n📈\0"
    texts = [
        duplicate_text,
        duplicate_text,
        "x" * 999,
        "x" * 999,
        None,
        "",
        warc_like_text,
        TextGenerator().text(60_000),
        duplicate_text,
    ]
    rows = [
        (n, f"http://a.example/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(texts)
    ]
    rows += [rows[7], (None, None, duplicate_text)]
    pages = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "size", "data"
    )
    folder = tmp_path / "my archives"
    records = warc.build_page_records(pages, CAPTURED_AT, chunk_bytes=777)
    archives_df = warc.write_archives(records, str(folder), file_bytes=600)
    assert sum(row.n_records for row in archives_df.collect()) == 10

    chunks = warc.read_archives(
        warc.list_archives(spark, str(folder)), chunk_bytes=4_096
    )
    summaries = {
        row.headers.get(warc.PAGE_ID): row
        for row in warc.summarize_records(chunks).collect()
    }
    payloads = {}
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.chunk_no):
        accumulated = payloads[chunk.record_id] + chunk.data if chunk.chunk_no else b""
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(accumulated),
            sha1(accumulated),
        )
        assert len(chunk.data) <= 4_096
        payloads[chunk.record_id] = accumulated
    for page_id, html in [
        *zip(map(str, range(9)), texts, strict=True),
        (None, duplicate_text),
    ]:
        row, content = summaries[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(content), sha1(content))
        assert row.verified
        if page_id in ("0", "1", None):
            assert (row.record_type, row.original_headers[warc.PAGE_ID]) == (
                "revisit",
                "8",
            )
            assert payloads[row.record_id] == b""
        else:
            assert (row.record_type, payloads[row.record_id]) == ("response", content)

    for file in folder.iterdir():
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert (
            first_member.startswith(b"WARC/1.1\r\n")
            and first_member.count(b"WARC-Date") == 1
        )


def test_reads_external_archives_and_reports_corruption(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"hola").digest()).decode()
    headers = [
        "warc-type: resource",
        "A: 1",
        "A: 2",
        " 3",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    valid_record = record(b"hola", *headers)
    archives = {
        "plain.warc": valid_record + b"\r\n" + valid_record.replace(b"hola", b"hole"),
        "cut.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:-30],
        "short.warc": valid_record + valid_record[:-6],
        "junk.warc": b"not an archive",
        "empty.warc": b"",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    paths = create_df(
        spark, [(None,), *((str(tmp_path / name),) for name in archives)], "path string"
    )
    summaries = warc.summarize_records(warc.read_archives(paths)).collect()
    record_keys = ((row.archive.rpartition("/")[2], row.record_no) for row in summaries)
    statuses = ((row.verified, bool(row.problem)) for row in summaries)
    assert dict(zip(record_keys, statuses, strict=True)) == {
        ("plain.warc", 0): (True, False),
        ("plain.warc", 1): (False, False),
        ("cut.warc.gz", 0): (True, False),
        ("cut.warc.gz", 1): (None, True),
        ("short.warc", 0): (True, False),
        ("short.warc", 1): (None, True),
        ("junk.warc", 0): (None, True),
    }
    verified_records = {
        (row.record_type, row.headers["A"]) for row in summaries if row.verified
    }
    assert verified_records == {("resource", "1, 2 3")}


def read_valid_and_corrupt_records(path):
    rows = list(warc.stream_archive(str(path)))
    return [row[7] for row in rows if row[8]], [row[1] for row in rows if row[9]]


def with_false_length(member):
    return gzip.compress(gzip.decompress(member).replace(b"length: ", b"length: 1", 1))


@pytest.mark.parametrize("n_words", [30, 30_000])
@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[: len(member) // 2],
        lambda member: member[:60] + bytes(20) + member[80:],
        lambda member: member[:-8] + bytes(8),
        lambda member: b"??" + member[2:],
        lambda member: b"\x1f\x8b\x08" * 20_000,
        lambda member: gzip.compress(b"no record"),
        with_false_length,
    ],
    ids=[
        "cut",
        "overwritten",
        "checksum",
        "magic",
        "false starts",
        "foreign",
        "length",
    ],
)
def test_reader_recovers_after_corrupt_gzip_member(tmp_path, damage, n_words):
    payloads = [TextGenerator(seed).text(n_words).encode() for seed in range(7)]
    members = [gzip.compress(record(payload)) for payload in payloads]
    for index in (0, 3, 6):
        members[index] = damage(members[index])
    (path := tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    assert read_valid_and_corrupt_records(path) == (
        [sha1(payloads[n]) for n in (1, 2, 4, 5)],
        [0, 3, 6],
    )


@pytest.mark.parametrize("member_bytes", [7, 10_000])
def test_reads_padded_gzip_members_not_aligned_with_records(tmp_path, member_bytes):
    payloads = [TextGenerator(seed).text(20).encode() for seed in range(3)]
    content = b"\r\n".join(map(record, payloads))
    parts = (
        content[i : i + member_bytes] for i in range(0, len(content), member_bytes)
    )
    path = tmp_path / "recut.warc.gz"
    path.write_bytes(b"".join(gzip.compress(part) + bytes(3) for part in parts))
    assert read_valid_and_corrupt_records(path) == (list(map(sha1, payloads)), [])


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    payload = bytes(48 << 20)
    path = tmp_path / "huge.warc.gz"
    path.write_bytes(gzip.compress(record(payload), 1))
    tracemalloc.start()
    digests = [row[7] for row in warc.stream_archive(str(path))]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert digests[-1] == sha1(payload) and peak < 4 << 20


def test_write_rejects_record_with_missing_chunk(spark, tmp_path):
    records = warc.build_page_records(
        create_df(spark, [(1, "u", "abcdef")], PAGES_SCHEMA), CAPTURED_AT, chunk_bytes=2
    )
    with pytest.raises(PySparkException, match="not its Content-Length"):
        warc.write_archives(records.filter("chunk_no <> 2"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))
