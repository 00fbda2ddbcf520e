"""Test CSV and JSON ingestion with synthetic files, many of them deliberately malformed."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.plans import intake
from newsrank.sources import csv_records, deliveries, lexicons
from newsrank.sources.folders import read_text_files, extract_text_files
from tests.support import create_df, sort_rows, collect_sorted, session_settings


@pytest.fixture(params=["whole", "in blocks"])
def either_reader(request, spark, monkeypatch):
    if request.param == "whole":
        yield
    else:
        monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 5)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
            yield


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, either_reader):
    rng = random.Random(3)
    tokens = [
        "a",
        "ñ",
        "📈",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "nan",
    ]
    dialects = [("utf-8", csv.QUOTE_MINIMAL), ("utf-8-sig", csv.QUOTE_ALL)]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 6))) or None

    expected = []
    for file_id, (encoding, quoting) in enumerate(dialects):
        rows = [[generate_text() for _ in range(6)] for _ in range(50)]
        rows[7][5] = "una línea más larga que un bloque\n" * 30
        columns = rng.sample(schemas.NEWS.names, 6) + ["lote"]
        with open(
            tmp_path / f"{file_id}.csv", "w", encoding=encoding, newline=""
        ) as file:
            writer = csv.DictWriter(file, columns, quoting=quoting)
            writer.writeheader()
            writer.writerows(
                dict(zip(schemas.NEWS.names, row, strict=True)) for row in rows
            )
        expected += [
            (file_id, record_no, *row) for record_no, row in enumerate(rows, 1)
        ]
    parsed = deliveries.parse_folders(spark, {"news": str(tmp_path)})
    assert collect_sorted(
        deliveries.get_accepted_records(parsed, "news", "record_no")
    ) == sort_rows(expected)


def test_bad_files_and_records_are_quarantined_with_a_reason(
    warehouse, tmp_path, either_reader
):
    folder = tmp_path / "links"
    folder.mkdir()
    (folder / "1.csv").write_text(
        'new_id,nit\n\na,007\nb\nc,1,x\nd,-4\n"e"x,5\n f ,\r\n'
    )
    (folder / "2.csv").write_text("")
    (folder / "3.csv").write_text("new_id,NIT\na,1\n")
    (folder / "4.csv").write_text("nit,new_id")
    (folder / "notes.txt").write_text("not a delivery")

    links = intake.load_csv_folder(warehouse, str(folder), "links")
    assert collect_sorted(links) == [(1, 7, "a"), (1, None, " f ")]
    assert collect_sorted(warehouse.read(intake.QUARANTINE).drop("kind")) == [
        (1, 2, "too few fields", "b"),
        (1, 3, "too many fields", "c,1,x"),
        (1, 4, "bad tax id", "d,-4"),
        (1, 5, "broken quoting", '"e"x,5'),
        (2, 0, "empty file", None),
        (3, 0, "missing column nit", "new_id,NIT"),
    ]


def test_unbalanced_quotes_do_not_affect_other_records(spark, tmp_path, either_reader):
    valid_lines = "".join(f"{nit},n\n" for nit in range(40))
    text = f'nit,new_id\n1,TV de 55" barata\n{valid_lines}2,"open\n{valid_lines}3,"a\nb"\n4,"open\n{valid_lines}'
    (tmp_path / "1.csv").write_text(text)
    parsed = deliveries.parse_folders(spark, {"links": str(tmp_path)})
    assert collect_sorted(
        deliveries.get_accepted_records(parsed, "links").groupBy("new_id").count()
    ) == [
        ('TV de 55" barata', 1),
        ("a\nb", 1),
        ("n", 120),
    ]
    assert collect_sorted(deliveries.get_rejected_records(parsed).select("raw")) == [
        ('2,"open',),
        ('4,"open',),
    ]


@pytest.mark.parametrize("read_whole", [10**9, 5])
def test_quoted_field_can_span_any_number_of_lines(
    spark, tmp_path, monkeypatch, read_whole
):
    # On its own, each line of the body would parse as a valid article record.
    body = "a,b,c,d,e,f\n" * 250_000
    (tmp_path / "1.csv").write_text(
        f'{",".join(schemas.NEWS.names)}\nn1,,,,,"{body}"\nn2,,,,,x\n'
    )
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", read_whole)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400k"}):
        parsed = deliveries.parse_folders(spark, {"news": str(tmp_path)})
        articles = deliveries.get_accepted_records(parsed, "news").select(
            "new_id", "news_text_content"
        )
        assert collect_sorted(articles) == [("n1", body), ("n2", "x")]


def test_record_with_mid_field_closing_quote_is_quarantined(
    spark, tmp_path, either_reader
):
    malformed = ['1,"a"b"', '2,"a,b"c', '3,"a" ', '4,"""', '5,"']
    (tmp_path / "1.csv").write_text(
        "\n".join(["nit,new_id", '6,"a""b"', *malformed[:3], "7,x"])
    )
    for file_id, record in enumerate(malformed[3:], 2):
        (tmp_path / f"{file_id}.csv").write_text(f"nit,new_id\n{record}")
    parsed = deliveries.parse_folders(spark, {"links": str(tmp_path)})
    assert collect_sorted(deliveries.get_accepted_records(parsed, "links")) == [
        (1, 6, 'a"b'),
        (1, 7, "x"),
    ]
    rejected = collect_sorted(
        deliveries.get_rejected_records(parsed).select("reason", "raw")
    )
    assert rejected == [("broken quoting", record) for record in malformed]


def test_oversized_record_is_rejected_without_spurious_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 5)
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 1_000)
    (tmp_path / "1.csv").write_text('nit,new_id\n1,"a\n' + "2,b\n" * 500 + 'c"\n3,d\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        parsed = deliveries.parse_folders(spark, {"links": str(tmp_path)})
    assert collect_sorted(deliveries.get_accepted_records(parsed, "links")) == [
        (1, 3, "d")
    ]
    assert collect_sorted(deliveries.get_rejected_records(parsed)) == [
        (1, "links", 1, "record too long", '1,"a')
    ]


def records_by_scanning(text):
    """Split CSV text into records character by character, as a reference implementation."""

    def is_field_end(position):
        return text[position:] in ("", "\r") or text.startswith(
            (",", "\n", "\r\n"), position
        )

    def find_field_end(position):
        if text.startswith('"', position):
            cursor = position + 1
            while text.startswith('""', cursor) or (
                cursor < len(text) and text[cursor] != '"'
            ):
                cursor += 2 if text[cursor] == '"' else 1
            if cursor < len(text) and is_field_end(cursor + 1):
                return cursor + 1
        while not is_field_end(position):
            position += 1
        return position

    text, records, start = text.removeprefix("\ufeff"), [], 0
    while start < len(text):
        end = find_field_end(start)
        while text.startswith(",", end):
            end = find_field_end(end + 1)
        records += [text[start:end]] if end > start else []
        start = end + (2 if text.startswith("\r", end) else 1)
    return records


def test_malformed_csv_splitting_matches_reference_parser(spark):
    rng = random.Random(5)
    tokens = ["a", ",", '"', ',"', '",', '""', "\n", '"\n', "\r\n", "\r", "\ufeff"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 25))) for _ in range(5_000)]
    files = create_df(spark, [(text,) for text in texts], "text string")
    actual = files.select(csv_records.records("text")).collect()
    assert [records for (records,) in actual] == list(map(records_by_scanning, texts))


def test_block_and_whole_file_readers_agree_on_malformed_files(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    tokens = [
        "1",
        "1,",
        ",",
        '"',
        ',"',
        '""',
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\ufeff",
        "ñ",
    ]
    for file_id in range(40):
        header = rng.choice(["", "\ufeff", "\n"]) + "nit,new_id\n"
        text = header + "".join(rng.choices(tokens, k=70)) if file_id else "\n\r\n" * 9
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())

    def parse_links():
        return collect_sorted(deliveries.parse_folders(spark, {"links": str(tmp_path)}))

    whole_file_rows = parse_links()
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 5)
    for block_bytes in ("47", "1000"):
        block_conf = {"spark.sql.files.maxPartitionBytes": block_bytes}
        with session_settings(
            spark, block_conf | {"spark.sql.files.maxPartitionNum": "4"}
        ):
            assert parse_links() == whole_file_rows


def test_large_archived_file_is_validated_across_partitions(spark, as_if_large):
    files = create_df(
        spark, [(1, "links", None, "nit,new_id\n" + "1,n\n" * 500)], schemas.CSV_FILES
    )
    assert (
        deliveries.parse(files).select(F.spark_partition_id()).distinct().count() == 3
    )


def test_corrected_file_is_removed_from_quarantine(spark, warehouse):
    def load(*files):
        rows = [(file_id, "links", None, text) for file_id, text in files]
        intake.quarantine_rejected(
            warehouse, deliveries.parse(create_df(spark, rows, schemas.CSV_FILES))
        )
        return collect_sorted(warehouse.read(intake.QUARANTINE).select("file_id"))

    assert load((1, ""), (2, "nit")) == [(1,), (2,)]
    assert load((1, "nit,new_id")) == [(2,)]


def test_arbitrary_file_names_get_distinct_ids(spark, tmp_path):
    texts = {"enlaces 1.csv": "a", "007.csv": "b", "7.csv": "c", "sin nada.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    files = read_text_files(spark, str(tmp_path), "csv").collect()
    assert sorted(file.text for file in files) == ["", "a", "b", "c"]
    assert len({file.file_id for file in files}) == 4


def test_archived_files_are_restored_exactly(spark):
    archived = [(-1, ""), (0, "\ufeffa,b\r\n"), (2**40, "ñ\r")]
    folder = extract_text_files(
        create_df(spark, archived, "id bigint, body string"), "id", "body", "csv"
    )
    assert (
        collect_sorted(read_text_files(spark, folder, "csv").select("file_id", "text"))
        == archived
    )


def test_lexicon_load_preserves_order_and_rejects_invalid_files(warehouse, tmp_path):
    folder = tmp_path / "lexicon"
    folder.mkdir()
    payloads = [
        '{"z": ["b", "a", null, "", " \\u00f1\\"\\n"],\n "a": []}\n',
        *(
            '{"a": ["x", 1]}',
            '{"a": [["x"]]}',
            '{"a": null}',
            '{"a": "x"}',
            '[{"a": ["x"]}]',
        ),
        *('{"a": ["x"]', '{"a": ["x"]} {}', "{'a': ['x']}", '{"a": ["x",]}', ""),
    ]
    for revision, payload in enumerate(payloads):
        (folder / f"{revision}.json").write_text(payload)

    revisions = intake.load_lexicon_folder(warehouse, str(folder))
    topics = [(0, 0, "z", ["b", "a", None, "", ' ñ"\n']), (0, 1, "a", [])]
    assert collect_sorted(lexicons.parse_valid_revisions(revisions)) == topics
    reasons = dict(warehouse.read(intake.REJECTED_LEXICONS).collect())
    assert sorted(reasons) == list(range(1, len(payloads)))
    assert (reasons[1], reasons[6]) == (
        "not one object of term lists",
        "not valid JSON",
    )


def test_empty_json_object_is_accepted_as_latest_lexicon(spark):
    revisions = create_df(
        spark, [(1, '{"a": ["x"]}'), (2, " {} "), (3, "{")], schemas.LEXICON_FILES
    )
    assert collect_sorted(lexicons.get_latest_lexicon(revisions)) == []
    assert collect_sorted(
        lexicons.get_latest_lexicon(revisions.filter("revision <> 2"))
    ) == [("a", ["x"])]


def test_lexicon_file_without_revision_number_is_rejected(warehouse, tmp_path):
    folder = tmp_path / "lexicon"
    folder.mkdir()
    (folder / "7.json").write_text('{"a": ["new"]}')
    (folder / "old.json").write_text('{"a": ["old"]}')
    revisions = intake.load_lexicon_folder(warehouse, str(folder))
    assert collect_sorted(lexicons.get_latest_lexicon(revisions)) == [("a", ["new"])]
    rejected = collect_sorted(warehouse.read(intake.REJECTED_LEXICONS))
    assert rejected == [(None, "old.json has no revision number")]
