"""Tests for the corpus pipeline on synthetic documents that specific stages should drop or keep."""

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from newsrank.llm import piece_encoding
from newsrank.sources.scratch import materialize
from tests.llm.corpus import TextGenerator, with_conflicting_columns
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def write_benchmark(spark, folder, items):
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator()
    benchmark_text = generator.text(30)
    duplicate_text = generator.text(200)
    near_duplicate_text = generator.text(2_000, "bb")
    clean_texts = {n: generator.text(80, ("aa", "bb")[n % 2]) for n in range(8)}
    rows = [
        *(
            (n, f"{text}\nkaki taku {n} mana", ("aa", "bb")[n % 2])
            for n, text in clean_texts.items()
        ),
        *((10, None, "aa"), (11, "", None), (12, "12 34", "bb")),
        *((n, duplicate_text, "aa") for n in range(20, 26)),
        *(
            (30, near_duplicate_text, "bb"),
            (30, near_duplicate_text, "bb"),
            (31, f"{near_duplicate_text} berung", None),
        ),
        (40, f"{generator.text(50)} {benchmark_text} {generator.text(50)}", "aa"),
        (None, generator.text(9_000), None),
    ]
    write_benchmark(spark, tmp_path, [(1, benchmark_text)])
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df = with_conflicting_columns(docs_df, "score", "n_dropped", "component_id")

    removed_ids = []
    input_dtypes = docs_df.dtypes
    ids = {row[0] for row in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        assert all(
            row.n_chars == len(row.text) and row.score == row.row == "extra"
            for row in output_rows
        )
        removed_ids.append(ids - (ids := {row.doc_id for row in output_rows}))
    assert removed_ids == [{10, 11, 12}, {21, 22, 23, 24, 25}, {31}, {40}]

    processor = SentencePieceProcessor(model_proto=piece_encoding.read_model())
    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).collect()
    expected = clean_texts | {
        0: rows[0][1],
        20: duplicate_text,
        30: near_duplicate_text,
        None: rows[-1][1],
    }
    assert len(tokenized_rows) == len(expected)
    assert {row.doc_id: processor.decode(row.ids) for row in tokenized_rows} == expected


def test_removes_quoted_passage_lines_and_whole_duplicate_documents(spark):
    generator = TextGenerator(1)
    passage, first_body, second_body = (generator.text(size) for size in (60, 100, 100))
    duplicate_text = f"{generator.text(80)}\n{generator.text(10)}"
    texts = [
        f"{first_body}\n{passage}",
        f"{second_body}\n{passage}",
        duplicate_text,
        duplicate_text,
    ]
    docs_df = create_df(
        spark, [(n, text, "aa") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, ""))
    assert [row.text for row in sorted(docs_df.collect())] == [
        texts[0],
        second_body,
        duplicate_text,
    ]


def test_boilerplate_and_near_duplicate_stages_remove_all_repeated_passages(spark):
    generator = TextGenerator(2)
    a, b, c, d, e, unique_line, long_line = map(
        generator.text, (100, 100, 100, 100, 400, 70, 900)
    )
    cases = [
        (f"{a}\n{b}", f"{a}\n{b}"),
        (f"{c}\n{d}\n{e}", f"{c}\n{d}\n{e}"),
        # Mostly quoted, but not a near duplicate of either source.
        (f"{a}\n{unique_line}\n{c}", unique_line),
        # A text that has a passage removed, followed by its exact and near duplicates.
        (f"{e}\n{long_line}", long_line),
        (f"{e}\n{long_line}", None),
        (f"{e}\n{long_line} kaki", None),
    ]
    docs_df = create_df(
        spark, [(n, text, "aa") for n, (text, _) in enumerate(cases)], DOCUMENTS_SCHEMA
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, ""))
    expected = [
        (n, expected_text, "aa")
        for n, (_, expected_text) in enumerate(cases)
        if expected_text
    ]
    assert sorted(docs_df.collect()) == expected


def test_keeps_all_texts_with_letters_when_no_language_labels_exist(spark):
    docs_df = create_df(
        spark, [(1, "kaki", None), (2, "12", None), (3, None, None)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "").collect() == [
        (1, "kaki", None)
    ]


def test_returns_empty_result_when_first_stage_drops_all_rows(spark, tmp_path):
    create_df(spark, [(1, "12 3", "aa")], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path, [(None, None)])
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "lossless"],
        0,
    )
