"""Tests for the corpus queries on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from newsrank.llm import piece_encoding, queries, statements
from newsrank.llm.__main__ import main
from tests.support import assert_same_rows, get_sample_folder

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")

REFERENCE_SQL = {
    queries.url_verdicts: statements.URL_RULE_MATCHES_SQL,
    queries.warc_round_trip: statements.WARC_RECORDS_SQL,
    queries.embedding_groups: statements.EMBEDDING_GROUPS_SQL,
    queries.benchmark_contamination: statements.VERBATIM_CONTAMINATION_SQL,
    queries.best_documents: statements.TOP_DOCUMENTS_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.language_mixtures,
    queries.toxicity_scores,
    queries.piece_ids,
)


def run_queries_concurrently(spark, folder_by_query):
    """Collect query results as Arrow tables, running concurrently since small jobs mostly wait."""

    def run_query(query):
        return query(spark, folder_by_query[query]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(folder_by_query, pool.map(run_query, folder_by_query), strict=True)
        )


@pytest.fixture(scope="module")
def results(spark, sample):
    folders = dict.fromkeys([*REFERENCE_SQL, *QUERIES_WITHOUT_SQL], sample)
    return run_queries_concurrently(
        spark, folders | {queries.toxicity_scores: get_sample_folder("sf0.1")}
    )


def run_duckdb_query(folder, sql, result=None):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        if result is not None:
            conn.register("result", result)
        relation = conn.sql(sql)
        return relation.columns, relation.fetchall()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, sample, query):
    columns, expected = run_duckdb_query(sample, REFERENCE_SQL[query])
    actual = results[query].select(columns).to_pylist()
    assert_same_rows([tuple(row.values()) for row in actual], expected)


def test_embedding_groups_match_reference_sql_with_near_duplicates(
    spark, tmp_path, few_tasks
):
    # Synthetic clusters of six vectors: three with one label, two with another and one unlabeled.
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((40, 32)), 6, axis=0)
    vectors += 0.05 * rng.standard_normal(vectors.shape)
    columns = rng.permutation(240), vectors.tolist(), [1, 1, 1, 2, 2, None] * 40
    table = pa.table(list(columns), ["vec_id", "embedding", "label"])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as conn:
        expected = (
            conn.register("embeddings", table)
            .sql(statements.EMBEDDING_GROUPS_SQL)
            .fetchall()
        )
    assert sum(n_links for _, n_links, *_ in expected) == 320
    assert_same_rows(
        [*map(tuple, queries.embedding_groups(spark, tmp_path).collect())], expected
    )


def test_language_predictions_are_accurate_on_held_out_documents(results, sample):
    sql = """
        SELECT avg((lang = lang_pred)::INT)
        FROM result JOIN documents USING (doc_id) WHERE held_out"""
    assert (
        run_duckdb_query(sample, sql, results[queries.language_mixtures])[1][0][0]
        > 0.99
    )


def test_toxicity_predictions_are_accurate_and_calibrated_on_held_out_documents(
    results,
):
    sql = """
        SELECT avg(predicted) FILTER (toxic = 1), avg(toxic) FILTER (predicted = 1),
               avg(score - toxic)
        FROM result JOIN labels USING (doc_id) WHERE held_out"""
    scores = results[queries.toxicity_scores]
    _, [(recall, precision, bias)] = run_duckdb_query(
        get_sample_folder("sf0.1"), sql, scores
    )
    assert recall > 0.9 and precision > 0.9 and abs(bias) < 0.02


def test_token_ids_match_sentencepiece_for_every_document(results, sample):
    processor = SentencePieceProcessor(model_proto=piece_encoding.read_model())
    sql = "SELECT text, ids, lossless FROM documents LEFT JOIN result USING (doc_id)"
    for text, ids, lossless in run_duckdb_query(
        sample, sql, results[queries.piece_ids]
    )[1]:
        assert lossless and ids == processor.encode(text)


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    empty_results = run_queries_concurrently(
        spark, dict.fromkeys(queries.QUERIES, str(tmp_path))
    )
    assert [table.num_rows for table in empty_results.values()] == [0] * 13


def test_cli_saves_query_result(spark, sample, tmp_path):
    main(
        ["declared_licenses", "--tables", sample, "--save", str(tmp_path / "licenses")]
    )
    sql = """
        SELECT DISTINCT contains(text, 'MIT License'), 'MIT' IN licenses
        FROM documents LEFT JOIN result USING (doc_id) ORDER BY ALL"""
    _, actual = run_duckdb_query(sample, sql, pq.read_table(tmp_path / "licenses"))
    assert actual == [(False, False), (True, True)]
