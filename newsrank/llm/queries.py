"""Predefined corpus queries, each applying one operator to the full tables in a data folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.llm import lexical_search, piece_encoding, token_store, warc
from newsrank.llm.decontamination import flag_contamination
from newsrank.llm.embedding_dedup import find_near_duplicate_vectors
from newsrank.llm.languages import fit_language_model, with_languages
from newsrank.llm.licenses import with_licenses
from newsrank.llm.line_templates import drop_template_lines
from newsrank.llm.simhash import find_near_duplicate_groups
from newsrank.llm.token_encoding import read_tokenizer
from newsrank.llm.toxicity import fit_toxicity, with_toxicity
from newsrank.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from newsrank.llm.vector_codes import fit_codebooks, with_codes
from newsrank.operators.skew import lookup_join
from newsrank.session import tune
from newsrank.sources.scratch import materialize, create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a data folder.

    The queries are entry points, so this applies the library's runtime defaults to the session.
    """
    return tune(spark).read.parquet(f"{folder}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to host trust."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's languages with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = with_languages(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), 4, radius=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing a benchmark item, reporting the matched item and its position."""
    docs, benchmark_items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark_items)


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each document's declared licences and the supporting sentences."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_licenses(docs).drop("text")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding is lossless."""
    docs = read_corpus_table(spark, folder, "documents")
    return piece_encoding.encode(docs, piece_encoding.read_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = _assign_fold(4) == 2
    return with_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each page as a WARC record, then read the records back and summarise them."""
    records = warc.build_page_records(
        read_corpus_table(spark, folder, "pages"), datetime.now(UTC)
    )
    archives = warc.write_archives(records, create_scratch_folder(spark))
    return warc.summarize_records(warc.read_archives(archives)).select(
        warc.get_header("headers", warc.PAGE_ID).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.get_header("original_headers", warc.PAGE_ID)
        .cast("long")
        .alias("refers_to"),
        "n_chunks",
        "verified",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vector's near-duplicate count and group within its label."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.93
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return drop_template_lines(docs)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the top 20 documents for each benchmark item by BM25 score."""
    docs, benchmark_items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(
        lexical_search.index_documents(docs), benchmark_items, k=20
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise each vector to an 8-byte code, reporting its error and its label's total error."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(embeddings, n_parts=8, n_entries=16, rounds=6, scale=4096)
    # Wrap the label in an array to make the join key null-safe.
    label_key = F.array("label").alias("label")
    encoded = materialize(
        with_codes(embeddings, codebooks).select("vec_id", label_key, "code", "error")
    )
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents as compressed token ids, then read them back and summarise each one."""
    docs = read_corpus_table(spark, folder, "documents")
    store = token_store.write_tokens(
        docs, create_scratch_folder(spark), read_tokenizer()
    )
    return (
        token_store.read_documents(store)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


QUERIES = (
    url_verdicts,
    language_mixtures,
    simhash_groups,
    benchmark_contamination,
    declared_licenses,
    piece_ids,
    toxicity_scores,
    warc_round_trip,
    embedding_groups,
    texts_without_boilerplate,
    best_documents,
    embedding_codes,
    token_round_trip,
)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
