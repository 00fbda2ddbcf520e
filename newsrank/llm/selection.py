"""Row selection helpers for sampling training data and filtering documents by operator results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.operators.skew import fits_broadcast, lookup_join
from newsrank.sources.scratch import materialize


def sample_by_hash(
    df: DataFrame, hash_col: Column, limit: int, n_rows: int
) -> DataFrame:
    """Sample up to `limit` of roughly `n_rows` rows, taking the smallest 64-bit `hash_col` values.

    Rows very unlikely to qualify are prefiltered, so each task need not send its top `limit` rows.
    """
    fraction = (2 * limit + 100) / max(n_rows, 1)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64).orderBy(hash_col).limit(limit)
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of all columns, to avoid later name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def exclude_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` appears in `excluded_docs`, using a null-safe anti join."""
    return _join_on_doc_id(
        docs, materialize(excluded_docs.select("doc_id")), "left_anti"
    ).select("row.*")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep each group's canonical row (`doc_id == component_id`) and all rows with a null id.

    If several rows share a canonical id, keep the one whose text sorts first.
    """
    duplicate_ids = materialize(
        groups.dropna(subset="doc_id")
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_docs = _join_on_doc_id(docs, duplicate_ids, "left_anti").select("row.*")
    if duplicate_ids.filter("leads").isEmpty():
        return unique_docs
    canonical_row = F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated_docs = (
        _join_on_doc_id(docs, duplicate_ids.filter("leads"), "left_semi")
        .groupBy("key")
        .agg(canonical_row)
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))


def _join_on_doc_id(
    docs: DataFrame, materialized_ids: DataFrame, how: str
) -> DataFrame:
    """Join on `doc_id` (null-safe), shuffling texts only if the ids are too large to broadcast."""
    join_key = F.array(F.col("doc_id").cast("long")).alias("key")
    ids = materialized_ids.select(join_key)
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return lookup_join(
        keyed_docs, F.broadcast(ids) if fits_broadcast(ids, "key") else ids, "key", how
    )
