"""Skew-resistant joins for data dominated by one client, article, source or word."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.sources.scratch import materialize

# Broadcast threshold for a lookup table with a key and a few numeric columns.
BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

# Up to this many skewed keys are inlined in the plan; larger sets are materialized as a table.
_MAX_IN_LIST_KEYS = 1_000

# Maximum number of 64-bit rows in a bitmap filter, regardless of the number of keys.
_BITMAP_FILTER_ROWS = 1 << 19


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that Spark can broadcast a small side or otherwise split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
    shuffle, which is not true of a side just grouped by the same keys. Adding the hash of the keys
    as an extra join key forces a shuffle on both sides without changing the result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys).alias("_route")
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in `other_df`."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_anti")


def split_by_key_bitmap(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized `df` into rows that may match `other_df` and rows that cannot.

    Uses a broadcast bitmap of key hashes, so `df` is not shuffled. Null keys match each other.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(other_df.schema[key].dataType) for key in keys)
    )
    bucket = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_FILTER_ROWS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        other_df.groupBy(bucket.alias("_sieve")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (bucket == F.col("_sieve")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def build_key_filter(other_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a selective `semi_join` for large tables that avoids shuffling unmatched rows."""
    distinct_keys = other_df.select(key).distinct()
    if fits_broadcast(distinct_keys, key):
        return lambda df: lookup_join(df, F.broadcast(distinct_keys), key, "left_semi")
    return lambda df: lookup_join(
        split_by_key_bitmap(df, other_df, [key])[0], distinct_keys, key, "left_semi"
    )


def fits_broadcast(lookup_df: DataFrame, key: str) -> bool:
    """Check whether a materialized table's keys plus a few numeric columns fit in a broadcast."""
    return (
        lookup_df.agg(F.zeroifnull(F.sum(_estimate_row_bytes(key)))).first()[0]
        <= BROADCAST_BYTES
    )


def partial_broadcast_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    frequency_column: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `lookup_join` where a few hot keys, such as common words, dominate.

    If the materialized `lookup_df` is too large to broadcast in full, its hot keys are broadcast
    and only the long-tail rows are shuffled.
    """
    if fits_broadcast(lookup_df, key):
        return df.join(F.broadcast(lookup_df), key, how)
    hot_lookup = F.broadcast(select_hot_key_details(lookup_df, key, frequency_column))
    tail_joined = lookup_join(
        df.join(hot_lookup, key, "left_anti"), lookup_df, key, how
    )
    return df.join(hot_lookup, key).unionByName(tail_joined)


def select_hot_key_details(
    lookup_df: DataFrame, key: str, frequency_column: str
) -> DataFrame:
    """Return the hot-key rows of a materialized `lookup_df`, within the broadcast threshold."""
    # Each key gets a proportional share of the budget, so the selected rows cannot exceed it.
    share = F.col(frequency_column) / lookup_df.agg(F.sum(frequency_column)).scalar()
    return lookup_df.filter(_estimate_row_bytes(key) <= share * BROADCAST_BYTES)


def find_skewed_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame | None:
    """Return the keys with more than `rows_per_task` rows, or None if there are none.

    `n_slices` is each key's salt bucket count. A few per partition distribute any key evenly.
    """
    required_salts = F.ceil(F.count("*") / rows_per_task)
    max_salts = F.lit(4 * _shuffle_partitions(df))
    skewed_keys = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.least(required_salts, max_salts).alias("n_slices"))
        .filter(F.col("n_slices") > 1)
    )
    collected_keys = skewed_keys.limit(_MAX_IN_LIST_KEYS + 1).toArrow()
    if collected_keys.num_rows > _MAX_IN_LIST_KEYS:
        return materialize(skewed_keys)
    return (
        df.sparkSession.createDataFrame(collected_keys)
        if collected_keys.num_rows
        else None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    skewed_keys: DataFrame | None,
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join with `prepare(lookup_df)`, which has one wide row per key and is costly per match.

    The size of `df` does not reflect that cost, so AQE would not split the join. `skewed_keys` are
    therefore salted, and their lookup rows are prepared separately and replicated once per salt.
    All other lookup rows keep the partitioning from `prepare` and are never broadcast.
    """
    prepared = prepare(lookup_df).hint("merge")
    if skewed_keys is None:
        return df.join(prepared, key)
    unsalted_joined = lookup_join(df, skewed_keys, key, "left_anti").join(prepared, key)
    salted_rows = lookup_join(df, skewed_keys, key).select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), "n_slices").alias("_slice")
    )
    collected_keys = [
        value for (value,) in skewed_keys.select(key).take(_MAX_IN_LIST_KEYS + 1)
    ]
    # A short IN list is pushed down to the scan, which can then skip most of the lookup table.
    skewed_lookup = lookup_df.filter(F.col(key).isin(collected_keys))
    if len(collected_keys) > _MAX_IN_LIST_KEYS:
        skewed_lookup = lookup_join(lookup_df, skewed_keys, key, "left_semi")
    replicated = (
        prepare(skewed_lookup)
        .join(skewed_keys, key)
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
    )
    salted_joined = spread(salted_rows, key, "_slice").join(
        replicated.hint("merge"), [key, "_slice"]
    )
    return unsalted_joined.unionByName(salted_joined.drop("_slice", "n_slices"))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = 256
) -> DataFrame:
    """Run a many-to-many inner join where `right` has at least as many rows per key as `left`.

    Each key's cross product is split into tiles of about `tile_side` rows per side that go to
    different tasks, so no task holds a whole key or produces all of its matches.
    """
    tile_counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / tile_side).alias("_tiles")
    )
    # Rows are replicated to every tile they belong to, so drop unmatched keys first.
    matched_tile_counts = semi_join(tile_counts, left, key)

    def assign_tiles(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        replicated = lookup_join(df, matched_tile_counts, key).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), "_tiles").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias(
                replication_axis
            ),
        )
        return spread(replicated, key, "_x", "_y")

    joined = assign_tiles(left, "_x", "_y").join(
        assign_tiles(right, "_y", "_x").hint("merge"), [key, "_x", "_y"]
    )
    return joined.drop("_x", "_y")


def split_into_blocks(
    df: DataFrame, key: Column, size: Column, max_block_size: int
) -> list[DataFrame]:
    """Hash a materialized table by `key` into blocks of total `size` up to about `max_block_size`.

    The blocks can then be broadcast one at a time. Always returns at least one block.
    """
    n_blocks = max(
        math.ceil(df.agg(F.zeroifnull(F.sum(size))).first()[0] / max_block_size), 1
    )
    block_id = F.pmod(F.xxhash64(key), F.lit(n_blocks))
    return [df.filter(block_id == index) for index in range(n_blocks)]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small DataFrame across all shuffle partitions ahead of a fan-out.

    The explicit partition count prevents AQE from coalescing the partitions.
    """
    return df.repartition(_shuffle_partitions(df), *keys)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_bytes(key: str) -> Column:
    return F.octet_length(F.col(key).cast("string")) + _ROW_OVERHEAD_BYTES
