"""Merge-on-read for tables stored as a base layer followed by delta layers.

Each layer is a folder of Parquet files with unique keys; delta layers are sorted by the table's
key. If a key appears in several layers, the newest layer holds the current row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.columns import union_batches
from newsrank.operators.skew import build_key_filter, split_by_key_bitmap

# A layer is compacted with the newer ones once their total size reaches this fraction of its own.
COMPACTION_SIZE_RATIO = 0.5
# Below this size, prefiltering the base layer costs more than shuffling all of it.
PREFILTER_THRESHOLD_BYTES = 1 << 20


def merge_layers(
    layers: Sequence[DataFrame], keys: Sequence[str], sifted: bool = False
) -> DataFrame:
    """Merge layers, given oldest first, into the latest row per key. Only key columns are reread.

    If `sifted` is set, the base is prefiltered: it is read twice so that only rows that may have
    been superseded are shuffled.
    """
    *older_layers, latest_layer = layers
    current_dfs = []
    for next_index, layer in enumerate(older_layers, 1):
        newer_df = union_batches(*layers[next_index:])
        if sifted and next_index == 1:
            layer, unchanged_df = split_by_key_bitmap(layer, newer_df, keys)
            current_dfs.append(unchanged_df)
        join_condition = [F.col(key).eqNullSafe(F.col("_new")[key]) for key in keys]
        current_dfs.append(
            layer.join(
                newer_df.select(F.struct(*keys).alias("_new")),
                join_condition,
                "left_anti",
            )
        )
    return union_batches(*current_dfs, latest_layer)


def build_merge_view_sql(folders: Sequence[str], keys: Sequence[str]) -> str:
    """Build view SQL equivalent to `merge_layers`, for reading the table through the catalog."""
    layers = [f"parquet.`{folder.replace('`', '``')}`" for folder in folders]
    join_condition = " AND ".join(f"old.{key} <=> newer.{key}" for key in keys)
    subqueries = []
    for next_index, layer in enumerate(layers[:-1], 1):
        newer_keys_sql = " UNION ALL ".join(
            f"SELECT {', '.join(keys)} FROM {name}" for name in layers[next_index:]
        )
        subqueries.append(
            f"SELECT * FROM {layer} AS old ANTI JOIN ({newer_keys_sql}) AS newer ON {join_condition}"
        )
    return " UNION ALL ".join([*subqueries, f"SELECT * FROM {layers[-1]}"])


def filter_layers_by_key(
    layers: Sequence[DataFrame], keys_df: DataFrame
) -> list[DataFrame]:
    """Filter each layer to the rows whose key appears in the single-column `keys_df`.

    Only the key column is scanned first, within the min/max range of the keys. The other columns
    are then read only from files that contain a match, so new keys need no full-row reads.
    """
    (key,) = keys_df.columns
    key_filter = build_key_filter(keys_df, key)
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    pruned_layers = [
        layer.filter(F.col(key).between(min_key, max_key)) for layer in layers
    ]
    file_name = F.col("_metadata.file_name")
    key_files_df = union_batches(
        *(layer.select(key, file_name.alias("_file")) for layer in pruned_layers)
    )
    # Safe to collect: the driver has already listed these file names to plan the scans.
    matched_files = key_filter(key_files_df).select("_file").distinct().collect()
    is_matched_file = file_name.isin([name for (name,) in matched_files])
    return [key_filter(layer.filter(is_matched_file)) for layer in pruned_layers]


def count_layers_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest layers that are still too large to compact with the newer ones.

    This keeps layer sizes decreasing geometrically, so the layer count and write amplification
    grow only logarithmically with table size.
    """
    compactable_indices = (
        index
        for index, size in enumerate(sizes)
        if sum(sizes[index + 1 :]) >= COMPACTION_SIZE_RATIO * size
    )
    return next(compactable_indices, len(sizes))
