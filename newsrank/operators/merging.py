"""Upsert versioned rows into a table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.operators.cleaning import dedup_order
from newsrank.operators.ordering import first_per_key
from newsrank.operators.skew import fits_broadcast
from newsrank.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def merge_versions(
    target: DataFrame, changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `target`, returning the latest row and its `outcome` for each key.

    The whole row with the highest version is kept, with ties broken by `dedup_order`, so the merge
    is idempotent and independent of batch order. Changes with a null key are ignored, and an
    unversioned target row is treated as older than any change. The result has the columns of
    `changes` plus `outcome`.

    If the changed keys are small enough to broadcast, unaffected rows are not shuffled.
    """
    value_cols = [
        name for name in changes.columns if name != key and name not in version_cols
    ]
    order_by = [*map(F.desc_nulls_last, version_cols), *dedup_order(value_cols)]
    latest = materialize(
        first_per_key(changes.filter(F.col(key).isNotNull()), [key], order_by)
    )
    missing_cols = {
        name: F.lit(None) for name in version_cols if name not in target.columns
    }
    target = target.withColumns(missing_cols).select(latest.columns)
    if not fits_broadcast(latest, key):
        return _resolve_conflicts(target, latest, key, value_cols, order_by)
    changed_keys = F.broadcast(latest.select(key))
    unmatched = target.join(changed_keys, key, "left_anti").withColumn(
        "outcome", F.lit(UNCHANGED)
    )
    matched = target.join(changed_keys, key, "left_semi")
    return _resolve_conflicts(matched, latest, key, value_cols, order_by).unionByName(
        unmatched
    )


def _resolve_conflicts(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Keep the first of each key's one or two rows by `order_by`, preferring the target on ties."""
    is_change = F.col("_is_change")
    payload = F.struct(*value_cols)
    candidates = changes.withColumn("_is_change", F.lit(True)).unionByName(
        target.withColumn("_is_change", F.lit(False))
    )
    window = Window.partitionBy(key).orderBy(*order_by, is_change)
    superseded_payload = F.lead(payload).over(window)
    outcome = (
        F.when(~is_change | payload.eqNullSafe(superseded_payload), UNCHANGED)
        .when(superseded_payload.isNull(), INSERTED)
        .otherwise(UPDATED)
    )
    ranked = candidates.withColumns(
        {"outcome": outcome, "_place": F.row_number().over(window)}
    )
    return ranked.filter(F.col("_place") == 1).drop("_place", "_is_change")
