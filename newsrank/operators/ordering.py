"""Compute ranks and percentiles without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsrank.operators.skew import find_skewed_keys, lookup_join
from newsrank.sources.scratch import materialize

# Groups with more rows than this are sorted across multiple tasks.
SORTED_ROWS_PER_TASK = 200_000


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in column `name`.

    Spark limits each group to `k` rows before the shuffle (for `k` up to 1,000), so each task
    shuffles at most `k` rows for a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(name, row_number).filter(F.col(name) <= k)
    return top_rows.withColumn(name, F.col(name).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each non-null key as column `name`."""
    return with_running_total(df, key, order_by, F.lit(1), name)


def with_running_total(
    df: DataFrame, key: str, order_by: Sequence[Column], amount: Column, name: str
) -> DataFrame:
    """Add the running total of `amount` within each non-null key, including the current row."""
    running_total = F.sum(amount).over(
        _cumulative_window(Window.currentRow, [key], order_by)
    )
    skewed_keys = find_skewed_keys(df, key, SORTED_ROWS_PER_TASK)
    if skewed_keys is None:
        return df.withColumn(name, running_total)
    unskewed_totals = lookup_join(df, skewed_keys, key, "left_anti").withColumn(
        name, running_total
    )
    skewed_rows = lookup_join(df, skewed_keys, key, "left_semi")
    skewed_totals = _running_total_by_range(skewed_rows, key, order_by, amount, name)
    return unskewed_totals.unionByName(skewed_totals).select(*df.columns, name)


def _running_total_by_range(
    df: DataFrame, key: str, order_by: Sequence[Column], amount: Column, name: str
) -> DataFrame:
    """Compute running totals per range partition, offset by the totals of preceding partitions."""
    # Range bounds are sampled, so materialize the partition ids before two branches read them.
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_total = F.sum("_amount").over(
        _cumulative_window(-1, [key], [F.col("_range")])
    )
    # Only a key that spans a range boundary needs an offset: at most one row per partition.
    offsets = (
        partitioned.groupBy(key, "_range")
        .agg(F.sum(amount).alias("_amount"))
        .select(key, "_range", preceding_total.alias("_offset"))
        .filter(F.col("_offset").isNotNull())
    )
    local_total = F.sum(amount).over(
        _cumulative_window(Window.currentRow, [key, "_range"], order_by)
    )
    return (
        partitioned.join(F.broadcast(offsets), [key, "_range"], "left")
        .withColumn(name, F.zeroifnull("_offset") + local_total)
        .drop("_range", "_offset")
    )


def value_percentiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute the `percent_rank` of each distinct value within its group.

    Returns `(*group_cols, value_col, percentile)`, counting each input row `weight` times. Only the
    histogram is sorted. It stays small when the values are counts, because counts that sum to n
    have at most sqrt(2n) + 1 distinct values.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_rows")
    )
    n_below = F.sum("_rows").over(
        _cumulative_window(-1, group_cols, [F.col(value_col)])
    )
    n_total = F.sum("_rows").over(
        _cumulative_window(Window.unboundedFollowing, group_cols, [F.col(value_col)])
    )
    percentile = F.zeroifnull(F.try_divide(n_below, n_total - 1))
    return histogram.select(*group_cols, value_col, percentile.alias("percentile"))


def _cumulative_window(
    frame_end: int, keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
