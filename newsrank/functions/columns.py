"""Small helpers for adding, matching and validating columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new, expensive columns so that each is evaluated only once per row.

    Spark inlines a plain projection into every downstream filter that uses it, and may re-evaluate
    it for each join match. Wrapping the expressions in a generator prevents both.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def lookup_value(key: Column, mapping: Mapping[str, Column | float]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, batches)


def require_columns(rows: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ValueError if any required column is missing."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(f"table {table_name} lacks the columns {', '.join(missing)}")
