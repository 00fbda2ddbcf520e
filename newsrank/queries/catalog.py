"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsrank.queries import (
    clients,
    learned,
    loading,
    model,
    reports,
    sites,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            model,
            loading,
            reports,
            topics,
            clients,
            sites,
            streams,
            learned,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
