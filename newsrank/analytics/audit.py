"""Data quality checks for the raw inputs, and column profiling for stored tables."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from newsrank.functions.columns import union_batches
from newsrank.functions.text import is_blank
from newsrank.operators.cleaning import with_source_and_date
from newsrank.operators.skew import lookup_join
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources.warehouse import Warehouse

_PROFILE_SCHEMA = pa.schema(
    [
        ("column_name", pa.string()),
        ("data_type", pa.string()),
        ("n_rows", pa.int64()),
        ("n_nulls", pa.int64()),
        ("min_value", pa.int64()),
        ("max_value", pa.int64()),
        ("n_distinct", pa.int64()),
    ]
)


def input_audit(inputs: Inputs) -> DataFrame:
    """Run twelve independent checks and return the total and failed row counts for each."""
    return union_batches(
        _check_companies(inputs.companies),
        _check_news(inputs.news),
        _check_links(inputs),
    )


def _check_companies(companies: DataFrame) -> DataFrame:
    per_key = companies.groupBy("nit").agg(
        F.count("*").alias("n"), F.count_if(is_blank("nombre")).alias("no_name")
    )
    has_key = F.col("nit").isNotNull()
    return _summarize_checks(
        per_key,
        company_null_nit=F.when(~has_key, F.col("n")),
        company_repeated_nit=F.when(has_key, F.col("n") - 1),
        company_no_name=F.col("no_name"),
    )


def _check_news(news: DataFrame) -> DataFrame:
    per_key = (
        with_source_and_date(news)
        .groupBy("new_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("fuente").isNull()).alias("no_source"),
            F.count_if(F.col("news_date").isNull()).alias("bad_date"),
            F.count_if(is_blank("news_text_content")).alias("no_body"),
        )
    )
    has_key = F.col("new_id").isNotNull()
    return _summarize_checks(
        per_key,
        news_null_id=F.when(~has_key, F.col("n")),
        news_repeated_id=F.when(has_key, F.col("n") - 1),
        news_no_source=F.col("no_source"),
        news_bad_date=F.col("bad_date"),
        news_no_body=F.col("no_body"),
    )


def _check_links(inputs: Inputs) -> DataFrame:
    per_key = inputs.links.groupBy(LINK_KEY).agg(F.count("*").alias("n"))
    for table, key in ((inputs.companies, "nit"), (inputs.news, "new_id")):
        known_keys = (
            table.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        )
        per_key = lookup_join(per_key, known_keys, key, "left")
    has_nit = F.col("nit").isNotNull()
    has_id = F.col("new_id").isNotNull()
    return _summarize_checks(
        per_key,
        link_null_key=F.when(~(has_nit & has_id), F.col("n")),
        link_repeated=F.when(has_nit & has_id, F.col("n") - 1),
        link_unknown_company=F.when(has_nit & F.col("known_nit").isNull(), F.col("n")),
        link_unknown_article=F.when(
            has_id & F.col("known_new_id").isNull(), F.col("n")
        ),
    )


def _summarize_checks(per_key: DataFrame, **failure_counts: Column) -> DataFrame:
    """Aggregate per-key counts into one row per check. Column `n` is each key's raw row count."""
    counts = {"n_rows": F.col("n"), **failure_counts}
    totals = per_key.agg(
        *(F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    )
    checks = totals.unpivot("n_rows", list(failure_counts), "check_name", "n_failed")
    return checks.select("check_name", "n_rows", "n_failed")


def profile_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute statistics for all columns of a stored table and return one row per column.

    The table is scanned once and the statistics are persisted in the catalog. Row counts, null
    counts and the min/max of integer columns are exact; `n_distinct` is an estimate.
    """
    warehouse.analyze(name)
    spark = warehouse.spark
    table = warehouse.catalog_name(name)

    def describe(column: str = "") -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE EXTENDED {table} {column}").collect()
        return {row[0]: row[1] for row in rows if row[1] != "NULL"}

    n_rows = int(re.search(r"(\d+) rows", describe()["Statistics"]).group(1))
    profile = []
    for column in spark.table(table).schema:
        stats = describe(column.name)
        has_range = isinstance(column.dataType, IntegralType) and "min" in stats
        profile.append(
            {
                "column_name": column.name,
                "data_type": stats["data_type"],
                "n_rows": n_rows,
                "n_nulls": int(stats["num_nulls"]),
                "min_value": int(stats["min"]) if has_range else None,
                "max_value": int(stats["max"]) if has_range else None,
                "n_distinct": int(stats["distinct_count"]),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(profile, _PROFILE_SCHEMA))
