"""Clean and deduplicate companies, articles and links.

Deduplication keeps the first whole row per key, sorting by the other columns from left to right in
ascending order with nulls last. The result is therefore independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.functions import urls
from newsrank.functions.dates import article_date
from newsrank.functions.names import clean_name
from newsrank.operators.ordering import first_per_key
from newsrank.operators.skew import fits_broadcast
from newsrank.sources.scratch import materialize

TEXT_COLUMNS = ["news_title", "news_text_content"]


def dedup_order(columns: Iterable[str]) -> list[Column]:
    """Return the sort order that determines which duplicate is kept."""
    return [F.asc_nulls_last(name) for name in columns]


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row in `dedup_order` for each non-null key."""
    order_by = dedup_order(name for name in df.columns if name != key)
    return first_per_key(df.filter(F.col(key).isNotNull()), [key], order_by)


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """Return one raw row per tax id."""
    return deduplicate_by_key(companies.select(schemas.COMPANIES.names), "nit")


def deduplicate_articles(news: DataFrame) -> DataFrame:
    """Return one raw row per article id."""
    return deduplicate_by_key(news.select(schemas.NEWS.names), "new_id")


def deduplicate_stored_articles(news: DataFrame) -> DataFrame:
    """Deduplicate a materialized article table when the result need not be partitioned by id.

    Returns the same rows as `deduplicate_articles`. If the duplicate ids are small enough to
    broadcast, only their rows are shuffled.
    """
    news = news.select(schemas.NEWS.names).filter(F.col("new_id").isNotNull())
    duplicate_ids = materialize(
        news.groupBy("new_id").count().filter("count > 1").select("new_id")
    )
    if not fits_broadcast(duplicate_ids, "new_id"):
        return deduplicate_articles(news)
    duplicate_rows = news.join(F.broadcast(duplicate_ids), "new_id", "left_semi")
    unique_rows = news.join(F.broadcast(duplicate_ids), "new_id", "left_anti")
    return unique_rows.unionByName(deduplicate_articles(duplicate_rows))


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return distinct client-article pairs with non-null keys. Supports streaming input."""
    keys_not_null = F.col("nit").isNotNull() & F.col("new_id").isNotNull()
    return links.select(schemas.LINK_KEY).filter(keys_not_null).dropDuplicates()


def company_profiles(companies: DataFrame) -> DataFrame:
    """Return one row per tax id, with the company name cleaned for searching."""
    return deduplicate_companies(companies).withColumn("nombre", clean_name("nombre"))


def clean_articles(news: DataFrame, null_text: str = "") -> DataFrame:
    """Deduplicate articles, fill null text, and add the source site `fuente` and `news_date`."""
    return with_source_and_date(
        deduplicate_articles(news).fillna(null_text, TEXT_COLUMNS)
    )


def extract_article_metadata(news: DataFrame) -> DataFrame:
    """Return `new_id`, `fuente` and `news_date` as in `clean_articles`, without reading any text.

    Deduplication sorts by URL and dates before the text, so the text cannot affect these values.
    """
    metadata = news.select(schemas.NEWS.names).drop(*TEXT_COLUMNS)
    articles = with_source_and_date(deduplicate_by_key(metadata, "new_id"))
    return articles.select("new_id", "fuente", "news_date")


def with_source_and_date(news: DataFrame) -> DataFrame:
    """Add `fuente` and `news_date` to each row, using null for values that cannot be parsed."""
    return news.withColumns(
        {
            "fuente": urls.source("news_url_absolute"),
            "news_date": article_date("news_final_date"),
        }
    )
