"""News coverage volume and trends by client and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.config import CLIENT, SECTOR, Settings
from newsrank.functions.dates import article_date
from newsrank.operators.classification import is_relevant
from newsrank.operators.cleaning import deduplicate_companies
from newsrank.operators.counting import has_mention
from newsrank.operators.skew import lookup_join


def company_news_profile(
    classified: DataFrame, companies: DataFrame, settings: Settings
) -> DataFrame:
    """Count each company's links by relevance and category, with source count and latest date."""
    relevance = F.col("categoria_1")
    category = F.col("categoria_2_f")
    counts = {
        "n_links": F.count("*"),
        **{
            f"n_{label.lower()}": F.count_if(relevance == label)
            for label in (CLIENT, SECTOR)
        },
        **{
            f"n_{label.lower()}": F.count_if(category == label)
            for label in settings.categories
        },
        "n_sources": F.count_distinct(F.when(is_relevant(), F.col("fuente"))),
    }
    link_stats = classified.groupBy("nit").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(F.when(is_relevant(), article_date("news_final_date"))).alias(
            "latest_date"
        ),
    )
    company_ids = companies.select("nit").dropna().distinct()
    return company_ids.join(link_stats, "nit", "left").fillna(0, list(counts))


def get_company_subsectors(companies: DataFrame) -> DataFrame:
    """Return `nit` and `subsec` for the companies that have a subsector."""
    return (
        deduplicate_companies(companies)
        .filter(F.col("subsec") != "")
        .select("nit", "subsec")
    )


def sector_topic_trend(classified: DataFrame, companies: DataFrame) -> DataFrame:
    """Count distinct relevant articles per subsector and category, week over week."""
    day = article_date("news_final_date")
    links = classified.filter(is_relevant()).select(
        "nit", "new_id", F.col("categoria_2_f").alias("categoria"), day.alias("day")
    )
    weekly_counts = (
        lookup_join(links, get_company_subsectors(companies), "nit")
        .filter(F.col("day").isNotNull())
        .groupBy(
            "subsec",
            "categoria",
            F.date_sub("day", F.weekday("day")).alias("week_start"),
        )
        .agg(F.count_distinct("new_id").alias("n_articles"))
    )
    # These window partitions are small: one row per calendar week and per category, respectively.
    week_window = Window.partitionBy("subsec", "categoria").orderBy(
        F.unix_date("week_start")
    )
    previous_count = F.sum("n_articles").over(week_window.rangeBetween(-7, -7))
    total = F.sum("n_articles").over(Window.partitionBy("subsec", "week_start"))
    return weekly_counts.withColumns(
        {
            "n_previous": F.zeroifnull(previous_count),
            "topic_share": F.col("n_articles") / total,
        }
    )


def coverage_spikes(
    links: DataFrame, days: int = 14, min_articles: int = 3, factor: int = 3
) -> DataFrame:
    """Find dates when a client's coverage reaches `factor` times its mean over the prior `days`."""
    daily_counts = (
        links.filter(F.col("news_date").isNotNull() & has_mention("name"))
        .groupBy("nit", "news_date")
        .agg(F.count("*").alias("n_articles"))
    )
    # A client has at most one row per calendar day here, however many links it has.
    lookback_window = (
        Window.partitionBy("nit")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(-days, -1)
    )
    compared = daily_counts.withColumn(
        "n_before", F.zeroifnull(F.sum("n_articles").over(lookback_window))
    )
    n_articles = F.col("n_articles")
    return compared.filter(
        (n_articles >= min_articles) & (days * n_articles >= factor * F.col("n_before"))
    )
