"""Source site coverage and quality metrics beyond article volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions import urls
from newsrank.operators.classification import is_relevant
from newsrank.operators.counting import has_mention
from newsrank.operators.graphs import iterate, propagate
from newsrank.operators.skew import lookup_join
from newsrank.sources.scratch import materialize

# 2**13 buckets per HyperLogLog sketch give a standard error of about 1.2%.
_SKETCH_BITS = 13


def flag_foreign_sources(
    articles: DataFrame, links: DataFrame, home_tld: str
) -> DataFrame:
    """Count articles and relevant links per host, and flag hosts whose TLD is not `home_tld`."""
    article_counts = articles.groupBy("fuente").agg(F.count("*").alias("n_articles"))
    link_counts = links.groupBy("fuente").agg(
        F.count_if(is_relevant()).alias("n_relevant")
    )
    extension = urls.extension("host")
    return (
        article_counts.unionByName(link_counts, allowMissingColumns=True)
        .filter(F.col("fuente").isNotNull())
        .groupBy(urls.host("fuente").alias("host"))
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_articles", "n_relevant")
            )
        )
        .select(
            "host",
            extension.alias("extension"),
            (extension != home_tld).alias("is_foreign"),
            "n_articles",
            "n_relevant",
        )
    )


def compute_section_topics(articles: DataFrame) -> DataFrame:
    """Return each article in a site section with the section's most common topic and its share."""
    section = urls.section("news_url_absolute").alias("section")
    article_sections = materialize(
        articles.select("new_id", section, "categoria_2").dropna()
    )
    topic_counts = article_sections.groupBy("section", "categoria_2").count()
    top_topics = topic_counts.groupBy("section").agg(
        F.min_by("categoria_2", F.struct(-F.col("count"), "categoria_2")).alias(
            "section_topic"
        ),
        (F.max("count") / F.sum("count")).alias("section_share"),
    )
    return lookup_join(article_sections, top_topics, "section").select(
        *article_sections.columns, "section_topic", "section_share"
    )


def compute_smoothed_relevance_rate(
    links: DataFrame, prior_links: int = 10
) -> DataFrame:
    """Compute each source's share of relevant links, smoothed towards the global rate.

    The prior adds `prior_links` pseudo-observations at the global rate to every source, so a
    source with only a few links cannot rank first by chance.
    """
    sources = materialize(
        links.filter(F.col("fuente").isNotNull())
        .groupBy("fuente")
        .agg(
            F.count("*").alias("n_links"), F.count_if(is_relevant()).alias("n_relevant")
        )
    )
    global_rate = sources.agg(F.sum("n_relevant") / F.sum("n_links")).scalar()
    rate = (F.col("n_relevant") + prior_links * global_rate) / (
        F.col("n_links") + prior_links
    )
    return sources.withColumn("relevance_rate", rate)


def estimate_source_reach(links: DataFrame) -> DataFrame:
    """Count relevant, dated links and estimate their distinct clients per source and month.

    The 'all' period merges a source's monthly HLL sketches, so the links are scanned only once.
    """
    monthly = (
        links.dropna(subset=["fuente", "news_date"])
        .filter(is_relevant())
        .groupBy("fuente", F.date_format("news_date", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("n_links"),
            F.hll_sketch_agg("nit", _SKETCH_BITS).alias("clients"),
        )
    )
    periods = monthly.withColumn("period", F.explode(F.array("month", F.lit("all"))))
    return periods.groupBy("fuente", "period").agg(
        F.sum("n_links").alias("n_links"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"),
    )


def source_authority(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Score sources with Kleinberg's HITS on the bipartite graph of sources and companies.

    An edge connects a source to each company it mentions by name. `authority` sums to 1.
    """
    name_mentions = links.filter(F.col("fuente").isNotNull() & has_mention("name"))
    source_company_pairs = materialize(name_mentions.select("fuente", "nit").distinct())
    sources = source_company_pairs.groupBy("fuente").agg(
        F.count("*").alias("n_clients")
    )
    edges = source_company_pairs.withColumn("weight", F.lit(1.0))

    def update_scores(scores: DataFrame) -> DataFrame:
        return propagate(
            propagate(scores, edges, "fuente", "nit"), edges, "nit", "fuente"
        )

    # The updates are linear, so how often the scores are normalized does not affect the result.
    def normalize_scores(scores: DataFrame) -> DataFrame:
        return scores.withColumn(
            "value", F.col("value") / scores.agg(F.sum("value")).scalar()
        )

    initial_scores = sources.select("fuente", F.lit(1.0).alias("value"))
    scores = iterate(initial_scores, update_scores, iterations, normalize_scores)
    return sources.join(scores.withColumnRenamed("value", "authority"), "fuente")
