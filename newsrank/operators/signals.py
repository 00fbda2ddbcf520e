"""Compute the signals used to score links: source reliability, recency and topic percentiles.

Each signal is relative to a population of links. Source volumes and the maximum age use all links,
including discarded ones. Topic percentiles use only relevant links.

The links are scanned once per signal, so pass a materialized table. `scope` lists columns that
group them into separate populations, such as backfill dates, and must have low cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.functions.dates import age_in_days, article_date, recency_score
from newsrank.operators.classification import is_relevant, with_public_labels
from newsrank.operators.ordering import value_percentiles
from newsrank.operators.skew import fits_broadcast, lookup_join
from newsrank.sources.scratch import materialize


def signal_input_columns(settings: Settings) -> list[str]:
    """Return the columns of the classified table needed to compute signals and scores."""
    return [
        *("nit", "new_id", "fuente", "news_final_date", "categoria_1", "categoria_2_f"),
        *(topic.intensity for topic in settings.topics),
    ]


def signal_table_columns(settings: Settings) -> list[str]:
    """Return the column names of the signals table, in order."""
    return [
        *("nit", "nombre", "new_id", "fuente", "news_url_absolute"),
        *("news_init_date", "news_final_date", "fecha_new", "news_title"),
        *(topic.percentile for topic in settings.topics),
        *(
            "participacion",
            "categoria",
            "cnt_noticias",
            "rank_fiabilidad_fuente",
            "ind_reciente",
        ),
    ]


def source_volume(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count links (not articles) per non-null source."""
    links_with_source = links.filter(F.col("fuente").isNotNull())
    return links_with_source.groupBy(*scope, "fuente").agg(
        F.count("*").alias("cnt_noticias")
    )


def source_reliability(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each source's volume and its percentile rank among all sources."""
    return reliability_from_volumes(source_volume(links, scope), scope)


def reliability_from_volumes(
    volumes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `source_reliability` from pre-aggregated source volumes."""
    # Safe to broadcast: one row per distinct volume, under 1.5 million even for a trillion links.
    percentiles = F.broadcast(value_percentiles(volumes, "cnt_noticias", scope))
    return volumes.join(percentiles, [*scope, "cnt_noticias"]).select(
        *scope,
        "fuente",
        "cnt_noticias",
        F.col("percentile").alias("rank_fiabilidad_fuente"),
    )


def with_source_reliability(
    links: DataFrame, sources: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join volume and reliability from `sources`. Unmatched links get null and 0, respectively."""
    joined = lookup_join(links, sources, [*scope, "fuente"], "left")
    return joined.withColumn(
        "rank_fiabilidad_fuente", F.zeroifnull("rank_fiabilidad_fuente")
    )


def with_recency(df: DataFrame, as_of: Column, scope: Sequence[str] = ()) -> DataFrame:
    """Add `dif_days` (age of `news_date`) and `ind_reciente` (recency relative to the max age)."""
    with_age = df.withColumn("dif_days", age_in_days("news_date", as_of))
    max_age_by_scope = with_age.groupBy(*scope).agg(F.max("dif_days").alias("dif_days"))
    max_age = _scoped_subquery(max_age_by_scope, scope, "dif_days")
    return with_age.withColumn(
        "ind_reciente", recency_score(F.col("dif_days"), max_age)
    )


def with_topic_percentiles(
    links: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add each link's intensity percentile for every topic, relative to `links`.

    All histograms are built in one pass and looked up as intensity-to-percentile maps, which avoids
    shuffling the links. Map size is bounded by the matches possible in the longest article.
    """
    intensities = topic_intensities(links, settings)
    return with_percentiles_among(links, intensities, settings, scope, weight)


def topic_intensities(links: DataFrame, settings: Settings) -> DataFrame:
    """Explode each link to one row per topic, with its index `_topic` and `_intensity`."""
    intensities = F.array(*(topic.intensity for topic in settings.topics))
    return links.select("*", F.posexplode(intensities).alias("_topic", "_intensity"))


def with_percentiles_among(
    links: DataFrame,
    intensities: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add topic percentiles relative to the `topic_intensities` of `links` or a superset."""
    percentile_maps = (
        value_percentiles(intensities, "_intensity", [*scope, "_topic"], weight)
        .groupBy(*scope, "_topic")
        .agg(_collect_map("_intensity", "percentile").alias("_table"))
        .groupBy(*scope)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_topic", "_table"))).alias(
                "_tables"
            )
        )
    )
    percentiles = {
        topic.percentile: F.col("_tables")[index][F.col(topic.intensity)]
        for index, topic in enumerate(settings.topics)
    }
    with_maps = links.withColumn(
        "_tables", _scoped_subquery(percentile_maps, scope, "_tables")
    )
    return with_maps.withColumns(percentiles).drop("_tables")


def with_signals(
    classified: DataFrame,
    settings: Settings,
    as_of_column: str | None = None,
    weight: Column | None = None,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Return the relevant links with all signals added and label columns renamed for output.

    If `as_of_column` is set, each of its dates defines a separate population, evaluated as of that
    date. Each link counts `weight` times in the topic percentiles. Pass `sources` to reuse a
    precomputed `source_reliability` for these links.
    """
    scope = [as_of_column] if as_of_column else []
    as_of = F.col(as_of_column) if as_of_column else F.lit(settings.as_of)
    sources = source_reliability(classified, scope) if sources is None else sources
    with_date = classified.withColumn("news_date", article_date("news_final_date"))
    return (
        with_recency(with_date, as_of, scope)
        .filter(is_relevant())
        .transform(with_topic_percentiles, settings, scope, weight)
        .transform(with_source_reliability, sources, scope)
        .transform(with_public_labels)
        .withColumn("fecha_new", F.col("news_date").cast("timestamp_ntz"))
    )


def link_signals(classified: DataFrame, settings: Settings) -> DataFrame:
    """Build the signals table, with one row per relevant link.

    Link rows are wide, so the sources are materialized first and broadcast if small enough.
    """
    sources = materialize(source_reliability(classified))
    if fits_broadcast(sources, "fuente"):
        sources = F.broadcast(sources)
    signals = with_signals(classified, settings, sources=sources)
    return signals.select(signal_table_columns(settings))


def _collect_map(key: Column | str, value: str) -> Column:
    """Aggregate a group into a map. Spark map lookups are linear scans, so small keys go first."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))


def _scoped_subquery(
    summary: DataFrame, scope: Sequence[str], value_col: str
) -> Column:
    """Look up `value_col` in a one-row-per-scope summary with a scalar subquery, not a join."""
    if not scope:
        return summary.select(value_col).scalar()
    value_by_scope = F.map_from_entries(
        F.collect_list(F.struct(F.struct(*scope), value_col))
    )
    return summary.agg(value_by_scope).scalar()[F.struct(*scope)]
