"""Score relevant links and rank them per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import CLIENT, OTHER, SECTOR, Settings
from newsrank.functions.columns import lookup_value
from newsrank.operators.ordering import with_row_number, with_running_total, top_k
from newsrank.operators.signals import with_signals
from newsrank.operators.skew import lookup_join, spread

_COPIES_PER_ROW = 1_000


def score(
    relevance: Column, category: Column, reliability: Column, recency: Column
) -> Column:
    """Compute a link's score. Keep the parentheses: floating-point rounding can swap two ranks."""
    return (relevance * category) + (reliability + recency)


def with_weights(signals: DataFrame, settings: Settings) -> DataFrame:
    """Add each link's relevance weight, category weight and percentile within its category."""
    level_weights = {
        CLIENT: float(settings.client_weight),
        SECTOR: float(settings.sector_weight),
    }
    topic_weights = {topic.label: float(topic.weight) for topic in settings.topics}
    percentiles = {topic.label: F.col(topic.percentile) for topic in settings.topics}
    category = F.col("categoria")
    return signals.withColumns(
        {
            "peso_participacion": lookup_value(F.col("participacion"), level_weights),
            "peso_categoria": lookup_value(
                category, {**topic_weights, OTHER: settings.other_weight}
            ),
            "peso_intra_categoria": lookup_value(category, {**percentiles, OTHER: 0.0}),
        }
    )


def score_components() -> dict[str, Column]:
    """Map each `score` parameter to its weight or signal column."""
    return {
        "relevance": F.col("peso_participacion"),
        "category": F.col("peso_categoria"),
        "reliability": F.col("rank_fiabilidad_fuente"),
        "recency": F.col("ind_reciente"),
    }


def with_scores(signals: DataFrame, settings: Settings) -> DataFrame:
    """Add the weights and `score1`, which is null for an undated article."""
    return with_weights(signals, settings).withColumn(
        "score1", score(**score_components())
    )


def ranking_order() -> list[Column]:
    """Return the sort order for a client's links: score, then percentile and article id on ties."""
    return [
        F.desc_nulls_last("score1"),
        F.desc("peso_intra_categoria"),
        F.asc("new_id"),
    ]


def with_ranks(scored: DataFrame) -> DataFrame:
    """Add `recomendacion`, the 1-based rank of each link for its client."""
    return with_row_number(scored, "nit", ranking_order(), "recomendacion")


def top_k_per_client(scored: DataFrame, k: int = 3, *scope: str) -> DataFrame:
    """Return each client's top `k` links in `with_ranks` order, without sorting the rest."""
    return top_k(scored, [*scope, "nit"], ranking_order(), k, "recomendacion")


def rank_links(signals: DataFrame, settings: Settings) -> DataFrame:
    """Build the ranked table by adding weights, score and rank to the signals table."""
    return with_ranks(with_scores(signals, settings))


def fanout_ranges(classified: DataFrame, settings: Settings) -> DataFrame:
    """Return each relevant link with the `first_rank` and `last_rank` it would span after fan-out.

    This reconciles with legacy outputs, which repeated a link once for every link of its article.
    Ranks are weighted by the number of copies, so the duplicate rows are never generated.
    """
    link_counts = classified.groupBy("new_id").agg(F.count("*").alias("_copies"))
    n_copies = F.col("_copies")
    signals = with_signals(
        lookup_join(classified, link_counts, "new_id"), settings, weight=n_copies
    )
    scored = with_scores(signals, settings)
    ranked = with_running_total(scored, "nit", ranking_order(), n_copies, "last_rank")
    return ranked.withColumn("first_rank", F.col("last_rank") - n_copies + 1).drop(
        "_copies"
    )


def rank_with_fanout(classified: DataFrame, settings: Settings) -> DataFrame:
    """Explode `fanout_ranges` to one row per rank. The output is quadratic in links per article."""
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    chunk_start = F.col("_start")
    chunk_starts = F.explode(F.sequence(first_rank, last_rank, F.lit(_COPIES_PER_ROW)))
    chunks = fanout_ranges(classified, settings).withColumn("_start", chunk_starts)
    ranks = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_ROW - 1, last_rank)
    )
    exploded = spread(chunks, "nit", "_start").withColumn(
        "recomendacion", F.explode(ranks)
    )
    return exploded.drop("first_rank", "last_rank", "_start")


def build_recommendation(ranked: DataFrame, settings: Settings) -> DataFrame:
    """Build the second deliverable: each client's relevant articles and their ranks."""
    return ranked.select(
        F.lit(settings.team).alias("nombre_equipo"),
        *("nit", "new_id", "participacion", "categoria", "recomendacion"),
    )
