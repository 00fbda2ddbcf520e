"""Alternative top-k recommendation strategies and sensitivity analysis of the score components."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.analytics.coverage import get_company_subsectors
from newsrank.operators.ordering import first_per_key, top_k
from newsrank.operators.ranking import top_k_per_client, score, score_components
from newsrank.operators.skew import lookup_join
from newsrank.schemas import LINK_KEY
from newsrank.sources.scratch import materialize

# Each scenario overrides arguments of the score formula with constants.
SCENARIOS = {
    "no_source": {"reliability": 0.0},
    "no_recency": {"recency": 0.0},
    "flat_categories": {"category": 1.0},
}


def sector_fallback(scored: DataFrame, companies: DataFrame, k: int = 3) -> DataFrame:
    """Backfill clients that have fewer than `k` links with their subsector's top articles.

    A client with n links excludes at most n articles and needs k - n, so the top `k` of each
    subsector are always enough.
    """
    company_subsectors = get_company_subsectors(companies)
    links = materialize(
        lookup_join(scored.select(*LINK_KEY, "score1"), company_subsectors, "nit")
    )
    per_article = links.dropna().groupBy("subsec", "new_id")
    peer_scores = per_article.agg(F.max("score1").alias("peer_score"))
    order = [F.desc("peer_score"), F.asc("new_id")]
    top_articles = top_k(peer_scores, ["subsec"], order, k).drop("place")
    link_counts = company_subsectors.join(
        links.groupBy("nit").count(), "nit", "left"
    ).fillna(0, "count")
    candidates = lookup_join(
        link_counts.filter(F.col("count") < k), top_articles, "subsec"
    )
    backfill = top_k(candidates.join(links, LINK_KEY, "left_anti"), ["nit"], order, k)
    ranked = backfill.select(
        *LINK_KEY, "peer_score", (F.col("count") + F.col("place")).alias("place")
    )
    return ranked.filter(F.col("place") <= k)


def diverse_recommendations(ranked: DataFrame, k: int = 3) -> DataFrame:
    """Return each client's highest-ranked link in each of its top `k` categories."""
    links = ranked.select(*LINK_KEY, "categoria", "score1", "recomendacion")
    order = [F.asc("recomendacion")]
    return top_k(first_per_key(links, ["nit", "categoria"], order), ["nit"], order, k)


def weight_sensitivity(
    scored: DataFrame,
    scenarios: Mapping[str, Mapping[str, float]] = SCENARIOS,
    k: int = 3,
) -> DataFrame:
    """Return the top-`k` overlap with the baseline and the top article, per scenario and client."""
    variants = [F.struct(F.lit(None).alias("scenario"), "score1")]
    for name, overrides in scenarios.items():
        components = score_components() | {
            key: F.lit(value) for key, value in overrides.items()
        }
        variants.append(
            F.struct(F.lit(name).alias("scenario"), score(**components).alias("score1"))
        )
    rescored = scored.select(
        *LINK_KEY, "peso_intra_categoria", F.inline(F.array(*variants))
    )
    top_links = materialize(top_k_per_client(rescored, k, "scenario"))
    is_baseline = F.col("scenario").isNull()
    baseline = top_links.filter(is_baseline).select(
        *LINK_KEY, F.lit(True).alias("kept")
    )
    compared = top_links.filter(~is_baseline).join(baseline, LINK_KEY, "left")
    return compared.groupBy("scenario", "nit").agg(
        F.count("*").alias("n_top"),
        F.count("kept").alias("n_kept"),
        F.min_by("new_id", "recomendacion").alias("first_new_id"),
    )
