"""Evaluation of the rules against human labels and ratings, and score distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.operators.classification import category_for_topic
from newsrank.operators.ranking import top_k_per_client
from newsrank.schemas import LINK_KEY
from newsrank.sources.scratch import materialize


def get_majority_labels(labels: DataFrame, settings: Settings) -> DataFrame:
    """Return each labelled article's most voted category, breaking ties alphabetically."""
    votes = labels.filter(F.col("categoria").isin(settings.categories))
    majority_label = F.mode("categoria", deterministic=True).alias("hand_label")
    return votes.groupBy("new_id").agg(majority_label)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each link's latest valid `useful` (0 or 1) and its `rated_at`; ties resolve to 1."""
    valid_ratings = ratings.filter(F.col("useful").isin(0, 1))
    latest = valid_ratings.groupBy(LINK_KEY).agg(
        F.max(F.struct("rated_at", "useful")).alias("latest")
    )
    return latest.select(*LINK_KEY, "latest.*")


def compute_rule_confusion_matrix(
    articles: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Count articles by analyst label and lexicon label, with shares per analyst label."""
    predictions = articles.select(
        "new_id", category_for_topic(F.col("categoria_2")).alias("rule_label")
    )
    confusion_counts = (
        predictions.join(get_majority_labels(labels, settings), "new_id")
        .groupBy("hand_label", "rule_label")
        .agg(F.count("*").alias("n_articles"))
    )
    label_total = F.sum("n_articles").over(Window.partitionBy("hand_label"))
    return confusion_counts.withColumn("label_share", F.col("n_articles") / label_total)


def ranking_quality(scored: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """Compute precision@k and NDCG@k for each client, ranking only its rated links."""
    link_scores = scored.select(*LINK_KEY, "score1", "peso_intra_categoria")
    rated = materialize(link_scores.join(get_latest_ratings(ratings), LINK_KEY))
    totals = rated.groupBy("nit").agg(
        F.count("*").alias("n_rated"), F.sum("useful").alias("n_useful")
    )
    top_by_client = top_k_per_client(rated, k).groupBy("nit")
    top_k_metrics = top_by_client.agg(
        F.avg("useful").alias(f"precision_at_{k}"),
        F.sum(F.col("useful") / F.log2(F.col("recomendacion") + 1)).alias("gain"),
    )
    ideal_dcg = sum(
        (F.col("n_useful") >= rank).cast("int") / math.log2(rank + 1)
        for rank in range(1, k + 1)
    )
    metrics = totals.join(top_k_metrics, "nit")
    return metrics.withColumn(f"ndcg_at_{k}", F.try_divide("gain", ideal_dcg)).drop(
        "gain"
    )


def compute_score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate score quantiles per category, using mergeable sketches with 0.01% rank error."""
    quantiles = F.percentile_approx(
        "score1", [percentile / 100 for percentile in percentiles], 10_000
    )
    per_category = (
        scored.filter(F.col("score1").isNotNull())
        .groupBy("categoria")
        .agg(F.count("*").alias("n_scores"), quantiles.alias("scores"))
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "scores")).alias(
        "pct", "score"
    )
    return per_category.select("categoria", "n_scores", exploded).select(
        "categoria", "pct", "n_scores", "score"
    )
