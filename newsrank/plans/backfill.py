"""Backfill the history of each client's top-ranked articles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.functions.dates import article_date
from newsrank.operators.ranking import top_k_per_client, with_scores
from newsrank.operators.signals import with_signals
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

HISTORY_TABLE = "recommendation_history"


def build_recommendation_history(
    classified: DataFrame, dates: Sequence[date], settings: Settings, k: int = 3
) -> DataFrame:
    """Return each client's top `k` links as of each date, computed in a single query plan.

    Results are point-in-time: each date uses only articles dated on or before it, including for
    source volumes, the maximum age and topic percentiles.
    """
    per_date = classified.withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
    eligible_links = per_date.filter(article_date("news_final_date") <= F.col("as_of"))
    scored = with_scores(
        with_signals(eligible_links, settings, as_of_column="as_of"), settings
    )
    return top_k_per_client(scored, k, "as_of").select(
        "as_of", "nit", "new_id", "categoria", "score1", "recomendacion"
    )


def backfill(
    warehouse: Warehouse,
    classified: DataFrame,
    dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Overwrite only the given dates with each client's top three; return the full history."""
    rankings = materialize(build_recommendation_history(classified, dates, settings))
    for day in sorted(set(dates)):
        warehouse.write_partition(
            HISTORY_TABLE, "as_of", day, rankings.filter(F.col("as_of") == day)
        )
    return warehouse.read_partitions(HISTORY_TABLE).select(rankings.columns)
