"""Publish the count table, the five model tables and the two CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.functions.columns import union_batches, require_columns
from newsrank.operators.classification import build_categorization, classify
from newsrank.operators.counting import (
    count_links,
    count_table_columns,
    unusable_patterns,
)
from newsrank.operators.ranking import rank_links, build_recommendation
from newsrank.operators.signals import link_signals
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

COUNTS = "counts"
CLASSIFIED = "classified"
CATEGORIZATION = "categorization"
SIGNALS = "signals"
RANKED = "ranked"
RECOMMENDATION = "recommendation"

# With `names_as_patterns`: terms that fell back to literal matching, and the reason for each.
UNUSABLE_PATTERNS = "unusable_patterns"
# Recrawled versions counted by refreshes since the count table was published.
COUNTED_RECRAWLS = "counted_recrawls"
# The pre-refresh recommendation snapshot, and the metadata key identifying that refresh.
OLD_RANKING = "ranking_before_refresh"
REFRESH_NOTE = "refresh"
# Metadata key on the categorization for the counts and rules behind it and the classified table.
_LINEAGE_KEY = "origin"

# Join and filter columns of the model tables, which benefit from column statistics.
_ANALYZED_COLUMNS = {
    *("nit", "new_id", "fuente", "score1", "recomendacion"),
    *("categoria_1", "categoria_2", "categoria_2_f", "participacion", "categoria"),
}


def publish_counts(
    warehouse: Warehouse, inputs: Inputs, settings: Settings, table_name: str = COUNTS
) -> DataFrame:
    """Run the counting stage and write its table. No other stage reads article text."""
    counts = warehouse.replace(table_name, count_links(inputs, settings))
    report_unusable_patterns(warehouse, inputs.companies, settings)
    if table_name == COUNTS and warehouse.exists(COUNTED_RECRAWLS):
        warehouse.replace(COUNTED_RECRAWLS, warehouse.read(COUNTED_RECRAWLS).limit(0))
    if table_name == COUNTS and warehouse.exists(OLD_RANKING):
        warehouse.write_note(OLD_RANKING, REFRESH_NOTE, None)
    return counts


def report_unusable_patterns(
    warehouse: Warehouse, companies: DataFrame, settings: Settings
) -> None:
    """Record unusable patterns if `names_as_patterns` is set; the count table doesn't flag them."""
    if settings.names_as_patterns:
        warehouse.replace(UNUSABLE_PATTERNS, unusable_patterns(companies))


def publish(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a model table, compute its statistics and return the published table."""
    published = warehouse.replace(table_name, df)
    warehouse.analyze(
        table_name,
        [column for column in published.columns if column in _ANALYZED_COLUMNS],
    )
    return published


def publish_and_export(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    """Publish a model table and overwrite its CSV export."""
    published = publish(warehouse, table_name, df)
    warehouse.export_csv(table_name, published)
    return published


def rebuild_model(
    warehouse: Warehouse, settings: Settings, count_table: str = COUNTS
) -> dict[str, DataFrame]:
    """Rebuild the five model tables and both exports using only a stored count table.

    Run this after changing weights or `as_of`. Returns the published tables by name.
    """
    counts = warehouse.read(count_table)
    require_columns(counts, count_table_columns(settings), count_table)
    counts = counts.select(count_table_columns(settings))

    classified = publish(warehouse, CLASSIFIED, classify(counts, settings))
    categorized = publish_and_export(
        warehouse, CATEGORIZATION, build_categorization(classified, settings)
    )
    warehouse.write_note(
        CATEGORIZATION,
        _LINEAGE_KEY,
        _lineage_fingerprint(warehouse, settings, count_table),
    )
    return _publish_ranking_tables(warehouse, classified, categorized, settings)


def update_model(
    warehouse: Warehouse, updated_counts: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Upsert rows into the count table and update the model to match a full `rebuild_model`.

    A link's labels depend only on its own counts, so they are upserted too. Signals and ranks
    depend on all links and are overwritten. Stale labels derived from different counts or rules,
    for example after an interrupted run, trigger a full rebuild.
    """
    lineage_matches = warehouse.read_note(
        CATEGORIZATION, _LINEAGE_KEY
    ) == _lineage_fingerprint(warehouse, settings)
    updated_counts = materialize(updated_counts)
    warehouse.upsert(COUNTS, updated_counts, LINK_KEY)
    if not lineage_matches:
        return rebuild_model(warehouse, settings)
    classified_updates = classify(updated_counts, settings)
    classified = warehouse.upsert(CLASSIFIED, classified_updates, LINK_KEY)
    categorized = warehouse.upsert(
        CATEGORIZATION, build_categorization(classified_updates, settings), LINK_KEY
    )
    warehouse.export_csv(CATEGORIZATION, categorized)
    warehouse.write_note(
        CATEGORIZATION, _LINEAGE_KEY, _lineage_fingerprint(warehouse, settings)
    )
    return _publish_ranking_tables(warehouse, classified, categorized, settings)


def stage_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per stage table with its row, client, article and column counts."""
    summaries = [
        table.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_distinct("nit").alias("n_clients"),
            F.count_distinct("new_id").alias("n_articles"),
            F.lit(len(table.columns)).cast("bigint").alias("n_columns"),
        )
        for stage, table in tables.items()
    ]
    return union_batches(*summaries)


def _publish_ranking_tables(
    warehouse: Warehouse,
    classified: DataFrame,
    categorized: DataFrame,
    settings: Settings,
) -> dict[str, DataFrame]:
    signals = publish(warehouse, SIGNALS, link_signals(classified, settings))
    ranked = publish(warehouse, RANKED, rank_links(signals, settings))
    recommended = publish_and_export(
        warehouse, RECOMMENDATION, build_recommendation(ranked, settings)
    )
    return {
        CLASSIFIED: classified,
        CATEGORIZATION: categorized,
        SIGNALS: signals,
        RANKED: ranked,
        RECOMMENDATION: recommended,
    }


def _lineage_fingerprint(
    warehouse: Warehouse, settings: Settings, count_table: str = COUNTS
) -> str:
    generations = {
        name: warehouse.generation(name) for name in (count_table, CLASSIFIED)
    }
    return repr((generations, settings.team, settings.topics, settings.title_weight))
