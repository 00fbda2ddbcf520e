"""Queries for file ingestion and incremental table updates.

The `csv_files` and `lexicon_files` tables archive deliveries with one file per row. For jobs that
read from folders, the files are first extracted to a scratch folder.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.operators.merging import INSERTED, UNCHANGED, UPDATED
from newsrank.plans import backfill, intake, model, recurring, updates
from newsrank.plans.stages import link_facts
from newsrank.queries import SETTINGS
from newsrank.queries.inputs import read_inputs, read_table
from newsrank.schemas import LINK_KEY
from newsrank.sources import deliveries, lexicons
from newsrank.sources.folders import extract_text_files
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

BACKFILL_DATES = [SETTINGS.as_of - timedelta(weeks=weeks) for weeks in range(7)]

# Files sent before this date go into the first incremental run; the rest go into the second.
SECOND_RUN_FROM = date(2022, 8, 1)


def files_to_deliverables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the delivered files and return the two CSV exports joined."""
    folders = intake.DeliveryFolders(
        companies=_unpack_csv_files(spark, folder, "companies"),
        news=_unpack_csv_files(spark, folder, "news"),
        links=_unpack_csv_files(spark, folder, "links"),
        lexicon=_unpack_json_files(spark, folder),
    )
    warehouse = Warehouse.fresh(spark)
    tables = intake.run_from_files(folders, warehouse, SETTINGS)
    categorized, recommendations = (
        warehouse.read_export(name, tables[name].schema)
        for name in (model.CATEGORIZATION, model.RECOMMENDATION)
    )
    ranks = recommendations.select(*LINK_KEY, "recomendacion")
    return categorized.join(ranks, LINK_KEY, "left").select(recommendations.columns)


def apply_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delivered files in two incremental runs and return each link with its outcome."""
    warehouse = Warehouse.fresh(spark)
    files = read_table(spark, folder, "csv_files")
    labels = F.struct("participacion", "categoria")
    initial_tables = recurring.initialize_warehouse(
        warehouse, read_inputs(spark, folder), SETTINGS
    )
    old_labels = materialize(
        initial_tables[model.CATEGORIZATION].select(*LINK_KEY, labels.alias("before"))
    )
    recurring.apply_deliveries(files.filter(_is_early()), warehouse, SETTINGS)
    tables = recurring.apply_deliveries(files.filter(~_is_early()), warehouse, SETTINGS)

    recommendations = tables[model.RECOMMENDATION]
    outcome = F.when(F.col("before").isNull(), INSERTED).when(
        F.col("before") != labels, UPDATED
    )
    return (
        tables[model.CATEGORIZATION]
        .join(recommendations.select(*LINK_KEY, "recomendacion"), LINK_KEY, "left")
        .join(old_labels, LINK_KEY, "left")
        .select(*recommendations.columns, outcome.otherwise(UNCHANGED).alias("outcome"))
    )


def read_news_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted records from the delivered article files."""
    return _load_csv(spark, folder, "news")


def read_companies_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted records from the delivered client files."""
    return _load_csv(spark, folder, "companies")


def read_links_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted records from the delivered link files."""
    return _load_csv(spark, folder, "links")


def delivery_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected files and records with their rejection reasons, to report to the supplier."""
    return deliveries.get_rejected_records(
        deliveries.parse(read_table(spark, folder, "csv_files"))
    )


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Read the topics and terms from every valid lexicon file, in file order."""
    revisions = intake.load_lexicon_folder(
        Warehouse.fresh(spark), _unpack_json_files(spark, folder)
    )
    return lexicons.parse_valid_revisions(revisions)


def append_link_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivered link files to the link table and return the updated table."""
    links = read_table(spark, folder, "company_news")
    files = read_table(spark, folder, "csv_files")
    return intake.append_link_files(Warehouse.fresh(spark), links, files)


def link_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Append the first run's link files, then all files, and return each file's ingestion batch."""
    links = read_table(spark, folder, "company_news")
    files = read_table(spark, folder, "csv_files")
    warehouse = Warehouse.fresh(spark)
    for batch_files in (files.filter(_is_early()), files):
        intake.append_link_files(warehouse, links, batch_files)
    return intake.read_link_ledger(warehouse)


def upsert_news(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the recrawls into the news table and return the updated table."""
    news = read_table(spark, folder, "news")
    recrawls = read_table(spark, folder, "news_recrawls")
    return updates.merge_news(Warehouse.fresh(spark), news, recrawls)


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered client files into the company table and return the updated table."""
    companies = read_table(spark, folder, "companies")
    files = read_table(spark, folder, "csv_files")
    return updates.merge_companies(Warehouse.fresh(spark), companies, files).drop(
        "sent_at"
    )


def refresh_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish counts and recommendations, apply the recrawls and return the rank changes."""
    warehouse = Warehouse.fresh(spark)
    inputs = read_inputs(spark, folder)
    model.publish_counts(warehouse, inputs, SETTINGS)
    updates.recommend_from_counts(warehouse, SETTINGS)
    recrawls = read_table(spark, folder, "news_recrawls")
    return updates.refresh_after_recrawl(warehouse, inputs, recrawls, SETTINGS)


def recommendation_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each client's top three recommendations as of each of the last seven weeks."""
    facts = link_facts(read_inputs(spark, folder), SETTINGS)
    return backfill.backfill(Warehouse.fresh(spark), facts, BACKFILL_DATES, SETTINGS)


def _is_early() -> Column:
    return F.col("sent_at").cast("date") < SECOND_RUN_FROM


def _load_csv(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return intake.load_csv_folder(
        Warehouse.fresh(spark), _unpack_csv_files(spark, folder, kind), kind
    )


def _unpack_csv_files(spark: SparkSession, folder: str, kind: str) -> str:
    archive = read_table(spark, folder, "csv_files").filter(F.col("kind") == kind)
    return extract_text_files(archive, "file_id", "csv_text", "csv")


def _unpack_json_files(spark: SparkSession, folder: str) -> str:
    return extract_text_files(
        read_table(spark, folder, "lexicon_files"), "revision", "json_text", "json"
    )
