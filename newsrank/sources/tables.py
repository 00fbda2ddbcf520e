"""Batch and streaming readers for the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank import schemas
from newsrank.schemas import Inputs
from newsrank.sources.files import UNLIMITED_FILE_AGE_OPTIONS

TABLE_SCHEMAS = {
    "companies": schemas.COMPANIES,
    "news": schemas.NEWS,
    "company_news": schemas.LINKS,
    "topic_lexicon": schemas.LEXICON,
    "csv_files": schemas.CSV_FILES,
    "lexicon_files": schemas.LEXICON_FILES,
    "news_recrawls": schemas.RECRAWLS,
    "topic_labels": schemas.TOPIC_LABELS,
    "link_ratings": schemas.LINK_RATINGS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder of files, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files added to its folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a folder or a glob; a glob also matches a single-file table.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the companies, articles, candidate links and lexicon from a data folder."""
    return Inputs(
        companies=read_table(spark, folder, "companies"),
        news=read_table(spark, folder, "news"),
        links=read_table(spark, folder, "company_news"),
        lexicon=read_table(spark, folder, "topic_lexicon"),
    )
