"""Input readers for the predefined queries.

Like the CLI, queries are entry points, so they apply the runtime defaults to the Spark session.
The readers in `newsrank.sources` do not modify the session configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.schemas import Inputs
from newsrank.session import tune
from newsrank.sources import tables


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one input table from a data folder."""
    return tables.read_table(tune(spark), folder, table_name)


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the clients, articles, candidate links and lexicon from a data folder."""
    return tables.read_inputs(tune(spark), folder)
