"""Predefined queries that take `(spark, folder)` and read a folder of Parquet input tables.

Each query runs a library job or report with the parameters of the standard reporting period.
Queries that write tables use a new warehouse in the cluster's shared folder.
"""

from datetime import date

from newsrank.config import Settings

SETTINGS = Settings(as_of=date(2022, 8, 15), team="equipo_demo")
