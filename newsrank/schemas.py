"""Explicit schemas for the input tables.

The spellings `new_id`, `ciuu` and `ciiuu` here, and `tittle` in the count table, match the
upstream and downstream systems.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_ID = LongType()
_INSTANT = TimestampNTZType()

COMPANIES = _build_schema(
    nit=_ID,
    nombre=_TEXT,
    subsec=_TEXT,
    desc_ciiu_division=_TEXT,
    desc_ciuu_grupo=_TEXT,
    desc_ciiuu_clase=_TEXT,
)
NEWS = _build_schema(
    new_id=_TEXT,
    news_url_absolute=_TEXT,
    news_init_date=_TEXT,
    news_final_date=_TEXT,
    news_title=_TEXT,
    news_text_content=_TEXT,
)
LINKS = _build_schema(nit=_ID, new_id=_TEXT)
LEXICON = _build_schema(topic=_TEXT, terms=ArrayType(_TEXT))
RECRAWLS = StructType([*NEWS.fields, StructField("fetched_at", _INSTANT)])
CSV_FILES = _build_schema(file_id=_ID, kind=_TEXT, sent_at=_INSTANT, csv_text=_TEXT)
LEXICON_FILES = _build_schema(revision=_ID, json_text=_TEXT)
TOPIC_LABELS = _build_schema(new_id=_TEXT, categoria=_TEXT)
LINK_RATINGS = _build_schema(
    nit=_ID, new_id=_TEXT, useful=IntegerType(), rated_at=_INSTANT
)

LINK_KEY = ["nit", "new_id"]
INDUSTRY_COLUMNS = ["desc_ciiu_division", "desc_ciuu_grupo", "desc_ciiuu_clase"]


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of a run. All but the lexicon may contain null or duplicate keys."""

    companies: DataFrame
    news: DataFrame
    links: DataFrame
    lexicon: DataFrame
