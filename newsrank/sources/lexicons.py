"""Read hand-edited JSON lexicon files, preserving the order of topics and terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.sources import folders

# Match exactly one JSON object whose values are arrays of strings and nulls. `from_json` alone is
# too lenient: it coerces numbers and objects to terms and ignores trailing content.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TERM_PATTERN = f"{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|null){_WHITESPACE_PATTERN}"
_TOPIC_PATTERN = rf"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}\[(?:{_TERM_PATTERN}(?:,{_TERM_PATTERN})*+|{_WHITESPACE_PATTERN})\]{_WHITESPACE_PATTERN}"
_LEXICON_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{(?:{_TOPIC_PATTERN}(?:,{_TOPIC_PATTERN})*+|{_WHITESPACE_PATTERN})\}}{_WHITESPACE_PATTERN}\z"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's JSON files as `schemas.LEXICON_FILES` rows, plus the file `name`.

    A file not named `<revision>.json` has a null revision and is never used.
    """
    return folders.read_text_files(spark, folder, "json").select(
        folders.parse_file_number(F.col("path")).alias("revision"),
        F.col("text").alias("json_text"),
        F.substring_index("path", "/", -1).alias("name"),
    )


def parse_valid_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return one row per valid revision and topic, with the topic's position in the file."""
    topics = F.from_json("json_text", "map<string,array<string>>")
    return revisions_df.filter(_is_valid_lexicon()).select(
        "revision", F.posexplode(topics).alias("topic_pos", "topic", "terms")
    )


def get_rejected_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the invalid revisions from `read_files`, with their rejection reasons."""
    is_json = F.try_parse_json("json_text").isNotNull()
    reason = (
        F.when(
            F.col("revision").isNull(),
            F.format_string("%s has no revision number", "name"),
        )
        .when(is_json, "not one object of term lists")
        .otherwise("not valid JSON")
    )
    return revisions_df.filter(~_is_valid_lexicon()).select(
        "revision", reason.alias("reason")
    )


def get_latest_lexicon(revisions_df: DataFrame) -> DataFrame:
    """Return `(topic, terms)` for the latest valid revision, or no rows if there is none."""
    latest_df = (
        revisions_df.filter(_is_valid_lexicon()).orderBy(F.desc("revision")).limit(1)
    )
    return parse_valid_revisions(latest_df).select("topic", "terms")


def _is_valid_lexicon() -> Column:
    return F.col("revision").isNotNull() & F.col("json_text").rlike(_LEXICON_PATTERN)
