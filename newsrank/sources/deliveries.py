"""Parse delivered CSV files into typed rows, with a rejection reason per invalid file or record.

Spark's CSV reader is unsuitable here: it maps columns by position although column order varies by
file, and it cannot distinguish a missing field from an empty one. Files are instead read as text
and split with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.functions.columns import union_batches, lookup_value, computed_once
from newsrank.operators.skew import lookup_join, spread
from newsrank.sources import csv_records, folders
from newsrank.sources.scratch import materialize

# Required columns for each delivery kind.
SCHEMA_BY_KIND = {
    "companies": schemas.COMPANIES,
    "news": schemas.NEWS,
    "links": schemas.LINKS,
}

# Files up to this size are parsed whole, without a shuffle. Larger files are read in blocks.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

_TAX_ID_PATTERN = r"\A[0-9]{1,18}\z"
_FILE_COLUMNS = ["file_id", "kind", "sent_at"]
_LAYOUT_COLUMNS = ["file_reason", "width", "positions", "nit_position"]


def parse(files_df: DataFrame) -> DataFrame:
    """Parse and validate every file and record in a `schemas.CSV_FILES` DataFrame.

    Returns one row per file with `record_no` 0, plus one per record unless the whole file is
    rejected. `reason` is null for accepted rows. An accepted record's `values` follow the schema
    order for its kind; `raw` holds a rejected record or a rejected file's header.
    Records from large files are repartitioned so that they are validated in parallel.
    """
    is_large = F.zeroifnull(F.octet_length("csv_text")) > WHOLE_FILE_BYTES
    large_file_records_df = spread(
        _split_into_records(files_df.filter(is_large)), "file_id", "record_no"
    )
    return _validate_records(
        _split_into_records(files_df.filter(~is_large)).unionByName(
            large_file_records_df
        )
    )


def parse_folders(
    spark: SparkSession, folder_by_kind: Mapping[str, folders.Location]
) -> DataFrame:
    """Parse the `*.csv` files in each kind's folder. Results match `parse` at any file size."""
    small_file_dfs, large_file_dfs = [], []
    for kind, folder in folder_by_kind.items():
        listing = folders.FileListing(spark, folder, "csv")
        small_file_dfs.append(as_deliveries(listing.texts(WHOLE_FILE_BYTES), kind))
        if listing.has_file_over(WHOLE_FILE_BYTES):
            large_file_dfs.append(_parse_lines(listing.lines(WHOLE_FILE_BYTES), kind))
    return union_batches(
        _validate_records(_split_into_records(union_batches(*small_file_dfs))),
        *large_file_dfs,
    )


def as_deliveries(df: DataFrame, kind: str | Column) -> DataFrame:
    """Add `kind` and rename the file columns to match `schemas.CSV_FILES`."""
    renamed_df = df.withColumnsRenamed({"modified_at": "sent_at", "text": "csv_text"})
    return renamed_df.withColumn("kind", F.lit(kind))


def get_accepted_records(
    parsed_df: DataFrame, kind: str, *extra_cols: str
) -> DataFrame:
    """Return the accepted records of one kind as typed rows, with their `file_id`."""
    typed_cols = [
        F.get("values", position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(SCHEMA_BY_KIND[kind])
    ]
    records = parsed_df.filter((F.col("kind") == kind) & _is_accepted_record())
    return records.select("file_id", *extra_cols, *typed_cols)


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the files (`record_no` 0) and records to quarantine, with their rejection reasons."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select("file_id", "kind", "record_no", "reason", "raw")


def load_log(parsed_df: DataFrame) -> DataFrame:
    """Return each file's load status and its accepted and rejected record counts."""
    is_header = F.col("record_no") == 0
    is_valid = F.col("reason").isNull()
    return parsed_df.groupBy("file_id", "kind").agg(
        F.bool_or(is_header & is_valid).alias("loaded"),
        F.count_if(~is_header & is_valid).alias("n_accepted"),
        F.count_if(~is_header & ~is_valid).alias("n_rejected"),
    )


def _parse_lines(lines_df: DataFrame, kind: str) -> DataFrame:
    records = as_deliveries(materialize(csv_records.assemble_records(lines_df)), kind)
    is_header = F.col("record_no") == 0
    layouts_df = _with_column_positions(records.filter(is_header), F.col("raw")).select(
        "file_id", *_LAYOUT_COLUMNS
    )
    joined_df = lookup_join(records, materialize(layouts_df), "file_id")
    return _validate_records(
        joined_df.filter(is_header | F.col("file_reason").isNull())
    )


def _split_into_records(files_df: DataFrame) -> DataFrame:
    header = F.get("records", 0)
    split_df = computed_once(files_df, {"records": csv_records.records("csv_text")})
    records_to_emit = F.when(F.col("file_reason").isNull(), F.col("records")).otherwise(
        F.array(header)
    )
    exploded_records = F.posexplode(records_to_emit).alias("record_no", "raw")
    records = _with_column_positions(split_df, header).select(
        *_FILE_COLUMNS, *_LAYOUT_COLUMNS, exploded_records
    )
    return records.withColumn("too_long", F.lit(False))


def _with_column_positions(files_df: DataFrame, header: Column) -> DataFrame:
    """Add the header positions of the required columns and any file-level rejection reason."""
    required_by_kind = {
        kind: F.lit(schema.names) for kind, schema in SCHEMA_BY_KIND.items()
    }
    header_cols = {
        "header": F.transform(csv_records.fields(header), csv_records.value),
        "required": lookup_value(F.col("kind"), required_by_kind),
    }
    missing_cols = F.array_except("required", "header")
    reason = (
        F.when(F.col("required").isNull(), "unknown kind")
        .when(F.col("header").isNull(), "empty file")
        .when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("missing column "), F.array_join(missing_cols, ", ")),
        )
    )
    return computed_once(files_df, header_cols).withColumns(
        {
            "file_reason": reason,
            "width": F.size("header"),
            "positions": F.transform(
                "required", lambda name: F.array_position("header", name)
            ),
            "nit_position": F.array_position("required", "nit"),
        }
    )


def _validate_records(records: DataFrame) -> DataFrame:
    values = F.transform(
        "positions",
        lambda position: csv_records.value(_element_at_or_null("fields", position)),
    )
    reason = (
        F.when(F.col("record_no") == 0, F.col("file_reason"))
        .when(F.col("too_long"), "record too long")
        .when(F.exists("fields", csv_records.is_broken), "broken quoting")
        .when(F.size("fields") < F.col("width"), "too few fields")
        .when(F.size("fields") > F.col("width"), "too many fields")
        .when(
            ~_element_at_or_null("values", F.col("nit_position")).rlike(
                _TAX_ID_PATTERN
            ),
            "bad tax id",
        )
    )
    return (
        computed_once(records, {"fields": csv_records.fields(F.col("raw"))})
        .withColumn("values", values)
        .withColumn("reason", reason)
        .select(
            *_FILE_COLUMNS,
            F.col("record_no").cast("bigint"),
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"),
            F.when(_is_accepted_record(), F.col("values")).alias("values"),
        )
    )


def _is_accepted_record() -> Column:
    return (F.col("record_no") > 0) & F.col("reason").isNull()


def _element_at_or_null(array_col: str, position: Column) -> Column:
    """Return the element at a 1-based position, or null if it is out of bounds."""
    return F.get(array_col, position.cast("int") - 1)
