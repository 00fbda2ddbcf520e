"""Read folders of UTF-8 text files as one row per file or line, and write rows back as files.

A numeric file name is used as the `file_id`; any other name is hashed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.sources import files
from newsrank.sources.scratch import create_scratch_folder

# A folder, a single file, or a list of either.
Location = str | list[str]


class FileListing:
    """A listing of a location's files with a given extension, built once and reused."""

    def __init__(self, spark: SparkSession, folder: Location, extension: str):
        self._spark = spark
        self._folder = folder
        self._pattern = f"*.{extension}"
        self._files = spark.read.load(
            folder, "binaryFile", pathGlobFilter=self._pattern
        )

    def texts(self, max_bytes: int | None = None) -> DataFrame:
        """Return `(file_id, path, modified_at, text)` per file up to `max_bytes`, even if empty."""
        files_df = (
            self._files
            if max_bytes is None
            else self._files.filter(F.col("length") <= max_bytes)
        )
        texts_df = files_df.select(
            *_file_metadata_columns(), F.col("content").cast("string").alias("text")
        )
        return texts_df.unionByName(self.empty_files())

    def empty_files(self) -> DataFrame:
        """Return `texts` rows (null `modified_at`) for empty files, which Spark lists but skips."""
        # Pass paths from Spark's file index straight to the tasks, without going through Python.
        spark, jvm = self._spark, self._spark._jvm
        input_files = jvm.scala.Predef.genericWrapArray(self._files._jdf.inputFiles())
        paths_rdd = spark._jsc.parallelize(
            jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
        )
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        listed_df = DataFrame(
            spark._jsparkSession.createDataset(paths_rdd.rdd(), string_encoder).toDF(),
            spark,
        )
        non_empty_df = self._files.select(F.col("_metadata.file_path").alias("read"))
        empty_files_df = listed_df.join(
            non_empty_df,
            _strip_scheme(F.col("value")) == _strip_scheme(F.col("read")),
            "left_anti",
        )
        return empty_files_df.select(
            _file_id(F.col("value")),
            F.col("value").alias("path"),
            F.lit(None).cast("timestamp_ntz").alias("modified_at"),
            F.lit("").alias("text"),
        )

    def has_file_over(self, threshold_bytes: int) -> bool:
        """Check whether any file exceeds `threshold_bytes`, without opening the files."""
        return self._files.filter(F.col("length") > threshold_bytes).count() > 0

    def lines(self, threshold_bytes: int) -> DataFrame:
        """Read the lines of files larger than `threshold_bytes`, scanning blocks in parallel.

        `block` gives the order within a file, and `line` increases within a block. Carriage
        returns are preserved.
        """
        lines_df = self._spark.read.text(
            self._folder, lineSep="\n", pathGlobFilter=self._pattern
        )
        return lines_df.filter(F.col("_metadata.file_size") > threshold_bytes).select(
            *_file_metadata_columns(),
            F.col("value").alias("text"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
        )


def read_text_files(spark: SparkSession, folder: Location, extension: str) -> DataFrame:
    """Read each file with the given extension as a `(file_id, path, modified_at, text)` row."""
    return FileListing(spark, folder, extension).texts()


def parse_file_number(path: Column) -> Column:
    """Parse a file name's stem as an integer, returning null for any other name."""
    return F.regexp_extract(path, r"/(0|-?[1-9][0-9]*)\.[^./]*\z", 1).try_cast("bigint")


def stream_file_paths(
    spark: SparkSession, pattern: str, extension: str, files_per_batch: int
) -> DataFrame:
    """Stream the glob-escaped `path` of each new file. Zero-byte files are skipped."""
    stream_df = spark.readStream.load(
        pattern,
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        pathGlobFilter=f"*.{extension}",
        maxFilesPerTrigger=files_per_batch,
        **files.UNLIMITED_FILE_AGE_OPTIONS,
    )
    return stream_df.select(
        F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path")
    )


def extract_text_files(
    archive_df: DataFrame, id_col: str, text_col: str, extension: str
) -> str:
    """Extract archived files as `<id>.<extension>` into a new scratch folder and return its path.

    Tasks write each file byte for byte under a temporary name and rename it on completion, so
    failed or speculative task attempts never leave a partial file under the final name.
    """
    spark = archive_df.sparkSession
    folder = create_scratch_folder(spark)
    folder_uri = files.qualify_path(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.resolve_arrow_path(folder_uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                temp_path = f"{base_path}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{name.as_py()}")
            yield batch.select(["name"])

    contents_df = archive_df.select(
        F.concat_ws(".", id_col, F.lit(extension)).alias("name"),
        F.col(text_col).alias("content"),
    )
    contents_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def _file_id(path: Column) -> Column:
    file_name = F.substring_index(path, "/", -1)
    return F.coalesce(parse_file_number(path), F.xxhash64(file_name)).alias("file_id")


def _strip_scheme(path: Column) -> Column:
    """Strip the URI scheme and the slashes after it, since Spark may write either one or three."""
    return F.regexp_replace(path, r"\A[^:/]+:/+", "")


def _file_metadata_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    return [
        _file_id(path),
        path.alias("path"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
    ]
