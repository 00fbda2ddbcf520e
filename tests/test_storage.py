"""Test warehouse storage and the scratch directory."""

import csv
import posixpath
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from newsrank import Warehouse, read_inputs
from newsrank.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.support import (
    Stopped,
    create_df,
    collect_sorted,
    session_settings,
    bytes_written_ratio,
    stopping_at,
    get_data_file_sizes,
)


def create_failing_df(spark):
    failing_col = F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(
        F.col("id")
    )
    return spark.range(100, numPartitions=4).select(failing_col.alias("id"))


def test_replace_overwrites_existing_rows(spark, warehouse):
    for n_rows in (5, 3, 2):
        stored_df = warehouse.replace("numbers", spark.range(n_rows))
    sql_df = spark.sql(f"SELECT * FROM {warehouse.catalog_name('numbers')}")
    other_app_df = Warehouse(spark, warehouse.root, "other").read("numbers")
    assert (
        collect_sorted(stored_df)
        == collect_sorted(sql_df)
        == collect_sorted(other_app_df)
        == [(0,), (1,)]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace("numbers", create_failing_df(spark))
    assert warehouse.read("numbers").count() == 2
    assert spark.table(warehouse.catalog_name("numbers")).count() == 2
    assert warehouse.replace("numbers", spark.range(3)).count() == 3


def test_read_partitions_skips_incomplete_partition(spark, warehouse):
    warehouse.write_partition("numbers", "batch", 0, spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.write_partition("numbers", "batch", 1, create_failing_df(spark))
    assert collect_sorted(warehouse.read_partitions("numbers")) == [(0, 0)]


def test_upsert_updates_and_inserts_by_key(spark, warehouse):
    for changes in ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(2, "c"), (3, "d")]):
        stored_df = warehouse.upsert(
            "letters", create_df(spark, changes, "id int, letter string"), ["id"]
        )
    assert collect_sorted(stored_df) == [(1, "a"), (2, "c"), (3, "d")]


def create_versioned_df(spark, *range_args, edition=0):
    return spark.range(*range_args).withColumn(
        "value", F.md5(F.concat_ws(" ", "id", F.lit(edition)))
    )


def test_sparse_upsert_into_large_table_writes_only_changed_rows(spark, warehouse):
    warehouse.upsert("numbers", create_versioned_df(spark, 1_000_000), ["id"])
    sizes_before = get_data_file_sizes(warehouse, "numbers")
    changes_df = create_versioned_df(spark, 0, 1_001_000, 1_001)
    changes_df = changes_df.withColumn("value", F.lit("changed"))
    with pytest.raises(Stopped), stopping_at("numbers"):
        warehouse.upsert("numbers", changes_df, ["id"])
    assert warehouse.read("numbers").filter("value = 'changed'").isEmpty()

    stored_df = warehouse.upsert("numbers", changes_df, ["id"])
    sizes_after = get_data_file_sizes(warehouse, "numbers")
    assert (
        sizes_before.items() <= sizes_after.items()
        and bytes_written_ratio(sizes_before, sizes_after) < 0.005
    )
    for table_df in (stored_df, spark.table(warehouse.catalog_name("numbers"))):
        change_counts_df = table_df.groupBy(F.col("value") == "changed").count()
        assert collect_sorted(change_counts_df) == [(False, 999_000), (True, 1_000)]


def test_read_by_key_skips_files_without_requested_keys(spark, warehouse):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        warehouse.upsert("numbers", create_versioned_df(spark, 0, 4_000, 2), ["id"])
    warehouse.upsert("numbers", create_versioned_df(spark, 10, 11, edition=1), ["id"])
    missing_keys = [(key,) for key in range(1, 4_000, 2)]
    actual_df = warehouse.read(
        "numbers",
        create_df(spark, [(10,), (3_000,), (None,), *missing_keys], "id long"),
    )
    expected_df = create_versioned_df(spark, 10, 11, edition=1).union(
        create_versioned_df(spark, 3_000, 3_001)
    )

    # Corrupt the files that contain no requested key, so reading any of them would fail.
    file_sizes = get_data_file_sizes(warehouse, "numbers")
    ids_by_file = {file: pq.read_table(file)["id"].to_pylist() for file in file_sizes}
    unmatched_files = [
        file for file in file_sizes if {10, 3_000}.isdisjoint(ids_by_file[file])
    ]
    for file in unmatched_files:
        file.write_bytes(b"?" * file_sizes[file])
    assert len(unmatched_files) == 18 and collect_sorted(actual_df) == collect_sorted(
        expected_df
    )


def test_upsert_rejects_schema_mismatch(spark, warehouse):
    warehouse.upsert("numbers", create_versioned_df(spark, 3), ["id"])
    with pytest.raises(PySparkException, match="value"):
        warehouse.upsert("numbers", spark.range(3), ["id"])


def test_statistics_persist_outside_catalog_until_table_is_replaced(spark, warehouse):
    warehouse.replace("numbers", spark.range(3, 8))
    warehouse.analyze("numbers")
    stats = Warehouse(spark, warehouse.root, "other").read_note("numbers", "statistics")
    id_stats = stats["columns"]["id"]
    assert (stats["n_rows"], id_stats["min"], id_stats["max"]) == (5, "3", "7")
    warehouse.replace("numbers", spark.range(1))
    assert warehouse.read_note("numbers", "statistics") is None


def test_read_inputs_does_not_modify_session_config(spark, awkward):
    session = spark.newSession()
    read_inputs(session, awkward)
    assert session.conf.get("spark.sql.icu.caseMappings.enabled", None) is None


def test_rejects_missing_tables_and_unsafe_names(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="plain name"):
        warehouse.replace("../outside", spark.range(1))


def test_csv_export_round_trips_in_spark_and_python(spark, warehouse):
    texts = [
        " a ",
        'b"c',
        '"',
        "d,e",
        "f\ng",
        "h\r\ni",
        "j\r",
        'k\\"',
        "ñ\\",
        "\t📈",
        "#",
        None,
    ]
    texts_df = create_df(spark, enumerate(texts), "id int, text string").repartition(2)
    warehouse.export_csv("texts", texts_df.unionByName(texts_df))
    warehouse.export_csv("texts", texts_df)

    assert collect_sorted(
        warehouse.read_export("texts", texts_df.schema)
    ) == collect_sorted(texts_df)
    texts_by_id = {}
    for part_path in Path(
        warehouse.path("exports", "texts").removeprefix("file:")
    ).glob("*.csv"):
        with open(part_path, encoding="utf-8", newline="") as file:
            texts_by_id |= {
                int(row["id"]): row["text"] or None for row in csv.DictReader(file)
            }
    assert texts_by_id == dict(enumerate(texts))


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(spark.range(2)).count() == 2
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
