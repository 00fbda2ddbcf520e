"""Test that skew-safe operators match their plain equivalents and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.operators import ordering, skew
from newsrank.operators.graphs import connected_components
from tests.support import get_final_plan, create_df, collect_sorted, session_settings

N_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: key 0 in half the rows, some null keys, seven distinct values."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 25 != 0, F.col("id") % 301 + 1
    )
    value = F.nullif(F.pmod(F.hash("id"), 7), F.lit(3))
    return spark.range(N_ROWS, numPartitions=8).select(
        "id", key.alias("key"), value.alias("value")
    )


@pytest.fixture
def unmerged(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, rows, unmerged, how):
    lookup_df = rows.filter("key < 200").groupBy("key").count()
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = skew.lookup_join(rows, lookup_df, "key", how)
        assert "skew=true" in get_final_plan(joined_df)
        assert collect_sorted(joined_df) == collect_sorted(
            rows.join(lookup_df, "key", how)
        )


def test_salted_join_spreads_skewed_key_across_partitions(spark, rows, unmerged):
    lookup_df = spark.range(200).select(
        F.col("id").alias("key"), F.hex("id").alias("text")
    )
    assert skew.find_skewed_keys(rows, "key", N_ROWS) is None
    skewed_keys_df = skew.find_skewed_keys(rows, "key", 100)
    assert collect_sorted(skewed_keys_df) == [(0, 30)]
    joined_df = skew.salted_join(
        rows, lookup_df.union(lookup_df), "key", skewed_keys_df, DataFrame.distinct
    )
    assert collect_sorted(joined_df) == collect_sorted(rows.join(lookup_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_find_skewed_keys_does_not_limit_key_count(spark):
    df = spark.range(6_000).select((F.col("id") % 2_000).alias("key"))
    assert skew.find_skewed_keys(df, "key", 2).count() == 2_000


def test_tiled_join_spreads_skewed_key_across_partitions(spark, unmerged):
    left_df = spark.range(90).select(
        (F.col("id") < 80).alias("key"), F.col("id").alias("a")
    )
    right_df = spark.range(120).select(
        (F.col("id") < 115).alias("key"), F.col("id").alias("b")
    )
    joined_df = skew.tiled_join(left_df, right_df, "key", tile_side=10)
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_tiled_join_does_not_replicate_unmatched_keys(spark):
    left_df = spark.range(1).select(
        (F.col("id") < 2).alias("key"), F.col("id").alias("a")
    )
    # Tiling the unmatched key would produce ten billion rows.
    right_df = spark.range(100_000).select(
        (F.col("id") < 2).alias("key"), F.col("id").alias("b")
    )
    joined_df = skew.tiled_join(left_df, right_df, "key", tile_side=1)
    assert collect_sorted(joined_df) == [(True, 0, 0), (True, 0, 1)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("budget", [0, 2_000, 1_000_000])
def test_partial_broadcast_join_matches_plain_join_for_any_budget(
    rows, monkeypatch, how, budget
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", budget)
    lookup_df = rows.filter("key < 200").groupBy("key").count()
    joined_df = skew.partial_broadcast_join(rows, lookup_df, "key", "count", how)
    assert collect_sorted(joined_df) == collect_sorted(rows.join(lookup_df, "key", how))


def test_skewed_key_is_ranked_across_multiple_tasks(rows, unmerged, monkeypatch):
    monkeypatch.setattr(ordering, "SORTED_ROWS_PER_TASK", 100)
    keyed_df = rows.dropna(subset="key")
    order_by = [F.desc_nulls_last("value"), F.asc("id")]
    amount = F.col("id") % 5 + 1
    window = Window.partitionBy("key").orderBy(*order_by)

    numbered_df = ordering.with_row_number(keyed_df, "key", order_by, "n")
    assert collect_sorted(numbered_df) == collect_sorted(
        keyed_df.withColumn("n", F.row_number().over(window))
    )
    assert largest_partition_share(numbered_df.filter("n > 0")) < 0.3
    totals_df = ordering.with_running_total(keyed_df, "key", order_by, amount, "n")
    assert collect_sorted(totals_df) == collect_sorted(
        keyed_df.withColumn("n", F.sum(amount).over(window))
    )


def test_top_k_applies_group_limit_before_shuffle(rows):
    top_df = ordering.top_k(rows, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
    assert collect_sorted(top_df.filter("key = 0").select("place", "id")) == [
        (1, 5998),
        (2, 5996),
    ]


def test_value_percentiles_equal_percent_rank(rows):
    non_null_df = rows.dropna()
    percentile = F.percent_rank().over(Window.partitionBy("key").orderBy("value"))
    expected_df = non_null_df.select("key", "value", percentile).distinct()
    assert collect_sorted(
        ordering.value_percentiles(non_null_df, "value", ["key"])
    ) == collect_sorted(expected_df)


def test_connected_components_on_long_chain_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1_000, 1_400), 400)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [
        (rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)
    ] + [(7, 7)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }

    roots = connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert len(roots) == len(expected)
    assert dict(roots) == expected
