"""Test shuffle and spill volumes of the jobs that scan every article."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsrank import read_inputs
from newsrank.learning import topic_discovery
from newsrank.operators import cleaning, skew
from newsrank.plans import recurring
from newsrank.queries import SETTINGS
from tests.support import (
    engine_settings,
    moved_bytes,
    collect_sorted,
    write_tables,
)

N_ARTICLES = 1_000


@pytest.fixture(scope="module")
def wordy(spark, tmp_path_factory):
    """Return synthetic inputs: articles of 200 random words, all linked to one client."""
    rng = random.Random(7)
    words = ["".join(word) for word in product("abcdefgh", repeat=4)]
    news = [
        (
            f"n{i}",
            None,
            None,
            "2022-08-01",
            "Aviso",
            " ".join(rng.choices(words, k=200)),
        )
        for i in range(N_ARTICLES)
    ]
    tables = {
        "companies": [(1, "ABCD SA", *words[:4])],
        "news": news + news[:10],
        "company_news": [(1, row[0]) for row in news],
    }
    return read_inputs(spark, write_tables(tmp_path_factory.mktemp("wordy"), tables))


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_stored_article_deduplication_matches_standard_deduplication(
    spark, awkward, monkeypatch, budget
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", budget)
    news = read_inputs(spark, awkward).news
    deduplicated = cleaning.deduplicate_stored_articles(news)
    assert collect_sorted(deduplicated) == collect_sorted(
        cleaning.deduplicate_articles(news)
    )


def test_topic_discovery_does_not_sort_all_tokens(spark, warehouse, wordy):
    # The threshold is above the article count and vocabulary size, but below the total token count.
    spill_conf = {"spark.shuffle.spill.numElementsForceSpillThreshold": "50000"}
    with engine_settings(spark, spill_conf), moved_bytes(spark) as metrics:
        articles = cleaning.clean_articles(wordy.news)
        topic_shares = topic_discovery.discover_topics(
            warehouse, articles, k=2, passes=1
        )
        assert len(topic_shares.collect()) == 2 * N_ARTICLES
    assert metrics["shuffled"] > 0 and metrics["spilled"] == 0


def test_initialize_warehouse_shuffles_article_text_once(spark, warehouse, wordy):
    with moved_bytes(spark) as baseline:
        cleaning.deduplicate_articles(wordy.news).collect()
    with moved_bytes(spark) as metrics:
        recurring.initialize_warehouse(warehouse, wordy, SETTINGS)
    assert 0 < metrics["shuffled"] < 1.5 * baseline["shuffled"]


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, as_if_large
):
    key = F.nullif("id", F.lit(0)).alias("id")
    value = F.sha2(F.col("id").cast("string"), 512)
    warehouse.replace("digests", spark.range(30_000).select(key, value.alias("value")))
    changes = spark.range(0, 30_200, 100).select(key, F.lit("changed").alias("value"))
    warehouse.upsert("digests", changes, ["id"])
    with moved_bytes(spark) as metrics:
        full_pdf = warehouse.read("digests").toPandas()
        small_pdf, large_pdf = (
            warehouse.read("digests", spark.range(n)).toPandas() for n in (5, 500)
        )
    assert (
        len(full_pdf) == 30_002
        and full_pdf.id.is_unique
        and (full_pdf.value == "changed").sum() == 302
    )
    assert sorted(small_pdf.id) == [1, 2, 3, 4] and sorted(large_pdf.id) == list(
        range(1, 500)
    )
    assert sorted(large_pdf.id[large_pdf.value == "changed"]) == [100, 200, 300, 400]
    assert 0 < metrics["shuffled"] < 0.1 * full_pdf.value.str.len().sum()
