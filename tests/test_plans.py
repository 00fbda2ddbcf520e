"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from newsrank import read_inputs
from newsrank.operators.counting import count_links
from newsrank.operators.ranking import with_ranks
from newsrank.plans.stages import scored_links
from newsrank.queries import SETTINGS, clients, model, reports, topics
from tests.support import get_final_plan

EXCERPT_PATTERN = "(?s)[^a-z]"


def test_count_links_scans_and_shuffles_articles_once(spark, sample):
    plan = get_final_plan(count_links(read_inputs(spark, sample), SETTINGS))
    assert len(re.findall(r"FileScan parquet \[[^]]*news_text_content", plan)) == 1
    # One shuffle of the articles and one of the links.
    assert len(re.findall(r"Exchange hashpartitioning\(new_id#\d+, \d+\)", plan)) == 2
    assert "Python" not in plan


def test_join_reuses_sort_order_from_article_cleaning(spark, sample):
    plan = get_final_plan(count_links(read_inputs(spark, sample), SETTINGS))
    assert len(re.findall(r"Sort \[new_id#\d+ ASC NULLS FIRST\]", plan)) == 1


def test_topics_are_counted_before_joining_articles_to_links(spark, sample):
    plan = get_final_plan(count_links(read_inputs(spark, sample), SETTINGS))
    assert plan.index("SortMergeJoin") < plan.index(EXCERPT_PATTERN)


@pytest.mark.parametrize("query", [reports.label_drilldown, topics.term_usage])
def test_topic_filter_does_not_reevaluate_term_search(spark, sample, query):
    assert get_final_plan(query(spark, sample)).count(EXCERPT_PATTERN) == 2


@pytest.mark.parametrize(
    "query",
    [model.source_reliability, model.article_recency, reports.distinct_client_names],
)
def test_unused_text_column_is_pruned(spark, sample, query):
    assert "news_text_content" not in get_final_plan(query(spark, sample))


def test_ranking_shuffles_only_aggregates_to_single_partition(spark, sample):
    plan = get_final_plan(
        with_ranks(scored_links(read_inputs(spark, sample), SETTINGS))
    )
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    exchange_children = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert exchange_children and all(
        "Aggregate" in child for child in exchange_children
    )


def test_discover_links_filters_words_by_broadcast_join_without_shuffle(
    spark, sample, as_if_large
):
    plan = get_final_plan(clients.discover_links(spark, sample))
    assert "BroadcastHashJoin [slot" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*(piece|slot|field)", plan)
