"""Test that each query with a reference SQL statement returns the same columns and rows as it.

The sample dataset uses the default plans; the edge-case dataset (`awkward`) is forced to use the
large-data plans. Each kind of lexicon query is also tested with the join-based search.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from newsrank.queries.catalog import all_queries
from newsrank.queries.sql import has_statement, build_statement
from tests.support import assert_matches_sql, lexicons_as_tables, plans_for_large_data

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Compare the selected queries with their SQL and return completed futures by query name.

    The comparisons run concurrently because small Spark jobs spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    items = request.session.items
    cases = [
        item.callspec.params for item in items if "comparisons" in item.fixturenames
    ]
    selected_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir), data_dir, build_statement(name)
        )

    plan_context = (
        plans_for_large_data(spark) if request.param == "awkward" else nullcontext()
    )
    with plan_context, ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_queries_match_reference_sql_with_join_based_search(spark, awkward):
    query_names = [
        *(
            "count_table",
            "topic_counts_accent_folded",
            "weighted_topic_scores",
            "term_usage",
        ),
        *("lexicon_candidates", "lexicon_change_impact"),
        *("stream_daily_topics", "stream_recrawl_topics", "stream_categorization"),
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, awkward), awkward, build_statement(name)
        )

    with lexicons_as_tables(), ThreadPoolExecutor(4) as pool:
        list(pool.map(compare_with_sql, query_names))
