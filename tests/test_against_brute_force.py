"""Check results that have no SQL reference against exact values computed in Python."""

import re
import warnings
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from newsrank.analytics import network
from newsrank.functions.columns import union_batches
from newsrank.operators import patterns
from newsrank.queries import model, reports, sites
from tests.support import (
    connect,
    create_df,
    sort_rows,
    collect_sorted,
    run_reference_sql,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_regex_mention_counts_match_python_re(spark, folder):
    def count_matches(term, text):
        try:
            with warnings.catch_warnings(action="ignore"):
                return len(re.findall(term, text, re.IGNORECASE)) if term else 0
        except re.error:
            return count_matches(re.escape(term), text)

    def get_match_mode(term):
        if not term or set(term).isdisjoint(r"\.^$*+?()[]{}|"):
            return patterns.LITERAL if term else None
        try:
            with warnings.catch_warnings(action="ignore"):
                return (
                    patterns.MATCHES_EMPTY if re.match(term, "") else patterns.PATTERN
                )
        except re.error:
            return patterns.INVALID

    terms = run_reference_sql(
        folder, "company_profiles", "nit, [nombre, subsec, desc_ciuu_grupo]"
    )
    texts = run_reference_sql(
        folder, "clean_articles", "new_id, [news_title, news_text_content]"
    )
    terms, texts = dict(terms), dict(texts)
    expected = [
        (
            nit,
            new_id,
            *(
                count_matches(term, text)
                for term in terms[nit]
                for text in texts[new_id]
            ),
        )
        + tuple(map(get_match_mode, terms[nit]))
        for nit, new_id in run_reference_sql(folder, "valid_links")
    ]
    assert collect_sorted(model.mention_counts_as_patterns(spark, folder)) == sort_rows(
        expected
    )


def test_column_statistics(spark, folder):
    columns = list(zip(*run_reference_sql(folder, "count_table"), strict=True))
    profiles = reports.column_statistics(spark, folder).collect()
    for profile, column in zip(profiles, columns, strict=True):
        values = [value for value in column if value is not None]
        is_numeric = isinstance(values[0], int)
        min_max = (min(values), max(values)) if is_numeric else (None, None)
        assert profile.data_type == ("bigint" if is_numeric else "string")
        assert (profile.n_rows, profile.n_nulls) == (
            len(column),
            len(column) - len(values),
        )
        assert (profile.min_value, profile.max_value) == min_max
        assert profile.n_distinct == pytest.approx(len(set(values)), rel=0.2, abs=2)


def test_source_reach(spark, folder):
    clients = defaultdict(list)
    for source, day, nit in run_reference_sql(
        folder, "relevant_links", "fuente, news_date, nit"
    ):
        if source is not None and day is not None:
            clients[source, "all"].append(nit)
            clients[source, f"{day:%Y-%m}"].append(nit)
    reach = sites.approx_source_reach(spark, folder).collect()
    assert sorted(row[:3] for row in reach) == sorted(
        (*key, len(clients[key])) for key in clients
    )
    for row in reach:
        assert row.n_clients == pytest.approx(
            len(set(clients[row[:2]])), rel=0.1, abs=2
        )


def test_score_quantiles(spark, folder):
    scores = pd.DataFrame(
        run_reference_sql(folder, "rank_links", "categoria, score1")
    ).dropna()
    quantiles = reports.approx_score_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * scores[0].nunique()
    for row in quantiles:
        category_scores = scores[scores[0] == row.categoria][1]
        assert row.n_scores == len(category_scores)
        assert row.score in set(category_scores)
        assert (category_scores < row.score).mean() <= (row.pct + 1) / 100
        assert (category_scores <= row.score).mean() >= (row.pct - 1) / 100


def test_counts_partners_in_large_overlapping_articles_without_pair_explosion(spark):
    def make_links(new_id, start, end):
        return spark.range(start, end).select(
            F.col("id").alias("nit"), new_id.alias("new_id")
        )

    # The three large articles would yield billions of pairs; each company also has a small article.
    links = union_batches(
        *(make_links(F.lit(name), 0, 60_000) for name in ("round-up", "reprint")),
        make_links(F.lit("sequel"), 40_000, 80_000),
        make_links((F.col("id") % 40_000).cast("string"), 0, 80_000),
    )
    sizes = links.groupBy("new_id").agg((F.count("*") - 1).alias("n_others"))
    counts = network.count_distinct_partners(links.join(sizes, "new_id"))
    by_bucket = counts.select(
        (F.col("nit") / 20_000).cast("int"), "n_partners"
    ).distinct()
    assert collect_sorted(by_bucket) == [
        (0, 59_999),
        (1, 60_000),
        (2, 79_999),
        (3, 40_000),
    ]


def test_alliance_groups_respect_min_articles(spark):
    nits_by_article = {
        "a": [1, 2, 3],
        "b": [1, 2],
        "c": [2, 4],
        "d": [2, 4, 5],
        "other topic": [1, 3],
    }
    link_rows = [
        (nit, new_id, "Ninguna" if new_id == "other topic" else "Alianzas")
        for new_id, nits in nits_by_article.items()
        for nit in nits
    ]
    groups = network.find_alliance_groups(
        create_df(spark, link_rows, "nit bigint, new_id string, categoria_2 string"),
        spark.range(1, 6).toDF("nit"),
        min_articles=2,
    )
    assert collect_sorted(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 1, 3),
        (5, 5, 1),
    ]
