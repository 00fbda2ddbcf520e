"""Test URL rules, and trust scores against dense power iteration. All sites are fictional."""

from random import Random

import numpy as np
import pytest

from newsrank.llm import url_filter
from newsrank.llm.queries import URL_RULES
from newsrank.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"
URL_PARTS_SCHEMA = "host string, path string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.COM/en/a?x#y": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/?u=http://a.com/": ("net", "/fr/", "net/fr/", BLOCK),
        "http://b.com?/": ("b.com", "", None, ALLOW),
        "http://É.com:80/\n#": ("É.com:80", "/\n", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = [*URL_RULES, UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "tie.org")]
    rows = [
        (None, url, html)
        for url in cases
        for html in (None, None, "<a " + "x " * 50_000)
    ]
    pages = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "host", "verdict", "rule"
    )
    classified_df = url_filter.classify_urls(pages, rules, iterations=1)
    actual = collect_sorted(classified_df.select("host", "path", "rule", "verdict"))
    assert actual == sort_rows([*cases.values()] * 3)


def test_rule_table_lookup_matches_brute_force(spark, as_if_large):
    rng = Random(0)

    def generate_url_parts(max_depth):
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_depth))
        return ".".join(labels), "".join(
            rng.choices("/a📈", k=rng.randint(0, max_depth))
        )

    rules = [(rng.choice([ALLOW, BLOCK]), *generate_url_parts(3)) for _ in range(120)]
    urls = [generate_url_parts(5) for _ in range(600)] + [
        ("a." * 100_000 + "b", "/" * 100_000)
    ]
    expected = []
    for host, path in set(urls):
        matching_rules = [
            (
                len(domain + prefix),
                verdict == BLOCK,
                len(domain),
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected += [(host, path, *max(matching_rules)[3:])] if matching_rules else []
    rules_df = with_conflicting_columns(
        create_df(spark, rules, RULES_SCHEMA), "domain", "prefix", "blocks"
    )
    matched_df = url_filter.match_rules(
        create_df(spark, urls, URL_PARTS_SCHEMA), rules_df
    )
    assert len(expected) > 200 and collect_sorted(matched_df) == sort_rows(expected)


def test_match_rules_handles_large_rule_table_with_skewed_host(spark):
    host = "if(id % 2 = 0, 'hot.test', 'site' || id || '.test')"
    path = "'/' || id || '/'"
    rules_df = spark.range(100_000).selectExpr(
        "'block' verdict", f"{host} host", f"{path} path"
    )
    urls_df = spark.range(50_000, 150_000).selectExpr(
        f"'www.' || {host} host", f"{path} || 'page' path"
    )
    matched_df = url_filter.match_rules(urls_df, rules_df)
    counts_df = matched_df.selectExpr(
        "count(*)", "count_if('www.' || rule || 'page' = host || path)"
    )
    assert counts_df.first() == (50_000, 50_000)


def test_empty_rules_match_nothing_and_invalid_rules_raise(spark):
    urls_df = create_df(spark, [("a.test", "/")], URL_PARTS_SCHEMA)
    assert url_filter.match_rules(
        urls_df, url_filter.build_rule_table(spark, [])
    ).isEmpty()
    invalid_rules = [
        ("deny", "a", "/"),
        (None, "b", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "c", None),
    ]
    with pytest.raises(ValueError, match="4 rules"):
        url_filter.match_rules(
            urls_df, create_df(spark, [*invalid_rules, (ALLOW, "a", "/")], RULES_SCHEMA)
        )


def test_distrust_propagates_only_to_hosts_linking_to_blocked_hosts(spark):
    links = {
        "spam.test": '<a href="http://victim.test/">',
        "farm.test": "<A class=x HREF='//Spam.test/buy'> <a href='/about'>",
        "feeder.test": "<a href=https://farm.test>",
        "victim.test": '<a href="/spam.test"> <img data-href="http://spam.test/">',
        "good.test": '<a href="https://news.test/">',
        "news.test": '<a href="https://good.test/"> <a href="http://spam.test/">',
    }
    pages = create_df(
        spark,
        [(1, f"http://{host}/", html) for host, html in links.items()],
        PAGES_SCHEMA,
    )
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "good.test")]
    classified_rows = url_filter.classify_urls(
        pages, rules, threshold=0.05, iterations=4
    ).collect()
    blocked = {row.host for row in classified_rows if row.verdict == BLOCK}
    assert blocked == {"spam.test", "farm.test", "feeder.test"}


def test_trust_scores_match_dense_power_iteration(spark, as_if_large):
    rng, n_hosts = np.random.default_rng(1), 30
    weights = rng.integers(1, 4, (n_hosts, n_hosts)) * (
        rng.random((n_hosts, n_hosts)) < 0.06
    )
    weights[10:, 0] = 1
    seeds = rng.random((n_hosts, 2)) * (rng.random((n_hosts, 2)) < 0.3)

    def power_iterate(matrix, seed):
        matrix = matrix + np.diag(matrix.sum(axis=1) == 0)
        scores = seed
        for _ in range(6):
            scores = 0.15 * seed + 0.85 * scores @ (
                matrix / matrix.sum(axis=1, keepdims=True)
            )
        return scores

    edges = [
        (str(src), str(dst), int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
    ]
    scores_df = url_filter.propagate_trust(
        create_df(
            spark, [*edges, (None, "1", 1)], "source string, target string, weight int"
        ),
        create_df(
            spark,
            [(str(host), *seed) for host, seed in enumerate(seeds)],
            "host string, trust double, distrust double",
        ),
        iterations=6,
    )
    actual = np.zeros((n_hosts, 2))
    for host, *host_scores in scores_df.collect():
        actual[int(host)] = host_scores
    assert np.allclose(
        actual.T,
        [power_iterate(weights, seeds[:, 0]), power_iterate(weights.T, seeds[:, 1])],
    )
    assert np.allclose(actual.sum(axis=0), seeds.sum(axis=0))
