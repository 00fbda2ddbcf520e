"""Test the reports on a small synthetic dataset against hand-computed results.

Site a has 8 valid links, site b 2 and site c 1, so their reliabilities are 1, 0.5 and 0. The oldest
linked article is 10 days old. That gives these scores, in rank order for each client:

    Acme    n1  Cliente  Macroeconomia  2 * 2.0 + 1 + 0.8 = 5.8
            n2  Cliente  Alianzas       2 * 1.4 + 1 + 0.8 = 4.6  (higher intensity breaks the tie)
            n3  Cliente  Alianzas       2 * 1.4 + 1 + 0.8 = 4.6
            n4  Cliente  Otra           2 * 0.5 + 0.5 + 0 = 1.5
            n5  Sector   Regulaciones   no valid date, so ranked last
    Nova    n2  Cliente  Alianzas       4.6
            n4  Cliente  Otra           1.5  (the name matches a substring of 'renovar')
    Zorva   n2  Cliente  Alianzas       4.6
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log, log2, sqrt

import numpy as np
import pytest

from newsrank.queries.catalog import all_queries
from tests.support import assert_same_rows, collect_sorted, write_tables

A, B, C = (f"https://{site}.example/" for site in "abc")
EARLY = datetime(2022, 8, 1)
LATE = datetime(2022, 8, 2)

INPUT_TABLES = {
    "companies": [
        *[(1, "ACME SA", "banca", "fondo", None, "fondo")] * 2,
        (2, "NOVA LTDA", "banca", "Fondo", "", None),
        (3, "Zorva", "agro", None, None, None),
        (4, "Tel S.A.", "banca", None, None, None),
        (5, None, None, None, None, None),
        (None, "", None, "pesca", None, None),
    ],
    "news": [
        ("n1", A, None, "2022-08-13", "Tasa", "acme tasas fondo"),
        *[("n2", A, None, "20220813", "Pacto", "acme nova zorva tel firma")] * 2,
        ("n3", A, None, "2022-08-13", None, "acme pacto firma"),
        ("n4", B, None, "2022-08-05", "Acme", "renovar inflación renovar"),
        ("n5", C, None, "pronto", "Ley", "banca"),
        ("n6", "a.example", None, "2020-01-01", "Pacto firma", None),
        (None, A, None, "2022-08-13", "Sin id", ""),
    ],
    "company_news": [
        *((1, new_id) for new_id in ("n1", "n1", "n2", "n3", "n4", "n5", "n9", None)),
        *((2, "n2"), (2, "n4"), (3, "n2"), (3, "n1"), (4, "n2"), (5, "n1"), (9, "n1")),
    ],
    "topic_lexicon": [
        ("macroeconomicas", ["tasa", "inflacion", "tasa"]),
        ("alianzas", ["pacto", "pacto firma", None]),
        ("regulaciones", ["ley"]),
    ],
    "lexicon_files": [
        (1, '{"alianzas": ["firma"], "innovacion": ["renovar"]}'),
        (2, "{"),
    ],
    "topic_labels": [
        *(
            ("n1", "Macroeconomia"),
            ("n2", "Otra"),
            ("n2", "Alianzas"),
            ("n4", "Alianzas"),
        ),
        *(
            ("n3", "Otra"),
            ("n3", "Otra"),
            ("n3", "Alianzas"),
            ("n5", "otra"),
            ("n9", "Otra"),
        ),
    ],
    "link_ratings": [
        *(
            (1, "n1", 1, EARLY),
            (1, "n1", 0, LATE),
            (1, "n3", 0, LATE),
            (1, "n3", 1, LATE),
        ),
        *(
            (1, "n5", 1, EARLY),
            (1, "n5", None, LATE),
            (2, "n2", 0, LATE),
            (3, "n1", 1, LATE),
        ),
    ],
}

EXPECTED_RANKING = [
    *((1, "n1", 5.8, 1), (1, "n2", 4.6, 2), (1, "n3", 4.6, 3)),
    *((1, "n4", 1.5, 4), (1, "n5", None, 5)),
    *((2, "n2", 4.6, 1), (2, "n4", 1.5, 2), (3, "n2", 4.6, 1)),
]
NO_TOPICS = (0, 0, 0, 0, 0, 0, 0)

# Site a covers three companies and site b covers two, both of which site a also covers.
AUTHORITY_SCORES = np.linalg.matrix_power([[3, 2], [2, 2]], 10).sum(axis=1)
# Acme and Nova share two articles, and each shares one with Zorva. Each iteration therefore
# updates Zorva's score z to 0.05 + 0.85 (1 - z) / 3, which converges to 20 / 77.
ZORVA_SCORE = 20 / 77
# Document frequencies over the six articles: 1 each for 'tasa', 'tasas' and 'fondo'; 4 for 'acme'.
FUND_COSINE = log(6) / sqrt(3 * log(6) ** 2 + log(6 / 4) ** 2)

# Query name -> (columns to compare, expected rows).
EXPECTED = {
    "input_audit": (
        "*",
        [
            *(("company_null_nit", 7, 1), ("company_repeated_nit", 7, 1)),
            ("company_no_name", 7, 2),
            *(
                ("news_null_id", 8, 1),
                ("news_repeated_id", 8, 1),
                ("news_no_source", 8, 1),
            ),
            *(("news_bad_date", 8, 1), ("news_no_body", 8, 2)),
            *(("link_null_key", 15, 1), ("link_repeated", 15, 1)),
            *(("link_unknown_company", 15, 1), ("link_unknown_article", 15, 1)),
        ],
    ),
    "industry_vocabulary": ("*", [("",), ("Fondo",), ("fondo",), ("pesca",)]),
    "distinct_client_names": (
        "*",
        [("acme",), ("nova",), ("zorva",), ("tel s.a.",), (None,)],
    ),
    "client_candidates": (
        "*",
        [
            *((1, "n1", 2, "Tasa", "Macroeconomia"), (1, "n2", 1, "Pacto", "Alianzas")),
            *((1, "n3", 1, "", "Alianzas"), (1, "n4", 1, "Acme", "Ninguna")),
            *((1, "n5", 1, "Ley", "Regulaciones"), (1, "n9", 1, None, None)),
        ],
    ),
    "label_drilldown": (
        "nit new_id count_name_tittle count_name_text",
        [(1, "n4", 1, 0), (2, "n4", 0, 2)],
    ),
    "label_distribution": (
        "*",
        [
            ("Cliente", "Macroeconomia", "Macroeconomia", 1, 1),
            ("Cliente", "Alianzas", "Alianzas", 4, 3),
            ("Cliente", "Ninguna", "Otra", 2, 2),
            ("Sector", "Regulaciones", "Regulaciones", 1, 1),
            ("No_aplica", "Macroeconomia", "Descartable", 2, 2),
            ("No_aplica", "Alianzas", "Descartable", 1, 1),
        ],
    ),
    "client_coverage": ("*", [(3, 5, 5)]),
    "top_recommendations": (
        "nit new_id score1 recomendacion",
        [row for row in EXPECTED_RANKING if row[3] <= 3],
    ),
    "ranking_preview": ("nit new_id score1 recomendacion", EXPECTED_RANKING),
    "sector_fallback": (
        "*",
        [(2, "n1", 5.8, 3), (4, "n1", 5.8, 1), (4, "n2", 4.6, 2), (4, "n3", 4.6, 3)],
    ),
    "diverse_recommendations": (
        "nit new_id recomendacion place",
        [
            *((1, "n1", 1, 1), (1, "n2", 2, 2), (1, "n4", 4, 3)),
            *((2, "n2", 1, 1), (2, "n4", 2, 2), (3, "n2", 1, 1)),
        ],
    ),
    "weight_sensitivity": (
        "*",
        [
            *(("no_source", 1, 3, 3, "n1"), ("no_recency", 1, 3, 3, "n1")),
            # The top three tie on score; n1 has the top percentile as the only link in its topic.
            ("flat_categories", 1, 3, 3, "n1"),
            *(
                (scenario, nit, n_top, n_top, "n2")
                for scenario in ("no_source", "no_recency", "flat_categories")
                for nit, n_top in ((2, 2), (3, 1))
            ),
        ],
    ),
    "ranking_quality": (
        "*",
        [
            (1, 3, 2, 2 / 3, (1 / log2(3) + 1 / 2) / (1 + 1 / log2(3))),
            (2, 1, 0, 0.0, None),
        ],
    ),
    "company_news_profile": (
        "*",
        [
            (1, 5, 4, 1, 1, 0, 0, 1, 2, 0, 1, 3, date(2022, 8, 13)),
            (2, 2, 2, 0, 0, 0, 0, 0, 1, 0, 1, 2, date(2022, 8, 13)),
            (3, 2, 1, 0, 0, 0, 0, 0, 1, 0, 0, 1, date(2022, 8, 13)),
            *((nit, 1, 0, 0, *NO_TOPICS, 0, None) for nit in (4, 5)),
        ],
    ),
    "sector_topic_trend": (
        "*",
        [
            ("banca", "Otra", date(2022, 8, 1), 1, 0, 1.0),
            ("banca", "Macroeconomia", date(2022, 8, 8), 1, 0, 1 / 3),
            ("banca", "Alianzas", date(2022, 8, 8), 2, 0, 2 / 3),
            ("agro", "Alianzas", date(2022, 8, 8), 1, 0, 1.0),
        ],
    ),
    "coverage_spikes": ("*", [(1, date(2022, 8, 13), 3, 1)]),
    "discover_links": (
        "*",
        [
            *((1, new_id, False, True, True) for new_id in ("n1", "n2", "n3")),
            (1, "n4", True, False, True),
            *((nit, "n2", False, True, True) for nit in (2, 3, 4)),
        ],
    ),
    "name_match_audit": (
        "*",
        [
            (1, 5, 4, 0, 0),
            (2, 2, 1, 1, 0),
            (3, 2, 1, 0, 0),
            (4, 1, 0, 0, 1),
            (5, 1, 0, 0, 0),
        ],
    ),
    "sector_similarity": ("similarity", [(FUND_COSINE,), *[(0.0,)] * 10]),
    "co_mentions": (
        "*",
        [(1, 2, 2, 1, 2 / 4), (1, 3, 1, 1, 1 / 4), (2, 3, 1, 1, 1 / 2)],
    ),
    "client_co_mentions": ("*", [(1, 2, 2, 1, 2 / 4), (1, 3, 1, 1, 1 / 4)]),
    "fanout_rank_ranges": (
        "nit new_id first_rank last_rank",
        [
            *((1, "n1", 1, 3), (1, "n2", 4, 7), (1, "n3", 8, 8)),
            *((1, "n4", 9, 10), (1, "n5", 11, 11)),
            *((2, "n2", 1, 4), (2, "n4", 5, 6), (3, "n2", 1, 4)),
        ],
    ),
    "company_influence": (
        "*",
        [
            (1, 2, (1 - ZORVA_SCORE) / 2),
            (2, 2, (1 - ZORVA_SCORE) / 2),
            (3, 2, ZORVA_SCORE),
        ],
    ),
    "source_authority": (
        "*",
        [
            (A, 3, AUTHORITY_SCORES[0] / AUTHORITY_SCORES.sum()),
            (B, 2, AUTHORITY_SCORES[1] / AUTHORITY_SCORES.sum()),
        ],
    ),
    "source_relevance_rate": (
        "*",
        [
            (A, 8, 5, (5 + 80 / 11) / 18),
            (B, 2, 2, (2 + 80 / 11) / 12),
            (C, 1, 1, (1 + 80 / 11) / 11),
        ],
    ),
    "term_usage": (
        "*",
        [
            *(
                ("macroeconomicas", "tasa", 1, 1, 1),
                ("macroeconomicas", "inflacion", 0, 0, 0),
            ),
            *(("alianzas", "pacto", 2, 1, 3), ("alianzas", "pacto firma", 0, 0, 0)),
            ("regulaciones", "ley", 1, 0, 1),
        ],
    ),
    "weighted_topic_scores": (
        "*",
        [
            *(
                ("n1", "macroeconomicas", 4 * log(6)),
                ("n5", "regulaciones", 3 * log(6)),
            ),
            *(("n2", "alianzas", 3 * log(2)), ("n3", "alianzas", log(2))),
            ("n6", "alianzas", 3 * log(2)),
        ],
    ),
    "lexicon_candidates": ("*", [("Alianzas", "firma", 3, 3, 3 * log(2), 1)]),
    "approx_uncovered_words": ("*", [("acme", 1), ("inflación", 1), ("renovar", 2)]),
    "lexicon_change_impact": (
        "*",
        [
            *(("Alianzas", "Alianzas", 4, 2, 3), ("Otra", "Innovacion", 2, 1, 2)),
            *(("Macroeconomia", "Otra", 1, 1, 1), ("Regulaciones", "Otra", 1, 1, 1)),
            ("Descartable", "Descartable", 3, 2, 3),
        ],
    ),
    "topic_rule_accuracy": (
        "*",
        [
            *(("Macroeconomia", "Macroeconomia", 1, 1.0), ("Otra", "Alianzas", 1, 1.0)),
            *(("Alianzas", "Alianzas", 1, 0.5), ("Alianzas", "Otra", 1, 0.5)),
        ],
    ),
    "topic_counts_accent_folded": (
        "count_tittle count_text gained",
        [(1, 1, 0), (0, 1, 0), (0, 1, 1), *[(1, 0, 0)] * 3, *[(0, 0, 0)] * 12],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each query's rows, keyed by query name.

    The queries run concurrently because small Spark jobs spend most of their time waiting.
    """
    data_dir = write_tables(tmp_path_factory.mktemp("world"), INPUT_TABLES)

    def run_query(name):
        return collect_sorted(
            all_queries()[name](spark, data_dir).select(EXPECTED[name][0].split())
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])
