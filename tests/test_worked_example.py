"""Test the pipeline against hand-calculated results for two fictional clients and four articles."""

from dataclasses import replace
from datetime import date

import pytest

from newsrank import Inputs, Settings, Topic, schemas
from newsrank.operators.classification import build_categorization
from newsrank.operators.counting import count_mentions
from newsrank.operators.ranking import rank_with_fanout, with_ranks
from newsrank.plans.stages import classified_links, link_facts, scored_links
from tests.support import assert_same_rows, create_df, collect_sorted

SETTINGS = Settings(as_of=date(2022, 8, 11), team="prueba")
COMPANIES = [
    (1, "ACME SA", "BANCOS", None, "SEGUROS", None),
    (2, "Nova Ltda", "ENERGIA", None, "MINERIA", None),
]
NEWS = [
    (
        "n1",
        "https://a.example/1",
        None,
        "2022-08-11",
        "Acme y las tasas",
        "clima clima clima",
    ),
    ("n2", "https://a.example/2", None, "2022-08-06", "Leyes", "bancos y energia"),
    ("n3", "https://b.example/3", None, "2022-08-09", "Aviso", "nova"),
    ("n4", "http://a.example/4", None, "2022-08-01", "Pacto", "sin menciones"),
]
LINKS = [(1, "n1"), (1, "n2"), (1, "n3"), (2, "n2"), (2, "n3"), (2, "n4")]
LEXICON = [
    ("macroeconomicas", ["tasa"]),
    ("sostenibilidad", ["clima"]),
    ("regulaciones", ["ley"]),
    ("alianzas", ["pacto"]),
    ("avisos", ["aviso"]),
]


@pytest.fixture
def inputs(spark):
    return Inputs(
        create_df(spark, COMPANIES, schemas.COMPANIES),
        create_df(spark, NEWS, schemas.NEWS),
        create_df(spark, LINKS, schemas.LINKS),
        create_df(spark, LEXICON, schemas.LEXICON),
    )


def collect_ranking(inputs, settings, *columns):
    ranked_df = with_ranks(scored_links(inputs, settings))
    return collect_sorted(ranked_df.select("nit", "recomendacion", "new_id", *columns))


def test_categorization(inputs):
    assert collect_sorted(
        build_categorization(classified_links(inputs, SETTINGS), SETTINGS)
    ) == [
        ("prueba", 1, "n1", "Cliente", "Sostenibilidad"),
        ("prueba", 1, "n2", "Sector", "Regulaciones"),
        ("prueba", 1, "n3", "No_aplica", "Descartable"),
        ("prueba", 2, "n2", "Sector", "Regulaciones"),
        ("prueba", 2, "n3", "Cliente", "Otra"),
        ("prueba", 2, "n4", "No_aplica", "Descartable"),
    ]


def test_discarded_links_affect_volume_and_recency_but_not_percentiles(inputs):
    signal_columns = (
        "cnt_noticias",
        "rank_fiabilidad_fuente",
        "ind_reciente",
        "peso_intra_categoria",
    )
    expected = [
        (1, 1, "n1", 3, 1.0, 1.0, 1.0, 5.6),
        (1, 2, "n2", 3, 1.0, 0.5, 2 / 3, 3.1),
        (2, 1, "n2", 3, 1.0, 0.5, 2 / 3, 3.1),
        (2, 2, "n3", 2, 0.5, 0.8, 0.0, 2.3),
    ]
    assert_same_rows(
        collect_ranking(inputs, SETTINGS, *signal_columns, "score1"), expected
    )


def test_fanout_duplicates_shared_articles_and_shifts_percentiles(inputs):
    ranked_df = rank_with_fanout(link_facts(inputs, SETTINGS), SETTINGS)
    assert collect_sorted(
        ranked_df.select("nit", "recomendacion", "new_id", "peso_intra_categoria")
    ) == [
        *[(1, 1, "n1", 1.0), (1, 2, "n2", 0.5), (1, 3, "n2", 0.5)],
        *[(2, 1, "n2", 0.5), (2, 2, "n2", 0.5), (2, 3, "n3", 0.0), (2, 4, "n3", 0.0)],
    ]


def test_custom_topics_and_weights(inputs):
    topics = (Topic("avisos", "Avisos", 5, 1), Topic("regulaciones", "Normas", 1, 2))
    settings = replace(SETTINGS, topics=topics, client_weight=3, plurals=False)
    expected = [
        *[(1, 1, "n1", "Otra", 3.5), (1, 2, "n2", "Otra", 2.0)],
        *[(2, 1, "n3", "Avisos", 16.3), (2, 2, "n2", "Otra", 2.0)],
    ]
    assert_same_rows(collect_ranking(inputs, settings, "categoria", "score1"), expected)


def test_ranking_handles_ties_missing_sources_and_missing_dates(spark, inputs):
    dates_by_id = {
        "new9": "2022-08-11",
        "new10": "2022-08-11",
        "new1": "sin fecha",
        "new99": "2022-08-20",
    }
    news_rows = [
        (new_id, "sin fuente", None, date_str, "acme", None)
        for new_id, date_str in dates_by_id.items()
    ]
    links_df = create_df(spark, [(1, new_id) for new_id in dates_by_id], schemas.LINKS)
    tied_inputs = replace(
        inputs, news=create_df(spark, news_rows, schemas.NEWS), links=links_df
    )
    assert collect_ranking(tied_inputs, SETTINGS, "cnt_noticias", "score1") == [
        (1, 1, "new10", None, 2.0),
        (1, 2, "new9", None, 2.0),
        (1, 3, "new99", None, 2.0),
        (1, 4, "new1", None, None),
    ]


@pytest.mark.parametrize(
    ("switches", "in_title", "in_body"),
    [({}, 1, 0), ({"null_text": "n.n"}, 1, 1), ({"names_as_patterns": True}, 2, 0)],
)
def test_mention_counts_respect_matching_options(
    spark, inputs, switches, in_title, in_body
):
    edge_case_inputs = replace(
        inputs,
        companies=create_df(
            spark, [(1, "N.N SA", "(", None, None, None)], schemas.COMPANIES
        ),
        news=create_df(
            spark, [("n1", None, None, None, "N.N o NÁN", None)], schemas.NEWS
        ),
    )
    counts = count_mentions(edge_case_inputs, replace(SETTINGS, **switches)).first()
    assert (counts.count_name_tittle, counts.count_name_text) == (in_title, in_body)
