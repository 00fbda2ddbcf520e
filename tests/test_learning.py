"""Evaluate the ML models on held-out data."""

import random
from itertools import islice, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsrank import read_inputs, schemas
from newsrank.learning import peers, topic_classifier, topic_discovery, word_meanings
from newsrank.operators.cleaning import clean_articles
from newsrank.plans.stages import links_with_relevance
from newsrank.queries import SETTINGS
from newsrank.sources.tables import read_table
from tests.support import create_df

WORDS_BY_TOPIC = {
    "campo": ["cosecha", "siembra", "ganado", "riego", "semilla", "abono", "tractor"],
    "banca": ["credito", "ahorro", "deuda", "interes", "hipoteca", "cartera", "fondo"],
    "puerto": ["barco", "muelle", "carga", "aduana", "naviera", "grua", "flete"],
}
TOPIC_BY_WORD = {
    word: topic for topic, words in WORDS_BY_TOPIC.items() for word in words
}


@pytest.fixture
def themed_news(spark):
    """Return synthetic single-topic articles, plus empty, null-ID and duplicate rows."""
    rng = random.Random(5)
    rows = [
        (f"{topic} {i}", None, None, None, "Noticia", " ".join(rng.sample(words, 5)))
        for topic, words in WORDS_BY_TOPIC.items()
        for i in range(60)
    ]
    edge_cases = [
        ("empty", None, None, None, None, None),
        (None, None, None, None, "x", "y"),
        rows[0],
    ]
    return create_df(spark, rows + edge_cases, schemas.NEWS)


def test_peer_recommendations_beat_popularity_baseline_on_holdout(spark, sample):
    links = links_with_relevance(read_inputs(spark, sample), SETTINGS)
    links = links.withColumn("hidden", F.pmod(F.hash("nit", "new_id"), 7) == 0)
    result = peers.recommend_from_peers(links.where("NOT hidden")).toPandas()

    all_links = links.toPandas()
    train = all_links[~all_links.hidden]
    relevant = all_links[all_links.categoria_1 != "No_aplica"]
    holdout = relevant[relevant.hidden]
    popular_ids = relevant[~relevant.hidden].new_id.value_counts().index[:5]
    assert result.merge(train, on=["nit", "new_id"]).empty
    assert result.score.between(0, 1, inclusive="right").all()
    assert (
        (result.sort_values("place").groupby("nit").cumcount() + 1)
        .eq(result.place)
        .all()
    )
    assert (
        len(result.merge(holdout, on=["nit", "new_id"]))
        > 3 * holdout.new_id.isin(popular_ids).sum()
    )


def test_recommends_top_unseen_articles_from_entire_peer_group(
    spark, awkward, as_if_large
):
    links = links_with_relevance(read_inputs(spark, awkward), SETTINGS)
    all_links = links.toPandas()
    groups = peers.find_peer_groups(
        links.where("categoria_1 <> 'No_aplica'")
    ).toPandas()
    relevant = all_links[all_links.categoria_1 != "No_aplica"].merge(groups)
    result = peers.recommend_from_peers(links).toPandas().sort_values("place")
    assert not result.empty
    for nit, group in groups.itertuples(index=False):
        seen_ids = all_links[all_links.nit == nit].new_id
        unseen = relevant[
            (relevant.peer_group == group) & ~relevant.new_id.isin(seen_ids)
        ]
        assert list(result[result.nit == nit].n_peers) == list(
            unseen.new_id.value_counts()[:5]
        )


def test_discovered_topics_match_ground_truth(warehouse, themed_news):
    articles = clean_articles(themed_news)
    result = topic_discovery.discover_topics(
        warehouse, articles, k=6, n_top=5
    ).toPandas()
    assert len(result) == 6 * articles.count()
    assert np.allclose(result.groupby("new_id").share.sum(), 1)
    dominant_topics = (
        result[result.new_id != "empty"].sort_values("share").groupby("new_id").last()
    )
    for new_id, words in dominant_topics.top_words.items():
        assert {TOPIC_BY_WORD[word] for word in words} == {new_id.split()[0]}


def test_term_neighbours_are_same_topic_words_not_in_lexicon(spark, themed_news):
    terms = [
        ("campo", ["cosecha", "SIEMBRA", None, ""]),
        ("banca", ["credito de ahorro", "nunca"]),
    ]
    result = word_meanings.find_term_neighbours(
        themed_news, create_df(spark, terms, schemas.LEXICON)
    )
    neighbours = result.groupBy("term").agg(F.sort_array(F.collect_list("neighbour")))
    assert dict(neighbours.collect()) == {
        "cosecha": sorted(WORDS_BY_TOPIC["campo"][2:]),
        "SIEMBRA": sorted(WORDS_BY_TOPIC["campo"][2:]),
        "credito de ahorro": sorted(WORDS_BY_TOPIC["banca"][2:]),
    }


def test_short_rare_term_has_neighbours(spark, themed_news):
    rare_term_news = create_df(
        spark, [("rare", None, None, None, "Ley", "aduana carga flete")], schemas.NEWS
    )
    lexicon = create_df(spark, [("normas", ["ley"])], schemas.LEXICON)
    result = word_meanings.find_term_neighbours(
        themed_news.union(rare_term_news), lexicon
    ).collect()
    assert [TOPIC_BY_WORD[row.neighbour] for row in result] == ["puerto"] * 5


def test_word_seen_in_one_article_can_determine_prediction(spark):
    shared_body = " ".join(
        map("".join, islice(product("abcdefghijklmnop", repeat=4), 60_000))
    )
    examples = [
        ("ipc", shared_body, "Macroeconomia"),
        ("ley", shared_body, "Regulaciones"),
    ]
    text_schema = "news_title string, news_text_content string"
    model = topic_classifier.train(
        create_df(spark, examples, f"{text_schema}, hand_label string")
    )
    predictions = topic_classifier.categorize(
        model, create_df(spark, [("ipc", ""), ("ley", "")], text_schema)
    )
    assert [row.predicted for row in predictions.collect()] == [
        "Macroeconomia",
        "Regulaciones",
    ]
