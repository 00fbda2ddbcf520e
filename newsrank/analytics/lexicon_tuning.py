"""Lexicon tuning reports: term usage, coverage gaps and the impact of proposed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.analytics.wording import article_total
from newsrank.config import NO_TOPIC, Settings
from newsrank.functions.columns import computed_once
from newsrank.functions.text import MIN_CONTENT_WORD_LENGTH, words
from newsrank.operators.classification import final_category, with_relevance
from newsrank.operators.cleaning import TEXT_COLUMNS, clean_articles
from newsrank.operators.counting import count_mentions
from newsrank.operators.ordering import top_k
from newsrank.operators.skew import lookup_join
from newsrank.operators.term_search import TermSearch
from newsrank.operators.topics import build_lexicon_search, with_article_topic
from newsrank.schemas import Inputs
from newsrank.sources.scratch import materialize

_TERM_KEY = ["topic", "term"]


def count_topic_hits_with_gain(
    articles: DataFrame, search: TermSearch, baseline: TermSearch
) -> DataFrame:
    """Count topic hits with `search`, and the hits `gained` over `baseline` on the same lexicon."""
    join_keys = ["new_id", "topic"]
    total_hits = F.col("count_tittle") + F.col("count_text")
    baseline_counts = baseline.topic_counts(articles).select(
        *join_keys, total_hits.alias("before")
    )
    joined = search.topic_counts(articles).join(
        baseline_counts.hint("merge"), join_keys
    )
    return joined.withColumn("gained", total_hits - F.col("before")).drop("before")


def term_usage(articles: DataFrame, search: TermSearch) -> DataFrame:
    """Count hits and articles per term; zeros mark terms that are unused or shadowed by others."""
    per_term = search.term_hits(articles).groupBy(_TERM_KEY)
    usage = per_term.agg(
        F.sum("title_hits").alias("title_hits"),
        F.sum("body_hits").alias("body_hits"),
        F.count("*").alias("n_articles"),
    )
    return search.terms.select(_TERM_KEY).join(usage, _TERM_KEY, "left").fillna(0)


def weighted_topic_scores(
    news: DataFrame, search: TermSearch, settings: Settings
) -> DataFrame:
    """Score topics, weighting each hit by IDF: ln(total articles / articles matching the term)."""
    hits = materialize(search.term_hits(clean_articles(news, settings.null_text)))
    doc_frequencies = hits.groupBy(_TERM_KEY).agg(F.count("*").alias("n_articles"))
    idf = F.ln(article_total(news) / F.col("n_articles"))
    tf_idf = idf * (settings.title_weight * F.col("title_hits") + F.col("body_hits"))
    weighted_hits = lookup_join(hits, doc_frequencies, _TERM_KEY).withColumn(
        "points", tf_idf
    )
    return weighted_hits.groupBy("new_id", "topic").agg(F.sum("points").alias("score"))


def lexicon_candidates(
    articles: DataFrame,
    search: TermSearch,
    settings: Settings,
    k: int = 20,
    min_articles: int = 3,
) -> DataFrame:
    """Return the `k` most distinctive unmatched words for each dominant topic.

    A word's score is its document frequency within the topic times the log of its lift: the ratio
    of its occurrence rate in the topic's articles to its rate in all articles.
    """
    # Append an empty-string sentinel to every article; its count gives the number of articles.
    distinct_words = F.array_append(
        F.array_distinct(words(*TEXT_COLUMNS, min_length=MIN_CONTENT_WORD_LENGTH)), ""
    )
    doc_frequencies = materialize(
        with_article_topic(articles, search, settings)
        .select("categoria_2", F.explode(distinct_words).alias("word"))
        .groupBy("categoria_2", "word")
        .agg(F.count("*").alias("n_topic"))
        .withColumn("n_all", F.sum("n_topic").over(Window.partitionBy("word")))
    )
    # One row per topic label.
    totals = doc_frequencies.filter(F.col("word") == "").select(
        "categoria_2",
        F.col("n_topic").alias("topic_size"),
        F.col("n_all").alias("corpus_size"),
    )
    n_topic = F.col("n_topic").cast("double")
    n_all = F.col("n_all").cast("double")
    score = n_topic * F.ln(
        (n_topic * F.col("corpus_size")) / (n_all * F.col("topic_size"))
    )
    candidates = (
        doc_frequencies.filter(
            (F.col("categoria_2") != NO_TOPIC) & (F.col("n_topic") >= min_articles)
        )
        .join(F.broadcast(totals), "categoria_2")
        .select(*doc_frequencies.columns, score.alias("score"))
        .filter(F.col("score") > 0)
    )
    unmatched = search.unmatched(candidates, "word")
    return top_k(unmatched, ["categoria_2"], [F.desc("score"), F.asc("word")], k)


def find_frequent_uncovered_words(
    articles: DataFrame,
    search: TermSearch,
    settings: Settings,
    inverse_support: int = 1_000,
) -> DataFrame:
    """Find words with relative frequency >= 1 / `inverse_support` in articles without a topic.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    word_counts = materialize(
        with_article_topic(articles, search, settings)
        .filter(F.col("categoria_2") == NO_TOPIC)
        .select(
            F.explode(words(*TEXT_COLUMNS, min_length=MIN_CONTENT_WORD_LENGTH)).alias(
                "word"
            )
        )
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
    )
    total = word_counts.agg(F.sum("n_occurrences")).scalar()
    return word_counts.filter(F.col("n_occurrences") * inverse_support >= total)


def compute_lexicon_change_impact(
    inputs: Inputs, revised_lexicon: DataFrame, settings: Settings
) -> DataFrame:
    """Count the link category transitions that adopting `revised_lexicon` would produce.

    Both lexicons are applied in one pass over the articles, and mentions are counted once.
    """
    searches = {
        "old_topic": build_lexicon_search(inputs.lexicon, settings),
        "new_topic": build_lexicon_search(revised_lexicon, settings),
    }

    def with_both_topics(articles: DataFrame) -> DataFrame:
        for name, search in searches.items():
            article_topics = with_article_topic(articles, search, settings)
            articles = article_topics.select(
                *articles.columns, F.col("categoria_2").alias(name)
            )
        return articles

    links = count_mentions(inputs, settings, with_both_topics)
    categories = {
        "old_categoria": final_category(F.col("old_topic")),
        "new_categoria": final_category(F.col("new_topic")),
    }
    transitions = computed_once(with_relevance(links), categories).groupBy(*categories)
    return transitions.agg(
        F.count("*").alias("n_links"),
        F.count_distinct("new_id").alias("n_articles"),
        F.count_distinct("nit").alias("n_clients"),
    )
