"""Article topic queries for the lexicon and its matching variants, plus lexicon tuning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsrank.analytics import evaluation, lexicon_tuning, sites
from newsrank.functions.lexicon import TermRules
from newsrank.functions.stemming import StemRules
from newsrank.operators import topics
from newsrank.operators.cleaning import clean_articles
from newsrank.operators.skew import semi_join
from newsrank.operators.term_search import TermSearch, build_term_search
from newsrank.queries import SETTINGS
from newsrank.queries.inputs import read_inputs, read_table
from newsrank.sources import lexicons


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count whole-word hits per topic, including plurals, in each article's title and body."""
    return _load_term_search(spark, folder).topic_counts(_articles(spark, folder))


def topic_counts_no_plurals(spark: SparkSession, folder: str) -> DataFrame:
    """Count topic hits without matching plural forms of the terms."""
    return _load_term_search(spark, folder, TermRules(endings=())).topic_counts(
        _articles(spark, folder)
    )


def topic_counts_accent_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Count accent-insensitive topic hits and the gain over baseline matching."""
    return _counts_with_gain(spark, folder, TermRules(fold_accents=True))


def topic_counts_stemmed(spark: SparkSession, folder: str) -> DataFrame:
    """Count topic hits using Spanish stemming, and the gain over baseline matching."""
    return _counts_with_gain(spark, folder, StemRules())


def article_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's six topic intensities and its dominant topic."""
    classified_df = topics.with_article_topic(
        _articles(spark, folder), _load_term_search(spark, folder), SETTINGS
    )
    return classified_df.select(
        "new_id", *(topic.intensity for topic in SETTINGS.topics), "categoria_2"
    )


def url_section_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's topic and the most frequent topic of the site section in its URL."""
    classified_df = topics.with_article_topic(
        _articles(spark, folder), _load_term_search(spark, folder), SETTINGS
    )
    return sites.compute_section_topics(classified_df)


def topic_rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon's dominant topic against analyst labels."""
    labels_df = read_table(spark, folder, "topic_labels")
    labelled_df = clean_articles(
        semi_join(read_table(spark, folder, "news"), labels_df, "new_id")
    )
    classified_df = topics.with_article_topic(
        labelled_df, _load_term_search(spark, folder), SETTINGS
    )
    return evaluation.compute_rule_confusion_matrix(classified_df, labels_df, SETTINGS)


def term_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hits and articles attributed to each lexicon term."""
    return lexicon_tuning.term_usage(
        _articles(spark, folder), _load_term_search(spark, folder)
    )


def weighted_topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute IDF-weighted topic scores per article, so rare terms outweigh common ones."""
    news_df = read_table(spark, folder, "news")
    return lexicon_tuning.weighted_topic_scores(
        news_df, _load_term_search(spark, folder), SETTINGS
    )


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most distinctive words per topic that the lexicon does not match."""
    articles_df = _articles(spark, folder)
    return lexicon_tuning.lexicon_candidates(
        articles_df, _load_term_search(spark, folder), SETTINGS
    )


def approx_uncovered_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent words in articles that match no topic."""
    articles_df = _articles(spark, folder)
    return lexicon_tuning.find_frequent_uncovered_words(
        articles_df, _load_term_search(spark, folder), SETTINGS
    )


def lexicon_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how links would be recategorized under the latest valid lexicon revision."""
    revised_lexicon_df = lexicons.get_latest_lexicon(
        read_table(spark, folder, "lexicon_files")
    )
    return lexicon_tuning.compute_lexicon_change_impact(
        read_inputs(spark, folder), revised_lexicon_df, SETTINGS
    )


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return clean_articles(read_table(spark, folder, "news"))


def _load_term_search(
    spark: SparkSession, folder: str, rules: TermRules = TermRules()
) -> TermSearch:
    return build_term_search(read_table(spark, folder, "topic_lexicon"), rules)


def _counts_with_gain(spark: SparkSession, folder: str, rules: TermRules) -> DataFrame:
    variant_search = _load_term_search(spark, folder, rules)
    baseline_search = _load_term_search(spark, folder)
    return lexicon_tuning.count_topic_hits_with_gain(
        _articles(spark, folder), variant_search, baseline_search
    )
