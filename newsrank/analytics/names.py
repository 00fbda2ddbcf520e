"""Match companies to news articles by the trade names used in the press."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.functions.columns import computed_once
from newsrank.functions.lexicon import TermRules
from newsrank.functions.names import (
    normalize_and_join,
    folded_words,
    contains_name,
    trade_name,
)
from newsrank.operators.cleaning import (
    TEXT_COLUMNS,
    clean_articles,
    deduplicate_companies,
    deduplicate_links,
)
from newsrank.operators.counting import (
    TERM_COLUMNS,
    count_mentions,
    has_mention,
    term_reading,
)
from newsrank.operators.patterns import LITERAL
from newsrank.operators.skew import lookup_join
from newsrank.operators.term_search import JoinBasedSearch
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources.scratch import materialize

# Maximum rows in the hash filter. More names add false positives, but never false negatives.
FILTER_SLOTS = 1 << 21


def trade_names(companies: DataFrame) -> DataFrame:
    """Return each company's trade name and the number of other companies that share it."""
    names = _with_trade_name(companies).select("nit", "trade_name")
    duplicate_names = names.groupBy("trade_name").count().filter(F.col("count") > 1)
    return lookup_join(names, duplicate_names, "trade_name", "left").select(
        "nit", "trade_name", F.zeroifnull(F.col("count") - 1).alias("n_namesakes")
    )


def discover_links(inputs: Inputs) -> DataFrame:
    """Link companies to articles whose title or body contains their trade name as whole words.

    Avoids both a company-article cross join and shuffling individual words. Each article's unigrams
    and bigrams are prefiltered map-side by a broadcast hash filter of bounded size; only the
    distinct sequences that could form a name are then joined with the names.
    """
    names = materialize(
        _with_trade_name(inputs.companies).select("nit", "trade_name").dropna()
    )
    name_candidates = (
        _find_name_candidates(clean_articles(inputs.news), _build_name_filter(names))
        .groupBy("new_id", "trade_name")
        .agg(
            F.bool_or(F.col("field") == 0).alias("in_title"),
            F.bool_or(F.col("field") == 1).alias("in_body"),
        )
    )
    existing_links = deduplicate_links(inputs.links).withColumn(
        "is_candidate", F.lit(True)
    )
    return (
        lookup_join(name_candidates, names, "trade_name")
        .join(existing_links, LINK_KEY, "left")
        .select(*LINK_KEY, "in_title", "in_body", "is_candidate")
        .fillna(False, "is_candidate")
    )


def name_match_audit(inputs: Inputs, settings: Settings) -> DataFrame:
    """Count, per client, the links on which substring and trade-name matching agree or differ.

    A substring-only match suggests a false positive inside another word; a word-only match suggests
    a missed mention.
    """
    matches = count_mentions(inputs, settings, with_folded_text).select(
        "nit",
        has_mention("name").alias("substring"),
        contains_name("folded", "trade_name").alias("word"),
    )
    substring_match = F.col("substring")
    word_match = F.col("word")
    return matches.groupBy("nit").agg(
        F.count("*").alias("n_links"),
        F.count_if(substring_match & word_match).alias("n_both"),
        F.count_if(substring_match & ~word_match).alias("n_substring_only"),
        F.count_if(~substring_match & word_match).alias("n_word_only"),
    )


def analyze_pattern_matching(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compare pattern and literal matching for names and descriptions with special characters.

    `mode` is how the term is interpreted, and `n_mentioned` counts the links that match in that
    mode. `n_gained` and `n_lost` count the links on which the result differs from a literal search.
    """
    mention_counts = count_mentions(inputs, replace(settings, names_as_patterns=True))
    term_matches = (
        term_reading(
            term, found=has_mention(term), as_text=has_mention(term, "literal_count")
        )
        for term in TERM_COLUMNS
    )
    non_literal_terms = mention_counts.select(F.inline(F.array(*term_matches))).filter(
        F.col("mode") != LITERAL
    )
    pattern_match = F.col("found")
    literal_match = F.col("as_text")
    return non_literal_terms.groupBy("field", "term", "mode").agg(
        F.count("*").alias("n_links"),
        F.count_if(pattern_match).alias("n_mentioned"),
        F.count_if(pattern_match & ~literal_match).alias("n_gained"),
        F.count_if(~pattern_match & literal_match).alias("n_lost"),
    )


def count_subsector_mentions(companies: DataFrame, news: DataFrame) -> DataFrame:
    """Count company mentions and distinct trade names per article and subsector.

    News about competitors is news about a sector, even if it never uses the sector's description.
    The client list serves as a lexicon: a subsector is a topic whose terms are the trade names of
    its companies, matched longest first. Accents are ignored. Pairs without a hit are omitted.
    """
    terms = _with_trade_name(companies).select(
        F.col("subsec").alias("topic"),
        F.col("trade_name").alias("term"),
        (-F.length("trade_name")).alias("position"),
    )
    search = JoinBasedSearch(
        terms.filter("topic <> ''"), TermRules(endings=(), fold_accents=True)
    )
    by_subsector = search.term_hits(clean_articles(news)).withColumnRenamed(
        "topic", "subsec"
    )
    return by_subsector.groupBy("new_id", "subsec").agg(
        F.sum("title_hits").alias("count_tittle"),
        F.sum("body_hits").alias("count_text"),
        F.count("*").alias("n_names"),
    )


def with_folded_text(articles: DataFrame) -> DataFrame:
    """Add a `folded` column with the title and body normalized for `contains_name`."""
    return articles.withColumn("folded", normalize_and_join(*TEXT_COLUMNS))


def _with_trade_name(companies: DataFrame) -> DataFrame:
    return computed_once(
        deduplicate_companies(companies), {"trade_name": trade_name("nombre")}
    )


def _build_ngrams(words: str, size: int) -> Column:
    """Return the unigrams of a word array if `size` is 1, otherwise its bigrams."""
    if size == 1:
        return F.col(words)
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_compact(bigrams)


def _slot(ngram_col: str) -> Column:
    return F.pmod(F.xxhash64(ngram_col), F.lit(FILTER_SLOTS)).alias("slot")


def _build_name_filter(names: DataFrame) -> DataFrame:
    """Build a hash filter from single-word names and the bigrams of longer names.

    Each slot lists the lengths, in n-grams, of the names whose first n-gram hashes to it.
    """
    ngrams = F.when(F.size("words") == 1, _build_ngrams("words", 1)).otherwise(
        _build_ngrams("words", 2)
    )
    name_ngrams = names.select(F.split("trade_name", " ").alias("words")).select(
        F.greatest(F.size("words") - 1, F.lit(1)).alias("length"),
        F.posexplode(ngrams).alias("at", "piece"),
    )
    length_if_first = F.when(F.col("at") == 0, F.col("length"))
    return name_ngrams.groupBy(_slot("piece")).agg(
        F.collect_set(length_if_first).alias("lengths")
    )


def _find_name_candidates(articles: DataFrame, name_filter: DataFrame) -> DataFrame:
    """Find n-gram sequences that pass the filter and start like a name, per article and field."""
    field_words = F.posexplode(F.array(*map(folded_words, TEXT_COLUMNS))).alias(
        "field", "words"
    )
    ngrams_by_size = F.posexplode(
        F.array(_build_ngrams("words", 1), _build_ngrams("words", 2))
    ).alias("size", "pieces")
    # Each group is bounded by one title or body, and the articles are already partitioned by id.
    matched_ngrams = (
        articles.select("new_id", field_words)
        .select("new_id", "field", ngrams_by_size)
        .select(
            "new_id", "field", "size", F.posexplode_outer("pieces").alias("at", "piece")
        )
        .withColumn("slot", _slot("piece"))
        .join(F.broadcast(name_filter), "slot")
        .groupBy("new_id", "field", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "piece", "lengths"))).alias(
                "kept"
            )
        )
    )

    def build_candidates(first_ngram: Column, index: Column) -> Column:
        def is_contiguous(length: Column) -> Column:
            return (
                F.get("kept", index + length - 1)["at"]
                == first_ngram["at"] + length - 1
            )

        def build_phrase(length: Column) -> Column:
            next_ngrams = F.slice("kept", index + 2, length - 1)["piece"]
            last_words = F.transform(
                next_ngrams, lambda ngram: F.substring_index(ngram, " ", -1)
            )
            return F.concat_ws(" ", first_ngram["piece"], last_words)

        return F.transform(
            F.filter(first_ngram["lengths"], is_contiguous), build_phrase
        )

    candidates = F.array_distinct(F.flatten(F.transform("kept", build_candidates)))
    return matched_ngrams.select(
        "new_id", "field", F.explode(candidates).alias("trade_name")
    )
