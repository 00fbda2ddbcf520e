"""Count mentions of the client, its sector and each topic for every valid link.

Article bodies make up most of the data, so a single shuffle by article id serves both deduplication
and the join to the links. Topic counting and lowercasing run once per article before that join,
and the bodies are dropped right after it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.functions.names import clean_name, trade_name
from newsrank.functions.text import count_literal
from newsrank.operators import patterns
from newsrank.operators.cleaning import (
    clean_articles,
    deduplicate_companies,
    deduplicate_links,
)
from newsrank.operators.skew import find_skewed_keys, lookup_join, salted_join
from newsrank.operators.topics import build_lexicon_search, topic_count_columns
from newsrank.schemas import Inputs

# Articles with more links than this are treated as skewed and split across tasks.
SEARCHED_LINKS_PER_TASK = 10_000
# Approximate number of an article's links to batch together for regex matching.
LINKS_PER_BUNDLE = 1_000

# Map the parts of a count column's name to the company column (term) and article column (text).
TERM_COLUMNS = {"name": "nombre", "sect": "subsec", "ciiu": "desc_ciuu_grupo"}
_TEXT_COLUMNS = {"tittle": "news_title", "text": "news_text_content"}

MENTION_COLUMNS = [
    f"count_{term}_{text}" for term in TERM_COLUMNS for text in _TEXT_COLUMNS
]
MODE_COLUMNS = [f"{term}_mode" for term in TERM_COLUMNS]


def count_table_columns(settings: Settings) -> list[str]:
    """Return the column names of the count table, in order."""
    return [
        *("nit", "nombre", "new_id"),
        *("news_url_absolute", "news_init_date", "news_final_date", "news_title"),
        *MENTION_COLUMNS,
        *topic_count_columns(settings),
        "fuente",
    ]


def valid_links(
    links: DataFrame, companies: DataFrame, articles: DataFrame
) -> DataFrame:
    """Join each distinct link to its single company and article row, dropping unmatched links."""
    return lookup_join(
        lookup_join(deduplicate_links(links), companies, "nit"), articles, "new_id"
    )


def build_search_terms(companies: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per company with its cleaned name, trade name and three search terms.

    If `names_as_patterns` is set, also include each term's match mode and original-case text.
    """
    name_cols = {"nombre": clean_name("nombre"), "trade_name": trade_name("nombre")}
    term_cols = {
        f"{term}_term": F.lower(column) for term, column in TERM_COLUMNS.items()
    }
    if settings.names_as_patterns:
        for term, column in TERM_COLUMNS.items():
            term_cols[f"{term}_written"] = F.col(column)
            term_cols[f"{term}_mode"] = patterns.detect_match_mode(
                companies.sparkSession, F.col(column)
            )
    cleaned_companies = deduplicate_companies(companies).withColumns(name_cols)
    return cleaned_companies.withColumns(term_cols).select(
        "nit", *name_cols, *term_cols
    )


def unusable_patterns(companies: DataFrame) -> DataFrame:
    """Return `(nit, field, term, mode)` for terms that are invalid regexes or match empty text."""
    terms = build_search_terms(companies, Settings(names_as_patterns=True))
    term_modes = terms.select(
        "nit", F.inline(F.array(*map(term_reading, TERM_COLUMNS)))
    )
    return term_modes.filter(
        F.col("mode").isin(patterns.INVALID, patterns.MATCHES_EMPTY)
    )


def term_reading(term: str, **more: Column) -> Column:
    """Build a `(field, term, mode, *more)` struct for a term searched with `names_as_patterns`."""
    fields = {
        "field": F.lit(TERM_COLUMNS[term]),
        "term": F.col(f"{term}_written"),
        "mode": F.col(f"{term}_mode"),
    }
    return F.struct(*(column.alias(name) for name, column in (fields | more).items()))


def count_mentions(
    inputs: Inputs,
    settings: Settings,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each valid link with its company names, cleaned article and six mention counts.

    `enrich` adds columns to the cleaned articles, once per article, before the join to the links.
    The lexicon is not read. If `names_as_patterns` is set, `MODE_COLUMNS` hold each term's match
    mode and the `literal_<count>` columns hold its literal match counts.
    """

    def prepare_articles(news: DataFrame) -> DataFrame:
        articles = clean_articles(news, settings.null_text)
        lower_cols = {
            f"lower_{text}": F.lower(column) for text, column in _TEXT_COLUMNS.items()
        }
        return (enrich(articles) if enrich else articles).withColumns(lower_cols)

    literal_counts = {
        f"count_{term}_{text}": count_literal(
            F.col(f"lower_{text}"), F.col(f"{term}_term")
        )
        for term in TERM_COLUMNS
        for text in _TEXT_COLUMNS
    }
    terms = build_search_terms(inputs.companies, settings)
    links = lookup_join(deduplicate_links(inputs.links), terms, "nit")
    skewed_keys = find_skewed_keys(inputs.links, "new_id", SEARCHED_LINKS_PER_TASK)
    if not settings.names_as_patterns:
        return salted_join(
            links, inputs.news, "new_id", skewed_keys, prepare_articles
        ).withColumns(literal_counts)
    batches = _batch_links_by_article(links, inputs.links)
    matched = _with_match_counts(
        salted_join(batches, inputs.news, "new_id", skewed_keys, prepare_articles)
    )
    count_cols = {
        name: F.coalesce(F.get("matches", index), f"literal_{name}")
        for index, name in enumerate(MENTION_COLUMNS)
    }
    literal_cols = {f"literal_{name}": count for name, count in literal_counts.items()}
    return matched.withColumns(literal_cols).withColumns(count_cols).drop("matches")


def count_links(inputs: Inputs, settings: Settings) -> DataFrame:
    """Build the count table: one row per valid link with its mention and topic counts."""
    search = build_lexicon_search(inputs.lexicon, settings)
    count_topics = partial(search.with_counts, topics=settings.topics)
    return count_mentions(inputs, settings, count_topics).select(
        count_table_columns(settings)
    )


def has_mention(term: str, prefix: str = "count") -> Column:
    """Return whether the title or body count is positive for `term` ('name', 'sect' or 'ciiu')."""
    return (F.col(f"{prefix}_{term}_tittle") > 0) | (F.col(f"{prefix}_{term}_text") > 0)


def _batch_links_by_article(links: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Group each article's links into `(new_id, links)` rows, splitting large groups.

    The article text then leaves the JVM once per batch, and a sector shared within a batch is
    searched only once. `raw_links` gives an upper bound on the number of links per article.
    """
    n_batches = F.ceil(F.count("*") / LINKS_PER_BUNDLE).alias("n_bundles")
    batch_counts = (
        raw_links.groupBy("new_id").agg(n_batches).filter(F.col("n_bundles") > 1)
    )
    batch_id = F.pmod(F.xxhash64("nit"), "n_bundles")
    link_array = F.sort_array(F.collect_list(F.struct(*links.drop("new_id").columns)))
    grouped = lookup_join(links, batch_counts, "new_id", "left").groupBy(
        "new_id", batch_id
    )
    return grouped.agg(link_array.alias("links")).select("new_id", "links")


def _with_match_counts(batches: DataFrame) -> DataFrame:
    """Explode batches to one row per link, with regex `matches` in `MENTION_COLUMNS` order."""

    def get_link_patterns(link: Column) -> Column:
        valid_patterns = (
            F.when(link[f"{term}_mode"] == patterns.PATTERN, link[f"{term}_written"])
            for term in TERM_COLUMNS
        )
        return F.array(*valid_patterns)

    def with_link_matches(link: Column, index: Column) -> Column:
        n_counts = len(MENTION_COLUMNS)
        return link.withField(
            "matches", F.slice("all_matches", index * n_counts + 1, n_counts)
        )

    all_patterns = F.flatten(F.transform("links", get_link_patterns))
    texts = [F.col(f"lower_{text}") for text in _TEXT_COLUMNS]
    matched = batches.withColumn(
        "all_matches", patterns.match_counts(batches.sparkSession, all_patterns, texts)
    )
    exploded = matched.select("*", F.inline(F.transform("links", with_link_matches)))
    return exploded.drop("links", "all_matches")
