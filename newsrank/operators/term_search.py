"""Search articles for the terms of a lexicon of any size in a single pass over their text.

`functions.lexicon` defines what counts as a hit. Two strategies produce identical results. A small
lexicon is compiled into expressions, which need no join. A larger one is kept as a table of ordered
terms and joined to the tokenized articles.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.config import Topic
from newsrank.functions.columns import computed_once
from newsrank.functions.lexicon import WORD_CHARACTER, TermMatcher, TermRules, Terms
from newsrank.operators import skew
from newsrank.operators.batches import Batches, Columns, map_batches, split_batches
from newsrank.sources.scratch import materialize

# Size limits for compiling a lexicon. An expression tries its terms sequentially, so the join is
# faster above these limits.
MAX_COMPILED_TOPICS = 50
COMPILED_CHARACTERS = 30_000

# Text is searched in chunks of this many words, so each row carries one chunk, not the full text.
WORDS_PER_STRETCH = 256

_TITLE, _BODY = "_title_excerpt", "_body_excerpt"
_TOPIC_HITS_TYPE = (
    "array<struct<topic:string,title_hits:array<string>,body_hits:array<string>>>"
)
_TERM_FORMS_SCHEMA = (
    "topic string, term string, position long, form string, pattern string"
)
_ROW_BYTES = 64


def explode_terms(lexicon: DataFrame) -> DataFrame:
    """Explode `(topic, terms)` to `(topic, term, position)`, dropping empty and duplicate terms."""
    exploded = lexicon.select("topic", F.posexplode("terms").alias("position", "term"))
    grouped_terms = exploded.filter(F.col("term") != "").groupBy("topic", "term")
    return grouped_terms.agg(F.min("position").alias("position"))


def build_term_search(lexicon: DataFrame, rules: TermRules = TermRules()) -> TermSearch:
    """Choose a search strategy based on the size of a `(topic, terms)` table."""
    size = F.length(F.concat_ws(" ", "topic", "terms"))
    entry = F.when(size <= COMPILED_CHARACTERS, F.struct("topic", "terms"))
    head = lexicon.select(size.alias("size"), entry.alias("entry")).take(
        MAX_COMPILED_TOPICS + 1
    )
    if (
        len(head) > MAX_COMPILED_TOPICS
        or sum(row.size for row in head) > COMPILED_CHARACTERS
    ):
        return JoinBasedSearch(explode_terms(lexicon), rules, lexicon.select("topic"))
    terms_by_topic = {row.entry.topic: row.entry.terms or [] for row in head}
    return CompiledSearch(lexicon, terms_by_topic, rules)


class TermSearch(ABC):
    """Lexicon search interface. `articles` must have one row per `new_id` and no null text."""

    @property
    @abstractmethod
    def terms(self) -> DataFrame:
        """The lexicon in the format returned by `explode_terms`."""

    @abstractmethod
    def with_counts(self, articles: DataFrame, topics: Sequence[Topic]) -> DataFrame:
        """Add title and body hit counts per category, using 0 for categories not in the lexicon."""

    @abstractmethod
    def topic_counts(self, articles: DataFrame) -> DataFrame:
        """Return `(new_id, topic, count_tittle, count_text)` per article and topic, even if 0."""

    @abstractmethod
    def term_hits(self, articles: DataFrame) -> DataFrame:
        """Return `(new_id, topic, term, title_hits, body_hits)` for terms credited with a hit."""

    @abstractmethod
    def occurrences(self, news: DataFrame, *keep_columns: str) -> DataFrame:
        """Return `(*keep_columns, topic, in_title)` at least once per title or body a topic hits.

        This is stateless and needs no unique ID, so `news` may be a streaming DataFrame.
        """

    @abstractmethod
    def unmatched(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose short, lowercase text in `column` matches no topic."""


class CompiledSearch(TermSearch):
    """Regex-based search for small lexicons, where counting by topic is just a projection."""

    def __init__(self, lexicon: DataFrame, terms_by_topic: Terms, rules: TermRules):
        self._lexicon = lexicon
        self._matcher = TermMatcher(terms_by_topic, rules)

    @property
    def terms(self) -> DataFrame:
        return explode_terms(self._lexicon)

    def with_counts(self, articles: DataFrame, topics: Sequence[Topic]) -> DataFrame:
        counts = {}
        for topic in topics:
            counts[topic.title_count] = self._matcher.count(_TITLE, topic.key)
            counts[topic.body_count] = self._matcher.count(_BODY, topic.key)
        return self._with_excerpts(articles).withColumns(counts).drop(_TITLE, _BODY)

    def topic_counts(self, articles: DataFrame) -> DataFrame:
        return self._hits(articles, "new_id").select(
            "new_id",
            "topic",
            F.size("title_hits").cast("bigint").alias("count_tittle"),
            F.size("body_hits").cast("bigint").alias("count_text"),
        )

    def term_hits(self, articles: DataFrame) -> DataFrame:
        rules = self._matcher.rules
        term_lists = self._matcher.terms.values()
        if any(rules.unlisted_forms(term) for terms in term_lists for term in terms):
            # A hit on an unlisted form cannot be mapped back to its term by text lookup.
            return JoinBasedSearch(self.terms, rules).term_hits(articles)
        hits = self._hits(articles, "new_id").select(
            "new_id",
            "topic",
            F.size("title_hits").alias("n_title"),
            F.posexplode(F.concat("title_hits", "body_hits")).alias("index", "form"),
        )
        hits_with_terms = hits.join(F.broadcast(self._winners()), ["topic", "form"])
        return _count_hits_per_term(
            hits_with_terms.withColumn("in_title", F.col("index") < F.col("n_title"))
        )

    def occurrences(self, news: DataFrame, *keep_columns: str) -> DataFrame:
        in_title_flags = F.array(
            F.when(F.size("title_hits") > 0, True),
            F.when(F.size("body_hits") > 0, False),
        )
        in_title = F.explode(F.array_compact(in_title_flags)).alias("in_title")
        return self._hits(news, *keep_columns).select(*keep_columns, "topic", in_title)

    def unmatched(self, df: DataFrame, column: str) -> DataFrame:
        return df.filter(~self._matcher.hits_any_topic(F.col(column)))

    def _with_excerpts(self, articles: DataFrame) -> DataFrame:
        text_columns = {_TITLE: "news_title", _BODY: "news_text_content"}
        excerpts = {
            name: self._matcher.excerpt(F.lower(text))
            for name, text in text_columns.items()
        }
        return articles.withColumns(excerpts)

    def _hits(self, articles: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per article and topic with the matched text from the title and body."""
        matcher = self._matcher
        entries = [
            F.struct(
                F.lit(topic), matcher.hits(_TITLE, topic), matcher.hits(_BODY, topic)
            )
            for topic in matcher.terms
        ]
        hits = {"_hits": F.array(*entries).cast(_TOPIC_HITS_TYPE)}
        return computed_once(self._with_excerpts(articles), hits).select(
            *keep_columns, F.inline("_hits")
        )

    def _winners(self) -> DataFrame:
        """Map each `(topic, form)` to the first listed term that has that form."""
        rows_by_form = {}
        for topic, terms in self._matcher.terms.items():
            for term in terms:
                for form in self._matcher.rules.forms(term):
                    rows_by_form.setdefault(
                        (topic, form), {"topic": topic, "form": form, "term": term}
                    )
        schema = pa.schema(dict.fromkeys(("topic", "form", "term"), pa.string()))
        table = pa.Table.from_pylist(list(rows_by_form.values()), schema)
        return self._lexicon.sparkSession.createDataFrame(table)


class JoinBasedSearch(TermSearch):
    """Search using a `(topic, term, position)` table of any size; lower positions take precedence.

    Each word of a text is joined to the first words of the terms to get candidate term lengths.
    Only n-grams of those lengths are then extracted and joined to the full terms. Cost therefore
    scales with the number of hits, not with the number of terms, topics or terms sharing a prefix.
    Pass the full list of topics as `topics` if some have no terms.
    """

    def __init__(
        self,
        terms: DataFrame,
        rules: TermRules = TermRules(),
        topics: DataFrame | None = None,
    ):
        self._terms, self._rules = terms, rules
        self._topics = terms.select("topic").distinct() if topics is None else topics
        forms = materialize(_forms(terms, rules))
        n_words = F.size(_split_after_delimiters(F.col("key"))).alias("n_words")
        row_bytes = F.octet_length(F.concat_ws("", *forms.columns)) + _ROW_BYTES
        n_forms, n_bytes, n_lengths, max_words = forms.agg(
            F.count("*"),
            F.zeroifnull(F.sum(row_bytes)),
            F.count_distinct(n_words),
            F.max(n_words),
        ).first()
        self._longest = max_words or 1
        self._forms = F.broadcast(forms) if n_bytes <= skew.BROADCAST_BYTES else forms

        # Always broadcast the first words to avoid shuffling the tokenized text. If there are too
        # many, they share hash buckets; collisions only pass more candidates to the second join.
        max_rows = skew.BROADCAST_BYTES // _ROW_BYTES
        self._n_slots = 2**62 if n_forms <= max_rows else max(max_rows // n_lengths, 1)
        first_word = F.regexp_extract("key", rf"\A{WORD_CHARACTER}*+", 0)
        self._openings = F.broadcast(
            forms.select(self._slot(first_word), n_words).distinct()
        )

    @property
    def terms(self) -> DataFrame:
        return self._terms

    def with_counts(self, articles: DataFrame, topics: Sequence[Topic]) -> DataFrame:
        in_title, counts = F.col("in_title"), {}
        for topic in topics:
            counts[topic.title_count] = F.count_if(
                in_title & (F.col("topic") == topic.key)
            )
            counts[topic.body_count] = F.count_if(
                ~in_title & (F.col("topic") == topic.key)
            )
        hits_by_article = self._hits(articles).groupBy("new_id")
        article_counts = hits_by_article.agg(
            *(count.alias(name) for name, count in counts.items())
        )
        joined = articles.join(article_counts.hint("merge"), "new_id", "left")
        return joined.fillna(0, list(counts)).select(*articles.columns, *counts)

    def topic_counts(self, articles: DataFrame) -> DataFrame:
        # Emulate a cross join: hash each topic to a bucket and replicate articles to all buckets.
        n_topics = max(self._topics.count(), 1)
        bucketed_topics = self._topics.withColumn(
            "number", F.pmod(F.hash("topic"), F.lit(n_topics))
        )
        buckets = F.explode(F.sequence(F.lit(0), F.lit(n_topics - 1))).alias("number")
        all_pairs = skew.lookup_join(
            articles.select("new_id", buckets), bucketed_topics, "number"
        ).drop("number")
        hits = self._hits(articles).unionByName(all_pairs, allowMissingColumns=True)
        return hits.groupBy("new_id", "topic").agg(
            *_title_and_body_counts("count_tittle", "count_text")
        )

    def term_hits(self, articles: DataFrame) -> DataFrame:
        return _count_hits_per_term(self._hits(articles))

    def occurrences(self, news: DataFrame, *keep_columns: str) -> DataFrame:
        return self._in_articles(news, *keep_columns).select(
            *keep_columns, "topic", "in_title"
        )

    def unmatched(self, df: DataFrame, column: str) -> DataFrame:
        texts = df.select(F.col(column).alias("whole"), F.col(column).alias("text"))
        matched = self._candidates(texts).select(F.col("whole").alias(column))
        return skew.anti_join(df, matched, column).select(df.columns)

    def _hits(self, articles: DataFrame) -> DataFrame:
        """Return `(new_id, in_title, topic, term)` for each hit."""
        return _select_non_overlapping_hits(
            self._in_articles(articles, "new_id"), "new_id", "in_title", "topic"
        )

    def _in_articles(self, news: DataFrame, *keep_columns: str) -> DataFrame:
        texts = [
            F.struct(F.lit(in_title).alias("in_title"), F.lower(column).alias("text"))
            for in_title, column in ((True, "news_title"), (False, "news_text_content"))
        ]
        return self._candidates(news.select(*keep_columns, F.inline(F.array(*texts))))

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Expand lowercase `text` to one row per term match, with word offsets `start`, `end`."""
        keep_columns = [name for name in texts.columns if name != "text"]
        offset = F.col("offset")
        word_index = F.col("at")
        n_words = F.col("n_words")
        words = {"words": _split_after_delimiters(self._rules.folded(F.col("text")))}
        offsets = F.sequence(F.lit(0), F.size("words") - 1, F.lit(WORDS_PER_STRETCH))
        chunk = {
            "stretch": F.slice(
                "words", offset + 1, WORDS_PER_STRETCH + self._longest - 1
            )
        }
        chunk_words = F.posexplode(F.slice("stretch", 1, WORDS_PER_STRETCH)).alias(
            "at", "word"
        )
        ngram = _strip_trailing_delimiter(
            F.array_join(F.slice("stretch", word_index + 1, n_words), "")
        )
        candidate_ngrams = (
            computed_once(texts, words)
            .withColumn("offset", F.explode(offsets))
            .transform(computed_once, chunk)
            .select(*keep_columns, "offset", "stretch", chunk_words)
            .select(
                "*",
                self._slot(self._rules.key(_strip_trailing_delimiter(F.col("word")))),
            )
            .join(self._openings, "slot")
            .filter(word_index + n_words <= F.size("stretch"))
            .transform(computed_once, {"found": ngram})
            .select(
                *keep_columns, "found", (offset + word_index).alias("start"), "n_words"
            )
            .withColumn("key", self._rules.key(F.col("found")))
        )
        matches_term = (F.col("found") == F.col("form")) | F.rlike("found", "pattern")
        matches = skew.lookup_join(candidate_ngrams, self._forms, "key").filter(
            matches_term
        )
        # A hit such as 'c++' ends with an empty word, so the next hit may start at that word.
        end = (
            F.col("start")
            + n_words
            - (~F.col("found").rlike(rf"{WORD_CHARACTER}\z")).cast("int")
        )
        return matches.select(
            *keep_columns, "topic", "term", "position", "start", end.alias("end")
        )

    def _slot(self, word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(self._n_slots)).alias("slot")


def _forms(terms: DataFrame, rules: TermRules) -> DataFrame:
    """Return one row per term and inflected form, with the join `key` used to match text."""

    def inflect(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "term"):
            batch_terms = batch["term"].to_pylist()
            forms = [
                (index, form)
                for index, term in enumerate(batch_terms)
                for form in rules.forms(term)
            ]
            row_indices, form_values = map(list, zip(*forms, strict=True))
            patterns = pa.array(map(rules.unlisted_forms, batch_terms), pa.string())
            yield *batch.take(row_indices).columns, form_values, patterns.take(
                row_indices
            )

    non_empty_terms = terms.select("topic", "term", "position").filter(
        F.col("term") != ""
    )
    return (
        map_batches(non_empty_terms, inflect, _TERM_FORMS_SCHEMA)
        .groupBy("topic", "form", "pattern")
        .agg(F.min(F.struct("position", "term")).alias("first"))
        .select(
            "topic", "form", "pattern", "first.*", rules.key(F.col("form")).alias("key")
        )
    )


def _split_after_delimiters(text: Column) -> Column:
    """Tokenize text by appending a space and splitting after every non-word character.

    A hit can only start at the beginning of a token and end just before a token's trailing
    delimiter.
    """
    return F.regexp_extract_all(
        F.concat(text, F.lit(" ")), F.lit(f"(?s){WORD_CHARACTER}*+."), 0
    )


def _strip_trailing_delimiter(words: Column) -> Column:
    return F.left(words, F.length(words) - 1)


def _select_non_overlapping_hits(candidates: DataFrame, *text: str) -> DataFrame:
    """Return the `term` of each candidate that is first at its start and overlaps no earlier hit.

    Candidates can only conflict within a chain of overlapping spans, so each chain, usually a
    single candidate, is resolved independently.
    """
    start = F.col("start")
    window = Window.partitionBy(*text).orderBy(start, "position")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("start", "position", "end", "term"))
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        is_disjoint = candidate["start"] >= F.element_at(acc, -1)["end"]
        return F.when(is_disjoint, F.concat(acc, F.array(candidate))).otherwise(acc)

    selected_hits = F.aggregate("rivals", F.slice("rivals", 1, 1), append_if_disjoint)
    return (
        candidates.withColumn(
            "chain", F.when(F.zeroifnull(previous_max_end) <= start, start)
        )
        .withColumn("chain", F.max("chain").over(running_window))
        .groupBy(*text, "chain")
        .agg(sorted_candidates.alias("rivals"))
        .select(*text, F.explode(selected_hits["term"]).alias("term"))
    )


def _count_hits_per_term(hits: DataFrame) -> DataFrame:
    return hits.groupBy("new_id", "topic", "term").agg(
        *_title_and_body_counts("title_hits", "body_hits")
    )


def _title_and_body_counts(title_alias: str, body_alias: str) -> list[Column]:
    return [
        F.count_if("in_title").alias(title_alias),
        F.count_if(~F.col("in_title")).alias(body_alias),
    ]
