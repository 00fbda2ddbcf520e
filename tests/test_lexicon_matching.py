"""Test both lexicon matching strategies against a character-by-character reference scan."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from newsrank import schemas
from newsrank.functions.lexicon import PLURAL_ENDINGS, TermMatcher, TermRules
from newsrank.functions.stemming import StemRules
from newsrank.operators.term_search import (
    CompiledSearch,
    JoinBasedSearch,
    build_term_search,
)
from newsrank.queries.model import count_table
from newsrank.queries.topics import term_usage, topic_counts, topic_counts_stemmed
from tests.support import (
    get_final_plan,
    create_df,
    sort_rows,
    lexicons_as_tables,
    collect_sorted,
    run_reference_sql,
    write_tables,
)

ARTICLES_SCHEMA = "new_id string, news_title string, news_text_content string"


def reference_hits(text, terms):
    def is_word_char(position):
        return 0 <= position < len(text) and (
            text[position].isalnum() or text[position] == "_"
        )

    text, hits, position = text.lower(), [], 0
    forms = [
        term.lower() + suffix
        for term in terms
        if term
        for suffix in ("", *PLURAL_ENDINGS)
    ]
    while position < len(text):
        matches = [
            form
            for form in forms
            if text.startswith(form, position)
            and not is_word_char(position - 1)
            and not is_word_char(position + len(form))
        ]
        hits += matches[:1]
        position += len(matches[0]) if matches else 1
    return hits


def collect_spark_hits(spark, matcher, texts):
    texts_df = create_df(spark, [(text,) for text in texts], "text string")
    excerpts_df = texts_df.withColumn("excerpt", matcher.excerpt(F.lower("text")))
    hits_df = excerpts_df.select(
        *(matcher.hits("excerpt", topic) for topic in matcher.terms)
    )
    return [list(row) for row in hits_df.collect()]


def make_stem_matcher(*terms):
    return TermMatcher({"topic": terms}, StemRules())


def random_string(dice, longest, extra=()):
    tokens = ["a", "b", "É", "es", "s", " ", " ", " ", "+", "_", "|", "1", "𝐀", "\n"]
    return "".join(dice.choices([*tokens, *extra], k=dice.randint(0, longest)))


@pytest.mark.parametrize(
    ("terms", "text", "expected"),
    [
        (["sol"], "sol SOLES sols solses solar", ["sol", "soles", "sols", "solses"]),
        (["ambiente", "medio ambiente"], "medio ambiente", ["medio ambiente"]),
        (["banco", "banco central"], "Banco Central", ["banco"]),
        (["inflacion"], "inflación", []),
        (["inflación"], "INFLACIÓN", ["inflación"]),
        (["ley"], "_ley ley2 éley 𝐀ley ley𝐀 📈ley ley\u0301", ["ley", "ley"]),
        (["i+d", "a|b"], "iid i+d a b a|b", ["i+d", "a|b"]),
        ([None, ""], "s es", []),
    ],
)
def test_matcher_returns_expected_hits(spark, terms, text, expected):
    assert collect_spark_hits(spark, TermMatcher({"topic": terms}), [text]) == [
        [expected]
    ]


@pytest.mark.parametrize("seed", range(25))
def test_random_lexicon_hits_match_reference(spark, seed):
    rng = random.Random(seed)
    random_text = partial(random_string, rng)
    terms = {
        topic: [random_text(4) for _ in range(rng.randint(1, 4))] for topic in "xyz"
    }
    extra_tokens = [term for topic_terms in terms.values() for term in topic_terms] + [
        "z" * 9,
        "z" * 13,
    ]
    texts = [random_text(40, extra_tokens) for _ in range(300)]
    expected = [
        [reference_hits(text, topic_terms) for topic_terms in terms.values()]
        for text in texts
    ]
    assert collect_spark_hits(spark, TermMatcher(terms), texts) == expected


def test_finds_all_hits_in_very_long_text(spark):
    text = "sol " * 100_000 + "x " * 100_000 + "sol"
    [[hits]] = collect_spark_hits(spark, TermMatcher({"topic": ["sol"]}), [text])
    assert len(hits) == 100_001


def test_stems_match_inflected_forms_but_not_other_words(spark):
    matcher = make_stem_matcher("regulacion", "ley", "banco central", "juez", "i+d")
    texts = [
        "Regulación, regulaciones, regulado y reguló",
        "leyes de los bancos centrales, jueces e I+D",
        "leyenda regularidad banco de central juego",
    ]
    assert collect_spark_hits(spark, matcher, texts) == [
        [["regulacion", "regulaciones", "regulado", "regulo"]],
        [["leyes", "bancos centrales", "jueces", "i+d"]],
        [[]],
    ]


def test_stemmed_counts_report_gain_over_baseline(spark, sample):
    baseline_counts = {
        row[:2]: row[2] + row[3] for row in run_reference_sql(sample, "topic_counts")
    }
    stemmed_rows = topic_counts_stemmed(spark, sample).collect()
    assert {
        row[:2]: row.count_tittle + row.count_text - row.gained for row in stemmed_rows
    } == baseline_counts
    assert all(
        row.count_tittle + row.count_text > 0
        for row in stemmed_rows
        if baseline_counts[row[:2]]
    )
    [(accent_folding_gain,)] = run_reference_sql(
        sample, "topic_counts_accent_folded", "sum(gained)"
    )
    assert sum(row.gained for row in stemmed_rows) > accent_folding_gain > 0


def test_stem_matches_only_suffixes_of_its_inflection_class(spark):
    matcher = make_stem_matcher("leyes", "jueces", "premio", "estado", "inversiones")
    texts = [
        "ley, juez, premiado, estados e inversión",
        "estadio premier leyó inversionista",
    ]
    expected_hits = ["ley", "juez", "premiado", "estados", "inversion"]
    assert collect_spark_hits(spark, matcher, texts) == [[expected_hits], [[]]]


def test_lexicon_supports_hundreds_of_topics(spark, tmp_path):
    tables = {
        "companies": [(1, "ACME", None, None, None, None)],
        "news": [("n1", None, None, None, "Ley", "x7 x199 x199")],
        "company_news": [(1, "n1")],
        "topic_lexicon": [
            *((f"t{n}", [f"x{n}"]) for n in range(200)),
            ("regulaciones", ["ley"]),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert count_table(spark, data_dir).first().count_regulaciones_tittle == 1
    counts = collect_sorted(topic_counts(spark, data_dir).drop("new_id"))
    assert len(counts) == 201
    nonzero_counts = [row for row in counts if any(row[1:])]
    assert nonzero_counts == [("regulaciones", 1, 0), ("t199", 0, 2), ("t7", 0, 1)]


@pytest.mark.parametrize("too_large_to_broadcast", [False, True])
def test_join_based_search_counts_match_reference(
    spark, request, too_large_to_broadcast
):
    if too_large_to_broadcast:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    random_text = partial(random_string, rng)
    terms = {
        f"t{n}": [random_text(5) for _ in range(rng.randint(0, 6))] + [None]
        for n in range(120)
    }
    terms |= {"chained": ["a a", "a"], "nothing": None}
    extra_tokens = [
        "a a a ",
        *filter(None, rng.sample(sum(filter(None, terms.values()), []), 60)),
    ]
    rows = [
        (str(n), random_text(6, extra_tokens), random_text(40, extra_tokens))
        for n in range(60)
    ]
    with lexicons_as_tables():
        search = build_term_search(create_df(spark, terms.items(), schemas.LEXICON))
        counts = collect_sorted(
            search.topic_counts(create_df(spark, rows, ARTICLES_SCHEMA))
        )
    assert counts == sort_rows(
        (
            new_id,
            topic,
            *(len(reference_hits(text, topic_terms or [])) for text in texts),
        )
        for new_id, *texts in rows
        for topic, topic_terms in terms.items()
    )


@pytest.mark.parametrize(
    "rules", [TermRules(endings=()), TermRules(fold_accents=True), StemRules()]
)
def test_compiled_and_join_based_search_return_same_results(spark, rules):
    rng = random.Random(6)
    words = [
        "banco",
        "bancos",
        "bancario",
        "central",
        "centrales",
        "centro",
        "de",
        "luz",
        "luces",
    ]
    words += [
        "reguló",
        "Regulación",
        "regulado",
        "g20",
        "g20es",
        "g20estado",
        "i",
        "d",
        "ds",
        "m²",
    ]

    def random_phrase(longest):
        sampled_words = rng.choices(words, k=rng.randint(1, longest))
        return "".join(word + rng.choice("      +2") for word in sampled_words)[:-1]

    topics = [(f"t{n}", [random_phrase(3) for _ in range(8)]) for n in range(12)]
    lexicon_df = create_df(spark, topics, schemas.LEXICON)
    articles_df = create_df(
        spark,
        [(str(n), random_phrase(5), random_phrase(60)) for n in range(200)],
        ARTICLES_SCHEMA,
    )
    compiled_search = build_term_search(lexicon_df, rules)
    with lexicons_as_tables():
        join_search = build_term_search(lexicon_df, rules)
        hits = collect_sorted(join_search.term_hits(articles_df))
        counts = collect_sorted(join_search.topic_counts(articles_df))
    assert (type(compiled_search), type(join_search)) == (
        CompiledSearch,
        JoinBasedSearch,
    )
    assert len(hits) > 3_000 and hits == collect_sorted(
        compiled_search.term_hits(articles_df)
    )
    assert counts == collect_sorted(compiled_search.topic_counts(articles_df))


def test_first_listed_term_takes_precedence_in_very_large_lexicon(spark, tmp_path):
    filler_terms = [f"banco de prueba {n}" for n in range(30_000)]
    body = (
        "el Banco Central, los bancos y el banco de prueba 29999. "
        + "banco de nada " * 10_000
    )
    tables = {
        "companies": [(1, "ACME", None, None, None, None)],
        "news": [("n1", None, None, None, "Banco central", body), ("n2", *[None] * 5)],
        "company_news": [(1, "n1"), (1, "n2")],
        "topic_lexicon": [
            ("alianzas", ["banco", *filler_terms, "banco central", "central"]),
            ("regulaciones", [*filler_terms, "banco central", "banco", "central"]),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert collect_sorted(
        term_usage(spark, data_dir).filter("n_articles > 0").drop("n_articles")
    ) == [
        ("alianzas", "banco", 1, 10_003),
        ("alianzas", "central", 1, 1),
        ("regulaciones", "banco central", 1, 1),
        ("regulaciones", "banco de prueba 29999", 0, 1),
        ("regulaciones", "banco", 0, 10_001),
    ]
    counts_df = count_table(spark, data_dir).select(
        "count_alianzas_text", "count_regulaciones_text"
    )
    assert collect_sorted(counts_df) == [(0, 0), (10_004, 10_003)]


def test_text_is_scanned_once_regardless_of_topic_count(spark, tmp_path):
    tables = {
        "news": [(f"n{n}", None, None, None, "Ley", f"x{n} x{n}") for n in range(5)],
        "topic_lexicon": [(f"t{n}", [f"x{n}"]) for n in range(5_000)],
    }
    counts_df = topic_counts(spark, write_tables(tmp_path, tables))
    plan = get_final_plan(counts_df)
    assert plan.count("FileScan parquet [new_id") == 1
    assert plan.count("regexp_extract_all(concat(text") == 1
    assert collect_sorted(counts_df.groupBy("count_text").count()) == [
        (0, 24_995),
        (2, 5),
    ]
