"""Test matching names and descriptions as regular expressions, with Python's `re` as reference.

The names are synthetic. Many are deliberately invalid or trigger catastrophic backtracking.
"""

import random
import re
from dataclasses import replace
from unittest import mock

import pyarrow as pa
import pytest

from newsrank import read_inputs
from newsrank.operators import counting, patterns
from newsrank.operators.patterns import INVALID, LITERAL, MATCHES_EMPTY, PATTERN
from newsrank.plans import model
from newsrank.queries import SETTINGS
from newsrank.queries.model import mention_counts_as_patterns
from tests.support import get_final_plan, collect_sorted, write_tables

LONG_TEXT = "uno " * 30_000

# Case name -> (term, text, expected count, expected match mode).
CASES = {
    "plain": ("nova", "Renovar de NOVA", 2, LITERAL),
    "wildcard": ("a.b", "a.b axb a\nb", 2, PATTERN),
    "accented capitals": ("cami.n ágil", "CAMIÓN ÁGIL camión agil", 1, PATTERN),
    "repetition": ("i+d", "i+d id iid", 2, PATTERN),
    "group": ("tel (sur)", "tel (sur) tel sur tel sur", 2, PATTERN),
    "repeated group": ("(ab)+c", LONG_TEXT + "ababc abc ac", 2, PATTERN),
    "two scans": (
        "banco.*de.*bogota",
        LONG_TEXT + "el banco central de la bogota",
        1,
        PATTERN,
    ),
    "many alternatives": (
        "|".join(f"x{n}y" for n in range(400)),
        LONG_TEXT + "x7y x399y",
        2,
        PATTERN,
    ),
    "anchor": ("^uno ", LONG_TEXT, 1, PATTERN),
    "word characters": (r"a\wo\s\d", "año\xa0٣", 1, PATTERN),
    "deep recursion": ("acme( |.)*x", f"acme {LONG_TEXT}x", 1, PATTERN),
    "nested scans": ("u.*u.*u.*z", LONG_TEXT, 0, PATTERN),
    "nested repetition": (r"(\w+ ?)+!", LONG_TEXT, 0, PATTERN),
    "open group": ("tel (sur", "tel (sur tel sur", 1, INVALID),
    "last backslash": ("fin\\", "fin\\ fin", 1, INVALID),
    "look-ahead": ("a(?=b)", "ab a(?=b)", 1, INVALID),
    "empty alternative": ("acme|", "acme acme|", 1, MATCHES_EMPTY),
    "empty": ("", "nova", 0, None),
    "null": (None, "nova", 0, None),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    """Write one company and one article per case, using the term as name, sector and industry."""
    indexed_cases = list(enumerate(CASES.values()))
    tables = {
        "companies": [
            (nit, term, term, None, term, None) for nit, (term, *_) in indexed_cases
        ],
        "news": [
            (str(nit), None, None, None, text, text)
            for nit, (_, text, *_) in indexed_cases
        ],
        "company_news": [(nit, str(nit)) for nit, _ in indexed_cases],
    }
    return write_tables(tmp_path_factory.mktemp("patterns"), tables)


@pytest.fixture(scope="module")
def counted(spark, cases):
    rows = mention_counts_as_patterns(spark, cases).collect()
    return {list(CASES)[row.nit]: row[2:] for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_count_and_mode_are_same_for_name_sector_and_industry(counted, case):
    _, _, count, mode = CASES[case]
    assert counted[case] == (*[count] * 6, *[mode] * 3)


def test_publish_counts_writes_unusable_patterns_table(spark, warehouse, cases):
    settings = replace(SETTINGS, names_as_patterns=True)
    model.publish_counts(warehouse, read_inputs(spark, cases), settings)
    unusable_df = (
        warehouse.read(model.UNUSABLE_PATTERNS).groupBy("term", "mode").count()
    )
    unusable_cases = [
        case for case in CASES.values() if case[3] in (INVALID, MATCHES_EMPTY)
    ]
    assert set(collect_sorted(unusable_df)) == {
        (term, mode, 3) for term, _, _, mode in unusable_cases
    }


def test_random_pattern_counts_match_python_re():
    rng = random.Random(4)
    atoms = [
        "a",
        "B",
        "É",
        " ",
        ".",
        r"\w",
        r"\W",
        r"\s",
        r"\D",
        r"[a\d]",
        r"[^\sb]",
        "(ab|b)",
    ]
    texts = [
        "".join(rng.choices("aabbé٣1 \n\xa0_", k=rng.randint(0, 30)))
        for _ in range(100)
    ]
    for _ in range(500):
        fragments = (
            rng.choice(atoms) + rng.choice(["", "", "+", "*", "?", "+?"])
            for _ in range(3)
        )
        pattern = (
            rng.choice(["", "", "^"])
            + "".join(fragments)
            + rng.choice([*atoms, r"a\Z"])
        )
        expected = [len(re.findall(pattern, text, re.IGNORECASE)) for text in texts]
        assert (
            patterns.count_matches(pa.array(texts), pattern).tolist() == expected
        ), pattern


def test_sector_pattern_is_searched_once_per_article_and_compiled_once_per_batch():
    pattern_lists = pa.array(
        [["banc.s", None, "banc.s"] * 100, ["x+", "banc.s"], [None]]
    )
    texts = pa.array([["bancos", "bancas bancos"], ["x xx", ""], [None, None]])
    with mock.patch.object(
        patterns, "count_matches", wraps=patterns.count_matches
    ) as spy:
        counts = patterns.count_listed(pattern_lists, texts).to_pylist()
    assert counts == [[1, 2, None, None, 1, 2] * 100, [2, 0, 0, 0], [None, None]]
    searches = [(len(call.args[0]), call.args[1]) for call in spy.mock_calls]
    assert searches == [(4, "banc.s"), (2, "x+")]


def test_counts_are_correct_when_article_links_exceed_bundle_size(
    spark, tmp_path, as_if_large
):
    tables = {
        "companies": [
            (nit, f"C{nit}.SAS", "BANC[OA]S", None, None, None) for nit in range(60)
        ],
        "news": [
            ("n1", None, None, None, "Bancos", "c7 sas, c7-sas y c8 sas " + LONG_TEXT)
        ],
        "company_news": [(nit, "n1") for nit in range(60)] * 2,
    }
    counts_df = mention_counts_as_patterns(spark, write_tables(tmp_path, tables))
    assert counting.LINKS_PER_BUNDLE < 60
    actual = counts_df.select("nit", "count_name_text", "count_sect_tittle").collect()
    assert sorted(actual) == [(nit, {7: 2, 8: 1}.get(nit, 0), 1) for nit in range(60)]


def test_articles_are_scanned_and_searched_once(spark, sample):
    plan = get_final_plan(mention_counts_as_patterns(spark, sample))
    assert len(re.findall(r"FileScan parquet \[[^]]*news_text_content", plan)) == 1
    assert len(re.findall(r"ArrowEvalPython \[count_listed", plan)) == 1
