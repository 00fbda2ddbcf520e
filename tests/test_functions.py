"""Test column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from newsrank.functions import dates, names, text, urls
from tests.support import create_df


def assert_expression_results(spark, expression, cases):
    """Assert that `expression` maps each input key in `cases` to its expected value."""
    inputs = create_df(spark, [(value,) for value in cases], "value string")
    assert dict(inputs.select("value", expression(F.col("value"))).collect()) == cases


def test_clean_name_removes_only_whole_word_legal_forms(spark):
    cases = {
        "ZORVA SA": "zorva",
        "ZORVA SA NORTE": "zorva norte",
        "Zorva Ltda.": "zorva.",
        "Zorva\xa0Ltd": "zorva",
        "ZORVA  SA LTDA ": "zorva  ",
        "ZORVA S.A.": "zorva s.a.",
        "ZORVA SAS": "zorva sas",
        "ZORVA SAÑA SA_1 SA2": "zorva saña sa_1 sa2",
        "SA ÓN": "sa ón",
        None: None,
    }
    assert_expression_results(spark, names.clean_name, cases)


def test_trade_name_ends_at_first_legal_form(spark):
    cases = {
        "Zorvón & Tel S.A.S. EN LIQUIDACION": "zorvon tel",
        "PIÑA Y CÍA LTDA": "piña",
        "SA SALUD 24 SAS": "sa salud 24",
        "S.A.": "s a",
        "...": None,
        None: None,
    }
    assert_expression_results(spark, names.trade_name, cases)


def test_source_keeps_scheme_case_and_port(spark):
    cases = {
        "HTTPS://A.example:80/x/y": "HTTPS://A.example:80/",
        " go?to=http://a.example/r/https://b.example/": "http://a.example/",
        "https://a\n.example/ http://b.test/": "http://b.test/",
        "https://a.example": None,
        "a.example/x": None,
        None: None,
    }
    assert_expression_results(spark, urls.source, cases)


def test_host_extension_and_section(spark):
    assert_expression_results(
        spark,
        urls.host,
        {"HTTPS://WWW.A.example:80/": "www.a.example", "http://b:c/": "b:c"},
    )
    assert_expression_results(
        spark, urls.extension, {"www.a.example": "example", "intranet": "", "a.": ""}
    )
    sections = {
        "https://a.example/Economía/1": "economía",
        "https://a.example/medio-ambiente/": "medio-ambiente",
        "https://a.example/2022/economia/1": None,
        "https://a.example/economia": None,
    }
    assert_expression_results(spark, urls.section, sections)


def test_article_date_requires_valid_eight_digit_date(spark):
    valid_cases = dict.fromkeys(
        ["2022-07-30", "20220730", "2-0220730-"], date(2022, 7, 30)
    )
    invalid_inputs = [
        "2022-02-30",
        "2022-7-30",
        "2022-07-30 08:30",
        "20220730\n",
        "00000101",
        "",
        None,
    ]
    assert_expression_results(
        spark, dates.article_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_words_splits_on_non_letters(spark):
    cases = {"Año 2022: CAMIÓN_de i+d": ["año", "camión", "de", "i", "d"], None: []}
    assert_expression_results(spark, text.words, cases)


@pytest.mark.parametrize(
    ("term", "searched", "count"),
    [
        ("nova", "renovar de nova", 2),
        ("aa", "aaaaa", 2),
        ("camión", "camión camion", 1),
        ("a.b", "a.b axb", 1),
        ("i+d", "i+d id iid", 1),
        ("tel (sur)", "tel (sur) tel sur tel sur", 1),
        ("tel (sur", "tel (sur tel sur", 1),
        ("fin\\", "fin\\ fin", 1),
        pytest.param("acme.*x", "acme " + "uno " * 30_000 + "x", 0, id="long text"),
        ("", "nova", 0),
        (None, "nova", 0),
    ],
)
def test_count_literal_treats_term_as_plain_text(spark, term, searched, count):
    df = create_df(spark, [(term, searched)], "term string, text string")
    assert (
        df.select(text.count_literal(F.col("text"), F.col("term"))).first()[0] == count
    )
