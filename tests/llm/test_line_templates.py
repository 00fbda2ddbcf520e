"""Tests for line templates on synthetic boilerplate, using fixed cases and a Python reference."""

import math
import random
from collections import defaultdict
from itertools import groupby

import pytest

from newsrank.llm import line_templates
from newsrank.llm.line_templates import TemplateConfig, drop_template_lines
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def reference_clean_texts(texts, min_documents, passage_tokens=50, keep_first=False):
    def mask_tokens(line):
        tokens = tuple(
            "*" if any(map(str.isdigit, token)) else token for token in line.split()
        )
        return tokens if set(tokens) - {"*"} else tuple(line.split())

    leaves = defaultdict(set)
    docs_by_template = defaultdict(set)
    templates = {}
    for tokens in (
        mask_tokens(line) for text in texts for line in text.split("\n") if line.split()
    ):
        leaves[len(tokens), tokens[:2]].add(tokens)
    for leaf in leaves.values():
        for tokens in leaf:
            support = [
                sum(other[i] == token for other in leaf)
                for i, token in enumerate(tokens)
            ]
            support_quantile = sorted(support, reverse=True)[
                math.ceil(0.6 * len(tokens)) - 1
            ]
            fields = zip(tokens, support, strict=True)
            templates[tokens] = tuple(
                "*" if n <= support_quantile / 2 else token for token, n in fields
            )
    for doc_id, text in enumerate(texts):
        for line in filter(str.split, text.split("\n")):
            docs_by_template[templates[mask_tokens(line)]].add(doc_id)

    def find_runs(lines, target_templates):
        grouped = groupby(lines, lambda line: line[1] in target_templates)
        return [list(run) for is_match, run in grouped if is_match]

    def is_passage(run):
        return sum(len(template) for _, template in run) > passage_tokens

    boilerplate = {
        template
        for template, ids in docs_by_template.items()
        if len(ids) >= min_documents
    }
    templates_by_doc = [
        {template for template in docs_by_template if n in docs_by_template[template]}
        for n in range(len(texts))
    ]

    def clean_text(doc_id, text):
        numbered_lines = list(enumerate(text.split("\n")))
        lines = [
            (line_no, templates[mask_tokens(line)])
            for line_no, line in numbered_lines
            if line.split()
        ]
        dropped = set()
        for run in find_runs(lines, boilerplate):
            first_occurrences = [
                line for line in run if min(docs_by_template[line[1]]) == doc_id
            ]
            dropped |= set(run) - set(
                first_occurrences if keep_first or is_passage(first_occurrences) else []
            )
        for earlier_templates in templates_by_doc[:doc_id]:
            for run in filter(is_passage, find_runs(lines, earlier_templates)):
                dropped |= {line for line in run if line[1] not in boilerplate}
        return "\n".join(
            line for line_no, line in numbered_lines if line_no not in dict(dropped)
        )

    return [clean_text(*row) for row in enumerate(texts)]


@pytest.mark.parametrize("leaf_tokens", [1_000_000, 40])
def test_random_line_removal_matches_single_tree_reference(
    spark, as_if_large, monkeypatch, leaf_tokens
):
    rng = random.Random(2)

    def generate_line():
        tokens = [*"aaaaaaaaabbbbcé", "7", "x9", ""]
        return " ".join(rng.choices(tokens, k=rng.randint(0, 8)))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(120)
    ]
    monkeypatch.setattr(line_templates, "LEAF_TOKENS_PER_TASK", leaf_tokens)
    cleaned_df = drop_template_lines(
        create_documents_df(spark, enumerate(texts)), TemplateConfig(min_documents=3)
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == reference_clean_texts(
        texts, 3
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_random_passage_removal_matches_pairwise_reference(
    spark, few_tasks, keep_first
):
    generator, texts = TextGenerator(4), []
    for _ in range(120):
        lines = [generator.text(generator.dice.randint(0, 9)) for _ in range(5)]
        for source in generator.dice.choices(texts, k=2) if texts else []:
            insert_at = generator.dice.randrange(6)
            start = generator.dice.randrange(5)
            lines[insert_at:insert_at] = source.split("\n")[
                start : start + generator.dice.randint(1, 5)
            ]
        texts.append("\n".join(lines))
    config = TemplateConfig(passage_tokens=12)
    expected = reference_clean_texts(texts, 5, 12, keep_first)
    cleaned_df = drop_template_lines(
        create_documents_df(spark, enumerate(texts)), config, keep_first
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == expected
    assert expected != reference_clean_texts(texts, 5, math.inf, keep_first)


def test_near_duplicate_keeps_only_unique_line_when_original_loses_passage(
    spark, few_tasks
):
    passage, other_line, long_line, unique_line = map(
        TextGenerator(5).text, (60, 300, 3_000, 2)
    )
    texts = [
        f"{passage}\n{other_line}",
        f"{passage}\n{long_line}",
        f"{passage}\n{long_line}\n{unique_line}",
    ]
    cleaned_df = drop_template_lines(
        create_documents_df(spark, enumerate(texts)), spare_copies=True
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        texts[0],
        long_line,
        unique_line,
    ]


def test_removes_boilerplate_with_variable_fields_and_preserves_edge_case_rows(spark):
    generator = TextGenerator()
    sizes = (5, 9, 9, 9, 9, 200_000)
    bodies = [
        f"Posted by {generator.text(7)}\n\n{generator.text(size)}" for size in sizes
    ]
    rows = [
        (
            n,
            f"Posted by {generator.text(1)} in {generator.text(1)} with {n} replies today\r\n{text}",
        )
        for n, text in enumerate(bodies)
    ]
    log = "\n".join(f"step {n} is done" for n in range(20))
    edge_cases = [
        (10, None),
        (11, ""),
        (None, "alone"),
        (12, log),
        *[(13, "the same row")] * 6,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + edge_cases),
        "n_dropped",
        "lines",
        "dropped",
        "row_key",
    )
    cleaned_df = drop_template_lines(docs_df).select(
        "doc_id", "text", "n_dropped", "row_key"
    )
    expected = [(*row, 1, "extra") for row in enumerate(bodies)]
    expected += [(*row, 0, "extra") for row in edge_cases]
    assert collect_sorted(cleaned_df) == sort_rows(expected)


def test_keep_first_preserves_lines_in_first_duplicate(spark):
    docs_df = create_documents_df(
        spark, [(n, "one line\nand another") for n in range(5)]
    )
    assert collect_sorted(drop_template_lines(docs_df, keep_first=True)) == [
        (0, "one line\nand another", 2, 0),
        *((n, "", 2, 2) for n in range(1, 5)),
    ]


@pytest.mark.parametrize("spare_copies", [False, True])
def test_keeps_long_passage_only_in_first_document(spark, spare_copies):
    generator = TextGenerator(1)
    passage = generator.words(51)
    short_line = generator.text(50)
    edited = [*passage[:20], "edited", *passage[21:]]
    quotes = {1: " ".join(passage), 2: " ".join(passage), None: " ".join(edited)}
    rows = [
        (n, f"{generator.text(150)}\n{quote}\n{short_line}")
        for n, quote in quotes.items()
    ]
    duplicate_text = "\n".join(generator.text(size) for size in (60, 40, 40))
    docs_df = create_documents_df(
        spark, [*rows, (8, duplicate_text), (9, duplicate_text)]
    )
    recurring_df = line_templates.find_recurring_lines(
        docs_df, spare_copies=spare_copies
    )
    expected = [(2, 1), (2, 2), (None, 1), (None, 2)]
    expected += [] if spare_copies else [(9, 0), (9, 1), (9, 2)]
    assert collect_sorted(recurring_df.select("doc_id", "line_no")) == sort_rows(
        expected
    )


def test_keeps_multiline_passage_only_in_first_document(spark):
    generator = TextGenerator(2)
    a, b, c, d, e, f, g, h, i, j = map(
        generator.text, (23, 28, 25, 25, 30, 30, 30, 30, 20, 20)
    )
    footer = generator.text(11)
    standalone_line = generator.text(45)
    lines_and_dropped = [
        ([a, b, c, d, e, f, g, i, footer, j], []),
        ([h, standalone_line], []),
        ([generator.text(9), a, "", b, generator.text(9)], [a, b]),
        # Not passages: exactly 50 tokens, an interrupted run, and lines from two documents.
        ([c, d], []),
        ([e, generator.text(9), f], []),
        ([g, h], []),
        # Boilerplate is part of a passage only if the earlier document has it too.
        ([i, footer, j], [i, j]),
        ([standalone_line, footer], []),
        *[([footer], [])] * 2,
    ]
    rows = [(n, "\n".join(lines)) for n, (lines, _) in enumerate(lines_and_dropped)]
    expected = [
        (n, "\n".join(line for line in lines if line not in (footer, *dropped)))
        for n, (lines, dropped) in enumerate(lines_and_dropped)
    ]
    cleaned_df = drop_template_lines(create_documents_df(spark, rows * 2)).select(
        "doc_id", "text"
    )
    assert collect_sorted(cleaned_df) == sort_rows(expected * 2)


def test_keeps_one_copy_of_long_text_regardless_of_duplicate_count(spark):
    generator = TextGenerator(3)
    footer = generator.text(8)
    texts = {n: "\n".join(map(generator.text, (20, 20, 11))) for n in (2, 4, 5, 6, 300)}
    rows = [
        (1_000 * n + copy_no, f"{texts[n]}\n{footer}")
        for n in texts
        for copy_no in range(n)
    ]
    remaining_df = (
        drop_template_lines(create_documents_df(spark, rows))
        .filter("text <> ''")
        .select("doc_id", "text")
    )
    assert collect_sorted(remaining_df) == sort_rows(
        (1_000 * n, text) for n, text in texts.items()
    )
