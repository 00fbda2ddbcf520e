"""Tests for license detection on notices with fictional copyright holders."""

import random
import textwrap

import pytest

from newsrank.llm.licenses import with_licenses
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)

BSD_PREAMBLE = """/* Copyright (c) 2020 Zorva Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. The name of Zorva may not be used to\n *    endorse or promote products.\n"
)
MIT_PREAMBLE = (
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy. "
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
LGPL_NOTICE = """# This is free software: you can redistribute it under the terms of the GNU
# Lesser General Public Licence as published by the Free Software Foundation;
# either version 2.1 of the License, or (at your option)
# any later version."""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

CASES = {
    "three clauses": (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    "with notice": (
        MIT_PREAMBLE + MIT_NOTICE + WARRANTY_DISCLAIMER,
        ["MIT"],
        "permissive",
    ),
    "without notice": (MIT_PREAMBLE + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    "wrapped": (LGPL_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    "abbreviated": ("Released under GPLv3.", ["GPL-3.0-only"], "copyleft"),
    "after a heading": (
        "News\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "dotted version": (
        "Subject to the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "spelled out": (
        "Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "tag": (
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "two, one twice": (
        "Released under the MIT License. Licensed under CC BY-NC 4.0. MIT licensed.",
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    "denied": ("This is not licensed under the MIT License.", [], "unknown"),
    "a colour": ("body { color: #cc0; }", [], "unknown"),
    "an engine": ("Engine: 125 cc 0 km. It grew to 250 cc by 2020.", [], "unknown"),
    "denied waiver": (
        "This work is not CC0. It isn't released under CC0 1.0.",
        [],
        "unknown",
    ),
    "waiver": (
        "This work is marked with CC0 1.0 Universal.",
        ["CC0-1.0"],
        "public_domain",
    ),
    "a school": ("To get a driving license, MIT students must apply.", [], "unknown"),
    "a server": ("The site runs under Apache.", [], "unknown"),
    "label": ('{"license": "MIT"}', ["MIT"], "permissive"),
    "news": (
        "The information is in the public domain, the minister said.",
        [],
        "unknown",
    ),
    "dedication": (
        "This code is hereby placed in the public domain.",
        [PUBLIC_DOMAIN],
        "public_domain",
    ),
    "either of two": (
        "Dual licensed under the MIT or GPL Version 2 licenses.",
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    "no year": (
        BSD_PREAMBLE.replace("2020 ", "") + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "own text with a sample notice": (
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nParts are Copyright (C) __. All Rights Reserved.",
        ["MPL-1.1"],
        "copyleft",
    ),
    "own text that cites another": (
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nOr under the GNU GPL.",
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "own text and a further grant": (
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008\n\n"
        "A site may republish under CC-BY-SA. The pictures are under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "GFDL-1.3-only"],
        "noncommercial",
    ),
    "unknown": ("Ask Zorva for a license.", [], "unknown"),
    "very long": (
        TextGenerator().text(200_000) + "\nAll rights reserved.",
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    "plain": ("Er kam mit dem Zug.", [], "none"),
    "empty": ("", [], "none"),
    "null": (None, [], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(None, text) for text, *_ in CASES.values()] * 2
    results = with_licenses(
        with_conflicting_columns(
            create_documents_df(spark, rows), "license", "category"
        )
    ).collect()
    assert results[: len(CASES)] == results[len(CASES) :]
    return dict(zip(CASES, results, strict=False))


@pytest.mark.parametrize("case", CASES)
def test_declared_licenses(scanned, case):
    _, licenses, category = CASES[case]
    row = scanned[case]
    assert (row.licenses, row.category) == (licenses, category)
    assert row.license == next(iter(licenses), None)


def test_reports_matched_sentence_ids(scanned):
    assert scanned["with notice"].sentence_ids == [
        "mit_permission",
        "mit_notice",
        "as_is",
    ]
    assert (scanned["unknown"].sentence_ids, scanned["unknown"].n_unknown) == (
        ["unknown"],
        1,
    )


def test_detects_notice_regardless_of_line_wrapping_and_position(spark):
    rng = random.Random(1)
    generator = TextGenerator(1)
    expected = {}
    for case in [
        "with notice",
        "wrapped",
        "either of two",
        "dedication",
        "denied",
    ] * 30:
        notice, licenses, _ = CASES[case]
        uncommented = " ".join(word for word in notice.split() if word != "#")
        lines = textwrap.wrap(
            uncommented, rng.choice([1, 12, 40, 80]), break_long_words=False
        )
        wrapped = textwrap.indent(
            "\n".join(lines), rng.choice(["", "# ", " * ", "// "])
        )
        expected[
            f"{generator.text(rng.randint(0, 90))}.\n{wrapped}\n{generator.text(30)}"
        ] = licenses
    result_df = with_licenses(create_documents_df(spark, enumerate(expected))).select(
        "text", "licenses"
    )
    assert dict(result_df.collect()) == expected
