"""A small dataset covering the edge cases that each input table's schema allows.

All names, URLs and text are synthetic, and many values are deliberately malformed.
The links are heavily skewed towards one client, one article and one source.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta

from newsrank.sources.deliveries import SCHEMA_BY_KIND

LEXICON = {
    "macroeconomicas": [
        "banco",
        "banco central",
        "tasa",
        "TASA",
        "sol",
        None,
        "",
        "inflación",
    ],
    "sostenibilidad": [
        "medio ambiente",
        "ambiente",
        "desarrollo sostenible",
        "clima",
        "climas",
    ],
    "innovacion": ["desarrollo", "i+d", "c++", " patente ", "invento", "invento"],
    "regulaciones": ["ley", "norma", "n.º 5", "regulacion"],
    "alianzas": ["pacto", "alianza", "sol"],
    "deportes": ["gol"],
    "vacio": [],
}

_NAMES = [
    *(
        "ZORVA SA",
        "Zorva Ltda.",
        "ZORVA SA NORTE",
        "ZORVA S.A.",
        "Zorva\xa0SA",
        "ZORVA SAS",
    ),
    *(
        "NOVA",
        "Nova Norte Y Cia Ltda",
        "CAMIÓN ÁGIL LTD",
        "A.B",
        "AA",
        "TEL (SUR",
        "X\\EY SA",
    ),
    *(
        "Zorvón & Tel S.A.S. EN LIQUIDACION",
        ' "ÑANDÚ", SUR ',
        " SA",
        "SA",
        "...",
        "",
        None,
    ),
]
_SECTORS = ["BANCOS", "Bancos", "ENERGÍA", "minería (otros)", "", None]
_WORDS = [
    *(term for terms in LEXICON.values() for term in terms if term),
    *(
        "leyes",
        "LEYS",
        "leyses",
        "leyenda",
        "_ley",
        "ley2",
        "éley",
        "ley\u0301",
        "regulación",
    ),
    *(
        "INFLACIÓN",
        "inflacion",
        "medio  ambiente",
        "medio\xa0ambiente",
        "solar",
        "pactos",
    ),
    *(
        "zorva",
        "ZORVA NORTE",
        "zorva s.a.",
        "renovar",
        "Nova",
        "nova-norte",
        "camión ágil",
        "a.b",
    ),
    *(
        "axb",
        "aaaa",
        "tel (sur",
        "x\\ey",
        "Zorvon, Tel",
        '"ñandú", sur',
        "energía",
        "bancos",
    ),
    *(
        "MINERÍA (OTROS)",
        "mercado",
        "mercado",
        "puerto",
        "cosecha",
        "de",
        "la",
        "nan",
        "📈",
        "市场",
    ),
]
_SEPARATORS = [" ", " ", " ", " ", ", ", ". ", "\n", "\r\n", "\t", '" ', "\\"]
_URLS = [
    *["https://www.diario.example/economia/1"] * 6,
    *(
        "HTTPS://WWW.Diario.example:80/Economía/2",
        "http://www.diario.example/medio-ambiente/3",
    ),
    *(
        "https://prensa.test/economia/4",
        " https://prensa.test/2022/5 ",
        "https://intranet/a/b",
    ),
    *(
        "x?u=http://ir.invalid/a/https://otro.example/",
        "https://roto\n.example/ http://b.test/",
    ),
    *(
        "https://sin-barra.example",
        "www.sin-esquema.example/x",
        "http:///x/y/",
        "",
        None,
    ),
]
_DATES = [
    *["2022-08-10"] * 5,
    *("2022-05-16", "2022-07-04", "20220711", "2022-07-27", "2022-08-03", "2022-08-15"),
    *(
        "2022-08-20",
        "2-022-07-30",
        "2022-02-30",
        "2022-7-30",
        "2022-07-30 08:30:00",
        "20220730\n",
    ),
    *("0000-00-00", "", None),
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    start = datetime(2022, 7, 28)

    def make_text(max_words: int) -> str | None:
        words = rng.choices(_WORDS, k=rng.randint(0, max_words))
        return rng.choice(
            [
                None,
                *["".join(word + rng.choice(_SEPARATORS) for word in words)[:-1]] * 9,
            ]
        )

    def make_company(nit: int | None, name: str | None) -> tuple:
        return (nit, name, *rng.choices(_SECTORS, k=4))

    def make_article(new_id: str | None) -> tuple:
        return (
            new_id,
            rng.choice(_URLS),
            *rng.choices(_DATES, k=2),
            make_text(4),
            make_text(14),
        )

    def make_timestamp() -> datetime:
        return start + timedelta(days=rng.randint(0, 7))

    nits = [0, 2**40, *range(1, len(_NAMES) - 1)]
    article_ids = [f"new{i}" for i in range(70)] + ["", "NEW1 "]
    companies = [
        make_company(nit, name) for nit, name in zip(nits, _NAMES, strict=True)
    ]
    companies += [
        make_company(nit, rng.choice(_NAMES)) for nit in (None, None, 0, 3, 3, 50, 51)
    ]
    news = [
        make_article(new_id) for new_id in [*article_ids, *article_ids[:8], None, None]
    ]
    news += [(*row[:-1], body) for row in news[8:14] for body in (None, "", row[-1])]
    news += [(f"reprint{i}", *news[20][1:]) for i in range(3)]
    news += [
        (
            "digest",
            _URLS[0],
            None,
            "2022-08-01",
            "Pacto",
            "; ".join(filter(None, _NAMES[8:])),
        )
    ]

    linked_article_ids = [*article_ids, "late1", "late2", "unknown", None]
    links = [
        (rng.choice([*nits, 99, None]), rng.choice(linked_article_ids))
        for _ in range(260)
    ]
    links += [(5, new_id) for new_id in linked_article_ids] + [
        (nit, "digest") for nit in nits * 2
    ]

    recrawls = [
        (*make_article(new_id), make_timestamp())
        for new_id in [*article_ids[:25], "late1", "late2"] * 3
    ]
    recrawls += [(*row, start) for row in news[30:36] * 2]
    categories = [
        "Macroeconomia",
        "Alianzas",
        "Otra",
        "Innovacion",
        "otra",
        "Ninguna",
        None,
    ]
    non_null_links = [link for link in links if None not in link]

    files = [
        *(
            ("companies", _csv(rng, "companies", companies[offset::2]))
            for offset in range(2)
        ),
        *(("news", _csv(rng, "news", news[offset::4])) for offset in range(4)),
        *(("links", _csv(rng, "links", links[offset::5])) for offset in range(5)),
        (
            "companies",
            _csv(
                rng, "companies", [make_company(nit, "OTRA SA") for nit in (1, 1, 77)]
            ),
        ),
        *[
            (
                "links",
                'nit,new_id\n1,a,b\n2\n\n-3,c\n 4,d\n5.0,e\n007,""\n"",f\n""\n٣,g\n',
            )
        ]
        * 2,
        ("links", f"new_id,nit\r\nh,{'9' * 18}\r\ni,{'9' * 19}"),
        *(
            ("links", body)
            for body in ("", "\ufeff", "\n\n", "nit,new_id", "NIT,new_id\n1,a\n")
        ),
        ("prices", "nit,new_id\n1,a\n"),
    ]
    lexicon_files = [
        json.dumps(LEXICON, indent=2),
        json.dumps(
            {
                "reputacion": ["mercado", "ñandú"],
                "alianzas": ["puerto", None],
                "otro": [],
            }
        ),
        *('{"alianzas": ["pacto", 1]}', '{"alianzas": null}', '[["pacto"]]'),
        *('{"alianzas": ["pa', ""),
    ]
    return {
        "companies": companies + companies[:3],
        "news": news,
        "company_news": links,
        "topic_lexicon": list(LEXICON.items()),
        "csv_files": [
            (file_id, kind, make_timestamp(), body)
            for file_id, (kind, body) in enumerate(files, -1)
        ],
        "lexicon_files": list(enumerate(lexicon_files)),
        "news_recrawls": recrawls,
        "topic_labels": [
            (rng.choice(linked_article_ids[:-1]), rng.choice(categories))
            for _ in range(150)
        ],
        "link_ratings": [
            (
                *rng.choice(non_null_links),
                rng.choice([0, 0, 1, 1, 2, None]),
                make_timestamp(),
            )
            for _ in range(400)
        ],
    }


def _csv(rng: random.Random, kind: str, rows: list[tuple]) -> str:
    """Render rows as CSV with random column order and quoting, and an optional byte-order mark."""
    columns = SCHEMA_BY_KIND[kind].names
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.DictWriter(
        buffer, rng.sample([*columns, "lote"], len(columns) + 1), quoting=quoting
    )
    writer.writeheader()
    writer.writerows(dict(zip(columns, row, strict=True)) for row in rows)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()
