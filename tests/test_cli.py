"""End-to-end CLI tests, from synthetic deliveries to output files."""

import csv
import uuid

import pytest

from newsrank import Warehouse
from newsrank.cli import main
from tests.support import assert_same_rows, collect_sorted, run_reference_sql

DELIVERIES = {
    "companies/clientes.csv": (
        "nit,nombre,subsec,desc_ciiu_division,desc_ciuu_grupo,desc_ciiuu_clase\n1,ACME SA,,,,\n"
    ),
    "news/noticias.csv": (
        "new_id,news_url_absolute,news_init_date,news_final_date,news_title,news_text_content\n"
        'n1,https://a.example/1,,2022-08-01,Acme,"Sin tema,\nen dos líneas"\n'
        "n2,https://a.example/2,,2022-08-01,Acme,Nueva ley\n"
    ),
    "links/enlaces.csv": "nit,new_id\n1,n1\n1,n2\nuno,n2\n",
    "lexicon/1.json": '{"regulaciones": ["ley"]}',
}


@pytest.fixture
def delivered(tmp_path):
    for name, text in DELIVERIES.items():
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True)
        file.write_text(text, encoding="utf-8")
    return tmp_path / "in"


@pytest.fixture
def output(spark, tmp_path):
    return ["--output", str(tmp_path / "out"), "--database", f"test_{uuid.uuid4().hex}"]


def test_full_run_overwrites_exports(delivered, output, tmp_path):
    input_args = [f"--{folder.name}={folder}" for folder in delivered.iterdir()]
    for team in ("primero", "segundo"):
        main(["run", *input_args, *output, "--as-of", "2022-08-15", "--team", team])
    [export] = (tmp_path / "out/exports/recommendation").glob("*.csv")
    assert list(csv.reader(export.read_text(encoding="utf-8").splitlines())) == [
        [
            "nombre_equipo",
            "nit",
            "new_id",
            "participacion",
            "categoria",
            "recomendacion",
        ],
        ["segundo", "1", "n2", "Cliente", "Regulaciones", "1"],
        ["segundo", "1", "n1", "Cliente", "Otra", "2"],
    ]


def test_watch_loads_each_file_once(spark, delivered, output, as_if_large):
    main(["watch", str(delivered), *output])
    (delivered / "links/2.csv").write_text("new_id\nn3\n")
    (delivered / "links/grande [1].csv").write_text("nit,new_id\n" + "1,n4\n" * 500)
    main(["watch", str(delivered), *output])
    (delivered / "links/vacio.csv").touch()
    main(["watch", str(delivered), *output])
    load_log = Warehouse(spark, output[1]).read_partitions("load_log").drop("file_id")
    assert collect_sorted(load_log) == [
        ("companies", True, 1, 0, 0),
        ("links", False, 0, 0, 1),
        ("links", False, 0, 0, 2),
        ("links", True, 2, 1, 0),
        ("links", True, 500, 0, 1),
        ("news", True, 2, 0, 0),
    ]


def test_stages_run_as_separate_commands(spark, awkward, output):
    as_of_args = ["--as-of", "2022-08-15"]
    main(["count", "--tables", awkward, *output])
    main(["rebuild", *output, *as_of_args])
    main(["history", *output, "2022-08-08"])
    main(["refresh", "--tables", awkward, *output, *as_of_args])
    warehouse = Warehouse(spark, output[1])
    rank_changes = collect_sorted(warehouse.read("rank_moves"))
    assert_same_rows(
        rank_changes, run_reference_sql(awkward, "refresh_recommendations")
    )
    assert not warehouse.read_partitions("recommendation_history").isEmpty()
    categorized, recommended = (
        warehouse.read_export(name, warehouse.read(name).schema)
        for name in ("categorization", "recommendation")
    )
    relevant = categorized.filter("categoria <> 'Descartable'")
    assert collect_sorted(relevant) == collect_sorted(recommended.drop("recomendacion"))


def test_merge_and_stream_resume_from_warehouse_state(spark, awkward, output):
    for _ in range(2):
        main(["merge", "links", "--tables", awkward, *output])
        main(
            [
                "stream",
                "daily_topics",
                "--files-per-batch",
                "1",
                "--tables",
                awkward,
                *output,
            ]
        )
    main(["compact", "daily_topics", "quarantine", *output])
    warehouse = Warehouse(spark, output[1])
    links = collect_sorted(
        warehouse.read_partitions("links").select("nit", "new_id", "file_id")
    )
    assert_same_rows(links, run_reference_sql(awkward, "append_link_batches"))
    daily_topics = collect_sorted(warehouse.read("daily_topics"))
    assert_same_rows(daily_topics, run_reference_sql(awkward, "stream_daily_topics"))


def test_queries_are_listed_and_saved(spark, awkward, tmp_path, capsys):
    main(["list"])
    assert "trade_names: Each company's commercial name" in capsys.readouterr().out
    main(
        ["query", "trade_names", "--tables", awkward, "--save", str(tmp_path / "names")]
    )
    saved = spark.read.parquet(str(tmp_path / "names"))
    assert_same_rows(collect_sorted(saved), run_reference_sql(awkward, "trade_names"))
