"""Test batch job outputs, idempotency and recovery from interrupted runs."""

import operator
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsrank import Inputs, Warehouse, read_inputs, schemas
from newsrank.plans import backfill, intake, model, recurring, updates
from newsrank.plans.stages import link_facts
from newsrank.queries import SETTINGS
from newsrank.schemas import LINK_KEY
from newsrank.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    collect_sorted,
    get_sample_folder,
    bytes_written_ratio,
    run_reference_sql,
    stopping_at,
    stopping_once_at_each_write,
    get_data_file_sizes,
    write_tables,
)

DELIVERABLES = (model.CATEGORIZATION, model.RECOMMENDATION)
MODEL_TABLES = (
    *(model.COUNTS, model.CLASSIFIED, model.CATEGORIZATION),
    *(model.SIGNALS, model.RANKED, model.RECOMMENDATION),
)


def assert_matches_reference(result, folder, name, columns="*"):
    assert_same_rows(collect_sorted(result), run_reference_sql(folder, name, columns))


def assert_matches_full_rebuild(warehouse, settings):
    """Assert that an incremental run's tables and exports match a full rebuild from its inputs."""
    companies, news, lexicon = map(
        warehouse.read,
        (updates.COMPANY_TABLE, updates.NEWS_TABLE, recurring.LEXICON_TABLE),
    )
    links = warehouse.read_partitions(intake.LINK_TABLE)
    rebuilt = Warehouse.fresh(warehouse.spark)
    model.publish_counts(rebuilt, Inputs(companies, news, links, lexicon), settings)
    model.rebuild_model(rebuilt, settings)

    def to_sorted_arrow(df):
        return df.toArrow().sort_by([(key, "ascending") for key in LINK_KEY])

    for name in MODEL_TABLES:
        assert to_sorted_arrow(warehouse.read(name)) == to_sorted_arrow(
            rebuilt.read(name)
        ), name
    for name in DELIVERABLES:
        exports = (
            wh.read_export(name, rebuilt.read(name).schema)
            for wh in (warehouse, rebuilt)
        )
        assert operator.eq(*map(to_sorted_arrow, exports)), name


def test_restarted_rebuild_stores_analyzes_and_exports_every_stage(
    spark, warehouse, awkward
):
    model.publish_counts(warehouse, read_inputs(spark, awkward), SETTINGS, "conteo")
    with pytest.raises(Stopped), stopping_at(model.SIGNALS):
        model.rebuild_model(warehouse, SETTINGS, "conteo")
    assert not warehouse.exists(model.SIGNALS)
    tables = model.rebuild_model(warehouse, SETTINGS, "conteo")

    queries = [
        "classify_links",
        "categorization",
        "link_signals",
        "rank_links",
        "recommendation",
    ]
    for table, query in zip(tables, queries, strict=True):
        name = warehouse.catalog_name(table)
        assert_matches_reference(spark.table(name), awkward, query)
        metadata = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        assert f"{tables[table].count()} rows" in metadata["Statistics"]
    for name in (model.CATEGORIZATION, model.RECOMMENDATION):
        exported = warehouse.read_export(name, tables[name].schema)
        # One edge-case article has an empty-string ID, which CSV cannot distinguish from null.
        assert_matches_reference(
            exported, awkward, name, "* REPLACE (nullif(new_id, '') AS new_id)"
        )


def test_rebuild_rejects_count_table_missing_required_column(spark, warehouse, awkward):
    counts = model.publish_counts(warehouse, read_inputs(spark, awkward), SETTINGS)
    warehouse.replace(model.COUNTS, counts.drop("fuente"))
    with pytest.raises(ValueError, match="lacks the columns fuente"):
        model.rebuild_model(warehouse, SETTINGS)


def test_link_files_are_appended_exactly_once(spark, warehouse, awkward):
    links, files = (
        read_table(spark, awkward, name) for name in ("company_news", "csv_files")
    )
    intake.append_link_files(warehouse, links, files.filter("file_id < 7"))
    for table in (intake.LINK_LEDGER, intake.LINK_TABLE):
        with pytest.raises(Stopped), stopping_at(table):
            intake.append_link_files(warehouse, links, files)
    intake.append_link_files(warehouse, links, files.filter("file_id = 8"))
    for _ in range(2):
        stored = intake.append_link_files(warehouse, links, files)
        assert_matches_reference(stored, awkward, "append_link_batches")
    counts_by_file = stored.dropna(subset="file_id").groupBy("file_id").count()
    assert collect_sorted(
        intake.read_link_ledger(warehouse).drop("batch")
    ) == collect_sorted(counts_by_file)


def test_append_does_not_scan_existing_links(spark, warehouse):
    rows = [
        (file_id, "links", None, "nit,new_id\n" + "1,a\n" * file_id)
        for file_id in (1, 2)
    ]
    files = create_df(spark, rows, schemas.CSV_FILES)
    initial_links = create_df(spark, [(9, "z")], schemas.LINKS)
    intake.append_link_files(warehouse, initial_links, files.filter("file_id = 1"))
    # Corrupt everything except the Parquet footers so that reading any stored link fails.
    for file, size in get_data_file_sizes(warehouse, intake.LINK_TABLE).items():
        footer = file.read_bytes()[-8 - pq.read_metadata(file).serialized_size :]
        file.write_bytes(b"PAR1".ljust(size - len(footer), b"?") + footer)
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    stored = intake.append_link_files(warehouse, initial_links, files)
    assert collect_sorted(intake.read_link_ledger(warehouse)) == [(1, 1, 1), (2, 2, 2)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stored.collect()


def test_merge_news_is_order_independent(spark, warehouse, awkward):
    news, recrawls = (
        read_table(spark, awkward, name) for name in ("news", "news_recrawls")
    )
    updates.merge_news(warehouse, news, recrawls.filter("hash(news_title) > 0"))
    with pytest.raises(Stopped), stopping_at(updates.NEWS_TABLE):
        updates.merge_news(warehouse, news, recrawls)
    for batch in (recrawls.filter("hash(news_title) <= 0"), recrawls):
        stored = updates.merge_news(warehouse, news, batch)
        assert_matches_reference(
            stored.drop("outcome"), awkward, "upsert_news", "* EXCLUDE (outcome)"
        )
    assert collect_sorted(stored.select("outcome").distinct()) == [("unchanged",)]


def test_merge_companies_is_order_independent(spark, warehouse, awkward):
    companies, files = (
        read_table(spark, awkward, name) for name in ("companies", "csv_files")
    )
    for batch in (files.filter("file_id > 0"), files.filter("file_id <= 0"), files):
        stored = updates.merge_companies(warehouse, companies, batch).drop(
            "sent_at", "outcome"
        )
    assert_matches_reference(stored, awkward, "upsert_companies", "* EXCLUDE (outcome)")


def test_restarted_refresh_recounts_only_changed_articles(spark, warehouse, awkward):
    inputs = read_inputs(spark, awkward)
    recrawls = read_table(spark, awkward, "news_recrawls")
    counts = model.publish_counts(warehouse, inputs, SETTINGS)
    # Set a sentinel title, which is overwritten only if the row is recomputed.
    warehouse.replace(model.COUNTS, counts.withColumn("news_title", counts.new_id))
    updates.recommend_from_counts(warehouse, SETTINGS)

    output_tables = [
        model.OLD_RANKING,
        model.COUNTS,
        model.RECOMMENDATION,
        updates.RANK_MOVES,
    ]
    for table in (*output_tables, model.COUNTED_RECRAWLS):
        with pytest.raises(Stopped), stopping_at(table):
            updates.refresh_after_recrawl(warehouse, inputs, recrawls, SETTINGS)
    for _ in range(2):
        rank_changes = updates.refresh_after_recrawl(
            warehouse, inputs, recrawls, SETTINGS
        )
        assert_matches_reference(rank_changes, awkward, "refresh_recommendations")

    outcomes = dict(run_reference_sql(awkward, "upsert_news", "new_id, outcome"))
    for row in warehouse.read(model.COUNTS).collect():
        assert (row.news_title == row.new_id) == (outcomes[row.new_id] == "unchanged")


def test_successive_refreshes_use_latest_article_version(spark, warehouse, tmp_path):
    article_fields = ("n1", None, None, "2022-08-01", "Aviso")
    tables = {
        "companies": [(1, "ACME SA", None, None, None, None)],
        "news": [(*article_fields, "acme")],
        "company_news": [(1, "n1")],
    }
    inputs = read_inputs(spark, write_tables(tmp_path, tables))

    def refresh_and_count_mentions(body, day):
        recrawls = create_df(
            spark, [(*article_fields, body, datetime(2022, 8, day))], schemas.RECRAWLS
        )
        updates.refresh_after_recrawl(warehouse, inputs, recrawls, SETTINGS)
        return warehouse.read(model.COUNTS).first().count_name_text

    model.publish_counts(warehouse, inputs, SETTINGS)
    updates.recommend_from_counts(warehouse, SETTINGS)
    assert refresh_and_count_mentions("acme acme", 2) == 2
    model.publish_counts(warehouse, inputs, SETTINGS)
    assert refresh_and_count_mentions("acme acme", 2) == 2
    assert refresh_and_count_mentions("acme", 4) == 1
    assert refresh_and_count_mentions("acme acme acme", 3) == 1


@pytest.mark.usefixtures("few_tasks")
def test_restarted_incremental_run_recounts_only_affected_links(
    spark, warehouse, tmp_path
):
    tables = {
        "companies": [(nit, "ACME SA", None, None, None, None) for nit in (1, 2)],
        "news": [("n1", None, None, "2022-08-01", "Aviso", "acme, zorva y zorva")],
        "company_news": [(1, "n1"), (2, "n1"), (1, "late")],
    }
    recurring.initialize_warehouse(
        warehouse, read_inputs(spark, write_tables(tmp_path, tables)), SETTINGS
    )
    # Set a sentinel title, which is overwritten only if the row is recomputed.
    sentinel_counts = warehouse.read(model.COUNTS).withColumn(
        "news_title", F.lit("mark")
    )
    warehouse.replace(model.COUNTS, sentinel_counts)
    csv_by_kind = {
        "companies": ",".join(schemas.COMPANIES.names)
        + "\n1,ACME SA,,,,\n2,ZORVA SA,,,,",
        "news": ",".join(schemas.NEWS.names) + "\nlate,,,2022-08-02,Tarde,acme",
        "links": "nit,new_id\n1,n1\n2,late\nbad",
    }
    rows = [
        (n, kind, datetime(2022, 8, 3), text)
        for n, (kind, text) in enumerate(csv_by_kind.items())
    ]
    files = create_df(spark, rows, schemas.CSV_FILES)

    for table in (model.COUNTS, updates.NEWS_TABLE, model.SIGNALS):
        with pytest.raises(Stopped), stopping_at(table):
            recurring.apply_deliveries(files, warehouse, SETTINGS)
    for _ in range(2):
        recurring.apply_deliveries(files, warehouse, SETTINGS)
    counts = warehouse.read(model.CLASSIFIED).select(
        *LINK_KEY, "news_title", "count_name_text"
    )
    assert collect_sorted(counts) == [
        (1, "late", "Tarde", 1),
        (1, "n1", "mark", 1),
        (2, "late", "Tarde", 0),
        (2, "n1", "Aviso", 2),
    ]
    assert warehouse.read(model.RECOMMENDATION).count() == 3
    assert warehouse.read_partitions(intake.LINK_TABLE).count() == 5
    assert collect_sorted(warehouse.read(intake.QUARANTINE).select("raw")) == [("bad",)]


@pytest.mark.usefixtures("few_tasks")
def test_incremental_run_interrupted_at_each_write_matches_full_rebuild(
    spark, warehouse, awkward
):
    recurring.initialize_warehouse(warehouse, read_inputs(spark, awkward), SETTINGS)
    files = read_table(spark, awkward, "csv_files")
    with stopping_once_at_each_write() as interrupted_writes:
        while True:
            with suppress(Stopped):
                recurring.apply_deliveries(files, warehouse, SETTINGS)
                break
    assert set(interrupted_writes) == {
        *(
            intake.QUARANTINE,
            intake.LINK_LEDGER,
            intake.LINK_TABLE,
            recurring.APPLIED_FILES,
        ),
        *(updates.COMPANY_TABLE, updates.NEWS_TABLE, *MODEL_TABLES),
        *(f"{name}.csv" for name in DELIVERABLES),
    }
    links = warehouse.read_partitions(intake.LINK_TABLE).drop("batch")
    companies = warehouse.read(updates.COMPANY_TABLE).select(
        *schemas.COMPANIES.names, "file_id"
    )
    categorized = warehouse.read(model.CATEGORIZATION)
    assert_matches_reference(links, awkward, "append_link_batches")
    assert_matches_reference(
        companies, awkward, "upsert_companies", "* EXCLUDE (outcome)"
    )
    assert_matches_reference(
        categorized, awkward, "apply_deliveries", "* EXCLUDE (recomendacion, outcome)"
    )
    assert_matches_reference(
        warehouse.read(intake.QUARANTINE), awkward, "delivery_quarantine"
    )
    assert_matches_full_rebuild(warehouse, SETTINGS)


def test_small_delivery_writes_incrementally_and_team_change_relabels_all_rows(
    spark, warehouse
):
    inputs = read_inputs(spark, get_sample_folder("sf0.1"))
    recurring.initialize_warehouse(warehouse, inputs, SETTINGS)
    # Upsert 0.1% of articles across the ID range: a smaller version and a new article per sampled ID.
    ids = sorted(
        new_id for (new_id,) in inputs.news.select("new_id").dropna().collect()
    )[::2_000]
    ids += [f"{new_id}b" for new_id in ids]
    nit, name = inputs.companies.select("nit", "nombre").dropna().first()
    csv_lines = {
        "news": [
            ",".join(schemas.NEWS.names),
            *(f"{new_id},!,,,Ley,{name}" for new_id in ids),
        ],
        "links": ["nit,new_id", *(f"{nit},{new_id}" for new_id in ids)],
    }
    rows = [
        (n, kind, datetime(2022, 8, 3), "\n".join(csv_lines[kind]))
        for n, kind in enumerate(csv_lines)
    ]
    files = create_df(spark, rows, schemas.CSV_FILES)

    incremental_tables = (updates.NEWS_TABLE, intake.LINK_TABLE, *MODEL_TABLES[:3])
    sizes_before = {
        name: get_data_file_sizes(warehouse, name) for name in incremental_tables
    }
    recurring.apply_deliveries(files, warehouse, SETTINGS)
    for name in incremental_tables:
        assert (
            0
            < bytes_written_ratio(
                sizes_before[name], get_data_file_sizes(warehouse, name)
            )
            < 0.02
        ), name
    assert warehouse.read(updates.NEWS_TABLE).filter(
        "news_url_absolute = '!'"
    ).count() == len(ids)
    assert_matches_full_rebuild(warehouse, SETTINGS)

    tables = recurring.apply_deliveries(
        files, warehouse, replace(SETTINGS, team="otro")
    )
    assert collect_sorted(
        tables[model.CATEGORIZATION].select("nombre_equipo").distinct()
    ) == [("otro",)]


def test_backfill_rerun_overwrites_only_requested_date(spark, warehouse, awkward):
    facts = link_facts(read_inputs(spark, awkward), SETTINGS)
    first_date = date(2022, 8, 1)
    second_date = date(2022, 8, 8)
    history = collect_sorted(
        backfill.backfill(warehouse, facts, [first_date, second_date], SETTINGS)
    )
    assert {row[0] for row in history} == {first_date, second_date}

    assert (
        collect_sorted(backfill.backfill(warehouse, facts, [second_date], SETTINGS))
        == history
    )
    updated_history = backfill.backfill(
        warehouse, facts.limit(0), [second_date], SETTINGS
    )
    assert collect_sorted(updated_history) == [
        row for row in history if row[0] == first_date
    ]
