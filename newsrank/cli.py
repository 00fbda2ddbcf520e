"""The command line: `python -m newsrank <command>`, or `spark-submit` with `__main__.py`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from newsrank.config import Settings
from newsrank.operators.classification import classify
from newsrank.plans import backfill, intake, model, recurring, updates
from newsrank.queries.catalog import all_queries
from newsrank.session import build_session
from newsrank.sources import deliveries
from newsrank.sources.tables import read_inputs, read_table
from newsrank.sources.warehouse import Warehouse
from newsrank.streaming.ingest import ingest_folder
from newsrank.streaming.jobs import STREAMING_TABLES, start_streaming_job

# Each merge job with the input tables that its stored table starts from and is changed by.
_MERGES = {
    "news": (updates.merge_news, "news", "news_recrawls"),
    "companies": (updates.merge_companies, "companies", "csv_files"),
    "links": (intake.append_link_files, "company_news", "csv_files"),
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the whole recommender on folders of delivered CSV and JSON files."""
    folders = intake.DeliveryFolders(
        args.companies, args.news, args.links, args.lexicon
    )
    warehouse = _warehouse(spark, args)
    model.stage_report(
        intake.run_from_files(folders, warehouse, _build_settings(args))
    ).show()
    warehouse.read(intake.QUARANTINE).groupBy("kind", "reason").count().show(
        truncate=False
    )
    warehouse.read(intake.REJECTED_LEXICONS).show(truncate=False)


def count(spark: SparkSession, args: Namespace) -> None:
    """Build the count table from Parquet input tables."""
    inputs = read_inputs(spark, args.tables)
    model.publish_counts(
        _warehouse(spark, args), inputs, _build_settings(args), args.count_table
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the model tables and both deliverables from the stored count table."""
    tables = model.rebuild_model(
        _warehouse(spark, args), _build_settings(args), args.count_table
    )
    model.stage_report(tables).show()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Update the stored tables and deliverables for recrawled articles, and store rank moves."""
    warehouse = _warehouse(spark, args)
    inputs = read_inputs(spark, args.tables)
    recrawls = read_table(spark, args.tables, "news_recrawls")
    updates.refresh_after_recrawl(warehouse, inputs, recrawls, _build_settings(args))


def apply(spark: SparkSession, args: Namespace) -> None:
    """Apply the new delivered files to the stored inputs, stage tables and both deliverables."""
    warehouse = _warehouse(spark, args)
    settings = _build_settings(args)
    if not recurring.is_initialized(warehouse):
        recurring.initialize_warehouse(
            warehouse, read_inputs(spark, args.tables), settings
        )
    files = read_table(spark, args.tables, "csv_files")
    model.stage_report(recurring.apply_deliveries(files, warehouse, settings)).show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge recrawls, client files or link files into the stored copy of their table."""
    job, *names = _MERGES[args.kind]
    job(
        _warehouse(spark, args),
        *(read_table(spark, args.tables, name) for name in names),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the layers of changes that stored tables have gained into one."""
    for name in args.names:
        _warehouse(spark, args).compact(name)


def history(spark: SparkSession, args: Namespace) -> None:
    """Store each client's top three as it stood on past dates, from the stored count table."""
    warehouse = _warehouse(spark, args)
    settings = Settings()
    classified = classify(warehouse.read(args.count_table), settings)
    backfill.backfill(warehouse, classified, args.dates, settings)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that arrive in the subfolders companies, news and links of a folder."""
    ingest_folder(
        args.folder, _warehouse(spark, args), args.interval
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as Parquet input tables grow, resuming where the last run stopped."""
    warehouse = _warehouse(spark, args)
    pace = (args.interval, args.files_per_batch)
    start_streaming_job(
        args.table, args.tables, warehouse, _build_settings(args), *pace
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over Parquet input tables, and show or save its result."""
    result = all_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(all_queries().items()):
            print(f"{name}: {function.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("newsrank").setLevel(logging.INFO)
        args.job(build_session(), args)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.output, args.database)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        as_of=args.as_of, team=args.team, names_as_patterns=args.names_as_patterns
    )


def _build_parser() -> ArgumentParser:
    tables, output, counts, rules, pace = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    pace.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    tables.add_argument(
        "--tables", required=True, help="folder of the Parquet input tables"
    )
    output.add_argument(
        "--output", required=True, help="folder for tables, exports and progress"
    )
    output.add_argument(
        "--database", default="newsrank", help="catalog database of the tables"
    )
    counts.add_argument(
        "--count-table", default=model.COUNTS, help="name of the count table"
    )
    rules.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="YYYY-MM-DD"
    )
    rules.add_argument(
        "--team", default=Settings.team, help="tag written into the deliverables"
    )
    rules.add_argument(
        "--names-as-patterns",
        action="store_true",
        help="search names as regular expressions",
    )

    parser = ArgumentParser(prog="newsrank")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(job: Callable, *options: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(job.__name__, parents=options, help=job.__doc__)
        command.set_defaults(job=job)
        return command

    whole_run = add(run, output, rules)
    for kind in deliveries.SCHEMA_BY_KIND:
        whole_run.add_argument(
            f"--{kind}", required=True, help=f"folder of {kind} CSV files"
        )
    whole_run.add_argument(
        "--lexicon", required=True, help="folder of <revision>.json files"
    )
    add(count, tables, output, counts, rules)
    add(rebuild, output, counts, rules)
    add(refresh, tables, output, rules)
    add(apply, tables, output, rules)
    add(history, output, counts).add_argument(
        "dates", nargs="+", type=date.fromisoformat
    )
    add(merge, tables, output).add_argument("kind", choices=_MERGES)
    add(compact, output).add_argument("names", nargs="+", metavar="table")
    add(watch, output, pace).add_argument("folder")
    streamer = add(stream, tables, output, rules, pace)
    streamer.add_argument("table", choices=STREAMING_TABLES)
    streamer.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    ready_made = add(query, tables)
    ready_made.add_argument("name", choices=sorted(all_queries()), metavar="name")
    ready_made.add_argument("--save", help="new folder for the result as Parquet")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser
