"""Run a corpus query: `python -m newsrank.llm <name> --tables <folder> [--save <folder>]`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from newsrank.llm.queries import QUERIES
from newsrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="newsrank.llm")
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder of the Parquet input tables"
    )
    parser.add_argument("--save", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](build_session(), args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
