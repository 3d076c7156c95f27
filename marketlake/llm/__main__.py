"""CLI entry point: ``python -m marketlake.llm <query> --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from marketlake.llm import queries
from marketlake.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="marketlake.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            summary = query.__doc__.splitlines()[0]
            subparser = subparsers.add_parser(
                name, help=summary, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--input", required=True, help="folder that holds the tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.add_argument(
                "--master", help="Spark master, unless spark-submit gives one"
            )
    args = parser.parse_args(argv)
    args.query(create_session(args.master), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
