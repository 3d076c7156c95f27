"""Command-line interface: ``python -m marketlake <command> ...``."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from marketlake.cli.commands import COMMANDS
from marketlake.cli.context import Context
from marketlake.cli.options import OPTIONS
from marketlake.queries.index import discover_queries
from marketlake.session import create_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlake",
        description="Collect, store and check market data on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if "query" in option_names else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option_name in (*option_names, "master", "conf"):
            flag, settings = OPTIONS[option_name]
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    context = Context(create_session(options.master, spark_conf), options)
    try:
        options.run(context)
    except (FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"marketlake: {error}") from error
    context.tell_what_was_set_aside()


def _format_query_list() -> str:
    entries = [
        f"  {name}\n      {query.__doc__}" for name, query in discover_queries().items()
    ]
    return "\n".join(["queries:", *entries])
