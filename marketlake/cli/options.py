"""Command-line option definitions, keyed by the names used to register commands."""

import datetime

from marketlake.cli.models import MODELS
from marketlake.operators.courses import LINK_PREFIX
from marketlake.plans.landing import FILE_KINDS
from marketlake.plans.requests import DAILY_BARS
from marketlake.queries.index import discover_queries
from marketlake.sinks.warehouse import WRITE_MODES

PASSWORD_ENV_VAR = "MARKETLAKE_JDBC_PASSWORD"
_DATE_ARG_SETTINGS = {
    "type": datetime.date.fromisoformat,
    "metavar": "DAY",
    "required": True,
}


def _option(flag: str, help_text: str, **settings: object) -> tuple[str, dict]:
    return flag, {"help": help_text, **settings}


OPTIONS = {
    "master": _option("--master", "Spark master, unless spark-submit gives one"),
    "conf": _option(
        "--conf", "a Spark setting", action="append", default=[], metavar="KEY=VALUE"
    ),
    "query": _option(
        "query",
        "see the list below",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    "model_kind": _option("kind", "the kind of model", choices=sorted(MODELS)),
    "model": _option("--model", "the stored model's folder", required=True),
    # Input options.
    "input": _option("--input", "data folder that holds the landed tables"),
    "requests": _option(
        "--requests", "table of requests to use instead of the data folder's"
    ),
    "symbols": _option(
        "--symbol", "SYMBOL or SYMBOL=MARKET, instead of the watchlist", nargs="+"
    ),
    "markets": _option("--market", "the markets to serve", nargs="+", required=True),
    "categories": _option("--category", "the categories to crawl", nargs="+"),
    "csv": _option("--csv", "CSV files or folders to load", nargs="+"),
    "required_csv": _option(
        "--csv", "CSV files or folders to load", nargs="+", required=True
    ),
    "columns": _option("--columns", "as in 'id string, price double'", required=True),
    "urls": _option(
        "--url", "addresses of CSV files; replayed if --input is given", nargs="+"
    ),
    "kind": _option(
        "--kind", "what the files hold", choices=FILE_KINDS, default="price"
    ),
    "first_day": _option(
        "--from", "first day, included", dest="first_day", **_DATE_ARG_SETTINGS
    ),
    "last_day": _option(
        "--to", "last day, included", dest="last_day", **_DATE_ARG_SETTINGS
    ),
    "dataset": _option("--dataset", "the price API's dataset", default=DAILY_BARS),
    "now": _option(
        "--now", "the current time, in UTC", type=datetime.datetime.fromisoformat
    ),
    # Live service options.
    "endpoint": _option(
        "--endpoint", "address of the live API; else recorded calls are replayed"
    ),
    "live_endpoint": _option("--endpoint", "address of the live API", required=True),
    "lanes": _option("--lanes", "calls made side by side", type=int, default=8),
    "pause": _option(
        "--pause", "least seconds between a lane's calls", type=float, default=0.0
    ),
    "timeout": _option(
        "--timeout", "seconds to wait for a service", type=float, default=30.0
    ),
    "link_prefix": _option(
        "--link-prefix", "what a course's link starts with", default=LINK_PREFIX
    ),
    # Output options.
    "table": _option(
        "--table", "the table's folder, or its name in the database", required=True
    ),
    "export": _option("--export", "folder for one CSV file per key", required=True),
    "also_export": _option(
        "--export", "also write one CSV file per symbol to this folder"
    ),
    "prefix": _option("--prefix", "what the exported files' names start with"),
    "target": _option(
        "--table", "keep the result in this table instead of under --location"
    ),
    "buckets": _option(
        "--buckets", "key buckets, if a keyed table is created", type=int
    ),
    "state_partitions": _option(
        "--state-partitions", "fixed at a stream's first start", type=int
    ),
    "output": _option(
        "--output", "write the result to this new folder instead of showing it"
    ),
    "aside": _option("--aside", "folder for failures and rejected rows"),
    "waiting": _option(
        "--waiting", "table for the requests left unserved", required=True
    ),
    "ledger": _option(
        "--ledger", "folder that records the job's progress", required=True
    ),
    "location": _option("--location", "folder for the job's tables", required=True),
    "namespace": _option("--namespace", "name in the Spark catalog", default="prices"),
    "mode": _option("--mode", "how to load", choices=WRITE_MODES, default="append"),
    "length": _option("--length", "how many numbers to write", type=int, default=10),
    "passes": _option("--max-passes", "stop after this many passes", type=int),
    "interval": _option(
        "--interval", "keep running, with a batch this often, as in '1 minute'"
    ),
    "jdbc_url": _option(
        "--jdbc-url", f"write to this database; password in {PASSWORD_ENV_VAR}"
    ),
    "jdbc_user": _option("--jdbc-user", "the database user"),
    "jdbc_class": _option(
        "--jdbc-class", "the connector's class, if it came with --jars"
    ),
}
