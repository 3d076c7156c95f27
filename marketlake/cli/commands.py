"""The commands. Each one only wires its options to a job; its docstring is its help text."""

import datetime
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketlake import tables
from marketlake.cli.context import Context
from marketlake.cli.models import MODELS
from marketlake.plans import (
    bulk,
    catalog,
    datasets,
    ingest,
    landing,
    requests,
    retries,
    upkeep,
)
from marketlake.plans.incremental import IncrementalPriceLoad
from marketlake.queries.index import discover_queries
from marketlake.reports import loads
from marketlake.schemas import BAR_KEY, STRING, build_schema
from marketlake.sinks.namespace import Namespace
from marketlake.sinks.versioned import VersionedTable
from marketlake.sinks.warehouse import Warehouse
from marketlake.sources.catalog_api import LiveCatalogApi, RecordedCatalogApi
from marketlake.sources.file_host import LiveFileHost
from marketlake.storage import materialize
from marketlake.streaming import bars, monitors, queue

COMMANDS: dict[str, tuple[Callable[[Context], None], tuple[str, ...]]] = {}

_CLIENT_OPTIONS = ("lanes", "pause", "timeout")
_API_OPTIONS = ("input", "endpoint", *_CLIENT_OPTIONS)
_FETCH_OPTIONS = (*_API_OPTIONS, "requests", "aside")
_FILE_OPTIONS = ("input", "csv", "urls", *_CLIENT_OPTIONS, "aside")
_DATE_RANGE_OPTIONS = ("first_day", "last_day")
_SCOPE_OPTIONS = ("symbols", *_DATE_RANGE_OPTIONS, "dataset")
_TARGET_OPTIONS = ("table", "jdbc_url", "jdbc_user", "jdbc_class")
_STREAM_OPTIONS = (
    "location",
    "target",
    "buckets",
    "state_partitions",
    "interval",
    "output",
)
_NO_FILES_MESSAGE = (
    "marketlake: no usable file was found, so the table was left as it is"
)


def _register_command(*options: str) -> Callable:
    def register(run: Callable[[Context], None]) -> Callable[[Context], None]:
        COMMANDS[run.__name__.replace("_", "-")] = (run, options)
        return run

    return register


@_register_command("query", "input", "output")
def query(context: Context) -> None:
    """Run a ready-made report, check or job over a data folder."""
    run = discover_queries()[context.options.query]
    context.deliver(run(context.spark, context.data_dir("the query's tables")))


@_register_command("input", *_SCOPE_OPTIONS, "now", "table")
def refresh_watchlist(context: Context) -> None:
    """Queue a reload of every watched symbol, once per twelve-hour slot."""
    now = context.options.now or datetime.datetime.now(datetime.UTC)
    requests.enqueue_refresh(
        context.watchlist(), context.table(tables.request_queue), now, context.scope()
    )


@_register_command("input", *_SCOPE_OPTIONS, "table")
def plan_catch_up(context: Context) -> None:
    """Write requests for only the days that each watched symbol still lacks."""
    history = context.input("bar_history")
    plan = context.table(VersionedTable)
    requests.plan_catch_up(
        context.watchlist(), history, context.calendar(), context.scope(), plan
    )


@_register_command("input", "table")
def plan_backfill(context: Context) -> None:
    """Write requests for the holes in each symbol's stored history."""
    history = context.input("bar_history")
    watchlist = context.input("watchlist")
    requests.plan_backfill(
        history, context.calendar(), watchlist, context.table(VersionedTable)
    )


@_register_command(*_FETCH_OPTIONS, *_TARGET_OPTIONS, "also_export", "prefix")
def append_bars(context: Context) -> None:
    """Fetch the requests' bars and append them to a keyless table."""
    table = context.database_table() or context.table(tables.bar_heap)
    export = context.export(tables.bar_export) if context.options.export else None
    ingest.append_bars(
        context.requests(), context.price_api(), table, context.aside, export
    )


@_register_command(*_FETCH_OPTIONS, *_TARGET_OPTIONS, "buckets")
def upsert_bars(context: Context) -> None:
    """Fetch the requests' bars and merge them into a keyed table."""
    table = context.database_table(*BAR_KEY) or context.keyed_table(tables.keyed_bars)
    ingest.upsert_bars(context.requests(), context.price_api(), table, context.aside)


@_register_command(*_FETCH_OPTIONS, *_DATE_RANGE_OPTIONS, "export", "prefix")
def export_bars(context: Context) -> None:
    """Fetch the requests' bars and keep one CSV file per symbol."""
    export = context.export(tables.bar_export)
    ingest.export_bars(
        context.requests(), context.price_api(), *context.days(), export, context.aside
    )


@_register_command(*_FETCH_OPTIONS, "export", "prefix")
def publish_bars(context: Context) -> None:
    """Fetch the requests' bars, whatever their days, and refresh each symbol's CSV file."""
    export = context.export(tables.bar_export)
    ingest.publish_bars(context.requests(), context.price_api(), export, context.aside)


@_register_command(*_FETCH_OPTIONS, "location")
def append_datasets(context: Context) -> None:
    """Append the requests' records to one table per dataset, with whatever fields they have."""
    location = context.options.location
    datasets.append_records(
        context.requests(), context.price_api(), location, context.aside
    )


@_register_command(*_FETCH_OPTIONS)
def preview_bars(context: Context) -> None:
    """Show what the requests would fetch, without storing it, and report all that fail."""
    fetched, failures = ingest.preview_bars(context.requests(), context.price_api())
    fetched.show(truncate=40)
    context.aside.write("failed_requests", failures)


@_register_command(*_FETCH_OPTIONS, "markets", "table", "waiting")
def ingest_markets(context: Context) -> None:
    """Serve the requests of some markets and leave the others waiting."""
    table = context.table(tables.market_bars)
    waiting = VersionedTable(context.spark, context.options.waiting)
    markets = context.options.market
    api = context.price_api()
    ingest.ingest_markets(
        context.requests(), api, markets, table, waiting, context.aside
    )


@_register_command(*_API_OPTIONS, *_SCOPE_OPTIONS, *_TARGET_OPTIONS, "aside", "output")
def ingest_watchlist(context: Context) -> None:
    """Fetch and append each symbol's bars, and report the rows stored for each."""
    table = context.database_table() or context.table(tables.bar_heap)
    watchlist = context.watchlist()
    api = context.price_api()
    context.deliver(
        ingest.ingest_watchlist(watchlist, api, context.scope(), table, context.aside)
    )


@_register_command("input", "requests", "aside")
def triage(context: Context) -> None:
    """Set aside the requests to try again, and those that are given up."""
    retries.triage_requests(
        context.requests(), context.input("bar_responses"), context.aside
    )


@_register_command(*_FETCH_OPTIONS, "ledger", "passes")
def settle(context: Context) -> None:
    """Call the requests again and again, as their policies allow, until none is open."""
    ledger = tables.open_retry_ledger(context.spark, context.options.ledger)
    api = context.price_api()
    passes = context.options.max_passes
    retries.settle_requests(context.requests(), api, ledger, context.aside, passes)


@_register_command("input", "requests", "live_endpoint", *_CLIENT_OPTIONS, "location")
def land_responses(context: Context) -> None:
    """Call the live price API, and append its raw replies to a data folder."""
    landing.land_responses(
        context.requests(), context.price_api(), context.options.location
    )


@_register_command("categories", "live_endpoint", "location")
def land_catalog(context: Context) -> None:
    """Crawl the live catalog, a page per second, and append the pages to a data folder."""
    api = LiveCatalogApi(context.spark, context.options.endpoint)
    landing.land_catalog(context.options.category, api, context.options.location)


@_register_command("urls", "kind", *_CLIENT_OPTIONS, "location")
def land_files(context: Context) -> None:
    """Download bulk files, and append their lines to a data folder."""
    files = context.addresses().withColumn("file_kind", lit(context.options.kind))
    landing.land_files(files, LiveFileHost(context.client()), context.options.location)


@_register_command(*_FILE_OPTIONS, *_TARGET_OPTIONS)
def replace_prices(context: Context) -> None:
    """Replace a table with the bulk price files."""
    table = context.database_table() or context.table(VersionedTable)
    if not context.options.url:
        bulk.replace_prices(context.csv_lines("price"), table, context.aside)
        return
    addresses = context.addresses()
    host = context.file_host("price")
    if not bulk.download_and_replace_prices(addresses, host, table, context.aside):
        raise SystemExit(_NO_FILES_MESSAGE)


@_register_command(*_FILE_OPTIONS, *_TARGET_OPTIONS)
def replace_margin(context: Context) -> None:
    """Replace a table with margin files, inferring their columns and types."""
    table = context.database_table() or context.table(VersionedTable)
    if not bulk.replace_margin_data(context.csv_lines("margin"), table, context.aside):
        raise SystemExit(_NO_FILES_MESSAGE)


@_register_command("required_csv", "columns", *_TARGET_OPTIONS, "aside")
def load_csv(context: Context) -> None:
    """Replace a table with some columns of any CSV files, whose fields may hold line breaks."""
    table = context.database_table() or context.table(VersionedTable)
    schema = StructType.fromDDL(context.options.columns)
    bulk.replace_from_csv(context.stored_csv_lines(), schema, table, context.aside)


@_register_command(*_FILE_OPTIONS, "table", "ledger")
def load_new_prices(context: Context) -> None:
    """Append the price files that haven't been loaded yet, each exactly once."""
    load = IncrementalPriceLoad(
        context.spark, context.options.table, context.options.ledger
    )
    load.run(context.csv_lines("price", by_content=True))


@_register_command(*_FILE_OPTIONS, "table", "buckets")
def backfill_bars(context: Context) -> None:
    """Insert the bars of the price files that a keyed table lacks."""
    table = context.keyed_table(tables.keyed_bars)
    bulk.backfill_bars(context.csv_lines("price"), table, context.aside)


@_register_command(*_FILE_OPTIONS, "table", "mode")
def load_warehouse(context: Context) -> None:
    """Load the flawless price files into the day-partitioned warehouse."""
    lines = context.csv_lines("price")
    warehouse = context.table(Warehouse)
    if not bulk.load_warehouse(lines, warehouse, context.aside, context.options.mode):
        raise SystemExit(_NO_FILES_MESSAGE)


@_register_command("table")
def compact_warehouse(context: Context) -> None:
    """Merge the small files that streams and appends have left in the warehouse's days."""
    context.table(Warehouse).compact()


@_register_command("table", *_DATE_RANGE_OPTIONS, "output")
def read_warehouse(context: Context) -> None:
    """Read a range of days from the warehouse."""
    context.deliver(context.table(Warehouse).read(*context.days()))


@_register_command("table", *_DATE_RANGE_OPTIONS)
def remove_doubled_loads(context: Context) -> None:
    """Remove the repeated rows from a range of the warehouse's days."""
    upkeep.remove_doubled_loads(context.table(Warehouse), *context.days())


@_register_command("input", *_TARGET_OPTIONS, "aside")
def load_records(context: Context) -> None:
    """Replace a table with the pushed JSON records as typed bars."""
    table = context.database_table() or context.table(VersionedTable)
    table.replace(ingest.load_records(context.input("bar_records"), context.aside))


@_register_command("input", *_TARGET_OPTIONS, "buckets", "aside")
def upsert_revisions(context: Context) -> None:
    """Apply price writes to a table keyed by symbol and day."""
    table = context.database_table(*BAR_KEY) or context.keyed_table(tables.keyed_prices)
    upkeep.upsert_revisions(context.input("price_revisions"), table, context.aside)


@_register_command("input", "table", "buckets", "aside")
def correct_closes(context: Context) -> None:
    """Correct the closes in a keyed table of bars from the price revisions."""
    table = context.keyed_table(tables.keyed_bars)
    upkeep.correct_closes(context.input("price_revisions"), table, context.aside)


@_register_command("input", *_TARGET_OPTIONS, "buckets", "aside")
def compact_history(context: Context) -> None:
    """Merge the last write of each symbol and day into a keyed table."""
    history = context.input("bar_history")
    if table := context.database_table(*BAR_KEY):
        upkeep.upsert_history(history, table, context.aside)
    else:
        upkeep.compact_history(
            history, context.keyed_table(tables.keyed_bars), context.aside
        )


@_register_command("input", "export", "prefix")
def export_history(context: Context) -> None:
    """Write each symbol's whole history to one CSV file."""
    upkeep.export_history(
        context.input("bar_history"), context.export(tables.bar_export)
    )


@_register_command(*_TARGET_OPTIONS, "output")
def count_rows(context: Context) -> None:
    """Check a load by counting each symbol's rows in a table."""
    table = context.database_table()
    stored = (
        table.read()
        if table
        else context.stored(context.options.table, build_schema(stock_id=STRING))
    )
    context.deliver(loads.rows_per_symbol(stored))


@_register_command(*_TARGET_OPTIONS, "length")
def check_sink(context: Context) -> None:
    """Check a target by replacing a table with a number sequence."""
    table = context.database_table() or context.table(VersionedTable)
    upkeep.replace_with_sequence(context.spark, table, context.options.length)


@_register_command("namespace", "location", "output")
def declare_tables(context: Context) -> None:
    """Create the absent price tables in the Spark catalog, and list what exists."""
    namespace = Namespace(
        context.spark, context.options.namespace, context.options.location
    )
    upkeep.declare_price_tables(namespace)
    context.deliver(namespace.listing())


@_register_command(
    "input", "endpoint", "categories", "link_prefix", "export", "prefix", "aside"
)
def export_catalog(context: Context) -> None:
    """Crawl the course catalog and keep one CSV file per category."""
    options = context.options
    export = context.export(tables.course_export)
    if options.endpoint:
        api = LiveCatalogApi(context.spark, options.endpoint)
    else:
        api = RecordedCatalogApi(context.input("catalog_pages"))
    catalog.export_catalog(
        api, options.category, export, context.aside, options.link_prefix
    )


@_register_command("input", "link_prefix", "table", "buckets")
def upsert_courses(context: Context) -> None:
    """Merge the crawled courses into a table with one row per course."""
    table = context.keyed_table(tables.keyed_courses)
    catalog.upsert_courses(
        context.input("catalog_pages"), table, context.options.link_prefix
    )


@_register_command("model_kind", "input", "model")
def train(context: Context) -> None:
    """Fit a model on everything in a data folder, and store it."""
    kind = MODELS[context.options.kind]
    kind.train(
        materialize(kind.training_rows(context.input), "training"),
        context.options.model,
    )


@_register_command("model_kind", "input", "model", "output")
def score(context: Context) -> None:
    """Apply a stored model to the rows of a data folder."""
    kind = MODELS[context.options.kind]
    model = PipelineModel.load(context.options.model)
    context.deliver(kind.apply(model, kind.rows_to_score(context.input)))


@_register_command(*_API_OPTIONS, *_STREAM_OPTIONS)
def stream_append_bars(context: Context) -> None:
    """Serve the request queue, appending each request's bars."""
    context.run_stream(
        bars.AppendBars, context.stream("bar_requests"), context.price_api()
    )


@_register_command("input", *_STREAM_OPTIONS)
def stream_upsert_bars(context: Context) -> None:
    """Merge responses into a keyed table as they land."""
    context.run_stream(bars.UpsertBars, context.stream("bar_responses"))


@_register_command("input", *_STREAM_OPTIONS)
def stream_records(context: Context) -> None:
    """Insert each pushed record once into the day-partitioned warehouse."""
    context.run_stream(bars.RecordsToWarehouse, context.stream("bar_records"))


@_register_command("input", *_STREAM_OPTIONS)
def stream_latest_bars(context: Context) -> None:
    """Keep a board of each symbol's newest pushed bar."""
    context.run_stream(bars.LatestBars, context.stream("bar_records"))


@_register_command("input", *_STREAM_OPTIONS)
def stream_daily_totals(context: Context) -> None:
    """Keep daily trading totals that follow corrections."""
    context.run_stream(bars.DailyTotals, context.stream("bar_records"))


@_register_command("input", *_STREAM_OPTIONS)
def stream_route_requests(context: Context) -> None:
    """Drop redelivered requests and file the others by market."""
    context.run_stream(
        queue.RouteRequests, context.stream("bar_requests"), context.input("watchlist")
    )


@_register_command("input", *_STREAM_OPTIONS)
def stream_heavy_symbols(context: Context) -> None:
    """Watch for symbols that flood the request queue."""
    context.run_stream(queue.HeavySymbols, context.stream("bar_requests"))


@_register_command("input", *_STREAM_OPTIONS)
def stream_slot_outcomes(context: Context) -> None:
    """Count API calls by refresh slot, market and outcome."""
    responses = context.stream("bar_responses")
    context.run_stream(monitors.SlotOutcomes, context.stream("bar_requests"), responses)


@_register_command("input", *_STREAM_OPTIONS)
def stream_overdue_requests(context: Context) -> None:
    """List the requests that get no success within ten minutes."""
    responses = context.stream("bar_responses")
    context.run_stream(
        monitors.OverdueRequests, context.stream("bar_requests"), responses
    )


@_register_command("input", *_STREAM_OPTIONS)
def stream_dead_letters(context: Context) -> None:
    """List the requests that their failure policy has given up."""
    responses = context.stream("bar_responses")
    context.run_stream(monitors.DeadLetters, context.stream("bar_requests"), responses)
