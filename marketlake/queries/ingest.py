"""Queries that plan requests, fetch bars from the recorded price API and handle failures."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from marketlake import tables
from marketlake.functions.clock import timestamp_literal, slot_start
from marketlake.operators.history import current_bars
from marketlake.operators.markets import MARKETS
from marketlake.plans import datasets, ingest, requests, retries
from marketlake.queries.run import FULL_HISTORY, QueryRun
from marketlake.reports import profiles
from marketlake.sources.price_api import RecordedPriceApi

PRICE_ENDPOINT = "https://quotes.example/data"
EXPORT_RANGE = (datetime.date(2025, 1, 1), datetime.date(2025, 8, 18))
SECOND_EXPORT_FROM = datetime.datetime(2025, 8, 1)

log = logging.getLogger(__name__)


def fan_out_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one API request per watchlist symbol, with its market and full URL."""
    return requests.fan_out(
        QueryRun(spark, data_dir).input("watchlist"), FULL_HISTORY, PRICE_ENDPOINT
    )


def refresh_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger a refresh twice in the latest request's time slot and return the queued requests."""
    run = QueryRun(spark, data_dir)
    sent_requests = run.input("bar_requests")
    queue = tables.request_queue(spark, run.path("queue"))
    queue.create_if_absent()
    (now,) = sent_requests.agg(F.max("sent_at")).first()
    for _ in range(2 if now else 0):
        requests.enqueue_refresh(
            run.input("watchlist"), queue, now, FULL_HISTORY, sent_requests
        )
    queued = queue.read().withColumn("slot_start", slot_start(col("sent_at")))
    return queued.select(
        "data_id", "slot_start", "market", "dataset", "start_date", "end_date"
    )


def incremental_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan incremental requests for the dates not yet loaded for each watchlist symbol."""
    run = QueryRun(spark, data_dir)
    watchlist = run.input("watchlist")
    history = run.input("bar_history")
    plan = requests.plan_catch_up(
        watchlist, history, run.calendar(), FULL_HISTORY, run.versioned("requests")
    )
    return plan.select(
        "data_id", "market", "last_stored", "days_behind", "start_date", "end_date"
    )


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's stored history and write them as backfill requests."""
    run = QueryRun(spark, data_dir)
    plan = requests.plan_backfill(
        run.input("bar_history"),
        run.calendar(),
        run.input("watchlist"),
        run.versioned("requests"),
    )
    symbol = col("data_id").alias("stock_id")
    return plan.select(symbol, "start_date", "end_date", "missing_days", "market")


def merge_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each symbol's requests into the fewest date ranges that cover them."""
    return requests.coalesce_request_ranges(
        QueryRun(spark, data_dir).input("bar_requests"), FULL_HISTORY.first_day
    )


def fetch_bar_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the API once per request, store the raw responses and return the landing table."""
    run = QueryRun(spark, data_dir)
    table = tables.open_raw_responses(spark, run.path("replies"))
    api = RecordedPriceApi(run.input("bar_responses"), first_call=True)
    ingest.land_replies(run.input("bar_requests"), api, table)
    replied = isnotnull("http_status").alias("replied")
    return table.read().select(
        "request_id", "data_id", "market", replied, "http_status", "body"
    )


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first and last bars without storing them, and report all failures."""
    run = QueryRun(spark, data_dir)
    bars, failures = ingest.preview_bars(run.input("bar_requests"), run.price_api())
    run.aside.write("failed_requests", failures)
    log.warning(
        "failed requests are listed in %s",
        run.aside.table("failed_requests").folder.path,
    )
    return bars


def append_bars_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every request's bars, export one CSV file per symbol, and return the table."""
    run = QueryRun(spark, data_dir)
    table = tables.bar_heap(spark, run.path("bars"))
    export = tables.bar_export(spark, run.path("export"))
    ingest.append_bars(
        run.input("bar_requests"), run.price_api(), table, run.aside, export
    )
    return table.read()


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fetched bars in ``EXPORT_RANGE`` to one CSV file per symbol and return the rows."""
    run = QueryRun(spark, data_dir)
    bar_requests = run.input("bar_requests")
    export = tables.bar_export(spark, run.path("export"))
    ingest.export_bars(bar_requests, run.price_api(), *EXPORT_RANGE, export, run.aside)
    return export.read(bar_requests.select("data_id").distinct())


def publish_named_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV files named by symbol in two batches and summarize each file's contents."""
    run = QueryRun(spark, data_dir)
    bar_requests = run.input("bar_requests")
    export = tables.bar_export(spark, run.path("export"))
    in_first_batch = col("sent_at") < timestamp_literal(SECOND_EXPORT_FROM)
    for batch in (
        bar_requests.filter(in_first_batch),
        bar_requests.filter(~in_first_batch),
    ):
        ingest.publish_bars(batch, run.price_api(), export, run.aside)
    return (
        export.read_files()
        .groupBy("file_name")
        .agg(
            count("*").alias("cnt"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("trading_money").alias("total_money"),
        )
    )


def append_any_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each dataset's records, regardless of schema, and profile them per symbol."""
    run = QueryRun(spark, data_dir)
    bar_requests = run.input("bar_requests")
    location = run.path("datasets")
    dataset_tables = datasets.append_records(
        bar_requests, run.price_api(), location, run.aside
    )
    return profiles.per_dataset_and_symbol(
        spark, {name: t.read() for name, t in dataset_tables.items()}
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every request's bars into a keyed table of the current bars and return the table."""
    run = QueryRun(spark, data_dir)
    table = run.keyed(tables.keyed_bars, "bar_history")
    table.upsert(current_bars(run.input("bar_history")))
    ingest.upsert_bars(run.input("bar_requests"), run.price_api(), table, run.aside)
    return table.read()


def ingest_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed and over-the-counter markets and count rows per market and symbol."""
    run = QueryRun(spark, data_dir)
    table = tables.market_bars(spark, run.path("bars"))
    bar_requests = run.input("bar_requests")
    pending_table = run.versioned("waiting")
    ingest.ingest_markets(
        bar_requests, run.price_api(), MARKETS, table, pending_table, run.aside
    )
    return table.read().groupBy("market", "stock_id").agg(count("*").alias("cnt"))


def load_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pushed JSON records into typed bars."""
    run = QueryRun(spark, data_dir)
    return ingest.load_records(run.input("bar_records"), run.aside)


def request_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as completed, pending, retryable, abandoned or dropped."""
    run = QueryRun(spark, data_dir)
    states = retries.triage_requests(
        run.input("bar_requests"), run.input("bar_responses"), run.aside
    )
    return states.select("request_id", "data_id", "attempts", "last_status", "state")


def retry_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each request under its retry policy and return its final state."""
    run = QueryRun(spark, data_dir)
    ledger = tables.open_retry_ledger(spark, run.path("ledger"))
    final_states = retries.settle_requests(
        run.input("bar_requests"), run.price_api(), ledger, run.aside
    )
    return final_states.select(
        "request_id", "state", "calls", "response_id", "elapsed_ms"
    )
