"""Queries that run a streaming job over all available input and return its result."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import bulk
from marketlake.queries.run import QueryRun, split_into_two_loads
from marketlake.sinks.warehouse import Warehouse
from marketlake.streaming import bars, monitors, queue
from marketlake.streaming.runner import StreamJob, read_input_stream, replay
from marketlake.tables import buckets_for, open_input_table


def stream_append_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and append the bars for every delivered request."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, bars.AppendBars, ["bar_requests"], run.price_api())


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched bars, keeping the latest valid bar per symbol and date."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, bars.UpsertBars, ["bar_responses"])


def stream_records_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each complete pushed record to the warehouse exactly once."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, bars.RecordsToWarehouse, ["bar_records"])


def bulk_load_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load a warehouse, then stream in two batches of records, compacting between them."""
    run = QueryRun(spark, data_dir)
    warehouse = Warehouse(spark, run.path("warehouse"))
    bulk.load_warehouse(run.input("price_csv_lines"), warehouse, run.aside)
    job = bars.RecordsToWarehouse(
        spark, run.path("stream"), target=run.path("warehouse")
    )
    input_table = open_input_table(spark, run.workspace, "bar_records")

    def append_and_process(batch: DataFrame) -> None:
        input_table.append(batch)
        job.start(
            read_input_stream(spark, run.workspace, "bar_records")
        ).awaitTermination()

    first_batch, second_batch = split_into_two_loads(
        run.input("bar_records"), "record_id"
    )
    append_and_process(first_batch)
    warehouse.compact()
    append_and_process(second_batch)
    return warehouse.read(datetime.date.min, datetime.date.max)


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pushed bar for each symbol."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, bars.LatestBars, ["bar_records"])


def stream_revised_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trading totals with all corrections applied."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, bars.DailyTotals, ["bar_records"])


def stream_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with the market each was routed to."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(
        run, queue.RouteRequests, ["bar_requests"], run.input("watchlist")
    )


def stream_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter symbols in the request queue."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, queue.HeavySymbols, ["bar_requests"])


def stream_slot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API calls and their outcomes by refresh slot and market."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, monitors.SlotOutcomes, ["bar_requests", "bar_responses"])


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with no successful response within ten minutes."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(
        run, monitors.OverdueRequests, ["bar_requests", "bar_responses"]
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests dead-lettered by their failure policy."""
    run = QueryRun(spark, data_dir)
    return _replay_stream(run, monitors.DeadLetters, ["bar_requests", "bar_responses"])


def _replay_stream(
    run: QueryRun,
    job_type: type[StreamJob],
    input_names: Sequence[str],
    *extra_args: object
) -> DataFrame:
    """Replay the named input tables through a new job, with buckets sized for the largest input."""
    input_dfs = [run.input(name) for name in input_names]
    job = job_type(
        run.spark, run.path("stream"), buckets=max(map(buckets_for, input_dfs))
    )
    job.start(
        *map(replay, input_dfs, map(run.path, input_names)), *extra_args
    ).awaitTermination()
    return job.read()
