"""Plan requests to the price API."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    isnotnull,
    lag,
    lead,
    lit,
    unix_date,
    xxhash64,
)

from marketlake.functions.calendar import TradingCalendar
from marketlake.functions.clock import date_literal, timestamp_literal, slot_start
from marketlake.operators.history import symbol_date_window, drop_null_keys
from marketlake.operators.markets import get_watched_symbols, with_market
from marketlake.operators.ranges import merge_ranges
from marketlake.operators.requests import deduplicate_requests
from marketlake.schemas import BAR_KEY, REQUEST_SCHEMA
from marketlake.sinks.tables import ParquetTable
from marketlake.sinks.versioned import VersionedTable
from marketlake.sources.price_api import QUERY_PARAMETERS, build_request_url

# The API's dataset name for daily bars.
DAILY_BARS = "TaiwanStockPrice"


@dataclass(frozen=True)
class RequestScope:
    """The dataset and inclusive date range to request for each symbol."""

    first_day: datetime.date
    last_day: datetime.date
    dataset: str = DAILY_BARS


def fan_out(
    watchlist: DataFrame, scope: RequestScope, endpoint: str | None = None
) -> DataFrame:
    """Return one row of request parameters per watched symbol, including its market.

    Adds a ``url`` column if ``endpoint`` is given.
    """
    params = get_watched_symbols(watchlist).select(
        col("stock_id").alias("data_id"),
        "market",
        lit(scope.dataset).alias("dataset"),
        date_literal(scope.first_day).alias("start_date"),
        date_literal(scope.last_day).alias("end_date"),
    )
    return params.withColumn("url", build_request_url(endpoint)) if endpoint else params


def build_requests(
    params: DataFrame, now: datetime.datetime | None = None, on_failure: str = "retry"
) -> DataFrame:
    """Build requests for the ingest jobs from request parameters. Extra columns are placed last.

    The ID is a hash of the query parameters and send time, so it is stable across task retries.
    """
    sent_at = timestamp_literal(now or datetime.datetime.now(datetime.UTC))
    requests = params.withColumns(
        {
            "request_id": xxhash64(sent_at, *QUERY_PARAMETERS),
            "sent_at": sent_at,
            "on_failure": lit(on_failure),
        }
    )
    extra_columns = [
        column for column in params.columns if column not in REQUEST_SCHEMA.names
    ]
    return requests.select(*REQUEST_SCHEMA.names, *extra_columns)


def enqueue_refresh(
    watchlist: DataFrame,
    queue: ParquetTable,
    now: datetime.datetime,
    scope: RequestScope,
    external_requests: DataFrame | None = None,
) -> None:
    """Enqueue a refresh for each watched symbol not yet requested in the current schedule slot.

    Only the slot containing ``now`` is considered, so missed slots coalesce into one. The queue
    also tracks issued requests, so a rerun or restart appends only the missing ones.
    """
    queue.create_if_absent()
    sent = (
        queue.read()
        if external_requests is None
        else queue.read().unionByName(external_requests)
    )
    sent_in_slot = sent.filter(col("sent_at") >= slot_start(timestamp_literal(now)))
    pending = fan_out(watchlist, scope).join(
        sent_in_slot.select("data_id").distinct(), "data_id", "left_anti"
    )
    queue.append(build_requests(pending, now))


def plan_catch_up(
    watchlist: DataFrame,
    history: DataFrame,
    calendar: TradingCalendar,
    scope: RequestScope,
    plan_table: VersionedTable,
) -> DataFrame:
    """Plan requests for only the trading days after each watched symbol's last stored date.

    Returns the stored requests, including ``last_stored`` and ``days_behind``.
    """
    in_scope = col("trade_date").between(
        date_literal(scope.first_day), date_literal(scope.last_day)
    )
    latest_dates = history.filter(in_scope).groupBy(col("stock_id").alias("data_id"))
    latest_dates = latest_dates.agg(F.max("trade_date").alias("last_stored"))
    resume_date = coalesce(date_add("last_stored", 1), "start_date")
    stale_symbols = (
        fan_out(watchlist, scope)
        .join(latest_dates, "data_id", "left")
        .withColumn("days_behind", calendar.days_between(resume_date, col("end_date")))
        .filter(col("days_behind") > 0)
        .withColumn(
            "start_date", calendar.day_numbered(calendar.days_before(resume_date) + 1)
        )
    )
    return plan_table.replace(build_requests(stale_symbols))


def find_history_gaps(history: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find maximal ranges of missing trading days between each symbol's first and last stored date.

    A row on a non-trading day can be a symbol's first or last row, but doesn't split a gap.
    """
    day = col("trade_date")
    window = symbol_date_window()
    is_boundary = lag(day).over(window).isNull() | lead(day).over(window).isNull()
    days = drop_null_keys(history).select(*BAR_KEY).distinct()
    anchors = days.withColumn("anchor", calendar.is_open(day) | is_boundary).filter(
        "anchor"
    )
    start_index = calendar.days_through(col("previous")) + 1
    end_index = calendar.days_before(day)
    return (
        anchors.withColumn("previous", lag(day).over(window))
        .filter(isnotnull("previous") & (start_index <= end_index))
        .select(
            "stock_id",
            calendar.day_numbered(start_index).alias("start_date"),
            calendar.day_numbered(end_index).alias("end_date"),
            (end_index - start_index + 1).alias("missing_days"),
        )
    )


def plan_backfill(
    history: DataFrame,
    calendar: TradingCalendar,
    watchlist: DataFrame,
    plan_table: VersionedTable,
    dataset: str = DAILY_BARS,
) -> DataFrame:
    """Plan one request per history gap. Returns the stored requests, with ``missing_days``."""
    gaps = with_market(find_history_gaps(history, calendar), watchlist)
    params = gaps.withColumnRenamed("stock_id", "data_id").withColumn(
        "dataset", lit(dataset)
    )
    return plan_table.replace(build_requests(params))


def coalesce_request_ranges(
    requests: DataFrame, earliest_day: datetime.date
) -> DataFrame:
    """Merge each symbol's overlapping and adjacent requests to cover the same days in fewer calls.

    A null start date defaults to ``earliest_day``, and a null end date to the request's send date.
    """
    first, last = col("first"), col("last")
    num_days = (last - first + 1).cast("bigint")
    ranges = deduplicate_requests(requests.filter(isnotnull("data_id"))).select(
        "dataset",
        "data_id",
        unix_date(coalesce("start_date", date_literal(earliest_day))).alias("first"),
        unix_date(coalesce("end_date", col("sent_at").cast("date"))).alias("last"),
    )
    valid_ranges = ranges.filter(first <= last).withColumns(
        {"requests": lit(1), "days_asked": num_days}
    )
    return merge_ranges(
        valid_ranges, ["dataset", "data_id"], ["requests", "days_asked"]
    ).select(
        "dataset",
        "data_id",
        date_from_unix_date(first).alias("start_date"),
        date_from_unix_date(last).alias("end_date"),
        "requests",
        (col("days_asked") - num_days).alias("days_saved"),
    )
