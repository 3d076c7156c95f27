"""Fetch and store daily bars. Failed requests go to a side output and don't fail the job."""

import datetime
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from marketlake.functions.clock import date_literal
from marketlake.operators.markets import market_label
from marketlake.operators.replies import (
    select_bars,
    decode_records,
    decode_replies,
    get_failed_replies,
    select_failures,
    get_latest_bars,
    select_rejections,
)
from marketlake.operators.requests import deduplicate_requests
from marketlake.plans.requests import RequestScope, build_requests, fan_out
from marketlake.schemas import BAR_COLUMNS, REQUEST_SCHEMA
from marketlake.session import cached
from marketlake.sinks.csv_export import CsvExport
from marketlake.sinks.database import DatabaseTable
from marketlake.sinks.partitioning import partition_by_label
from marketlake.sinks.tables import KeyedTable, ParquetTable
from marketlake.sinks.versioned import SideOutputs, VersionedTable
from marketlake.sources.price_api import PriceApi
from marketlake.storage import materialize

_REPLY_METADATA_COLUMNS = (
    "request_id",
    "data_id",
    "market",
    "response_id",
    "http_status",
)


class Preview(NamedTuple):
    bars: DataFrame
    failures: DataFrame


def land_replies(requests: DataFrame, api: PriceApi, table: ParquetTable) -> None:
    """Call the API for each request not yet in the landing table, and store the raw replies.

    Replies are written in batches, so a restart fetches only the remaining requests.
    """
    table.create_if_absent()
    landed_ids = table.read().select("request_id")
    pending = deduplicate_requests(requests).join(landed_ids, "request_id", "left_anti")
    for batch in api.slices(pending.withColumn("market", market_label())):
        table.append(api.answer(batch))


def append_bars(
    requests: DataFrame,
    api: PriceApi,
    table: ParquetTable | DatabaseTable,
    side_outputs: SideOutputs,
    export: CsvExport | None = None,
) -> None:
    """Append every fetched bar to an unkeyed table, reusing the fetch for ``export`` if given."""
    with _fetch_and_decode(requests, api, side_outputs) as decoded:
        bars = select_bars(decoded)
        table.append(bars.select(*BAR_COLUMNS))
        if export:
            _export_latest_replies(bars, export)


def export_bars(
    requests: DataFrame,
    api: PriceApi,
    first_day: datetime.date,
    last_day: datetime.date,
    export: CsvExport,
    side_outputs: SideOutputs,
) -> None:
    """Overwrite each symbol's file with its fetched bars in the date range, if there are any."""
    in_range = col("trade_date").between(
        date_literal(first_day), date_literal(last_day)
    )
    with _fetch_and_decode(requests, api, side_outputs) as decoded:
        _export_latest_replies(select_bars(decoded).filter(in_range), export)


def publish_bars(
    requests: DataFrame, api: PriceApi, export: CsvExport, side_outputs: SideOutputs
) -> None:
    """Overwrite each symbol's file with all its fetched bars, using untruncated file names.

    Symbols that are too long for a file name go to a side output.
    """
    fits_file_name = export.spells_out(col("data_id"))
    with _fetch_and_decode(requests, api, side_outputs) as decoded:
        bars = select_bars(decoded)
        side_outputs.add(
            "overlong_symbols", bars.filter(~fits_file_name).select("data_id")
        )
        _export_latest_replies(bars.filter(fits_file_name), export)


def upsert_bars(
    requests: DataFrame,
    api: PriceApi,
    table: KeyedTable | DatabaseTable,
    side_outputs: SideOutputs,
) -> None:
    """Upsert fetched bars into a keyed table with last-write-wins semantics.

    A response with any invalid bar is rejected in full and recorded in a side output.
    """
    with _fetch_and_decode(requests, api, side_outputs, validate=True) as decoded:
        latest = get_latest_bars(decoded)
        with side_outputs.writing("rejected_responses", select_rejections(decoded)):
            table.upsert(
                latest if isinstance(table, KeyedTable) else latest.select(*BAR_COLUMNS)
            )


def ingest_markets(
    requests: DataFrame,
    api: PriceApi,
    markets: Sequence[str],
    table: ParquetTable,
    backlog: VersionedTable,
    side_outputs: SideOutputs,
) -> None:
    """Process the requests for ``markets`` and add the rest to ``backlog`` for a later run."""
    labelled = requests.select(*REQUEST_SCHEMA.names).withColumn(
        "market", market_label()
    )
    in_markets = col("market").isin(list(markets))
    with _fetch_and_decode(labelled.filter(in_markets), api, side_outputs) as decoded:
        table.append(select_bars(decoded))
    deferred = labelled.filter(~in_markets)
    if version := backlog.current():
        previous_backlog = ParquetTable(
            backlog.spark, version.path, REQUEST_SCHEMA
        ).read()
        still_pending = previous_backlog.join(
            labelled.filter(in_markets), "request_id", "left_anti"
        )
        deferred = deferred.unionByName(still_pending)
    backlog.replace(deduplicate_requests(deferred), partition_by_label("market"))


def ingest_watchlist(
    watchlist: DataFrame,
    api: PriceApi,
    scope: RequestScope,
    table: ParquetTable | DatabaseTable,
    side_outputs: SideOutputs,
) -> DataFrame:
    """Fetch and append each watched symbol's bars; return its stored row count and date range."""
    request_params = fan_out(watchlist, scope)
    append_bars(build_requests(request_params), api, table, side_outputs)
    symbol_stats = table.read().groupBy("stock_id")
    symbol_stats = symbol_stats.agg(
        count("*").alias("cnt"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    symbols = request_params.select(col("data_id").alias("stock_id"), "market")
    return symbols.join(symbol_stats, "stock_id", "left").fillna({"cnt": 0})


def preview_bars(
    requests: DataFrame, api: PriceApi, max_rows: int = 60, edge_rows: int = 5
) -> Preview:
    """Fetch and preview bars without storing them.

    A reply with more than ``max_rows`` bars is truncated to its first and last ``edge_rows``.
    """
    replies = api.answer(deduplicate_requests(requests))
    position = col("position")
    total = col("total_bars")
    in_preview = (
        (total <= max_rows) | (position < edge_rows) | (position >= total - edge_rows)
    )
    bars = select_bars(decode_replies(replies, "request_id")).filter(in_preview)
    return Preview(
        bars.select("request_id", "position", "total_bars", *BAR_COLUMNS),
        get_failed_replies(replies).select(
            *_REPLY_METADATA_COLUMNS, "failure", "message"
        ),
    )


def load_records(records: DataFrame, side_outputs: SideOutputs) -> DataFrame:
    """Deduplicate pushed JSON records and decode them into typed bars.

    Malformed payloads go to a side output.
    """
    decoded = materialize(
        decode_records(records.dropDuplicates(["record_id"])), "records"
    )
    is_malformed = isnotnull("rejection")
    side_outputs.write(
        "unreadable_records", decoded.filter(is_malformed).select(*records.columns)
    )
    return decoded.filter(~is_malformed).select("record_id", *BAR_COLUMNS)


@contextmanager
def _fetch_and_decode(
    requests: DataFrame,
    api: PriceApi,
    side_outputs: SideOutputs,
    validate: bool = False,
) -> Iterator[DataFrame]:
    """Fetch each request once and yield cached, decoded replies. Failures go to a side output."""
    replies = api.answer(deduplicate_requests(requests))
    with cached(
        decode_replies(replies, *_REPLY_METADATA_COLUMNS, validate=validate)
    ) as decoded:
        # Materialize the cache first, or concurrent writers would each parse the bodies.
        decoded.count()
        with side_outputs.writing("failed_requests", select_failures(decoded)):
            yield decoded


def _export_latest_replies(bars: DataFrame, export: CsvExport) -> None:
    """Export only the latest reply per symbol, since each fetch overwrites the symbol's file.

    The join key is ``response_id`` rather than the symbol, to avoid skew from hot keys.
    """
    bars_with_symbol = bars.filter(col("data_id") != "")
    latest_ids = bars_with_symbol.groupBy("data_id").agg(
        F.max("response_id").alias("response_id")
    )
    latest_bars = bars_with_symbol.join(
        latest_ids.select("response_id"), "response_id", "left_semi"
    )
    export.write(latest_bars, "data_id", ["position"])
