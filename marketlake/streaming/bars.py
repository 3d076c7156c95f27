"""Streaming jobs that keep the price tables up to date."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import all_not_null
from marketlake.operators.joins import balanced_join
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.replies import (
    select_bars,
    decode_records,
    decode_replies,
    select_failures,
    get_latest_bars,
    select_rejections,
    is_successful,
)
from marketlake.operators.requests import deduplicate_requests
from marketlake.operators.shaping import repartition_small_input
from marketlake.schemas import (
    BAR_SCHEMA,
    BAR_COLUMNS,
    BAR_KEY,
    DATE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from marketlake.session import cached, run_concurrently
from marketlake.sinks.tables import BatchTable, KeyedTable, SideTable
from marketlake.sinks.warehouse import Warehouse
from marketlake.sources.price_api import PriceApi
from marketlake.streaming.runner import StreamJob, deduplicate_stream
from marketlake.tables import (
    BY_TRADE_MONTH,
    resolve_key_buckets,
    keyed_bars,
    open_keyed_bar_table,
)


class AppendBars(StreamJob):
    """Consumes the request queue, fetching each delivered request and appending its bars.

    The table has no key, so a redelivered request appends its bars again. Replaying a batch
    is idempotent.
    """

    def _declare_tables(self) -> None:
        schema = build_schema(build_schema(request_id=LONG), BAR_SCHEMA)
        self.table = BatchTable(self.spark, self.result_path("bars"), schema)
        failure_schema = build_schema(
            request_id=LONG,
            data_id=STRING,
            http_status=INT,
            failure=STRING,
            message=STRING,
        )
        self.failed_requests = SideTable(
            self.spark, self.path("failed_requests"), failure_schema
        )

    def start(self, requests: DataFrame, api: PriceApi) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            responses = api.answer(deduplicate_requests(batch_df), one_of_many=True)
            with cached(
                decode_replies(responses, "request_id", "data_id", "http_status")
            ) as decoded:
                bars = balanced_join(
                    batch_df.select("request_id"), select_bars(decoded), ["request_id"]
                )
                run_concurrently(
                    self.spark,
                    lambda: self.failed_requests.write_batch(
                        select_failures(decoded), batch_id
                    ),
                    lambda: self.table.write_batch(bars, batch_id),
                )

        return self._start(requests, process_batch)


class UpsertBars(StreamJob):
    """Upserts bars from landed responses into the keyed price table.

    Each bar is versioned by its ``response_id``, so a late or replayed response never overwrites
    newer data. A bar loaded by other means is treated as the oldest version.
    """

    def _declare_tables(self) -> None:
        location = self.result_path("bars")
        self.table = keyed_bars(self.spark, location, self.buckets, response_id=LONG)
        rejection_schema = build_schema(response_id=LONG, reason=STRING)
        self.rejected_responses = SideTable(
            self.spark, self.path("rejected_responses"), rejection_schema
        )

    def start(self, responses: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                decode_replies(
                    repartition_small_input(batch_df, "response_id"),
                    "response_id",
                    validate=True,
                )
            ) as decoded:
                run_concurrently(
                    self.spark,
                    lambda: self.rejected_responses.write_batch(
                        select_rejections(decoded), batch_id
                    ),
                    lambda: self.table.upsert(
                        get_latest_bars(decoded), version="response_id"
                    ),
                )

        return self._start(responses.filter(is_successful()), process_batch)


class RecordsToWarehouse(StreamJob):
    """Inserts each pushed record into the warehouse exactly once, if it is a complete bar.

    The warehouse can be bulk loaded and compacted between runs.
    """

    table: Warehouse

    def _declare_tables(self) -> None:
        schema = build_schema(build_schema(record_id=LONG), BAR_SCHEMA)
        self.table = Warehouse(self.spark, self.result_path("bars"), schema)
        rejection_schema = build_schema(INPUT_SCHEMAS["bar_records"], rejection=STRING)
        self.rejected_records = SideTable(
            self.spark, self.path("rejected_records"), rejection_schema
        )

    def read(self) -> DataFrame:
        return self.table.read(datetime.date.min, datetime.date.max)

    def start(self, records: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_rejected = isnotnull("rejection")
            run_concurrently(
                self.spark,
                lambda: self.rejected_records.write_batch(
                    batch_df.filter(is_rejected), batch_id
                ),
                lambda: self.table.append_once(
                    batch_df.filter(~is_rejected), self.writer_id(), batch_id
                ),
            )

        decoded = decode_records(
            deduplicate_stream(records, "record_id"), validate=True
        )
        return self._start_stateful(decoded, process_batch)


class LatestBars(StreamJob):
    """Maintains the latest pushed bar per symbol. Corrections to earlier dates never replace it."""

    def _declare_tables(self) -> None:
        schema = build_schema(
            build_schema(record_id=LONG), BAR_SCHEMA, last_received=TIMESTAMP
        )
        location = self.result_path("board")
        partitioning = resolve_key_buckets(
            self.spark, location, "stock_id", self.buckets
        )
        self.table = KeyedTable(
            self.spark, location, schema, ["stock_id"], partitioning
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        bars = _parse_keyed_records(records).withColumnRenamed(
            "received_at", "last_received"
        )
        latest_bars = get_latest_by_key(
            bars,
            ["stock_id"],
            ["trade_date", "record_id"],
            last_received=F.max("last_received"),
        )
        return self._start_stateful(
            latest_bars, lambda batch_df, _: self.table.upsert(batch_df)
        )


class DailyTotals(StreamJob):
    """Maintains daily trading totals in which a corrected bar replaces its earlier contribution.

    Contributions are stored in a table keyed by symbol and date. After a batch is merged into
    that table, the totals for the affected dates are recomputed.
    """

    def _declare_tables(self) -> None:
        measure_schema = build_schema(trading_volume=LONG, trading_money=LONG)
        contribution_schema = build_schema(
            measure_schema,
            stock_id=STRING,
            trade_date=DATE,
            record_id=LONG,
            first_record_id=LONG,
        )
        totals_schema = build_schema(
            build_schema(trade_date=DATE, symbols=LONG, revised_symbols=LONG),
            measure_schema,
        )
        self._shares = open_keyed_bar_table(
            self.spark, self.path("contributions"), contribution_schema, self.buckets
        )
        self.table = KeyedTable(
            self.spark,
            self.result_path("totals"),
            totals_schema,
            ["trade_date"],
            BY_TRADE_MONTH,
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        def merge_latest(
            stored: DataFrame, updates: DataFrame, key: list[str]
        ) -> DataFrame:
            combined = stored.unionByName(updates)
            return get_latest_by_key(
                combined, key, ["record_id"], first_record_id=F.min("first_record_id")
            )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self._shares.merge(batch_df, merge_latest)
            affected_dates = [
                day for (day,) in batch_df.select("trade_date").distinct().collect()
            ]
            totals = (
                self._shares.read_only(*affected_dates)
                .groupBy("trade_date")
                .agg(
                    count("*").alias("symbols"),
                    count_if(col("first_record_id") < col("record_id")).alias(
                        "revised_symbols"
                    ),
                    F.sum("trading_volume").alias("trading_volume"),
                    F.sum("trading_money").alias("trading_money"),
                )
            )
            self.table.upsert(totals)

        contributions = _parse_keyed_records(records).withColumn(
            "first_record_id", col("record_id")
        )
        return self._start_stateful(
            contributions.select(*self._shares.schema.names), process_batch
        )


def _parse_keyed_records(records: DataFrame) -> DataFrame:
    bars = decode_records(records).filter(all_not_null(BAR_KEY))
    return bars.select("record_id", *BAR_COLUMNS, "received_at")
