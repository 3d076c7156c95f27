"""Streaming jobs that consume the request queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from marketlake.operators.joins import LookupTable
from marketlake.operators.markets import DEFAULT_MARKET, get_watched_symbols
from marketlake.schemas import LONG, REQUEST_SCHEMA, STRING, build_schema
from marketlake.sinks.partitioning import partition_by_label
from marketlake.sinks.tables import BatchTable, PartitionedTable
from marketlake.sources.price_api import QUERY_PARAMETERS
from marketlake.streaming.runner import StreamJob, deduplicate_stream


class RouteRequests(StreamJob):
    """Deduplicates requests and writes them to a table partitioned by market.

    Consumers read their own markets with ``table.read_only``, and ``table.compact`` merges the
    per-batch files.
    """

    def _declare_tables(self) -> None:
        self.table = PartitionedTable(
            self.spark,
            self.result_path("routed"),
            REQUEST_SCHEMA,
            partition_by_label("market"),
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select("request_id", "market", "sent_at", *QUERY_PARAMETERS, "on_failure")
        )

    def start(self, requests: DataFrame, watchlist: DataFrame) -> StreamingQuery:
        """Route by the request's market, falling back to the watchlist and then the default."""
        market_lookup = LookupTable(
            get_watched_symbols(watchlist).toDF("data_id", "listed_market"), ["data_id"]
        )
        market = coalesce("market", "listed_market", lit(DEFAULT_MARKET))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            routed = market_lookup.join(batch_df).withColumn("market", market)
            self.table.append_once(routed, self.writer_id(), batch_id)

        return self._start_stateful(
            deduplicate_stream(requests, "request_id"), process_batch
        )


class HeavySymbols(StreamJob):
    """Finds the queue's most frequent symbols, keeping only ``COUNTERS`` counters between batches.

    The counters are a Misra-Gries summary, merged with each batch's exact counts as described in
    Agarwal et al., "Mergeable Summaries" (2012). A counter never overestimates, and underestimates
    by less than the total divided by ``COUNTERS``.
    """

    COUNTERS = 400
    HEAVY_SHARE = 0.01

    def _declare_tables(self) -> None:
        counter_schema = build_schema(data_id=STRING, deliveries=LONG)
        summary_schema = build_schema(
            batch_id=LONG, total_deliveries=LONG, counters=ArrayType(counter_schema)
        )
        self.table = BatchTable(self.spark, self.result_path("summary"), summary_schema)

    def start(self, requests: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_summary = self.table.read().filter(col("batch_id") == batch_id - 1)
            # Track the total under a null sentinel symbol, whose count no other symbol can exceed.
            counts = (
                previous_summary.select(inline("counters"))
                .union(previous_summary.select(lit(None), "total_deliveries"))
                .union(batch_df.select(explode(array("data_id", lit(None))), lit(1)))
            )
            summary = self._summarize(counts).withColumn("batch_id", lit(batch_id))
            # Alternate between two slots so a replayed batch can still read the previous summary.
            self.table.write_batch(summary, batch_id % 2)

        return self._start(requests.select("data_id").dropna(), process_batch)

    def read(self) -> DataFrame:
        """Return symbols whose estimated count is at least ``HEAVY_SHARE`` of all deliveries."""
        latest_summary = self.table.read().orderBy(desc("batch_id")).limit(1)
        counters = latest_summary.select(inline("counters"), "total_deliveries")
        return counters.filter(
            col("deliveries") >= self.HEAVY_SHARE * col("total_deliveries")
        )

    def _summarize(self, counts: DataFrame) -> DataFrame:
        """Keep the top ``COUNTERS`` counters, decrementing each by the largest evicted count."""
        merged = counts.groupBy("data_id").agg(F.sum("deliveries").alias("deliveries"))
        top_counts = merged.orderBy(desc("deliveries"), "data_id").limit(
            self.COUNTERS + 2
        )
        counter = when(isnotnull("data_id"), struct("data_id", "deliveries"))
        exceeds_capacity = count("data_id") > self.COUNTERS
        summary = top_counts.agg(
            F.max("deliveries").alias("total_deliveries"),
            collect_list(counter).alias("counters"),
            when(exceeds_capacity, F.min("deliveries")).otherwise(0).alias("cut"),
        )
        retained = F.filter("counters", lambda entry: entry["deliveries"] > col("cut"))
        decremented = transform(
            retained,
            lambda entry: entry.withField(
                "deliveries", entry["deliveries"] - col("cut")
            ),
        )
        return summary.withColumn("counters", decremented)
