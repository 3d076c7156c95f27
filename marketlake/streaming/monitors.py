"""Streaming jobs that monitor calls to the price API."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.clock import to_epoch_minute, timestamp_literal, slot_start
from marketlake.operators import keyed
from marketlake.operators.markets import market_label
from marketlake.operators.replies import is_successful
from marketlake.operators.requests import deduplicate_requests, state_after_failures
from marketlake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, build_schema
from marketlake.session import cached
from marketlake.sinks.partitioning import partition_by_id_range, partition_by_month
from marketlake.sinks.tables import KeyedTable
from marketlake.streaming.runner import StreamJob, deduplicate_stream


class SlotOutcomes(StreamJob):
    """Counts calls and their outcomes by refresh slot and market.

    Calls that match a known request are added to their market's counts. Unmatched calls are
    buffered as per-request counts until the request arrives, and are reported under 'default'
    in the meantime. Each row stores its last batch ID, so a replayed batch isn't double counted.
    """

    _COUNTS = ("calls", "succeeded", "no_reply", "failed", "retries")

    def _declare_tables(self) -> None:
        metrics_schema = build_schema(
            **dict.fromkeys(self._COUNTS, LONG), max_elapsed_ms=INT, batch_id=LONG
        )
        by_request = partition_by_id_range("request_id")
        self.table = KeyedTable(
            self.spark,
            self.result_path("outcomes"),
            build_schema(
                build_schema(slot_start=TIMESTAMP, market=STRING), metrics_schema
            ),
            ["slot_start", "market"],
            partition_by_month("slot_start"),
        )
        self._waiting = KeyedTable(
            self.spark,
            self.path("waiting"),
            build_schema(metrics_schema, request_id=LONG, slot_start=TIMESTAMP),
            ["request_id", "slot_start"],
            by_request,
        )
        request_schema = build_schema(request_id=LONG, market=STRING, arrived_in=LONG)
        self._known = KeyedTable(
            self.spark, self.path("known"), request_schema, ["request_id"], by_request
        )

    def start(self, requests: DataFrame, responses: DataFrame) -> StreamingQuery:
        status = col("http_status")
        conditions = [
            lit(True),
            is_successful(),
            status.isNull(),
            status != 200,
            col("attempt") > 1,
        ]
        calls = responses.select(
            "request_id",
            slot_start(col("fetched_at")).alias("slot_start"),
            col("elapsed_ms").alias("max_elapsed_ms"),
            *(
                when(condition, 1).otherwise(0).alias(name)
                for name, condition in zip(self._COUNTS, conditions)
            ),
        )
        request_markets = requests.select("request_id", market_label())
        return self._start(
            calls.unionByName(request_markets, allowMissingColumns=True), self._store
        )

    def read(self) -> DataFrame:
        self._known.create_if_absent()
        self._waiting.create_if_absent()
        unmatched = self._waiting.read().join(
            self._known.read(), "request_id", "left_anti"
        )
        counts = self.table.read().unionByName(unmatched, allowMissingColumns=True)
        return self._added_up(counts, "slot_start", market_label()).drop("batch_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(
            stored: DataFrame, updates: DataFrame, key: list[str]
        ) -> DataFrame:
            unapplied = updates.join(stored, [*key, "batch_id"], "left_anti")
            return self._added_up(stored.unionByName(unapplied), *key)

        requests = deduplicate_requests(
            batch_df.filter(isnotnull("market")).select("request_id", "market")
        )
        self._known.merge(
            requests.withColumn("arrived_in", lit(batch_id)), keyed.insert_missing
        )
        known_requests = self._known.rows_near(batch_df)
        calls = batch_df.filter(isnull("market")).withColumn("batch_id", lit(batch_id))
        counts_per_request = self._added_up(calls, "request_id", "slot_start")
        enriched = counts_per_request.join(known_requests, "request_id", "left")
        new_requests = known_requests.filter(col("arrived_in") == batch_id)
        resolved = self._waiting.rows_near(requests).join(new_requests, "request_id")
        with cached(enriched):
            matched = enriched.filter(isnotnull("market")).unionByName(resolved)
            matched = matched.withColumn("batch_id", lit(batch_id))
            unmatched = enriched.filter(isnull("market")).drop("market", "arrived_in")
            self.table.merge(
                self._added_up(matched, "slot_start", "market"), merge_counts
            )
            self._waiting.merge(unmatched, merge_counts)

    def _added_up(self, df: DataFrame, *group_cols: str | Column) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self._COUNTS]
        maxima = [F.max(name).alias(name) for name in ("max_elapsed_ms", "batch_id")]
        return df.groupBy(*group_cols).agg(*sums, *maxima)


class OverdueRequests(StreamJob):
    """Tracks requests with no successful response within ``PATIENCE_MINUTES`` of being sent.

    A success may arrive before its request. To avoid keeping every success in state, events are
    grouped into tumbling windows as long as the timeout, so the allowed interval overlaps two
    windows. Only the latest success in the first and the earliest in the second are needed.

    A request is listed until an on-time success arrives, then soft-deleted (``listed`` is false).
    When the job runs continuously, a request is reported only after its deadline has passed.
    """

    PATIENCE_MINUTES = 10

    def _declare_tables(self) -> None:
        schema = build_schema(
            request_id=LONG,
            data_id=STRING,
            sent_at=TIMESTAMP,
            deadline=TIMESTAMP,
            listed=BOOLEAN,
        )
        self.table = KeyedTable(
            self.spark,
            self.result_path("overdue"),
            schema,
            ["request_id"],
            partition_by_month("sent_at"),
        )

    def start(self, requests: DataFrame, responses: DataFrame) -> StreamingQuery:
        def get_window_id(timestamp_col: str) -> Column:
            return floor(to_epoch_minute(col(timestamp_col)) / self.PATIENCE_MINUTES)

        sent_requests = requests.select(
            "request_id", get_window_id("sent_at").alias("span"), "data_id", "sent_at"
        )
        window_id = get_window_id("fetched_at")
        successes = responses.filter(is_successful()).select(
            "request_id",
            explode(array(window_id, window_id - 1)).alias("span"),
            "fetched_at",
        )
        in_window = window_id == col("span")
        fetched_at = col("fetched_at")
        sent_at = F.max("sent_at")
        deadline = sent_at + make_dt_interval(mins=lit(self.PATIENCE_MINUTES))
        is_on_time = (F.max(when(in_window, fetched_at)) >= sent_at) | (
            F.min(when(~in_window, fetched_at)) <= deadline
        )
        request_statuses = (
            sent_requests.unionByName(successes, allowMissingColumns=True)
            .groupBy("request_id", "span")
            .agg(
                F.max("data_id").alias("data_id"),
                sent_at.alias("sent_at"),
                deadline.alias("deadline"),
                (~is_on_time.eqNullSafe(True)).alias("listed"),
            )
        )
        known_requests = request_statuses.filter(isnotnull("sent_at")).drop("span")
        return self._start_stateful(
            known_requests,
            lambda batch_df, _: self.table.merge(batch_df, _filter_upserts_and_deletes),
        )

    def read(self) -> DataFrame:
        listed = self.table.read().filter("listed").drop("listed")
        now = timestamp_literal(datetime.datetime.now(datetime.UTC))
        return listed.filter(col("deadline") < now) if self.interval else listed


class DeadLetters(StreamJob):
    """Tracks requests that have exhausted the attempts allowed by their failure policy.

    Requests and responses are matched in streaming state regardless of arrival order, and a batch
    updates only its own requests. Repeated attempts are deduplicated. A later success soft-deletes
    the request by setting ``listed`` to false.

    A listed request has never succeeded, so only failed attempts are kept and counted.
    """

    def _declare_tables(self) -> None:
        request_schema = build_schema(
            request_id=LONG, data_id=STRING, sent_at=TIMESTAMP, listed=BOOLEAN
        )
        dead_letter_schema = build_schema(
            request_schema,
            state=STRING,
            attempts=INT,
            last_status=INT,
            last_fetched_at=TIMESTAMP,
        )
        self.table = KeyedTable(
            self.spark,
            self.result_path("dead_letters"),
            dead_letter_schema,
            ["request_id"],
            partition_by_month("sent_at"),
        )

    def start(self, requests: DataFrame, responses: DataFrame) -> StreamingQuery:
        request_cols = ("data_id", "sent_at", "on_failure")
        attempt_key = concat_ws("/", "request_id", "attempt").alias("attempt")
        failures = responses.filter(~is_successful())
        failed_attempts = deduplicate_stream(
            failures.select("request_id", attempt_key), "attempt"
        )
        events = (
            responses.select("request_id", "response_id", "http_status", "fetched_at")
            .unionByName(failed_attempts, allowMissingColumns=True)
            .unionByName(
                requests.select("request_id", *request_cols), allowMissingColumns=True
            )
        )
        request_stats = events.groupBy("request_id").agg(
            *(F.max(name).alias(name) for name in request_cols),
            count("attempt").cast("int").alias("attempts"),
            max_by("http_status", "response_id").alias("last_status"),
            max_by("fetched_at", "response_id").alias("last_fetched_at"),
            (~bool_or(is_successful())).alias("listed"),
        )
        request_states = request_stats.withColumn(
            "state", state_after_failures(col("attempts"))
        )
        exhausted = request_states.filter(
            isnotnull("sent_at") & (col("state") != "retry")
        )
        return self._start_stateful(
            exhausted,
            lambda batch_df, _: self.table.merge(batch_df, _filter_upserts_and_deletes),
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("listed").drop("listed", "sent_at")


def _filter_upserts_and_deletes(
    stored: DataFrame, changed: DataFrame, key: list[str]
) -> DataFrame:
    """Return the listed rows, plus soft deletes whose key already exists in ``stored``."""
    soft_deletes = changed.filter(~col("listed")).join(stored, key, "left_semi")
    return changed.filter("listed").unionByName(soft_deletes)
