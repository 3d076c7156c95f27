"""Triage and retry failed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.replies import is_successful
from marketlake.operators.requests import (
    MAX_ATTEMPTS,
    attempts_allowed,
    deduplicate_requests,
    state_after_failures,
)
from marketlake.schemas import REQUEST_SCHEMA
from marketlake.session import cached, run_concurrently
from marketlake.sinks.tables import ParquetTable
from marketlake.sinks.versioned import SideOutputs
from marketlake.sources.price_api import PriceApi

# The attempt limit grows by this factor each pass, so even a request that fails many times needs
# few passes. The cap bounds how much of a task a single request can consume.
_TRIES_GROWTH_FACTOR = 16
_MAX_TRIES_PER_PASS = 65_536
_LAST_REPLY_COLUMNS = ("response_id", "fetched_at", "http_status", "body")


def triage_requests(
    requests: DataFrame, responses: DataFrame, side_outputs: SideOutputs
) -> DataFrame:
    """Assign each request a ``state``: done, waiting, retry, dead or dropped.

    Writes ``retry_requests`` as the next run's input and ``dead_requests`` for manual review.
    Duplicate attempts caused by redelivery are counted once.
    """
    attempt_stats = responses.groupBy("request_id").agg(
        count_distinct("attempt").cast("int").alias("attempts"),
        max_by("http_status", "response_id").alias("last_status"),
        bool_or(is_successful()).alias("done"),
    )
    state = (
        when(col("done"), "done")
        .when(isnull("done"), "waiting")
        .otherwise(state_after_failures(col("attempts")))
    )
    joined = (
        deduplicate_requests(requests)
        .join(attempt_stats, "request_id", "left")
        .fillna({"attempts": 0})
    )
    states = side_outputs.table("request_states").replace(
        joined.withColumn("state", state).drop("done")
    )
    to_retry = states.filter(col("state") == "retry").select(*REQUEST_SCHEMA.names)
    run_concurrently(
        requests.sparkSession,
        lambda: side_outputs.write("retry_requests", to_retry),
        lambda: side_outputs.write(
            "dead_requests", states.filter(col("state") == "dead")
        ),
    )
    return states


def settle_requests(
    requests: DataFrame,
    api: PriceApi,
    ledger: ParquetTable,
    side_outputs: SideOutputs,
    max_passes: int | None = None,
) -> DataFrame:
    """Send and retry requests according to their retry policies until none are pending.

    Each pass makes a bounded number of attempts per pending request and appends its progress to
    ``ledger``. Pending requests are always derived from the ledger, so a restart resumes after the
    last pass and never resends a finished request. ``max_passes`` limits the passes in one run.

    Returns each attempted request's ``state``, ``calls``, total ``elapsed_ms`` and last reply.
    Dead requests and those still waiting for a reply from the source also go to a side output.
    """
    ledger.create_if_absent()
    max_tries, passes = MAX_ATTEMPTS, 0
    while passes != max_passes:
        with cached(_get_pending_requests(requests, ledger.read())) as pending:
            if not pending.count():
                break
            ledger.append(_run_retry_pass(pending, api, max_tries))
        max_tries = min(max_tries * _TRIES_GROWTH_FACTOR, _MAX_TRIES_PER_PASS)
        passes = passes + 1
    progress = _get_latest_progress(ledger.read())
    unserved = ledger.read().filter(col("state").isin("dead", "waiting"))
    side_outputs.write(
        "unserved_requests", unserved.select(*REQUEST_SCHEMA.names, "state")
    )
    return progress


def _get_latest_progress(entries: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each request.

    A finished request has exactly one terminal entry; a pending request has one entry per pass.
    """
    is_pending = col("state") == "retry"
    finished = entries.filter(~is_pending)
    pending = entries.filter(is_pending).join(
        finished.select("request_id"), "request_id", "left_anti"
    )
    return finished.unionByName(get_latest_by_key(pending, ["request_id"], ["calls"]))


def _get_pending_requests(requests: DataFrame, entries: DataFrame) -> DataFrame:
    initial_entries = requests.select(
        *REQUEST_SCHEMA.names,
        lit(0).alias("calls"),
        lit(0).cast("bigint").alias("elapsed_ms"),
    )
    is_pending = col("state") == "retry"
    candidates = entries.filter(is_pending).unionByName(
        initial_entries, allowMissingColumns=True
    )
    finished = entries.filter(~is_pending).select("request_id")
    return get_latest_by_key(candidates, ["request_id"], ["calls"]).join(
        finished, "request_id", "left_anti"
    )


def _run_retry_pass(pending: DataFrame, api: PriceApi, max_tries: int) -> DataFrame:
    """Run one retry pass and return its ledger entries."""
    calls = col("calls")
    scheduled = pending.withColumns(
        {
            "next_attempt": calls + 1,
            "tries": least(lit(max_tries), attempts_allowed() - calls),
        }
    )
    attempts = api.keep_calling(
        scheduled.select(*REQUEST_SCHEMA.names, "next_attempt", "tries")
    )
    outcomes = attempts.groupBy("request_id").agg(
        count("*").cast("int").alias("new_calls"),
        F.sum("elapsed_ms").alias("new_ms"),
        max_by(struct(*_LAST_REPLY_COLUMNS), "attempt").alias("reply"),
    )
    new_calls = col("new_calls")
    reply = col("reply")
    updates = {
        name: when(new_calls > 0, reply[name]).otherwise(col(name))
        for name in _LAST_REPLY_COLUMNS
    }
    updates |= {
        "calls": calls + new_calls,
        "elapsed_ms": col("elapsed_ms") + col("new_ms"),
    }
    state = (
        when(is_successful(), "done")
        .when(new_calls < col("tries"), "waiting")
        .otherwise(state_after_failures(calls))
    )
    joined = scheduled.join(outcomes, "request_id", "left").fillna(
        {"new_calls": 0, "new_ms": 0}
    )
    return joined.withColumns(updates).withColumn("state", state)
