"""Price API health reports: errors, outcomes, latency, outages and mismatched responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    floor,
    isnull,
    least,
    max_by,
    percentile_approx,
    sequence,
    size,
    transform,
    when,
)

from marketlake.functions.calendar import TradingCalendar
from marketlake.functions.clock import to_epoch_minute, from_epoch_minute
from marketlake.functions.convert import to_day
from marketlake.operators.joins import balanced_join
from marketlake.operators.markets import market_label
from marketlake.operators.ranges import merge_ranges
from marketlake.operators.replies import (
    bar_count,
    bar_texts,
    get_failed_replies,
    is_successful,
)
from marketlake.operators.requests import deduplicate_requests
from marketlake.operators.shaping import (
    select_with_pushdown_barrier,
    repartition_small_input,
)

_BUCKET_MINUTES = 10
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def get_failed_calls(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """List calls that returned no usable data, with their symbol, failure ``kind`` and message."""
    failed = get_failed_replies(
        repartition_small_input(responses, "response_id")
    ).withColumnRenamed("failure", "kind")
    return _join_requests(failed, responses, requests).select(
        "response_id", "request_id", "data_id", "http_status", "kind", "message"
    )


def summarize_outcomes_by_market(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count requests, calls and bars by market and outcome.

    A request's latest successful response determines its outcome. Response bodies are reduced to
    bar counts first to avoid shuffling them.
    """
    success_id = when(is_successful(), col("response_id"))
    bar_counts = select_with_pushdown_barrier(
        repartition_small_input(responses, "response_id"),
        "request_id",
        success_id=success_id,
        bars=bar_count(),
    )
    request_stats = bar_counts.groupBy("request_id").agg(
        count("*").alias("calls"),
        F.max("success_id").alias("success_id"),
        max_by("bars", "success_id").alias("bars"),
    )
    outcome = (
        when(isnull("calls"), "waiting")
        .when(isnull("success_id"), "failed")
        .when(isnull("bars"), "bad_body")
        .when(col("bars") == 0, "empty")
        .otherwise("succeeded")
    )
    return (
        deduplicate_requests(requests)
        .join(request_stats, "request_id", "left")
        .groupBy(market_label(), outcome.alias("outcome"))
        .agg(
            count("*").alias("requests"),
            F.sum("calls").alias("calls"),
            F.sum("bars").alias("bars"),
        )
        .fillna(0)
    )


def estimate_latency_quantiles(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate median and tail latency by market and outcome using mergeable sketches."""
    timed_calls = _join_requests(
        responses.dropna(subset="elapsed_ms"), responses, requests
    )
    outcome = when(is_successful(), "succeeded").when(isnull("http_status"), "no_reply")
    quantiles = percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return timed_calls.groupBy(
        market_label(), outcome.otherwise("failed").alias("outcome")
    ).agg(
        count("*").alias("calls"),
        F.max("elapsed_ms").alias("max_ms"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
        ),
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find consecutive ten-minute buckets in which most calls got no response or a server error."""
    calls = responses.select(
        "request_id",
        floor(to_epoch_minute(col("fetched_at")) / _BUCKET_MINUTES).alias("bucket"),
        (isnull("http_status") | (col("http_status") >= 500)).alias("failed"),
    )
    failing_buckets = (
        calls.groupBy(col("bucket").alias("first"))
        .agg(count("*").alias("calls"), count_if("failed").alias("failed_calls"))
        .filter(2 * col("failed_calls") > col("calls"))
        .withColumn("last", col("first"))
    )
    # A day has 144 buckets regardless of call volume, so a single-partition sort is safe.
    outages = merge_ranges(failing_buckets, [], ["calls", "failed_calls"])
    outage_buckets = outages.withColumn("bucket", explode(sequence("first", "last")))
    failures = calls.filter("failed").select("bucket", "request_id")
    failures_by_outage = balanced_join(failures, outage_buckets, ["bucket"]).groupBy(
        *outages.columns
    )
    return failures_by_outage.agg(
        count_distinct("request_id").alias("requests_hit")
    ).select(
        from_epoch_minute(col("first") * _BUCKET_MINUTES).alias("started_at"),
        from_epoch_minute((col("last") + 1) * _BUCKET_MINUTES).alias("ended_at"),
        "calls",
        "failed_calls",
        "requests_hit",
    )


def audit_response_scope(
    responses: DataFrame, requests: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Count symbol and date mismatches between each usable response and its request.

    The checks run on per-response arrays to avoid shuffling individual bars.
    """
    passthrough_columns = ("response_id", "request_id", "fetched_at")
    successes = repartition_small_input(
        responses.filter(is_successful()), "response_id"
    )
    parsed = select_with_pushdown_barrier(
        successes, *passthrough_columns, bars=bar_texts("date", "stock_id")
    ).dropna(subset="bars")
    days = array_compact(transform("bars.date", lambda text: to_day(text)))
    contents = select_with_pushdown_barrier(
        parsed, *passthrough_columns, symbols=col("bars.stock_id"), days=days
    )
    joined = _join_requests(contents, responses, requests, "inner")

    def count_out_of_range(dates: Column, end_date: Column) -> Column:
        return size(
            F.filter(dates, lambda day: (day < col("start_date")) | (day > end_date))
        )

    total_count = size("symbols")
    valid_date_count = size("days")
    matching_symbol_count = size(
        F.filter("symbols", lambda symbol: symbol == col("data_id"))
    )
    distinct_days = array_distinct("days")
    trading_days = F.filter(distinct_days, lambda day: calendar.is_open(day))
    last_expected_date = least("end_date", date_sub(col("fetched_at").cast("date"), 1))
    received_day_count = size(trading_days) - count_out_of_range(
        trading_days, last_expected_date
    )
    return joined.select(
        "response_id",
        total_count.alias("bars"),
        (total_count - matching_symbol_count).alias("wrong_symbol"),
        (total_count - valid_date_count).alias("undated"),
        count_out_of_range(col("days"), col("end_date")).alias("out_of_range"),
        (valid_date_count - size(distinct_days)).alias("repeated"),
        (
            calendar.days_between(col("start_date"), last_expected_date)
            - received_day_count
        ).alias("missing_days"),
    )


def _join_requests(
    calls: DataFrame, responses: DataFrame, requests: DataFrame, how: str = "left"
) -> DataFrame:
    """Join request columns onto ``calls``, a subset of ``responses``.

    A repeatedly requeued request becomes a hot key, so the join must handle skew.
    """
    return balanced_join(
        calls, deduplicate_requests(requests), ["request_id"], how, source=responses
    )
