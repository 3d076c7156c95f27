"""Queries for load audits, data quality checks and price API health."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.downloads import (
    validate_downloads,
    summarize_downloads_by_url,
)
from marketlake.queries.run import QueryRun
from marketlake.reports import api_health, coverage, loads, margin, quality
from marketlake.sources.inputs import read_input

AUDIT_TIMESTAMP = datetime.datetime(2025, 4, 1)


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per symbol."""
    return loads.rows_per_symbol(read_input(spark, data_dir, "bar_history"))


def repeated_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates and dates with conflicting values per symbol."""
    return loads.repetition_per_symbol(read_input(spark, data_dir, "bar_history"))


def approx_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stored symbols and bars, by month and overall."""
    return loads.estimated_contents(read_input(spark, data_dir, "bar_history"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval."""
    return loads.bar_versions(read_input(spark, data_dir, "bar_history"))


def bars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars as of ``AUDIT_TIMESTAMP``, flagging those revised later."""
    return loads.bars_known_at(
        read_input(spark, data_dir, "bar_history"), AUDIT_TIMESTAMP
    )


def serve_requests_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every request from the stored bars instead of the API."""
    run = QueryRun(spark, data_dir)
    return loads.bars_for_requests(run.input("bar_requests"), run.input("bar_history"))


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watchlist symbols that are missing, duplicated, mislabeled or never stored."""
    run = QueryRun(spark, data_dir)
    return coverage.audit_watchlist(run.input("watchlist"), run.input("bar_history"))


def mistyped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored symbols that match another stored symbol after normalization."""
    return coverage.find_mistyped_symbols(read_input(spark, data_dir, "bar_history"))


def load_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay until each trading day's bars were first loaded."""
    return coverage.compute_load_delays(read_input(spark, data_dir, "bar_history"))


def download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bulk file's latest complete download and whether to download it again."""
    run = QueryRun(spark, data_dir)
    lines = run.input("price_csv_lines").union(run.input("margin_csv_lines"))
    return summarize_downloads_by_url(
        validate_downloads(run.input("csv_downloads"), lines)
    )


def bar_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of fetched bars that violate the declared schema."""
    return quality.find_invalid_fields(read_input(spark, data_dir, "bar_responses"))


def required_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's required fields per price file and column."""
    return quality.count_required_field_violations(
        read_input(spark, data_dir, "price_csv_lines")
    )


def bar_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with missing values, inconsistent values or trading calendar conflicts."""
    run = QueryRun(spark, data_dir)
    return quality.find_rule_violations(run.input("bar_history"), run.calendar())


def spread_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose reported price change does not match the stored closing prices."""
    run = QueryRun(spark, data_dir)
    return quality.find_spread_mismatches(run.input("bar_history"), run.calendar())


def reconcile_api_and_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API bars with the price files by key."""
    run = QueryRun(spark, data_dir)
    return quality.reconcile_sources(
        run.input("bar_history"), run.input("price_csv_lines")
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys the pushed records would insert, update or leave unchanged."""
    run = QueryRun(spark, data_dir)
    return quality.preview_upsert(run.input("bar_history"), run.input("bar_records"))


def margin_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose margin or short balance does not reconcile with the flows."""
    return margin.find_balance_breaks(read_input(spark, data_dir, "margin_csv_lines"))


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List API calls that returned no usable data, with their error messages."""
    run = QueryRun(spark, data_dir)
    return api_health.get_failed_calls(
        run.input("bar_responses"), run.input("bar_requests")
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, calls and bars by market and outcome."""
    run = QueryRun(spark, data_dir)
    return api_health.summarize_outcomes_by_market(
        run.input("bar_requests"), run.input("bar_responses")
    )


def response_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each successful response against the requested symbol and date range."""
    run = QueryRun(spark, data_dir)
    responses = run.input("bar_responses")
    requests = run.input("bar_requests")
    return api_health.audit_response_scope(responses, requests, run.calendar())


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price API outages and count the requests affected by each."""
    return api_health.detect_outages(read_input(spark, data_dir, "bar_responses"))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency by market and outcome."""
    run = QueryRun(spark, data_dir)
    return api_health.estimate_latency_quantiles(
        run.input("bar_responses"), run.input("bar_requests")
    )
