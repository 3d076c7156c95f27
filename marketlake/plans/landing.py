"""Land raw data from the live services for downstream jobs to decode."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from marketlake.operators.courses import plan_crawls
from marketlake.operators.joins import lookup
from marketlake.operators.replies import is_successful
from marketlake.operators.requests import deduplicate_requests
from marketlake.session import run_concurrently
from marketlake.sinks.tables import ParquetTable
from marketlake.sources.catalog_api import LiveCatalogApi
from marketlake.sources.file_host import FileHost
from marketlake.sources.price_api import PriceApi
from marketlake.storage import Location
from marketlake.tables import open_input_table

FILE_KINDS = ("price", "margin")


def land_all(
    requests: DataFrame,
    price_api: PriceApi,
    categories: DataFrame,
    catalog_api: LiveCatalogApi,
    files: DataFrame,
    file_host: FileHost,
    data_dir: Location,
) -> DataFrame:
    """Call the three services concurrently, each at its own rate, and append to ``data_dir``.

    ``categories`` has a ``category`` column, and ``files`` has ``file_kind`` and ``url``. Returns
    each service's call counts by outcome and its first and last call times.
    """
    summaries = run_concurrently(
        requests.sparkSession,
        lambda: _summarize_outcomes(
            "prices", land_responses(requests, price_api, data_dir)
        ),
        lambda: _summarize_outcomes(
            "catalog", land_catalog(categories, catalog_api, data_dir)
        ),
        lambda: _summarize_outcomes("files", land_files(files, file_host, data_dir)),
    )
    return reduce(DataFrame.union, summaries)


def land_responses(requests: DataFrame, api: PriceApi, data_dir: Location) -> DataFrame:
    """Make the first attempt for each request not yet in ``bar_responses``.

    Replies are written in batches, so a restart fetches only the remaining requests. Returns the
    replies from this run.
    """
    table = _get_landing_table(requests, data_dir, "bar_responses")
    landed_ids = table.read().select("request_id").distinct()
    for batch in api.slices(
        deduplicate_requests(requests).join(landed_ids, "request_id", "left_anti")
    ):
        table.append(api.answer(batch).withColumn("attempt", lit(1)))
    return table.read().join(landed_ids, "request_id", "left_anti")


def land_catalog(
    categories: Sequence[str] | DataFrame, api: LiveCatalogApi, data_dir: Location
) -> DataFrame:
    """Crawl each category once, and append the calls to ``catalog_pages``."""
    first_calls = api.first_calls(categories)
    calls = first_calls.unionByName(api.pages(plan_crawls(first_calls)))
    _get_landing_table(calls, data_dir, "catalog_pages").append(calls)
    return calls


def land_files(files: DataFrame, host: FileHost, data_dir: Location) -> DataFrame:
    """Download each URL once. Lines are written first, so a recorded download always has them."""
    file_kinds = files.groupBy("url").agg(F.max("file_kind").alias("file_kind"))
    attempts, lines = host.download(file_kinds)
    attempts = attempts.join(file_kinds, "url")
    for kind in FILE_KINDS:
        file_ids = attempts.filter(col("file_kind") == kind).select("file_id")
        table = _get_landing_table(lines, data_dir, f"{kind}_csv_lines")
        table.append(lookup(lines, file_ids, ["file_id"], "left_semi"))
    _get_landing_table(attempts, data_dir, "csv_downloads").append(attempts)
    return attempts


def _get_landing_table(df: DataFrame, data_dir: Location, name: str) -> ParquetTable:
    table = open_input_table(df.sparkSession, data_dir, name)
    table.create_if_absent()
    return table


def _summarize_outcomes(service: str, calls: DataFrame) -> DataFrame:
    return calls.agg(
        lit(service).alias("service"),
        count("*").alias("calls"),
        count_if(is_successful()).alias("succeeded"),
        count_if(col("http_status") != 200).alias("failed"),
        count_if(isnull("http_status")).alias("no_reply"),
        F.min("fetched_at").alias("first_call"),
        F.max("fetched_at").alias("last_call"),
    )
