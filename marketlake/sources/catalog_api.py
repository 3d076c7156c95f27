"""Live and recorded clients for the course search API. Results use the ``catalog_pages`` schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit, sequence

from marketlake.functions.text import build_url
from marketlake.operators.courses import CRAWL_KEY
from marketlake.operators.joins import balanced_join
from marketlake.operators.keyed import get_latest_by_key
from marketlake.schemas import INPUT_SCHEMAS
from marketlake.sources.http import HttpClient

# The catalog is a public website, so limit requests to one per second.
RATE_LIMITED_CLIENT = HttpClient(
    lanes=1, interval=1.0, headers={"User-Agent": "marketlake"}
)
_CALL_COLUMNS = INPUT_SCHEMAS["catalog_pages"].names


def build_page_url(endpoint: str) -> Column:
    """Build the URL for a row's ``category`` and ``page_no``. The API calls a category a group."""
    return build_url(
        endpoint, category=lit("COURSE"), groups=col("category"), page=col("page_no")
    )


class CatalogApi(Protocol):
    def first_calls(self, categories: Sequence[str] | None) -> DataFrame:
        """Return each category crawl's initial, unpaginated call, which gives its page count."""

    def pages(self, plans_df: DataFrame) -> DataFrame:
        """Return at most one call per page, from 1 to each crawl's ``planned_pages``."""


@dataclass(frozen=True)
class LiveCatalogApi:
    """Calls the API at ``endpoint`` from the executors."""

    spark: SparkSession
    endpoint: str
    client: HttpClient = RATE_LIMITED_CLIENT

    def first_calls(self, categories: Sequence[str] | DataFrame | None) -> DataFrame:
        if categories is None:
            raise ValueError("a live crawl needs the categories to crawl")
        if not isinstance(categories, DataFrame):
            categories = self.spark.createDataFrame(zip(categories), "category string")
        requests_df = categories.distinct().withColumn("page_no", lit(None).cast("int"))
        return (
            self._call(requests_df)
            .withColumn("crawl_id", col("page_id"))
            .select(*_CALL_COLUMNS)
        )

    def pages(self, plans_df: DataFrame) -> DataFrame:
        page_numbers = explode(sequence(lit(1), col("planned_pages").cast("int")))
        requests_df = plans_df.filter(col("planned_pages") > 0).select(
            *CRAWL_KEY, page_numbers.alias("page_no")
        )
        return self._call(requests_df).select(*_CALL_COLUMNS)

    def _call(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self.client.get(
            requests_df.withColumn("url", build_page_url(self.endpoint))
        )
        return responses_df.withColumnRenamed("call_id", "page_id")


@dataclass(frozen=True)
class RecordedCatalogApi:
    """Replays recorded API calls, keeping the latest call for each crawl and page."""

    calls: DataFrame

    def first_calls(self, categories: Sequence[str] | None) -> DataFrame:
        """Return the initial call of each recorded crawl, optionally filtered to ``categories``."""
        first_calls_df = self.calls.filter(isnull("page_no"))
        if categories is not None:
            first_calls_df = first_calls_df.filter(
                col("category").isin(list(categories))
            )
        return get_latest_by_key(first_calls_df, CRAWL_KEY, ["page_id"])

    def pages(self, plans_df: DataFrame) -> DataFrame:
        pages_df = self.calls.filter(col("page_no") >= 1)
        joined_df = balanced_join(
            pages_df, plans_df.select(*CRAWL_KEY, "planned_pages"), CRAWL_KEY
        )
        in_range_df = joined_df.filter(col("page_no") <= col("planned_pages"))
        return get_latest_by_key(
            in_range_df.select(*_CALL_COLUMNS), [*CRAWL_KEY, "page_no"], ["page_id"]
        )
