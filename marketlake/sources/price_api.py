"""Interchangeable live and recorded implementations of the price API."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if

from marketlake.functions.text import build_url
from marketlake.operators.joins import LookupTable, balanced_join
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.replies import is_successful
from marketlake.operators.shaping import is_small
from marketlake.sources.http import HttpClient

# Request columns that are sent as URL query parameters.
QUERY_PARAMETERS = ("dataset", "data_id", "start_date", "end_date")
REPLY_COLUMNS = ("response_id", "fetched_at", "elapsed_ms", "http_status", "body")


def build_request_url(endpoint: str) -> Column:
    return build_url(endpoint, **{name: col(name) for name in QUERY_PARAMETERS})


class PriceApi(Protocol):
    """Maps a DataFrame of distinct requests to a DataFrame of responses."""

    def answer(self, requests: DataFrame, one_of_many: bool = False) -> DataFrame:
        """Return one row per request with ``REPLY_COLUMNS`` added (null status if no response).

        Set ``one_of_many`` when the requests are one of several batches, as in a stream.
        """

    def keep_calling(self, requests: DataFrame) -> DataFrame:
        """Send each request until it succeeds, up to ``tries`` times starting at ``next_attempt``.

        Returns ``request_id``, ``attempt`` and the ``REPLY_COLUMNS`` for each attempt made.
        """

    def slices(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield the requests in chunks. A job should save its results after each chunk."""


@dataclass(frozen=True)
class LivePriceApi:
    """Calls the API at ``endpoint`` from the executors.

    If a call gets no response, its ``body`` holds the error, such as a timeout.
    """

    endpoint: str
    client: HttpClient = HttpClient()

    def answer(self, requests: DataFrame, one_of_many: bool = False) -> DataFrame:
        return self._call(requests).select(*requests.columns, *REPLY_COLUMNS)

    def keep_calling(self, requests: DataFrame) -> DataFrame:
        attempt = (col("next_attempt") + col("try_no") - 1).alias("attempt")
        return self._call(requests).select("request_id", attempt, *REPLY_COLUMNS)

    def slices(self, requests: DataFrame) -> Iterator[DataFrame]:
        return self.client.slices(requests)

    def _call(self, requests: DataFrame) -> DataFrame:
        responses = self.client.get(
            requests.withColumn("url", build_request_url(self.endpoint))
        )
        with_error_body = responses.withColumn("body", coalesce("body", "error"))
        return with_error_body.withColumnRenamed("call_id", "response_id")


@dataclass(frozen=True)
class RecordedPriceApi:
    """Replays landed responses so they can be decoded or reloaded without calling the API.

    A request gets its latest successful response, or its latest failure if it never succeeded.
    With ``first_call``, it gets its earliest response instead.
    """

    responses: DataFrame
    first_call: bool = False

    def answer(self, requests: DataFrame, one_of_many: bool = False) -> DataFrame:
        order_by = (
            [-col("response_id")]
            if self.first_call
            else [is_successful(), "response_id"]
        )
        responses = self.responses.select("request_id", *REPLY_COLUMNS)
        if one_of_many or not is_small(responses):
            # If the request IDs can be broadcast, filter the responses before any shuffle.
            lookup = LookupTable(requests.select("request_id"), ["request_id"])
            responses = (
                lookup.join(responses, "left_semi")
                if lookup.is_broadcast
                else responses
            )
        # Force a sort-merge join: bodies compress so well that Spark would try to broadcast them.
        deduplicated = get_latest_by_key(responses, ["request_id"], order_by).hint(
            "merge"
        )
        return requests.join(deduplicated, "request_id", "left")

    def keep_calling(self, requests: DataFrame) -> DataFrame:
        """Replay each attempt's first response, stopping at a success or a missing attempt."""
        columns = ["request_id", "attempt", *REPLY_COLUMNS]
        retry_limits = requests.select("request_id", "next_attempt", "tries")
        try_no = col("attempt") - col("next_attempt") + 1
        in_range = balanced_join(
            self.responses.select(*columns), retry_limits, ["request_id"]
        ).filter(try_no.between(1, col("tries")))
        attempts = get_latest_by_key(
            in_range, ["request_id", "attempt"], [-col("response_id")]
        )
        attempt_window = Window.partitionBy("request_id").orderBy("attempt")
        prior_window = attempt_window.rowsBetween(Window.unboundedPreceding, -1)
        all_prior_failed = count_if(~is_successful()).over(prior_window) == try_no - 1
        return (
            attempts.withColumn("made", all_prior_failed)
            .filter("made")
            .select(*columns)
        )

    def slices(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield all requests as a single chunk, since repeating a replay costs no API calls."""
        yield requests
