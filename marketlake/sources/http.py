"""HTTP requests from executors, with DataFrames of requests as input and responses as output.

Python only handles the I/O. Response bodies are written to shared storage before decoding, so
later actions never resend a request, and losing an executor repeats only its in-progress tasks.
"""

import datetime
import http.client
import math
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from marketlake.storage import (
    NO_CHECKSUM_FILE_OPTIONS,
    materialize,
    new_scratch_location,
)

MAX_WORKERS = 1_024
_CALL_SCHEMA = build_schema(
    call_id=LONG, fetched_at=TIMESTAMP, http_status=INT, error=STRING
)
_REPLY_SCHEMA = build_schema(_CALL_SCHEMA, try_no=INT, elapsed_ms=INT, body=STRING)
_LINE_SCHEMA = build_schema(
    _CALL_SCHEMA, content_length=LONG, line_no=LONG, line_text=STRING
)
_CALL_ERRORS = (OSError, ValueError, http.client.HTTPException)


def open_url(url: str, headers: Mapping[str, str], timeout: float):
    """Send a GET request and return the open response, regardless of its status code."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {url}")
    try:
        return urllib.request.urlopen(
            urllib.request.Request(url, headers=headers), timeout=timeout
        )
    except urllib.error.HTTPError as error_response:
        return error_response


@dataclass(frozen=True)
class HttpClient:
    """Rate-limited HTTP client that runs on the executors.

    ``lanes`` tasks run concurrently, each waiting ``interval`` seconds between requests, so the
    service receives at most ``lanes / interval`` requests per second. Keep speculative execution
    disabled: a speculative task would exceed that concurrency. Each task sends about
    ``calls_per_task`` requests, so larger inputs are split into chunks that run sequentially.
    """

    lanes: int = 8
    calls_per_task: int = 25
    interval: float = 0.0
    timeout: float = 30.0
    retry_delay: float = 5.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    opener: Callable = open_url

    def __post_init__(self):
        if not 1 <= self.lanes <= MAX_WORKERS:
            raise ValueError(f"lanes must be from 1 to {MAX_WORKERS}")

    def get(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and return one row per attempt, with response columns added.

        An optional ``tries`` column sets the maximum number of attempts to get status 200.
        An attempt with no response has a null ``http_status`` and the reason in ``error``.
        """
        return self._run(
            requests, _HttpWorker.replies, _REPLY_SCHEMA, rows_per_batch=64
        )

    def download(self, files: DataFrame) -> DataFrame:
        """Stream each row's ``url`` as numbered lines, never holding a whole file in memory.

        A final row with a null ``line_no`` reports the outcome. Its ``content_length`` is the
        Content-Length header, adjusted as if every line ended in a single line feed.
        """
        return self._run(files, _HttpWorker.lines, _LINE_SCHEMA, rows_per_batch=10_000)

    def slices(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``requests`` and split them into chunks sized for one task per worker."""
        requests = materialize(requests, "calls")
        num_chunks = math.ceil(requests.count() / (self.lanes * self.calls_per_task))
        if num_chunks <= 1:
            yield requests
            return
        chunked_df = requests.withColumn(
            "slice", monotonically_increasing_id() % num_chunks
        )
        sorted_df = materialize(chunked_df.orderBy("slice"), "calls")
        for chunk_id in range(num_chunks):
            yield sorted_df.where(col("slice") == chunk_id).drop("slice")

    def _run(
        self,
        requests: DataFrame,
        fetch: Callable,
        response_schema: StructType,
        rows_per_batch: int,
    ) -> DataFrame:
        schema = build_schema(requests.schema, response_schema).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker = _HttpWorker(self, TaskContext.get().partitionId())
            for batch in batches:
                for rows in batched(fetch(worker, batch.to_pylist()), rows_per_batch):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        landing_path = new_scratch_location(requests.sparkSession, "http")
        for chunk in self.slices(requests):
            responses = chunk.repartition(self.lanes).mapInArrow(
                fetch_partition, schema
            )
            responses.write.options(**NO_CHECKSUM_FILE_OPTIONS).mode("append").parquet(
                landing_path
            )
        return requests.sparkSession.read.schema(schema).parquet(landing_path)


class _HttpWorker:
    """Sends one task's requests sequentially, within the client's rate limit."""

    def __init__(self, client: HttpClient, worker_id: int):
        self._client = client
        self._number = worker_id
        self._last_micros = 0

    def replies(self, requests: list[dict]) -> Iterator[dict]:
        """Yield one row per attempt. Retries are queued last, so their delay blocks no others."""
        queue = deque((request, 1, 0.0) for request in requests)
        while queue:
            request, try_no, not_before = queue.popleft()
            row = request | self._take_turn(not_before) | {"try_no": try_no}
            start_time = time.monotonic()
            try:
                with self._open(request["url"]) as response:
                    row |= {
                        "body": _decode_utf8(response.read()),
                        "http_status": response.status,
                    }
            except _CALL_ERRORS as error:
                row["error"] = repr(error)
            yield row | {"elapsed_ms": int(1000 * (time.monotonic() - start_time))}
            if row.get("http_status") != 200 and try_no < request.get("tries", 1):
                queue.append(
                    (request, try_no + 1, time.monotonic() + self._client.retry_delay)
                )

    def lines(self, files: list[dict]) -> Iterator[dict]:
        for file in files:
            row = file | self._take_turn()
            try:
                with self._open(file["url"]) as response:
                    extra_bytes = 0
                    for line_no, raw in enumerate(
                        response if response.status == 200 else (), start=1
                    ):
                        text = _decode_utf8(raw.removesuffix(b"\n").removesuffix(b"\r"))
                        extra_bytes += len(raw) - len(text.encode()) - 1
                        yield row | {"line_no": line_no, "line_text": text}
                    length_header = response.headers.get("Content-Length")
                    content_length = (
                        int(length_header) - extra_bytes if length_header else None
                    )
                    row |= {
                        "http_status": response.status,
                        "content_length": content_length,
                    }
            except _CALL_ERRORS as error:
                row["error"] = repr(error)
            yield row

    def _take_turn(self, not_before: float = 0.0) -> dict:
        """Throttle, then return the next call's timestamp and an ID that is unique across workers.

        The first call is throttled too, since the previous task may have just sent a request.
        """
        time.sleep(max(self._client.interval, not_before - time.monotonic()))
        micros = self._last_micros = max(time.time_ns() // 1000, self._last_micros + 1)
        fetched_at = datetime.datetime(1970, 1, 1) + datetime.timedelta(
            microseconds=micros
        )
        return {
            "call_id": micros * MAX_WORKERS + self._number,
            "fetched_at": fetched_at,
        }

    def _open(self, url: str):
        return self._client.opener(
            url, dict(self._client.headers), self._client.timeout
        )


def _decode_utf8(raw: bytes) -> str:
    return raw.decode("utf-8", errors="replace")
