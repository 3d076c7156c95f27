"""Test helpers for building small DataFrames, inspecting results and injecting failures."""

import datetime
import io
import json
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime.datetime(2025, 7, 1, 4)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def table(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bar(symbol: str | None, date: str | None, close: float | None = 11.0) -> tuple:
    return (date and day(date), symbol, 1000, 2**40, 10.0, 11.5, 9.5, close, -0.25, 7)


def make_request(
    request_id: int,
    symbol: str | None,
    market: str | None = None,
    policy: str = "retry",
) -> tuple:
    return (
        request_id,
        NOON,
        market,
        "TaiwanStockPrice",
        symbol,
        day("2025-06-01"),
        None,
        policy,
    )


def make_response(
    response_id: int,
    request_id: int,
    status: int | None,
    body: str | None,
    attempt: int = 1,
) -> tuple:
    return (response_id, request_id, attempt, NOON, 10, status, body)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    collected_rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(folder: Path) -> set[Path]:
    return {*folder.rglob("part-*"), *folder.rglob("*.csv")}


@contextmanager
def stopping(
    target_class: type,
    method_name: str,
    should_crash: Callable[..., bool] = lambda *_: True,
) -> Iterator[None]:
    """Inject a crash at the first call matching ``should_crash`` and expect the block to raise."""
    original_method = getattr(target_class, method_name)

    def crash_or_call(*args, **kwargs):
        if should_crash(*args):
            raise SimulatedCrash("stopped on purpose")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(target_class, method_name, crash_or_call)
        yield


class FakeWeb:
    """HTTP stub with canned responses. Calls are logged to a file because Spark tasks make them.

    Each URL maps to a list of responses, ``(status, body)`` or ``(status, body, headers)``. The
    last response repeats once the list is exhausted. Unknown URLs time out.
    """

    def __init__(self, folder: Path, responses: dict[str, list[tuple]]):
        self._log = log_path = folder / "calls.log"
        log_path.touch()

        def opener(url: str, headers: dict, timeout: float) -> io.BytesIO:
            call_count = log_path.read_text().count(json.dumps(url))
            with log_path.open("a") as log_file:
                log_file.write(json.dumps([url, time.time(), headers, timeout]) + "\n")
            if url not in responses:
                raise TimeoutError("timed out")
            status, body, *optional_headers = responses[url][
                min(call_count, len(responses[url]) - 1)
            ]
            response = io.BytesIO(body.encode())
            response.status, response.headers = status, dict(*optional_headers)
            return response

        self.opener = opener

    def calls(self) -> list[list]:
        """Return the URL, timestamp, headers and timeout of each call."""
        return [json.loads(line) for line in self._log.read_text().splitlines()]

    def counts(self) -> Counter:
        return Counter(url for url, *_ in self.calls())
