"""Test that retrying a task that fails mid-write causes no data loss or duplicates."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from marketlake import tables
from marketlake.schemas import BAR_SCHEMA
from marketlake.sinks.database import Database
from tests.helpers import bar, rows, table

BARS = [
    bar(str(symbol), f"2025-0{month}-02") for month in (5, 6) for symbol in range(10)
]


@pytest.fixture
def deaths(monkeypatch, tmp_path):
    """Fail the first attempt of every write task after it has emitted all of its rows."""
    failure_marker = tmp_path / "deaths.log"
    original_init = DataFrameWriter.__init__

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("executor lost on purpose")

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(
            writer, df.mapInArrow(fail_first_attempt, df.schema)
        ),
    )
    yield
    assert failure_marker.exists()


def test_parquet_writes_are_exactly_once_on_task_retry(spark, tmp_path, deaths):
    append_table = tables.bar_heap(spark, tmp_path / "a")
    keyed_table = tables.keyed_bars(spark, tmp_path / "b")
    append_table.append(table(spark, BAR_SCHEMA, *BARS))
    keyed_table.upsert(table(spark, BAR_SCHEMA, *BARS[:15]))
    keyed_table.upsert(append_table.read())
    assert rows(append_table.read()) == rows(keyed_table.read()) == BARS


def test_csv_export_is_exactly_once_on_task_retry(spark, tmp_path, deaths):
    export = tables.bar_export(spark, tmp_path / "csv")
    export.write(table(spark, BAR_SCHEMA, *BARS), "stock_id", ["trade_date"])
    assert rows(export.read().drop("row_no")) == BARS


def test_database_append_is_exactly_once_on_task_retry(spark, deaths):
    target = Database.from_session(spark).table(f"bars_{uuid.uuid4().hex}")
    target.append(table(spark, BAR_SCHEMA, *BARS))
    assert rows(target.read()) == BARS
