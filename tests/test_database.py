"""Tests for the JDBC sink, using an embedded in-process Derby database."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from marketlake.plans import bulk, ingest
from marketlake.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    CSV_LINE_SCHEMA,
    INPUT_SCHEMAS,
    REQUEST_SCHEMA,
)
from marketlake.session import run_concurrently
from marketlake.sinks.database import Database
from marketlake.sinks.dialects import get_dialect
from marketlake.sources.price_api import RecordedPriceApi
from tests.helpers import bar, day, make_request, make_response, rows, table, values
from tests.odd_tables import make_api_bar, make_api_body, make_line_rows

MAY = bar("0050", "2025-05-30")
JUNE = bar("0050", "2025-06-02")


@pytest.fixture
def database(spark):
    embedded_db = Database.from_session(spark)
    yield embedded_db
    assert not [
        name for name in embedded_db.table_names() if name.startswith("staging_")
    ]


@pytest.fixture
def name():
    return f"Prices {uuid.uuid4().hex}"


def test_concurrent_appends_to_new_table_write_all_rows(spark, database, name):
    bars_df = table(spark, BAR_SCHEMA, MAY, bar(None, None, None))
    run_concurrently(spark, *[lambda: database.table(name).append(bars_df)] * 3)
    assert rows(database.table(name).read()) == [bar(None, None, None)] * 3 + [MAY] * 3


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, name, monkeypatch
):
    save, write_counts = DataFrameWriter.save, [2, 1]
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda w: [save(w) for _ in range(write_counts.pop(0))]
    )
    database.table(name).append(table(spark, BAR_SCHEMA, MAY, MAY))
    assert rows(database.table(name).read()) == [MAY, MAY]


def test_upsert_replaces_whole_rows_and_database_enforces_unique_key(
    spark, database, name
):
    keyed_table = database.table(name, BAR_KEY)
    keyed_table.upsert(table(spark, BAR_SCHEMA, MAY, JUNE))
    updates = [bar("0050", "2025-06-02", None), bar("50", "2025-06-02", 0.1 + 0.2)]
    for _ in range(2):
        keyed_table.upsert(table(spark, BAR_SCHEMA, *updates))
    with pytest.raises(Exception, match="duplicate key"):
        keyed_table.append(table(spark, BAR_SCHEMA, bar("2330", "2025-06-02"), MAY))
    assert rows(keyed_table.read()) == [MAY, *updates]


def test_upserts_fetched_bars_into_database(spark, database, name, aside):
    responses = [
        make_response(n, n, 200, make_api_body(make_api_bar(close=close)))
        for n, close in ((1, 12), (2, 11))
    ]
    api = RecordedPriceApi(table(spark, INPUT_SCHEMAS["bar_responses"], *responses))
    keyed_table = database.table(name, BAR_KEY)
    ingest.upsert_bars(
        table(spark, REQUEST_SCHEMA, make_request(1, "0050"), make_request(2, "0050")),
        api,
        keyed_table,
        aside,
    )
    assert rows(keyed_table.read()) == [JUNE]


def test_margin_data_replaces_database_table_with_inferred_schema(
    spark, database, name, aside
):
    lines = make_line_rows(
        {1: ["date,stock_id,buy,rate,note", "2025-06-02,0050,3,0.5,"]}
    )
    bulk.replace_margin_data(
        table(spark, CSV_LINE_SCHEMA, *lines), database.table(name), aside
    )
    assert rows(database.table(name).read()) == [
        (day("2025-06-02"), "0050", 3, 0.5, None)
    ]


def test_mysql_statements():
    mysql = get_dialect("jdbc:mysql://db.example/prices")
    assert mysql.create("t", BAR_SCHEMA[:3], BAR_KEY) == (
        "CREATE TABLE `t` (`trade_date` DATE NOT NULL, "
        "`stock_id` VARCHAR(50) COLLATE utf8mb4_0900_bin NOT NULL, `trading_volume` BIGINT)"
    )
    assert mysql.upsert("new", "a`b", ["k", "v"], ["k"]) == (
        "INSERT INTO `a``b` (`k`, `v`) SELECT `k`, `v` FROM `new` s "
        "ON DUPLICATE KEY UPDATE `v` = s.`v`"
    )
    assert mysql.swap("new", "t") == [
        "RENAME TABLE `t` TO `new_old`, `new` TO `t`",
        "DROP TABLE `new_old`",
    ]
    with pytest.raises(ValueError, match="must start with"):
        get_dialect("jdbc:other:")
