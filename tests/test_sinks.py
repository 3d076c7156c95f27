"""Test Parquet tables, the warehouse, CSV exports and the catalog, including crash recovery."""

import csv
import datetime
import itertools
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketlake import tables
from marketlake.operators.keyed import get_latest_by_key
from marketlake.schemas import (
    BAR_SCHEMA,
    BAR_FIELDS,
    BAR_KEY,
    INT,
    LONG,
    STRING,
    build_schema,
)
from marketlake.sinks.csv_export import CsvExport
from marketlake.sinks.namespace import Namespace
from marketlake.sinks.partitioning import partition_by_day
from marketlake.sinks.tables import BatchTable, KeyedTable, PartitionedTable
from marketlake.sinks.versioned import VersionedTable
from marketlake.sinks.warehouse import Warehouse
from marketlake.storage import Folder
from tests.helpers import (
    bar,
    list_data_files,
    day,
    explain_plan,
    rows,
    stopping,
    table,
    values,
)
from tests.odd_tables import SYMBOLS

FULL_DATE_RANGE = (datetime.date.min, datetime.date.max)
MAY = bar("0050", "2025-05-30")
JUNE = bar("0050", "2025-06-02")


def test_append_does_not_deduplicate(spark, tmp_path):
    target = tables.bar_heap(spark, tmp_path / "bars")
    for _ in range(2):
        target.append(table(spark, BAR_SCHEMA, MAY, bar(None, None)))
    assert rows(target.read()) == [bar(None, None)] * 2 + [MAY] * 2


def test_read_by_market_prunes_partitions(spark, tmp_path):
    target = tables.market_bars(spark, tmp_path)
    markets = ["twse", "TWSE", "", "a/b", "007"]
    target.append(table(spark, target.schema, *((*MAY, market) for market in markets)))
    assert values(target.read(), "market") == sorted(markets)
    assert values(target.read_only("a/b", ""), "market") == ["", "a/b"]
    assert (
        "market_folder"
        in explain_plan(target.read_only("twse")).split("PartitionFilters")[1]
    )


def test_write_batch_is_idempotent(spark, tmp_path):
    target = BatchTable(spark, tmp_path, BAR_SCHEMA, partition_by_day("trade_date"))
    for batch_id in (0, 1, 1):
        target.write_batch(table(spark, BAR_SCHEMA, MAY, JUNE), batch_id)
    assert rows(target.read()) == [MAY, MAY, JUNE, JUNE]


writes = st.builds(
    bar,
    st.sampled_from(["0050", "50"]),
    st.sampled_from(["2025-05-30", "2025-06-02", "2025-06-03"]),
    st.sampled_from([None, 1000.0, 1004.0]),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(writes, max_size=6), min_size=2, max_size=3))
def test_upsert_is_last_write_wins_and_idempotent(spark, tmp_path_factory, batches):
    target = tables.keyed_bars(spark, tmp_path_factory.mktemp("keyed"))
    for batch in [*batches, batches[-1]]:
        batch_df = table(
            spark,
            build_schema(BAR_SCHEMA, id=INT),
            *((*row, n) for n, row in enumerate(batch)),
        )
        target.upsert(get_latest_by_key(batch_df, BAR_KEY, ["id"]))
    assert rows(target.read()) == sorted(
        {row[:2]: row for batch in batches for row in batch}.values()
    )


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    target = tables.keyed_bars(spark, tmp_path)
    other_bars = [
        bar(str(n), date) for n in range(20) for date in ("2025-05-30", "2025-06-02")
    ]
    target.upsert(table(spark, BAR_SCHEMA, MAY, JUNE, *other_bars))
    files_before = list_data_files(tmp_path)
    updated_bar = bar("0050", "2025-06-02", None)
    assert target.upsert(table(spark, BAR_SCHEMA, MAY, JUNE, *other_bars)) == set()
    assert (
        list_data_files(tmp_path) == files_before
        and len(files_before) == 2 * tables.KEY_BUCKETS
    )

    (partition,) = target.upsert(
        table(spark, BAR_SCHEMA, MAY, updated_bar, *other_bars)
    )
    (replaced_file,), (superseded_dir,) = (
        files_before - list_data_files(tmp_path),
        target.superseded(),
    )
    assert (
        partition.startswith("2025-06-01/")
        and len(list_data_files(tmp_path)) == len(files_before) + 1
    )
    assert [file.name for file in list_data_files(Path(superseded_dir))] == [
        replaced_file.name
    ]
    assert rows(target.read()) == sorted([MAY, updated_bar, *other_bars])
    assert not list_data_files(tmp_path / "_staging")


def test_upsert_rewrites_one_bucket_per_symbol_and_appends_new_keys(spark, tmp_path):
    target = tables.keyed_bars(spark, tmp_path)
    dates = ("2025-04-01", "2025-05-30", "2025-06-02")
    target.upsert(
        table(
            spark, BAR_SCHEMA, *(bar(str(n), date) for n in range(20) for date in dates)
        )
    )
    written_partitions = target.upsert(
        table(spark, BAR_SCHEMA, *(bar("7", date, 1.0) for date in dates))
    )
    assert (
        len(written_partitions) == 3
        and len({partition.split("/")[1] for partition in written_partitions}) == 1
    )
    files_before = list_data_files(tmp_path)
    target.upsert(table(spark, BAR_SCHEMA, JUNE))
    assert files_before < list_data_files(tmp_path) and target.read().count() == 61


@pytest.mark.parametrize("as_if_large", [False, True])
def test_upsert_overwrites_only_with_higher_version(
    spark, tmp_path, request, as_if_large
):
    if as_if_large:
        request.getfixturevalue("nothing_is_small")
    target = tables.keyed_bars(spark, tmp_path, buckets=1, response_id=LONG)

    def make_bars(close, **versions):
        return [
            (*bar(symbol, "2025-06-02", close), version)
            for symbol, version in versions.items()
        ]

    target.upsert(table(spark, target.schema, *make_bars(1.0, A=None, B=4, C=5, D=6)))
    batch_df = table(spark, target.schema, *make_bars(None, A=5, B=5, C=5, D=5, E=5))
    target.upsert(batch_df, version="response_id")
    assert set(rows(target.read())) == {
        *make_bars(None, A=5, B=5, E=5),
        *make_bars(1.0, C=5, D=6),
    }
    assert target.upsert(batch_df, version="response_id") == set()


def test_upsert_compacts_small_files_above_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marketlake.sinks.tables._SMALL_FILES_TOLERATED", 2)
    target = tables.keyed_bars(spark, tmp_path, buckets=1)
    file_counts = []
    for n in range(4):
        target.upsert(table(spark, BAR_SCHEMA, bar(str(n), "2025-06-02")))
        file_counts.append(len(target.read().inputFiles()))
    assert (
        file_counts == [1, 2, 3, 1]
        and tables.keyed_bars(spark, tmp_path).read().count() == 4
    )


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_partition_swap_recovers_from_crash_after_any_move(spark, tmp_path, moves):
    target = tables.keyed_bars(spark, tmp_path)
    target.upsert(table(spark, BAR_SCHEMA, MAY, JUNE))
    updated_bars = [bar("0050", str(row[0]), 5.0) for row in (MAY, JUNE)]
    move_counter = itertools.count()
    with stopping(Folder, "move", lambda *_: next(move_counter) == moves):
        target.upsert(table(spark, BAR_SCHEMA, *updated_bars))
    assert rows(target.read()) == updated_bars
    target.recover()
    assert rows(spark.read.parquet(str(tmp_path)), *BAR_SCHEMA.names) == updated_bars


def test_append_once_is_idempotent_across_crashes_and_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    stream_sink = Warehouse(spark, tmp_path, build_schema(BAR_SCHEMA, record_id=LONG))
    batch_df = table(spark, stream_sink.schema, (*MAY, 1), (*JUNE, 2))
    move_counter = itertools.count()
    warehouse.load(table(spark, BAR_SCHEMA, MAY))
    with stopping(Folder, "move", lambda *_: next(move_counter) == 1):
        stream_sink.append_once(batch_df, "stream", 0)
    assert rows(warehouse.read(*FULL_DATE_RANGE)) == [MAY, MAY, JUNE]
    stream_sink.append_once(batch_df, "stream", 0)
    with stopping(Folder, "move", lambda *_: next(move_counter) == 3):
        warehouse.compact()
    assert rows(warehouse.read(*FULL_DATE_RANGE)) == [MAY, MAY, JUNE]
    stream_sink.append_once(batch_df, "stream", 0)
    assert values(stream_sink.read(*FULL_DATE_RANGE), "record_id") == [None, 1, 2]
    assert (
        len(warehouse.read(*FULL_DATE_RANGE).inputFiles()) == 2
        and warehouse.compact() == set()
    )


def test_crash_during_partition_swap_causes_no_data_loss(spark, tmp_path):
    target = KeyedTable(spark, tmp_path, BAR_SCHEMA, BAR_KEY, tables.BY_TRADE_MONTH)
    target.upsert(table(spark, BAR_SCHEMA, bar("2330", "2025-06-02", 1.0)))
    target.upsert(table(spark, BAR_SCHEMA, MAY, JUNE))
    first_update = bar("2330", "2025-06-02")
    second_update = bar("2330", "2025-06-02", 5.0)
    with stopping(PartitionedTable, "_overwrite"):
        target.upsert(table(spark, BAR_SCHEMA, first_update))
    for file in list_data_files(tmp_path / "month=2025-06-01"):
        file.unlink()
    assert rows(target.read()) == [MAY, JUNE, first_update]

    target.upsert(table(spark, BAR_SCHEMA, first_update))
    assert rows(spark.read.parquet(str(tmp_path)).drop("month")) == [
        MAY,
        JUNE,
        first_update,
    ]
    target.upsert(table(spark, BAR_SCHEMA, second_update))
    target.recover()
    assert rows(target.read()) == [MAY, JUNE, second_update]


def test_upsert_rejects_null_key_and_leaves_table_unchanged(spark, tmp_path):
    target = tables.keyed_bars(spark, tmp_path)
    target.upsert(table(spark, BAR_SCHEMA, MAY))
    with pytest.raises(Exception, match="required column stock_id is null"):
        target.upsert(table(spark, BAR_SCHEMA, JUNE, bar(None, "2025-05-30")))
    assert rows(target.read()) == [MAY]


def test_upsert_succeeds_when_null_keys_are_filtered_upstream(spark, tmp_path):
    source = tables.bar_heap(spark, tmp_path / "a")
    target = tables.keyed_bars(spark, tmp_path / "b")
    source.append(table(spark, BAR_SCHEMA, MAY, bar(None, None, None)).coalesce(1))
    for _ in range(2):
        target.upsert(source.read().filter("close_price + 1 > 0"))
    assert rows(target.read()) == [MAY]


def test_upsert_rejects_schema_or_layout_mismatch(spark, tmp_path):
    tables.keyed_bars(spark, tmp_path, buckets=2).upsert(table(spark, BAR_SCHEMA, MAY))
    assert (
        tables.keyed_bars(spark, tmp_path).upsert(table(spark, BAR_SCHEMA, MAY))
        == set()
    )
    wrong_layout_table = tables.keyed_bars(spark, tmp_path, buckets=4)
    wrong_schema_table = tables.keyed_prices(spark, tmp_path, buckets=2)
    for target in (wrong_layout_table, wrong_schema_table):
        with pytest.raises(ValueError, match="is declared as"):
            target.upsert(table(spark, BAR_SCHEMA, MAY).withColumn("price", lit(1.0)))


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(table(spark, BAR_SCHEMA, MAY))
    with stopping(Folder, "mark"):
        target.replace(spark.range(3))
    assert rows(target.read()) == [MAY]

    target.replace(target.read().select(col("stock_id").alias("symbol")))
    assert target.read().columns == ["symbol"] and rows(target.read()) == [("0050",)]
    assert target.superseded() == [f"{tmp_path}/version=1", f"{tmp_path}/version=2"]


def test_warehouse_load_appends_truncates_and_rejects_nulls(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.load(table(spark, BAR_SCHEMA, MAY))
    warehouse.load(table(spark, BAR_SCHEMA, MAY))
    for mode in ("append", "truncate"):
        with pytest.raises(Exception, match="required column close_price is null"):
            warehouse.load(
                table(spark, BAR_SCHEMA, JUNE, bar("2330", "2025-06-02", None)), mode
            )
    assert rows(warehouse.read(*FULL_DATE_RANGE)) == [MAY, MAY]
    warehouse.load(table(spark, BAR_SCHEMA, JUNE), "truncate")
    assert rows(warehouse.read(*FULL_DATE_RANGE)) == [JUNE]


def test_warehouse_read_requires_date_range_and_prunes_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.load(
        table(spark, BAR_SCHEMA, *(bar("0050", f"2025-06-0{n}") for n in range(1, 6)))
    )
    result_df = warehouse.read(day("2025-06-02"), day("2025-06-03"))
    assert values(result_df, "trade_date") == [day("2025-06-02"), day("2025-06-03")]
    assert len(result_df.inputFiles()) == 2
    assert rows(warehouse.read(day("2025-06-03"), day("2025-06-02"))) == []
    for bounds in [(), (day("2025-06-02"),), (None, day("2025-06-02"))]:
        with pytest.raises(ValueError, match="needs both"):
            warehouse.read(*bounds)


def test_csv_export_writes_one_sorted_file_per_symbol_with_bom_and_header(
    spark, tmp_path
):
    export = tables.bar_export(spark, tmp_path)
    dates = [
        str(day("2024-01-01") + datetime.timedelta(offset)) for offset in range(300)
    ]
    bars = [
        bar(symbol, date) for date in reversed(dates) for symbol in ("0050", "00679B")
    ]
    export.write(
        table(spark, BAR_SCHEMA, *bars).repartition(5), "stock_id", ["trade_date"]
    )
    export.write(
        table(spark, BAR_SCHEMA, bar("00679B", "2025-06-02", None)),
        "stock_id",
        ["trade_date"],
    )

    unchanged_file, overwritten_file = sorted(tmp_path.iterdir())
    assert unchanged_file.name == "TaiwanStockPrice_0050.csv"
    assert overwritten_file.name == "TaiwanStockPrice_00679B.csv"
    assert "Window" not in explain_plan(export.read())
    assert [
        line.split(",")[0] for line in unchanged_file.read_text().splitlines()[1:]
    ] == dates
    header = ",".join(field.api_name for field in BAR_FIELDS)
    expected = (
        f"{header}\n2025-06-02,00679B,1000,1099511627776,10.0,11.5,9.5,,-0.25,7\n"
    )
    assert overwritten_file.read_bytes() == expected.encode("utf-8-sig")


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [text for text in SYMBOLS if text] + [
        "a\nb",
        "a\r\nb\r",
        '"',
        "\\",
        '\\"',
        "\t",
        "a\0b",
        "long" * 99,
        "1+1%41",
        "[x]",
    ]
    schema = build_schema(text=STRING, other=STRING)
    export = CsvExport(spark, tmp_path, schema, schema.names)
    export.write(table(spark, schema, *((text, text) for text in texts)), "text", [])
    assert rows(export.read()) == sorted((1, text, text) for text in texts)
    csv_reader_values = []
    assert {"export_a%0Ab.csv", "export_%5C%22.csv"} < {
        file.name for file in tmp_path.iterdir()
    }
    for file in list_data_files(tmp_path):
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            csv_reader_values += [row["other"] for row in csv.DictReader(csv_file)]
    assert sorted(csv_reader_values) == sorted(texts)
