"""Tests for quarantined records and rerun behaviour in the CSV loads and maintenance jobs."""

import csv
import datetime
import gzip
import os
import random
import re

import pytest

from marketlake import tables
from marketlake.plans import bulk, catalog
from marketlake.plans.incremental import IncrementalPriceLoad
from marketlake.schemas import (
    BAR_SCHEMA,
    CSV_LINE_SCHEMA,
    INPUT_SCHEMAS,
    STRING,
    build_schema,
)
from marketlake.session import apply_conf_defaults
from marketlake.sinks.tables import BatchTable
from marketlake.sinks.versioned import VersionedTable
from marketlake.sinks.warehouse import Warehouse
from marketlake.sources.file_host import RecordedFileHost
from marketlake.sources.files import read_csv_files
from marketlake.storage import Folder
from tests.helpers import (
    NOON,
    bar,
    list_data_files,
    day,
    explain_plan,
    rows,
    stopping,
    table,
    values,
)
from tests.odd_tables import PRICE_HEADER, make_catalog_body, make_line_rows

MAY = bar("0050", "2025-05-30")
JUNE = bar("0050", "2025-06-02")


def line(row):
    return ",".join("" if value is None else str(value) for value in row)


def make_price_lines_df(spark, *contents):
    files = {
        file_id: [PRICE_HEADER, *lines]
        for file_id, lines in enumerate(contents, start=1)
    }
    return table(spark, CSV_LINE_SCHEMA, *make_line_rows(files))


def test_line_numbers_are_correct_for_split_and_compressed_files(spark, tmp_path):
    texts = [f"line {line_no}" for line_no in range(1, 2001)]
    (tmp_path / "plain.csv").write_text("\r\n".join(texts), encoding="utf-8-sig")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\n\nb\n"))
    with apply_conf_defaults(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        files, lines = read_csv_files(spark, tmp_path)
    actual = [
        row[1:]
        for row in rows(lines.join(files, "file_id"), "path", "line_no", "line_text")
    ]
    assert actual == [(1, "a"), (2, ""), (3, "b"), *enumerate(texts, start=1)]


def test_ragged_lines_are_quarantined_with_file_and_line_number(spark, tmp_path, aside):
    prices = VersionedTable(spark, tmp_path / "prices")
    prices.replace(spark.range(3))
    bulk.replace_prices(
        make_price_lines_df(spark, [line(MAY), "", "1,2", PRICE_HEADER], ['"open']),
        prices,
        aside,
    )
    assert rows(prices.read()) == [MAY]
    assert rows(aside.read("ragged_lines")) == [(1, 4, "1,2"), (2, 2, '"open')]


def test_failed_download_leaves_price_table_unchanged(spark, tmp_path, aside):
    prices = VersionedTable(spark, tmp_path / "prices")
    lines = make_price_lines_df(spark, [line(JUNE)])
    prices.replace(table(spark, BAR_SCHEMA, MAY))
    incomplete = table(
        spark, INPUT_SCHEMAS["csv_downloads"], (1, "price", "address", NOON, 200, 10**6)
    )
    host = RecordedFileHost(incomplete, lines)
    assert not bulk.download_and_replace_prices(incomplete, host, prices, aside)
    assert rows(prices.read()) == [MAY]
    assert values(aside.read("failed_downloads"), "problem") == ["incomplete"]


def test_margin_schema_inference_accounts_for_rare_values(spark, tmp_path, aside):
    typical = ["0050,1,1,2025-06-02,2025-06-02,"] * 500
    lines = make_line_rows(
        {1: ["stock_id,a,b,c,d,e", *typical, "50,2,0.5,2025-06-03,soon,"]}
    )
    margin = VersionedTable(spark, tmp_path / "margin")
    bulk.replace_margin_data(table(spark, CSV_LINE_SCHEMA, *lines), margin, aside)
    types = [data_type for _, data_type in margin.read().dtypes]
    assert types == ["string", "bigint", "double", "date", "string", "string"]
    assert not bulk.replace_margin_data(table(spark, CSV_LINE_SCHEMA), margin, aside)
    assert set(values(margin.read(), "stock_id")) == {"0050", "50"}


def test_warehouse_rejects_entire_file_and_records_reasons(spark, tmp_path, aside):
    lines = make_price_lines_df(
        spark, [line(MAY)], [line(JUNE), line(bar("50", "2025-06-02", None)), "x"]
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    bulk.load_warehouse(lines, warehouse, aside)
    assert rows(warehouse.read(day("2025-01-01"), day("2025-12-31"))) == [MAY]
    assert rows(aside.read("rejected_files")) == [(2, 2, 3)]
    assert rows(aside.read("bad_lines"), "line_no", "reason") == [
        (3, "no valid close_price"),
        (4, "ragged"),
    ]


def test_backfill_is_insert_only_and_rerun_writes_nothing(spark, tmp_path, aside):
    target = tables.keyed_bars(spark, tmp_path / "bars")
    existing = bar("0050", "2025-06-02", None)
    target.upsert(table(spark, BAR_SCHEMA, existing))
    lines = make_price_lines_df(spark, [line(MAY), line(JUNE), "x"])
    bulk.backfill_bars(lines, target, aside)
    files_before = list_data_files(tmp_path / "bars")
    bulk.backfill_bars(lines, target, aside)
    assert (
        rows(target.read()) == [MAY, existing]
        and list_data_files(tmp_path / "bars") == files_before
    )
    assert values(aside.read("unusable_lines"), "line_no") == [4]


def test_backfill_scans_target_once_and_reads_only_key_columns(
    spark, tmp_path, aside, nothing_is_small, monkeypatch
):
    target = tables.keyed_bars(spark, tmp_path / "bars")
    target.upsert(table(spark, BAR_SCHEMA, JUNE))
    original_store, scan_schemas = target._store, []

    def record_scans_and_store(changes):
        scan_schemas.extend(
            re.findall(r"ReadSchema: (\S*stock_id\S*)", explain_plan(changes))
        )
        return original_store(changes)

    monkeypatch.setattr(target, "_store", record_scans_and_store)
    bulk.backfill_bars(
        make_price_lines_df(spark, [line(MAY), line(JUNE)]), target, aside
    )
    assert scan_schemas == ["struct<trade_date:date,stock_id:string>"]
    assert rows(target.read()) == [MAY, JUNE]


def test_backfill_handles_empty_files_null_keys_and_duplicate_lines(
    spark, tmp_path, aside
):
    target = tables.keyed_bars(spark, tmp_path / "bars")
    existing = bar("0050", "2025-06-02", None)
    target.upsert(table(spark, BAR_SCHEMA, existing))
    bulk.backfill_bars(make_price_lines_df(spark, []), target, aside)
    assert rows(target.read()) == [existing]

    incoming = [
        bar(None, "2025-05-30"),
        bar("0050", None),
        bar("0050", "2025-05-30", 1.0),
        JUNE,
    ]
    lines = make_price_lines_df(spark, [*map(line, incoming), ""], [line(MAY)] * 2)
    bulk.backfill_bars(lines, target, aside)
    assert rows(target.read()) == [MAY, existing]
    assert values(aside.read("unusable_lines"), "line_no") == [2, 3]


@pytest.mark.parametrize(
    "stop",
    [
        (Folder, "mark", lambda _, marker: marker == "_PLANNED"),
        (
            BatchTable,
            "write_batch",
            lambda target, *_: "stock_id" in target.schema.names,
        ),
        (Folder, "mark", lambda _, marker: marker == "_LOADED"),
    ],
    ids=["while planning", "before writing", "between writing and recording"],
)
def test_files_are_loaded_exactly_once_after_failure_at_any_step(spark, tmp_path, stop):
    lines = make_price_lines_df(spark, [line(MAY), line(MAY), "x"], [line(JUNE)])
    load = IncrementalPriceLoad(spark, tmp_path / "prices", tmp_path / "ledger")
    with stopping(*stop):
        load.run(lines.filter("file_id = 1"))
    assert load.run(lines) > 0
    assert load.run(lines) == 0
    assert rows(load.table.read()) == [(1, 2, *MAY), (1, 3, *MAY), (2, 2, *JUNE)]
    assert rows(load.ragged_lines.read()) == [(1, 4, "x")]
    assert values(load.loaded_files(), "file_id") == [1, 2]


def test_resuming_load_with_missing_files_raises(spark, tmp_path):
    lines = make_price_lines_df(spark, [line(MAY)], [line(JUNE)])
    load = IncrementalPriceLoad(spark, tmp_path / "prices", tmp_path / "ledger")
    with stopping(BatchTable, "write_batch"):
        load.run(lines)
    with pytest.raises(ValueError, match="lacks files"):
        load.run(lines.filter("file_id = 2"))


def test_course_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    pages = [
        (
            n,
            n,
            "design",
            1,
            NOON.replace(day=n),
            200,
            make_catalog_body({"_id": "c", "price": n}),
        )
        for n in (1, 2)
    ]
    courses = tables.keyed_courses(spark, tmp_path)
    for page in (pages[1], pages[0], pages[0]):
        catalog.upsert_courses(
            table(spark, INPUT_SCHEMAS["catalog_pages"], page), courses
        )
    assert rows(courses.read(), "price", "first_seen", "last_seen") == [
        (2.0, NOON, NOON.replace(day=2))
    ]


def test_audit_lists_pages_to_refetch(spark, aside):
    body = make_catalog_body({"_id": "c"}, count=13, limit=2)
    calls = [(1, None, 200), (1, 2, 200), (1, 3, 502), (1, 9, 502), (2, 1, 200)]
    pages = [
        (n, crawl_id, "design", page_no, NOON, status, body)
        for n, (crawl_id, page_no, status) in enumerate(calls)
    ]
    catalog.audit_crawls(table(spark, INPUT_SCHEMAS["catalog_pages"], *pages), aside)
    assert rows(aside.read("pages_to_fetch").drop("category")) == [
        (1, 1, 1, "missing"),
        (1, 3, 3, "failed"),
        (1, 4, 7, "missing"),
        (2, None, None, "no_plan"),
    ]


def test_parses_multiline_quoted_fields_across_splits(spark, tmp_path, aside):
    rng = random.Random(0)
    alphabet = ["a", ",", '"', "\n", "\r\n", "\\", " ", "é"]
    records = [
        ["".join(rng.choices(alphabet, k=6)) for _ in range(2)] for _ in range(300)
    ]
    records[100][0] = "x,y\n" * 500
    with (tmp_path / "folded.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["b", "a"], *records])
    (tmp_path / "plain.csv").write_text('a,b\n5" disk,1\n')
    (tmp_path / "cut.csv").write_text('a,b\nonly\n1,"never closed\nnot,a row\n')
    with apply_conf_defaults(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        _, lines = read_csv_files(spark, tmp_path)
    target = VersionedTable(spark, tmp_path / "table")

    bulk.replace_from_csv(lines, build_schema(a=STRING, b=STRING), target, aside)

    expected = [(record_no, a, b) for record_no, (b, a) in enumerate(records, start=1)]
    assert rows(target.read()) == sorted([*expected, (1, '5" disk', "1")])
    assert values(aside.read("ragged_lines"), "line_no") == [2, 3, 4]


def test_backfill_uses_latest_file_for_duplicate_keys(spark, tmp_path, aside):
    for i in range(9):
        path = tmp_path / f"prices_{i}.csv"
        path.write_text(
            f"{PRICE_HEADER}\n{line(bar('0050', '2025-06-02', float(i)))}\n"
        )
        os.utime(path, (0, 10**9 - i // 2))
    target = tables.keyed_bars(spark, tmp_path / "bars")
    bulk.backfill_bars(read_csv_files(spark, tmp_path)[1], target, aside)
    assert values(target.read(), "close_price") == [1.0]


def test_truncate_load_without_valid_rows_is_rejected(spark, tmp_path, aside):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.load(table(spark, BAR_SCHEMA, MAY))
    for status, expected in ((503, MAY), (200, JUNE)):
        download = table(
            spark,
            INPUT_SCHEMAS["csv_downloads"],
            (1, "price", "url", NOON, status, None),
        )
        host = RecordedFileHost(download, make_price_lines_df(spark, [line(JUNE)]))
        lines = bulk.download_latest(download, host, aside)
        assert bulk.load_warehouse(lines, warehouse, aside, "truncate") == (
            status == 200
        )
        assert rows(warehouse.read(datetime.date.min, datetime.date.max)) == [expected]
