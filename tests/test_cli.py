"""End-to-end tests for CLI commands, from argument parsing to output tables."""

import json
import math
import shlex

import pyarrow.parquet as pq
import pytest

from marketlake import tables
from marketlake.cli import main
from marketlake.cli.commands import COMMANDS
from marketlake.cli.models import MODELS
from marketlake.sinks.database import Database
from tests.helpers import (
    NOON,
    bar,
    list_data_files,
    day,
    make_request,
    make_response,
    rows,
    values,
)
from tests.odd_tables import (
    PRICE_HEADER,
    make_api_bar,
    make_api_body,
    make_catalog_body,
    make_line_rows,
    write_tables,
)

DATE_RANGE_ARGS = "--from 2025-06-01 --to 2025-06-17"
PRICE_LINE = "2025-06-02,0050,1000,1099511627776,10,11.5,9.5,11,-0.25,7"
# Commands that only need an input directory, mapped to the options that write rows to {out}.
WRITE_COMMANDS = {
    "query": "rows_per_symbol --output {out}",
    "refresh-watchlist": f"{DATE_RANGE_ARGS} --now 2025-07-01T12:00+08:00 --table {{out}}",
    "plan-catch-up": f"{DATE_RANGE_ARGS} --table {{out}}",
    "plan-backfill": "--table {out}",
    "upsert-bars": "--table {out}",
    "export-bars": f"{DATE_RANGE_ARGS} --export {{out}}",
    "publish-bars": "--export {out}",
    "append-datasets": "--location {out}",
    "preview-bars": "--aside {out}",
    "triage": "--aside {out}",
    "settle": "--ledger {out} --max-passes 1",
    "replace-prices": "--url https://files.example/p.csv --table {out}",
    "replace-margin": "--table {out}",
    "load-new-prices": "--table {out} --ledger {out}-ledger",
    "backfill-bars": "--table {out}",
    "load-records": "--table {out}",
    "upsert-revisions": "--table {out}",
    "export-history": "--export {out}",
    "export-catalog": "--category design --export {out}",
    "upsert-courses": "--table {out}",
    **{name: "--location {out}" for name in COMMANDS if name.startswith("stream-")},
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    page = make_catalog_body({"_id": "c"}, count=1)
    return write_tables(
        tmp_path_factory.mktemp("data"),
        watchlist=[(1, "0050", "twse")],
        trading_days=[(day(f"2025-06-0{n}"),) for n in range(2, 7)],
        bar_history=[(n, NOON, *bar("0050", f"2025-06-0{n}")) for n in (2, 4)],
        bar_requests=[
            make_request(1, "0050", "twse"),
            make_request(2, "2330", "tpex"),
            make_request(3, "x", None, None),
        ],
        bar_responses=[
            *(
                make_response(n, n, 200, make_api_body(make_api_bar(close=n)))
                for n in (1, 2)
            ),
            make_response(3, 3, 500, None),
        ],
        bar_records=[(1, NOON, json.dumps(make_api_bar()))],
        price_revisions=[(1, NOON, "0050", "2025-06-02", 5.0)],
        csv_downloads=[(1, "price", "https://files.example/p.csv", NOON, 200, None)],
        price_csv_lines=make_line_rows({1: [PRICE_HEADER, PRICE_LINE]}),
        margin_csv_lines=make_line_rows({2: ["stock_id,buy", "0050,1"]}),
        catalog_pages=[
            (n, 1, "design", page_no, NOON, 200, page)
            for n, page_no in enumerate([None, 1])
        ],
    )


@pytest.fixture
def run(spark):
    return lambda command_line: main(shlex.split(command_line))


@pytest.mark.parametrize("command", WRITE_COMMANDS)
def test_command_writes_rows(run, data, tmp_path, command):
    run(
        f"{command} {WRITE_COMMANDS[command].format(out=tmp_path / 'out')} --input {data}"
    )
    files = list_data_files(tmp_path / "out")
    assert any(
        file.suffix == ".csv" or pq.read_metadata(file).num_rows for file in files
    )


def test_pending_requests_are_used_as_next_run_input(spark, run, data, tmp_path):
    path_args = f"--input {data} --table {tmp_path}/bars --waiting {tmp_path}/waiting"
    run(f"ingest-markets --market twse {path_args}")
    run(f"ingest-markets --market tpex {path_args} --requests {tmp_path}/waiting")
    assert values(tables.market_bars(spark, tmp_path / "bars").read(), "market") == [
        "tpex",
        "twse",
    ]


def test_warehouse_loads_csv_and_reads_by_date_range(spark, run, tmp_path):
    (tmp_path / "prices.csv").write_text(
        f"{PRICE_HEADER}\n{PRICE_LINE}\n", encoding="utf-8-sig"
    )
    for mode in ("truncate", "append"):
        run(
            f"load-warehouse --csv {tmp_path}/prices.csv --table {tmp_path}/warehouse --mode {mode}"
        )
    run(f"remove-doubled-loads --table {tmp_path}/warehouse {DATE_RANGE_ARGS}")
    run(
        f"read-warehouse --table {tmp_path}/warehouse {DATE_RANGE_ARGS} --output {tmp_path}/june"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/june")) == [bar("0050", "2025-06-02")]
    with pytest.raises(SystemExit):
        run(f"read-warehouse --table {tmp_path}/warehouse --from 2025-06-01")


def test_streaming_jobs_write_to_batch_loaded_tables(spark, run, data, tmp_path):
    keyed_args = f"--table {tmp_path}/keyed"
    warehouse_args = f"--table {tmp_path}/warehouse"
    run(f"compact-history --input {data} {keyed_args}")
    run(f"stream-upsert-bars --input {data} {keyed_args} --location {tmp_path}/a")
    run(f"upsert-bars --input {data} {keyed_args}")
    assert values(
        tables.keyed_bars(spark, tmp_path / "keyed").read(), "close_price"
    ) == [2.0, 11.0]

    run(f"load-warehouse --input {data} {warehouse_args}")
    run(
        f"stream-records --input {data} {warehouse_args} --location {tmp_path}/b --state-partitions 3"
    )
    run(f"compact-warehouse {warehouse_args}")
    run(f"read-warehouse {warehouse_args} {DATE_RANGE_ARGS} --output {tmp_path}/june")
    assert (
        rows(spark.read.parquet(f"{tmp_path}/june")) == [bar("0050", "2025-06-02")] * 2
    )
    assert len(list(tmp_path.glob("b/checkpoint/state/0/[0-9]*"))) == 3


def test_load_csv_selects_columns_by_name(spark, run, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,note,other\r\n1,"two\r\nlines",x\r\n')
    run(
        f"load-csv --csv {tmp_path}/a.csv --columns 'note string, n bigint' --table {tmp_path}/t"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/t/version=1")) == [
        (1, "two\r\nlines", 1)
    ]


def test_corrections_apply_to_compacted_table(spark, run, data, tmp_path):
    for command in ("compact-history", "correct-closes"):
        run(f"{command} --input {data} --table {tmp_path}")
    assert values(tables.keyed_bars(spark, tmp_path).read(), "close_price") == [
        5.0,
        11.0,
    ]


def test_appends_and_counts_bars_over_jdbc(spark, run, data, tmp_path, capsys):
    database = Database.embedded(spark)
    jdbc_args = f"--jdbc-url '{database.options['url']}' --table"
    run(
        f"append-bars --input {data} {jdbc_args} appended --export {tmp_path} --prefix bars_"
    )
    run(f"count-rows {jdbc_args} appended")
    assert "|    0050|  2|" in capsys.readouterr().out
    assert {file.name for file in list_data_files(tmp_path)} == {
        "bars_0050.csv",
        "bars_2330.csv",
    }
    run(f"check-sink {jdbc_args} appended --length 3")
    assert rows(database.table("appended").read()) == [(0,), (1,), (2,)]


def test_ingest_watchlist_accepts_symbol_arguments(spark, run, data, tmp_path):
    path_args = f"--input {data} --table {tmp_path}/bars --output {tmp_path}/counts"
    run(f"ingest-watchlist --symbol 2330=twse 00679B {DATE_RANGE_ARGS} {path_args}")
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert rows(counts_df, "stock_id", "market") == [
        ("00679B", "default"),
        ("2330", "twse"),
    ]


@pytest.mark.parametrize("kind", MODELS)
def test_saved_model_scores_different_dataset(
    spark, run, data_root, odd_dir, tmp_path, kind
):
    run(f"train {kind} --input {data_root}/sf0.001 --model {tmp_path}/model")
    run(
        f"score {kind} --input {odd_dir} --model {tmp_path}/model --output {tmp_path}/scores"
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    scores = values(scores_df, scores_df.columns[-1])
    assert scores and all(map(math.isfinite, scores))


def test_declared_tables_are_listed(run, tmp_path, capsys):
    run(f"declare-tables --namespace from_command_line --location {tmp_path}")
    assert "bars_heap" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="needs --input"):
        run(f"upsert-bars --table {tmp_path}")
    with pytest.raises(SystemExit, match="Path does not exist"):
        run(f"query rows_per_symbol --input {tmp_path}")


def test_reports_side_output_row_counts(run, data, tmp_path, capsys):
    run(f"append-bars --input {data} --table {tmp_path}/bars --aside {tmp_path}/aside")
    assert f"1 rows in {tmp_path}/aside/failed_requests" in capsys.readouterr().err
