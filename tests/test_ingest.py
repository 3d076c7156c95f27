"""Tests for the exports, side outputs and rerun behavior of ingestion jobs."""

import datetime

import pytest

from marketlake import tables
from marketlake.functions.calendar import TradingCalendar
from marketlake.plans import datasets, ingest, retries
from marketlake.plans.requests import RequestScope, find_history_gaps, enqueue_refresh
from marketlake.queries.ingest import preview_bars
from marketlake.schemas import BAR_SCHEMA, INPUT_SCHEMAS, REQUEST_SCHEMA
from marketlake.sinks.versioned import VersionedTable
from marketlake.sources.price_api import RecordedPriceApi
from tests.helpers import (
    NOON,
    bar,
    day,
    make_request,
    make_response,
    rows,
    table,
    values,
)
from tests.odd_tables import make_api_bar, make_api_body, write_tables

SCOPE = RequestScope(day("2025-06-01"), day("2025-06-17"))


def make_recorded_api(spark, *responses):
    return RecordedPriceApi(table(spark, INPUT_SCHEMAS["bar_responses"], *responses))


@pytest.fixture
def fetch(spark):
    """Return five distinct requests for one symbol and the recorded API that serves them.

    The requests produce an older response, a newer one, an empty one and two failures.
    """
    api = make_recorded_api(
        spark,
        make_response(1, 1, 200, make_api_body(make_api_bar(close=1))),
        make_response(
            2,
            2,
            200,
            make_api_body(
                make_api_bar(date="2025-06-03", close=3), make_api_bar(close=2)
            ),
        ),
        make_response(3, 3, 200, make_api_body()),
        make_response(4, 4, 402, '{"msg": "allowance used up"}'),
    )
    return (
        table(
            spark,
            REQUEST_SCHEMA,
            *(make_request(request_id, "0050") for request_id in (1, 2, 2, 3, 4, 5)),
        ),
        api,
    )


def test_append_rerun_duplicates_table_rows_but_export_is_idempotent(
    spark, tmp_path, aside, fetch
):
    heap_table = tables.bar_heap(spark, tmp_path / "bars")
    export = tables.bar_export(spark, tmp_path / "csv")
    for run_count in (1, 2):
        ingest.append_bars(*fetch, heap_table, aside, export)
        assert values(heap_table.read(), "close_price") == sorted([1, 2, 3] * run_count)
        assert rows(export.read(), "row_no", "close_price") == [(1, 3.0), (2, 2.0)]
        assert rows(
            aside.read("failed_requests"), "request_id", "failure", "message"
        ) == [
            (4, "http_error", "allowance used up"),
            (5, "no_reply", None),
        ]


def test_failed_or_empty_fetch_preserves_existing_export(spark, tmp_path, aside, fetch):
    requests_df, api = fetch
    export = tables.bar_export(spark, tmp_path / "csv")
    for predicate in ("request_id = 1", "request_id >= 3"):
        ingest.export_bars(
            requests_df.filter(predicate),
            api,
            SCOPE.first_day,
            SCOPE.last_day,
            export,
            aside,
        )
    assert values(export.read(), "close_price") == [1.0]


def test_preview_returns_bars_and_failures(fetch):
    bars_df, failures_df = ingest.preview_bars(*fetch)
    assert rows(bars_df, "request_id", "position", "total_bars") == [
        (1, 0, 1),
        (2, 0, 2),
        (2, 1, 2),
    ]
    assert rows(failures_df, "request_id", "message") == [
        (4, "allowance used up"),
        (5, None),
    ]


def test_upsert_rejects_entire_response_with_invalid_bar(spark, tmp_path, aside):
    invalid_overrides = [
        {"stock_id": "X" * 51},
        {"date": None},
        {"open": "--"},
        {"remark": None},
        {"max": "BIG"},
    ]
    bodies = [
        make_api_body(make_api_bar(close=99), make_api_bar(**override)).replace(
            '"BIG"', "1e999"
        )
        for override in invalid_overrides
    ]
    bodies.insert(0, make_api_body(make_api_bar(close=5), make_api_bar(close="11")))
    api = make_recorded_api(
        spark, *(make_response(n, n, 200, body) for n, body in enumerate(bodies))
    )
    keyed_table = tables.keyed_bars(spark, tmp_path / "bars")
    ingest.upsert_bars(
        table(spark, REQUEST_SCHEMA, *(make_request(n, "0050") for n in range(6))),
        api,
        keyed_table,
        aside,
    )
    assert rows(keyed_table.read()) == [bar("0050", "2025-06-02")]
    assert rows(aside.read("rejected_responses"), "response_id", "reason") == [
        (1, "bar 1, stock_id: too_long"),
        (2, "bar 1, date: missing"),
        (3, "bar 1, open: bad_value"),
        (4, "bar 1, remark: unknown"),
        (5, "bar 1, max: bad_value"),
    ]
    assert rows(aside.read("failed_requests")) == []


def test_parsed_responses_are_materialized_before_writes_start(
    spark, tmp_path, aside, fetch, monkeypatch
):
    original_writing = aside.writing
    is_materialized = {}

    def record_cache_state_and_write(name, df):
        source = df._jdf.queryExecution().withCachedData().collectLeaves().head()
        is_materialized[name] = source.cacheBuilder().isCachedColumnBuffersLoaded()
        return original_writing(name, df)

    monkeypatch.setattr(aside, "writing", record_cache_state_and_write)
    ingest.upsert_bars(*fetch, tables.keyed_bars(spark, tmp_path / "bars"), aside)
    assert is_materialized == {"failed_requests": True, "rejected_responses": True}


def test_upsert_handles_empty_input_duplicate_requests_and_nulls(
    spark, tmp_path, aside
):
    # Synthetic responses: a null price, a null symbol, no bars and no body.
    bodies = [
        make_api_body(make_api_bar(close=None)),
        make_api_body(make_api_bar(stock_id=None)),
        make_api_body(),
        None,
    ]
    api = make_recorded_api(
        spark, *[make_response(n, n, 200, body) for n, body in enumerate(bodies)] * 2
    )
    keyed_table = tables.keyed_bars(spark, tmp_path / "bars")
    existing_bar = bar("0050", "2025-06-02")
    keyed_table.upsert(table(spark, BAR_SCHEMA, existing_bar))
    ingest.upsert_bars(table(spark, REQUEST_SCHEMA), api, keyed_table, aside)
    assert (
        rows(keyed_table.read()) == [existing_bar]
        and rows(aside.read("failed_requests")) == []
    )

    duplicate_requests_df = table(
        spark, REQUEST_SCHEMA, *[make_request(n, None) for n in range(4)] * 2
    )
    ingest.upsert_bars(duplicate_requests_df, api, keyed_table, aside)
    assert rows(keyed_table.read()) == [bar("0050", "2025-06-02", None)]
    assert values(aside.read("rejected_responses"), "reason") == [
        "bar 0, stock_id: missing"
    ]
    assert rows(aside.read("failed_requests"), "request_id", "failure") == [
        (3, "bad_body")
    ]


def test_pending_market_requests_are_processed_by_later_run(spark, tmp_path, aside):
    markets = ["twse", "tpex", "TWSE", None]
    requests_df = table(
        spark,
        REQUEST_SCHEMA,
        *(make_request(n, "0050", market) for n, market in enumerate(markets)),
    )
    api = make_recorded_api(
        spark,
        *(
            make_response(n, n, 200, make_api_body(make_api_bar(close=n)))
            for n in range(4)
        ),
    )
    bars_table = tables.market_bars(spark, tmp_path / "bars")
    pending_table = VersionedTable(spark, tmp_path / "waiting")
    ingest.ingest_markets(requests_df, api, ["twse"], bars_table, pending_table, aside)
    ingest.ingest_markets(
        pending_table.read(), api, ["tpex", "twse"], bars_table, pending_table, aside
    )
    assert rows(bars_table.read(), "market", "close_price") == [
        ("tpex", 1.0),
        ("twse", 0.0),
    ]
    assert values(pending_table.read(), "market") == ["TWSE", "default"]


def test_malformed_records_are_quarantined(spark, aside):
    payloads = ['{"stock_id": "0050"}', '{"stock_id": "0', None]
    records_df = table(
        spark,
        INPUT_SCHEMAS["bar_records"],
        *[(n, NOON, payload) for n, payload in enumerate(payloads)] * 2,
    )
    assert rows(ingest.load_records(records_df, aside), "record_id", "stock_id") == [
        (0, "0050")
    ]
    assert rows(aside.read("unreadable_records"), "record_id", "payload") == [
        (1, payloads[1]),
        (2, None),
    ]


def test_refresh_is_enqueued_once_per_slot_and_coalesces_missed_slots(spark, tmp_path):
    watchlist_df = table(
        spark,
        INPUT_SCHEMAS["watchlist"],
        (1, "0050", "tpex"),
        (2, "0050", None),
        (3, "2330", "twse"),
    )
    queue = tables.request_queue(spark, tmp_path)
    same_slot = NOON + datetime.timedelta(hours=11)
    days_later = NOON + datetime.timedelta(days=3)
    enqueue_refresh(watchlist_df.filter("entry_id < 3"), queue, NOON, SCOPE)
    for now in (same_slot, same_slot, days_later):
        enqueue_refresh(watchlist_df, queue, now, SCOPE)
    assert rows(queue.read(), "sent_at", "data_id", "market") == [
        (NOON, "0050", "default"),
        (same_slot, "2330", "twse"),
        (days_later, "0050", "default"),
        (days_later, "2330", "twse"),
    ]
    assert len(set(values(queue.read(), "request_id"))) == 4


def test_non_trading_day_row_bounds_history_without_splitting_gap(spark):
    calendar = TradingCalendar(
        day(f"2025-06-{n:02}") for n in (2, 3, 4, 5, 6, 9, 10, 11)
    )
    history_df = table(
        spark, BAR_SCHEMA, *(bar("0050", f"2025-06-{n:02}") for n in (1, 4, 4, 8, 10))
    )
    assert rows(
        find_history_gaps(history_df, calendar),
        "start_date",
        "end_date",
        "missing_days",
    ) == [
        (day("2025-06-02"), day("2025-06-03"), 2),
        (day("2025-06-05"), day("2025-06-09"), 3),
    ]


def test_triage_writes_retry_and_dead_letter_requests(spark, aside):
    attempts_by_request = {1: [1, 2, 3, 3], 2: [1, 2, 3, 4]}
    calls = [
        (request_id, attempt)
        for request_id, attempts in attempts_by_request.items()
        for attempt in attempts
    ]
    failures = [
        make_response(n, request_id, 500, None, attempt)
        for n, (request_id, attempt) in enumerate(calls)
    ]
    requests_df = table(
        spark, REQUEST_SCHEMA, make_request(1, "0050"), make_request(2, "2330")
    )
    retries.triage_requests(
        requests_df, table(spark, INPUT_SCHEMAS["bar_responses"], *failures), aside
    )
    assert rows(aside.read("retry_requests")) == [make_request(1, "0050")]
    assert rows(aside.read("dead_requests"), "request_id", "attempts") == [(2, 4)]


def test_pending_requests_persist_across_runs(spark, tmp_path, aside):
    bars_table = tables.market_bars(spark, tmp_path / "bars")
    pending_table = VersionedTable(spark, tmp_path / "waiting")
    for request_id, market in enumerate(["twse", "tpex", "tpex"]):
        requests_df = table(
            spark, REQUEST_SCHEMA, make_request(request_id, "0050", market)
        )
        ingest.ingest_markets(
            requests_df,
            make_recorded_api(spark),
            ["twse"],
            bars_table,
            pending_table,
            aside,
        )
    assert values(pending_table.read(), "request_id") == [1, 2]


def test_preview_query_reports_all_failures(spark, tmp_path, caplog):
    requests = [make_request(n, "0050") for n in range(50)]
    responses = [make_response(n, n, 500, f"problem {n}") for n in range(50)]
    preview_bars(
        spark, write_tables(tmp_path, bar_requests=requests, bar_responses=responses)
    )
    report_df = VersionedTable(spark, caplog.records[-1].args[0]).read()
    assert rows(report_df, "request_id", "message") == [
        (n, f"problem {n}") for n in range(50)
    ]


def test_dataset_schema_evolution_preserves_types_and_adds_columns(
    spark, tmp_path, aside
):
    bodies = [
        '{"data": [{"stock_id": 50, "n": 1, "note": 12.50}, 7, {"n": 2, "note": "#", "n": 3}]}',
        '{"data": [{"n": 0.5, "N": 0.5, "a.b": {"c": [1]}}, {"n": "4"}]}',
    ]
    api = make_recorded_api(
        spark, *(make_response(n, n, 200, body) for n, body in enumerate(bodies))
    )
    for request_id in range(2):
        requests_df = table(spark, REQUEST_SCHEMA, make_request(request_id, "0050"))
        (dataset_table,) = datasets.append_records(
            requests_df, api, tmp_path / "datasets", aside
        ).values()
    assert dataset_table.read().columns == ["n", "note", "stock_id", "N_", "a.b"]
    assert rows(dataset_table.read()) == [
        (None, None, None, 0.5, '{"c":[1]}'),
        (1, "12.50", "50", None, None),
        (3, "#", None, None, None),
        (4, None, None, None, None),
    ]
    assert rows(aside.read("unconverted_values"), "name", "text") == [("n", "0.5")]
