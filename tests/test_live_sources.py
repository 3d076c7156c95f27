"""Tests for the live source clients, using stubbed HTTP responses instead of the network."""

import dataclasses
import itertools
import urllib.error
import urllib.request

import pytest

from marketlake import tables
from marketlake.plans import bulk, catalog, ingest, landing, retries
from marketlake.plans.incremental import IncrementalPriceLoad
from marketlake.plans.requests import RequestScope
from marketlake.schemas import INPUT_SCHEMAS, REQUEST_SCHEMA
from marketlake.sources.catalog_api import RATE_LIMITED_CLIENT, LiveCatalogApi
from marketlake.sources.file_host import LiveFileHost
from marketlake.sources.http import HttpClient, open_url
from marketlake.sources.inputs import read_input
from marketlake.sources.price_api import LivePriceApi
from tests.helpers import FakeWeb, day, make_request, rows, stopping, table, values
from tests.odd_tables import (
    PRICE_HEADER,
    make_api_bar,
    make_api_body,
    make_catalog_body,
)

PRICES_ENDPOINT = "https://quotes.example/data"
COURSES_ENDPOINT = "https://courses.example/search"
OK = (200, make_api_body(make_api_bar()))
BUSY = (429, '{"msg": "slow down"}')


def price_url(symbol):
    return f"{PRICES_ENDPOINT}?dataset=TaiwanStockPrice&data_id={symbol}&start_date=2025-06-01"


def price_api(web):
    return LivePriceApi(
        PRICES_ENDPOINT,
        HttpClient(lanes=2, timeout=7, retry_delay=0.01, opener=web.opener),
    )


def test_append_fetches_each_request_once_for_all_outputs(spark, tmp_path, aside):
    web = FakeWeb(tmp_path, {price_url("0050"): [OK], price_url("a+b%26"): [BUSY]})
    requests_df = table(
        spark,
        REQUEST_SCHEMA,
        *[make_request(1, "0050"), make_request(2, "a b&"), make_request(3, "gone")]
        * 2,
    )
    heap_table = tables.bar_heap(spark, tmp_path / "bars")
    export = tables.bar_export(spark, tmp_path / "csv")
    ingest.append_bars(requests_df, price_api(web), heap_table, aside, export)
    assert list(web.counts().values()) == [1, 1, 1]
    assert {timeout for *_, timeout in web.calls()} == {7}
    assert heap_table.read().count() == export.read().count() == 1
    assert rows(aside.read("failed_requests"), "request_id", "failure", "message") == [
        (2, "http_error", "slow down"),
        (3, "no_reply", "TimeoutError('timed out')"),
    ]


def test_watchlist_is_fetched_stored_and_verified(spark, tmp_path, aside):
    web = FakeWeb(tmp_path, {price_url("0050") + "&end_date=2025-06-17": [OK]})
    watchlist_df = table(
        spark, INPUT_SCHEMAS["watchlist"], (1, "0050", "twse"), (2, "gone", None)
    )
    scope = RequestScope(day("2025-06-01"), day("2025-06-17"))
    heap_table = tables.bar_heap(spark, tmp_path / "bars")
    assert rows(
        ingest.ingest_watchlist(watchlist_df, price_api(web), scope, heap_table, aside)
    ) == [
        ("0050", "twse", 1, day("2025-06-02"), day("2025-06-02")),
        ("gone", "default", 0, None, None),
    ]


def test_restart_skips_requests_with_landed_responses(spark, tmp_path):
    web = FakeWeb(tmp_path, {price_url("0050"): [OK], price_url("2330"): [BUSY]})
    landing_table = tables.open_raw_responses(spark, tmp_path / "replies")
    requests_df = table(
        spark, REQUEST_SCHEMA, make_request(1, "0050"), make_request(2, "2330")
    )
    ingest.land_replies(
        requests_df.filter("request_id = 1"), price_api(web), landing_table
    )
    ingest.land_replies(requests_df, price_api(web), landing_table)
    assert list(web.counts().values()) == [1, 1]
    responses_in_call_order = rows(
        landing_table.read(), "response_id", "http_status", "body"
    )
    assert [row[1:] for row in responses_in_call_order] == [OK, BUSY]


def test_retry_policy_is_respected_across_restart(spark, tmp_path, aside):
    responses_by_symbol = {
        "second": [BUSY, OK],
        "dead": [BUSY],
        "dropped": [BUSY, OK],
        "ninth": [BUSY] * 8 + [OK],
    }
    policies = ["retry", "retry", "discard", "requeue"]
    web = FakeWeb(
        tmp_path,
        {
            price_url(symbol): responses
            for symbol, responses in responses_by_symbol.items()
        },
    )
    requests = [
        make_request(n, symbol, policy=policy)
        for n, (symbol, policy) in enumerate(zip(responses_by_symbol, policies))
    ]
    job_args = (
        table(spark, REQUEST_SCHEMA, *requests),
        price_api(web),
        tables.open_retry_ledger(spark, tmp_path / "ledger"),
        aside,
    )

    first_pass_rows = rows(
        retries.settle_requests(*job_args, max_passes=1), "request_id", "state", "calls"
    )
    assert first_pass_rows == [
        (0, "done", 2),
        (1, "dead", 4),
        (2, "dropped", 1),
        (3, "retry", 4),
    ]
    final_df = retries.settle_requests(*job_args)
    assert rows(final_df, "request_id", "state", "calls") == [
        *first_pass_rows[:3],
        (3, "done", 9),
    ]
    assert [web.counts()[price_url(symbol)] for symbol in responses_by_symbol] == [
        2,
        4,
        1,
        9,
    ]
    assert values(final_df.filter("state = 'done'"), "body") == [OK[1]] * 2
    assert values(aside.read("unserved_requests"), "data_id") == ["dead"]


def test_catalog_is_discovered_and_crawled_at_one_page_per_second(
    spark, tmp_path, aside
):
    discovery_url = f"{COURSES_ENDPOINT}?category=COURSE&groups=photo%2Fvideo"
    pages = {
        discovery_url: [(200, make_catalog_body({"_id": "ignored"}))],
        f"{discovery_url}&page=1": [(502, "down")],
        f"{discovery_url}&page=2": [(200, make_catalog_body({"_id": "c"}))],
    }
    web = FakeWeb(tmp_path, pages)
    api = LiveCatalogApi(
        spark,
        COURSES_ENDPOINT,
        dataclasses.replace(RATE_LIMITED_CLIENT, opener=web.opener),
    )
    export = tables.course_export(spark, tmp_path / "csv")
    catalog.export_catalog(api, ["photo/video"], export, aside, link_prefix="at/")

    assert rows(export.read(), "category", "link") == [("photo/video", "at/c")]
    assert rows(aside.read("pages_to_fetch"), "first_page", "problem") == [
        (1, "failed")
    ]
    assert web.counts() == dict.fromkeys(pages, 1)
    assert all("User-Agent" in headers for _, _, headers, _ in web.calls())
    assert all(
        next_call[1] - call[1] >= 1
        for call, next_call in itertools.pairwise(web.calls())
    )


def test_loads_only_complete_downloads_regardless_of_line_endings(
    spark, tmp_path, aside
):
    files = {
        "https://files.example/whole": [(200, "a,b\r\n更,2", {"Content-Length": "10"})],
        "https://files.example/cut": [(200, "a,b\n1,", {"Content-Length": "8"})],
        "https://files.example/empty": [(200, "")],
        "https://files.example/missing": [(404, "not found")],
    }
    host = LiveFileHost(HttpClient(lanes=2, opener=FakeWeb(tmp_path, files).opener))
    urls_df = table(
        spark, "url string", *((url,) for url in [*files, "https://files.example/slow"])
    )
    assert rows(bulk.download_latest(urls_df, host, aside), "line_no", "line_text") == [
        (1, "a,b"),
        (2, "更,2"),
    ]
    failure_reasons = [
        reason for _, reason in rows(aside.read("failed_downloads"), "url", "problem")
    ]
    assert failure_reasons == ["incomplete", "empty", "failed", "failed"]


def test_land_all_writes_input_tables_for_downstream_jobs(spark, tmp_path):
    discovery_url = f"{COURSES_ENDPOINT}?category=COURSE&groups=design"
    page = [(200, make_catalog_body({"_id": "c"}, count=1))]
    file_url = "https://files.example/m.csv"
    web = FakeWeb(
        tmp_path,
        {
            price_url("0050"): [OK],
            discovery_url: page,
            f"{discovery_url}&page=1": page,
            file_url: [(200, "a\n1\n")],
        },
    )
    client = HttpClient(lanes=1, opener=web.opener)
    outcomes_df = landing.land_all(
        table(spark, REQUEST_SCHEMA, make_request(1, "0050"), make_request(2, "gone")),
        price_api(web),
        table(spark, "category string", ("design",), ("design",)),
        LiveCatalogApi(spark, COURSES_ENDPOINT, client),
        table(spark, "file_kind string, url string", ("margin", file_url)),
        LiveFileHost(client),
        tmp_path / "data",
    )
    assert rows(outcomes_df, "service", "succeeded", "no_reply") == [
        ("catalog", 2, 0),
        ("files", 1, 0),
        ("prices", 1, 1),
    ]
    expected_counts = {
        "bar_responses": 2,
        "catalog_pages": 2,
        "csv_downloads": 1,
        "margin_csv_lines": 2,
        "price_csv_lines": 0,
    }
    assert {
        name: read_input(spark, tmp_path / "data", name).count()
        for name in expected_counts
    } == expected_counts


def test_open_url_returns_http_errors_as_responses_and_rejects_file_urls(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with open_url(PRICES_ENDPOINT, {}, 1) as response:
        assert (response.status, response.read()) == (429, b"")
    with pytest.raises(ValueError, match="not a web address"):
        open_url("file:///made/up", {}, 1)


def test_interrupted_fetch_preserves_completed_batches(spark, tmp_path):
    web = FakeWeb(tmp_path, {price_url(n): [OK] for n in range(12)})
    api = LivePriceApi(
        PRICES_ENDPOINT, HttpClient(lanes=2, calls_per_task=2, opener=web.opener)
    )
    requests_df = table(
        spark, REQUEST_SCHEMA, *(make_request(n, str(n)) for n in range(12))
    )
    landing_table = tables.open_raw_responses(spark, tmp_path / "replies")
    batch_counter = itertools.count()
    with stopping(LivePriceApi, "answer", lambda *_: next(batch_counter) == 2):
        ingest.land_replies(requests_df, api, landing_table)
    assert 0 < landing_table.read().count() == len(web.calls()) < 12
    ingest.land_replies(requests_df, api, landing_table)
    assert (
        values(landing_table.read(), "request_id") == list(range(12))
        and len(web.calls()) == 12
    )


def test_task_retry_repeats_only_calls_from_failed_task(spark, tmp_path):
    web = FakeWeb(tmp_path, {str(n): [OK] for n in range(12)})
    log_path = tmp_path / "calls.log"
    original_opener = web.opener

    def fail_on_last_call(*args):
        response = original_opener(*args)
        if len(log_path.read_text().splitlines()) == 12:
            raise RuntimeError("executor lost on purpose")
        return response

    client = HttpClient(lanes=1, calls_per_task=4, opener=fail_on_last_call)
    assert (
        client.get(spark.range(12).coalesce(1).selectExpr("string(id) AS url")).count()
        == 12
    )
    assert len(web.calls()) == 12 + 4


def test_file_is_reloaded_only_when_content_changes(spark, tmp_path, aside):
    url = "https://files.example/prices.csv"
    responses = [
        (200, f"{PRICE_HEADER}\n2025-06-02,0050,1,1,1,1,1,{n},0,1\n") for n in (1, 1, 2)
    ]
    host = LiveFileHost(
        HttpClient(lanes=1, opener=FakeWeb(tmp_path, {url: responses}).opener)
    )
    loader = IncrementalPriceLoad(spark, tmp_path / "prices", tmp_path / "ledger")
    urls_df = table(spark, "url string", (url,))
    downloads = (
        bulk.download_latest(urls_df, host, aside, by_content=True) for _ in responses
    )
    assert list(map(loader.run, downloads)) == [1, 0, 1]
    assert values(loader.table.read(), "close_price") == [1.0, 2.0]


def test_download_preserves_newline_in_quoted_field(spark, tmp_path, aside):
    url = "https://files.example/margin.csv"
    text = 'id,note\r\n0050,"a\nb,c"\r\n2330,d\r\n'
    web = FakeWeb(tmp_path, {url: [(200, text, {"Content-Length": str(len(text))})]})
    host = LiveFileHost(HttpClient(lanes=1, opener=web.opener))
    lines_df = bulk.download_latest(table(spark, "url string", (url,)), host, aside)
    assert rows(lines_df, "line_no", "line_text")[1:] == [
        (2, '0050,"a\nb,c"'),
        (3, "2330,d"),
    ]
