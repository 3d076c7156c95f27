import datetime
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from marketlake.llm import warc
from marketlake.llm.capture_index import merge_index, merge_runs
from marketlake.llm.urls import url_key
from tests.llm.corpus import make_df, sort_rows, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime.datetime(2025, 3, 9, 12)
# Synthetic payload that mimics a boundary between two WARC records.
BODY_WITH_WARC_HEADER = "é" * 40 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def archive(pages, folder, **options):
    return warc.write_archives(
        pages, folder, lit(str(NOON)).cast("timestamp_ntz"), **options
    )


def test_round_trip_preserves_pages(spark, tmp_path, nothing_is_small):
    bodies = [
        BODY_WITH_WARC_HEADER,
        BODY_WITH_WARC_HEADER,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        None,
        "",
        "long " * 2_000_000,
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(bodies)]
    rows += [
        rows[0],
        (9, None, BODY_WITH_WARC_HEADER),
        (None, "http://a.example/\r\nWARC-Type: x", BODY_WITH_WARC_HEADER),
    ]
    original_ids = {1: 0, 5: 4, 9: 0}
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumn("payload", lit("clash"))

    records = warc.read_archives(
        archive(pages.coalesce(2), tmp_path / "a b%", archive_bytes=900)
    )

    captures = warc.resolve_revisits(warc.digest_payloads(records))
    payloads = [(n, (html or "").encode()) for n, _, html in rows]
    actual = captures.select("page_id", "payload_bytes", "payload_digest", "refers_to")
    assert to_sorted_tuples(actual) == sort_rows(
        (n, len(body), hashlib.sha256(body).hexdigest(), original_ids.get(n))
        for n, body in payloads
    )
    for record in records.collect():
        is_revisit = record.page_id in original_ids
        assert record.record_type == ("revisit" if is_revisit else "response")
        assert record.payload == (b"" if is_revisit else dict(payloads)[record.page_id])
        assert record.captured_at == NOON
        compressed = Path(record.archive.removeprefix("file:")).read_bytes()
        member = gzip.decompress(compressed[record.offset :][: record.length])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            record.payload + b"\r\n\r\n"
        )
    assert records.select("archive").distinct().count() > 2


def test_task_retry_after_write_creates_no_duplicates(spark, tmp_path, monkeypatch):
    original_write = warc._write

    def write_then_fail_once(batches, **options):
        yield from original_write(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    monkeypatch.setattr(warc, "_write", write_then_fail_once)
    manifest = archive(
        make_df(spark, PAGES_SCHEMA, [(n, "u", "x") for n in range(9)]), tmp_path
    )
    assert to_sorted_tuples(warc.read_archives(manifest).select("page_id")) == [
        (n,) for n in range(9)
    ]


def test_truncated_archive_raises(spark, tmp_path):
    archive(make_df(spark, PAGES_SCHEMA, [(1, "u", BODY_WITH_WARC_HEADER)]), tmp_path)
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(make_df(spark, "archive string", [(str(path),)])).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert merge_index(
        warc.read_archives(archive(make_df(spark, PAGES_SCHEMA, []), tmp_path))
    ).isEmpty()


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalises_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example:443/A?b=2&a=1#top": "example,blog)/a?a=1&b=2",
        "http://blog.example.:8080": "example,blog:8080)/",
        "no address": ")/",
        None: ")/",
    }
    urls = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


def test_captures_are_ordered_across_range_partitions(spark):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 20 + [None]
    urls += [f"http://{n}.example/é{n % 3}" for n in range(40)]
    rows = [
        (
            rng.choice(urls),
            NOON + datetime.timedelta(0, rng.randrange(99) / 4),
            f"{n:04}",
        )
        for n in range(1_500)
    ]
    rows += [rows[0], (urls[0], None, None)]
    captures = make_df(
        spark, "url string, captured_at timestamp_ntz, record_id string", rows
    )

    index = merge_index(captures.withColumn("key", lit(1)), range_rows=60).collect()

    index.sort(key=lambda row: row.index_position)
    assert [row.index_position for row in index] == list(range(len(rows)))
    assert sort_rows(row[:3] for row in index) == sort_rows(rows)
    keys = [(row.url_key, row.captured_at, row.record_id) for row in index]
    counts = Counter()
    assert keys == sort_rows(keys)
    for row in index:
        counts[row.url_key] += 1
        assert row.capture_number == counts[row.url_key]
