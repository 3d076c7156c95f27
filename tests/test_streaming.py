"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import datetime
import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketlake.queries.expected import load_expected_sql
from marketlake.queries.streams import stream_heavy_symbols
from marketlake.schemas import INPUT_SCHEMAS, REQUEST_SCHEMA
from marketlake.sources.inputs import get_input_path, read_input
from marketlake.sources.price_api import RecordedPriceApi
from marketlake.streaming import bars, monitors, queue
from marketlake.streaming.runner import StreamJob, read_input_stream, replay
from marketlake.tables import open_input_table
from tests.compare import assert_same_table, connect
from tests.helpers import (
    SimulatedCrash,
    make_request,
    make_response,
    rows,
    table,
    values,
)
from tests.odd_tables import write_tables


def api(spark, data_dir):
    return RecordedPriceApi(read_input(spark, data_dir, "bar_responses"))


def watchlist(spark, data_dir):
    return read_input(spark, data_dir, "watchlist")


def open_request_response_tables(spark, data_dir):
    input_tables = [
        open_input_table(spark, data_dir, name)
        for name in ("bar_requests", "bar_responses")
    ]
    for input_table in input_tables:
        input_table.create_if_absent()
    return input_tables


def read_request_response_streams(spark, data_dir):
    return [
        read_input_stream(spark, data_dir, name)
        for name in ("bar_requests", "bar_responses")
    ]


# Query name -> (job class, streaming input tables, factories for extra start() arguments).
JOBS = {
    "stream_append_bars": (bars.AppendBars, ["bar_requests"], [api]),
    "stream_upsert_bars": (bars.UpsertBars, ["bar_responses"], []),
    "stream_records_to_warehouse": (bars.RecordsToWarehouse, ["bar_records"], []),
    "stream_latest_bar": (bars.LatestBars, ["bar_records"], []),
    "stream_revised_daily_totals": (bars.DailyTotals, ["bar_records"], []),
    "stream_route_requests": (queue.RouteRequests, ["bar_requests"], [watchlist]),
    "stream_slot_outcomes": (
        monitors.SlotOutcomes,
        ["bar_requests", "bar_responses"],
        [],
    ),
    "stream_overdue_requests": (
        monitors.OverdueRequests,
        ["bar_requests", "bar_responses"],
        [],
    ),
    "stream_dead_letters": (
        monitors.DeadLetters,
        ["bar_requests", "bar_responses"],
        [],
    ),
}


def run_with_replayed_batch(
    spark, folder, source_dir, job_class, input_names, extra_args
):
    """Run the job on two random input halves, crash after writing the second, then restart."""
    original_start = StreamJob._start

    def start_with_crash(job, stream, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrash("stopped on purpose")

        return original_start(job, stream, write_and_crash)

    def write_input_half(half):
        for name in input_names:
            source = pq.read_table(get_input_path(source_dir, name))
            shuffled_indices = random.Random(name).sample(
                range(len(source)), len(source)
            )
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                source.take(shuffled_indices[half::2]),
                folder / f"{name}.parquet" / f"{half}.parquet",
            )

    def run_job():
        job = job_class(spark, folder / "job")
        streams = [read_input_stream(spark, folder, name) for name in input_names]
        job.start(*streams, *extra_args).awaitTermination()
        return job

    write_input_half(0)
    assert not run_job().read().isEmpty()
    write_input_half(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StreamJob, "_start", start_with_crash)
        run_job()
    return run_job()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, tmp_path, odd_dir, name):
    job_class, input_names, extra_args = JOBS[name]
    extra_args = [factory(spark, odd_dir) for factory in extra_args]
    job = run_with_replayed_batch(
        spark, tmp_path, odd_dir, job_class, input_names, extra_args
    )
    assert_same_table(
        job.read().toArrow(),
        connect(odd_dir).sql(load_expected_sql(name)).to_arrow_table(),
    )


def assert_heavy_hitters(result_rows, symbols):
    exact_counts = Counter(symbol for symbol in symbols if symbol is not None)
    total = exact_counts.total()
    estimates = {symbol: count for symbol, count, _ in result_rows}
    assert len(estimates) == len(result_rows) and {
        reported_total for *_, reported_total in result_rows
    } == {total}
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.02 * total
    } <= set(estimates)
    assert all(exact_counts[symbol] >= 0.01 * total for symbol in estimates)
    assert all(
        0 <= exact_counts[symbol] - count <= 0.01 * total
        for symbol, count in estimates.items()
    )


def test_detects_heavy_hitters_with_bounded_counters(spark, tmp_path):
    symbols = ["flood"] * 3000 + ["heavy"] * 200 + ["light"] * 80 + [None] * 500
    symbols += [f"rare-{n % 2500}" for n in range(6000)]
    requests = [
        make_request(request_id, symbol) for request_id, symbol in enumerate(symbols)
    ]
    source_dir = write_tables(tmp_path / "source", bar_requests=requests)
    job = run_with_replayed_batch(
        spark, tmp_path, source_dir, queue.HeavySymbols, ["bar_requests"], []
    )
    assert_heavy_hitters(rows(job.read()), symbols)
    sketches = values(job.table.read(), "counters")
    assert len(sketches) == 2 and all(
        len(counters) <= job.COUNTERS for counters in sketches
    )


def test_detects_heavy_hitters_in_sample_data(spark, data_root):
    symbols = pq.read_table(get_input_path(data_root / "sf0.01", "bar_requests"))[
        "data_id"
    ].to_pylist()
    assert_heavy_hitters(
        rows(stream_heavy_symbols(spark, data_root / "sf0.01")), symbols
    )


def test_running_monitor_reads_new_requests_and_retracts_dead_letter_on_success(
    spark, tmp_path
):
    request_table, response_table = open_request_response_tables(spark, tmp_path)
    job = monitors.DeadLetters(spark, tmp_path / "job", interval="100 milliseconds")
    query = job.start(*read_request_response_streams(spark, tmp_path))
    try:
        request_table.append(
            table(spark, REQUEST_SCHEMA, make_request(1, "0050", policy="discard"))
        )
        for response_id, (status, expected_states) in enumerate(
            [(500, ["dropped"]), (200, [])]
        ):
            response_table.append(
                table(
                    spark,
                    response_table.schema,
                    make_response(response_id, 1, status, None),
                )
            )
            query.processAllAvailable()
            assert values(job.read(), "state") == expected_states
    finally:
        query.stop()


def test_successful_responses_are_excluded_from_deduplication_state(spark, tmp_path):
    responses = [
        make_response(n, n, status, None)
        for n, status in enumerate([None, 206, *[200] * 8])
    ]
    requests = [make_request(n, "0050", policy="discard") for n in range(10)]
    source_dir = write_tables(
        tmp_path / "source", bar_requests=requests, bar_responses=responses
    )
    job = monitors.DeadLetters(spark, tmp_path / "job", state_partitions=2)
    query = job.start(*read_request_response_streams(spark, source_dir))
    query.awaitTermination()
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 2
    assert rows(job.read(), "request_id", "last_status") == [(0, None), (1, 206)]


def test_attempts_are_deduplicated_and_success_takes_precedence_in_any_order(
    spark, tmp_path
):
    request_table, response_table = open_request_response_tables(spark, tmp_path)
    job = monitors.DeadLetters(spark, tmp_path / "job", state_partitions=2)
    response_ids = itertools.count()

    def process_attempts(*attempts):
        responses = [
            make_response(next(response_ids), request_id, status, None, attempt)
            for request_id, attempt, status in attempts
        ]
        response_table.append(table(spark, response_table.schema, *responses))
        job.start(*read_request_response_streams(spark, tmp_path)).awaitTermination()
        return rows(
            job.read(), "request_id", "data_id", "state", "attempts", "last_status"
        )

    requests = [
        make_request(1, "0050"),
        make_request(2, None, policy=None),
        make_request(3, "", policy="discard"),
    ]
    request_table.append(table(spark, REQUEST_SCHEMA, *requests * 2))
    failed_attempts = [(1, attempt, 500) for attempt in (1, 2, 2, 3, 4)]
    dead_row = (1, "0050", "dead", 4, 500)
    dropped_row = (2, None, "dropped", 1, None)
    assert process_attempts(*failed_attempts, (2, 1, None), (3, 1, 200)) == [
        dead_row,
        dropped_row,
    ]
    assert process_attempts((1, 4, 200), (2, 1, None), (3, 1, 500)) == [dropped_row]


@pytest.mark.parametrize("name", ["stream_slot_outcomes", "stream_dead_letters"])
def test_handles_requests_arriving_after_responses(spark, tmp_path, odd_dir, name):
    request_table, response_table = open_request_response_tables(spark, tmp_path)
    for target, input_name in (
        (response_table, "bar_responses"),
        (request_table, "bar_requests"),
    ):
        target.append(read_input(spark, odd_dir, input_name))
        job = JOBS[name][0](spark, tmp_path / "job")
        job.start(*read_request_response_streams(spark, tmp_path)).awaitTermination()
    expected = connect(odd_dir).sql(load_expected_sql(name)).to_arrow_table()
    assert_same_table(job.read().toArrow(), expected)


def test_running_monitor_does_not_flag_requests_before_deadline(spark, tmp_path):
    request_table, _ = open_request_response_tables(spark, tmp_path)
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    request_table.append(
        table(
            spark,
            REQUEST_SCHEMA,
            make_request(1, "0050"),
            (2, now, *make_request(2, "0050")[2:]),
        )
    )
    job = monitors.OverdueRequests(spark, tmp_path / "job", interval="100 milliseconds")
    query = job.start(*read_request_response_streams(spark, tmp_path))
    try:
        query.processAllAvailable()
        assert values(job.read(), "request_id") == [1]
    finally:
        query.stop()


def test_replay_streams_multi_file_table_in_batches_without_copying(spark, tmp_path):
    input_table = open_input_table(spark, tmp_path / "my data", "watchlist")
    input_table.append(
        table(
            spark, INPUT_SCHEMAS["watchlist"], *((n, "0050", None) for n in range(60))
        ).repartition(6)
    )
    writer = replay(input_table.read(), tmp_path / "inbox").writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == 60
        and not (tmp_path / "inbox").exists()
    )
