"""Test physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark import SparkContext

from marketlake.operators.replies import select_bars, decode_replies
from marketlake.queries import analytics, checks
from marketlake.queries.index import discover_queries
from marketlake.session import apply_conf_defaults
from marketlake.sinks.database import Database
from marketlake.sources.inputs import read_input
from marketlake.sources.price_api import RecordedPriceApi
from marketlake.storage import materialize, get_shared_dir
from marketlake.streaming.bars import AppendBars
from marketlake.streaming.runner import replay
from tests.helpers import explain_plan

REPORTS = [
    name
    for name, query in discover_queries().items()
    if query.__module__ in (checks.__name__, analytics.__name__)
]
NUMPY_QUERIES = ("smoothed_closes",)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_unexpected_python_udfs(
    spark, odd_dir, nothing_is_small, name
):
    plan = explain_plan(discover_queries()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert bool(re.search("EvalPython|InPandas|InArrow", plan)) == (
        name in NUMPY_QUERIES
    )


def test_report_prunes_columns_and_aggregates_before_shuffle(spark, odd_dir):
    plan = explain_plan(analytics.top_traded_per_day(spark, odd_dir))
    expected_schema = (
        "struct<row_id:bigint,trade_date:date,stock_id:string,trading_money:bigint>"
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {expected_schema}
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "row_number(), 10, Partial" in plan


def test_http_status_filter_is_pushed_down(spark, odd_dir):
    plan = explain_plan(checks.bar_validation_report(spark, odd_dir))
    assert "PushedFilters: [EqualNullSafe(http_status,200)]" in plan


def test_filtering_decoded_bars_does_not_reparse_json(spark, odd_dir):
    decoded_df = decode_replies(
        read_input(spark, odd_dir, "bar_responses"), "response_id"
    )
    filtered_df = select_bars(decoded_df).where("close_price > 0 AND total_bars > 1")
    assert explain_plan(filtered_df).count("from_json") == explain_plan(
        select_bars(decoded_df)
    ).count("from_json")


def test_materialize_writes_to_shared_dir(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_conf_defaults_respect_session_settings_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with apply_conf_defaults(spark, {configured_key: 99, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    get_shared_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="that executors can reach"):
        Database.embedded(spark)


def test_micro_batch_filters_responses_before_shuffle(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_answer = RecordedPriceApi.answer
    plans = []

    def answer_and_capture_plan(api, requests, **options):
        responses_df = original_answer(api, requests, **options)
        plans.append(explain_plan(responses_df).split("\n\n")[0])
        return responses_df

    monkeypatch.setattr(RecordedPriceApi, "answer", answer_and_capture_plan)
    request_stream = replay(
        read_input(spark, odd_dir, "bar_requests"), tmp_path / "inbox"
    )
    api = RecordedPriceApi(read_input(spark, odd_dir, "bar_responses"))
    AppendBars(spark, tmp_path / "job").start(request_stream, api).awaitTermination()
    semi_join_pattern = r"BroadcastHashJoin LeftSemi.*\n.*Filter.*\n.*Scan parquet"
    assert len(plans) == 3 and all(re.search(semi_join_pattern, plan) for plan in plans)
