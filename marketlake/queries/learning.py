"""Queries that train and save models. Supervised models use a time-based train/test split."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from marketlake.functions.clock import date_literal, timestamp_literal
from marketlake.models import factor, failures, peers, sales, suspects, volume
from marketlake.operators.history import current_bars
from marketlake.queries.run import QueryRun
from marketlake.session import cached
from marketlake.storage import materialize

VOLUME_CUTOFF = datetime.date(2025, 4, 1)
FAILURE_CUTOFF = datetime.datetime(2025, 8, 1)
SALES_CUTOFF = "2024-07"


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual log volume for each bar on or after ``VOLUME_CUTOFF``."""
    run = QueryRun(spark, data_dir)
    examples = materialize(volume.examples(run.input("bar_history")), "volume-examples")
    is_train = col("trade_date") < date_literal(VOLUME_CUTOFF)
    model = volume.train(examples.filter(is_train), run.path("model"))
    return volume.forecast(model, examples.filter(~is_train))


def predict_fetch_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict first-call failure probability for requests sent at or after ``FAILURE_CUTOFF``."""
    run = QueryRun(spark, data_dir)
    examples = failures.build_examples(
        run.input("bar_requests"), run.input("bar_responses")
    )
    examples = materialize(examples, "failure-examples")
    is_train = col("sent_at") < timestamp_literal(FAILURE_CUTOFF)
    model = failures.train(examples.filter(is_train), run.path("model"))
    return failures.score(model, examples.filter(~is_train)).select(
        "request_id", "failed", "probability"
    )


def predict_course_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual log sales for courses started in or after ``SALES_CUTOFF``."""
    run = QueryRun(spark, data_dir)
    examples = materialize(sales.examples(run.input("catalog_pages")), "sales-examples")
    is_train = col("incubate_time") < SALES_CUTOFF
    model = sales.train(examples.filter(is_train), run.path("model"))
    return sales.estimate(model, examples.filter(~is_train)).select(
        "id", "actual", "predicted"
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into eight peer groups by volatility, liquidity and price level."""
    run = QueryRun(spark, data_dir)
    profiles = materialize(
        peers.build_profiles(run.input("bar_history")), "symbol-profiles"
    )
    return peers.assign(peers.train(profiles, run.path("model")), profiles)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exposure to the dominant common factor in returns."""
    return factor.compute_exposures(QueryRun(spark, data_dir).input("bar_history"))


def score_suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current bars by descending anomaly score and write refetch requests for outliers."""
    run = QueryRun(spark, data_dir)
    with cached(current_bars(run.input("bar_history")).repartition("stock_id")) as bars:
        quartiles = run.versioned("model").replace(
            suspects.compute_feature_quartiles(bars)
        )
        scores = run.versioned("scores").replace(suspects.score(bars, quartiles))
    run.versioned("requests").replace(suspects.build_refetch_requests(scores))
    return scores.orderBy(desc("score"), "row_id")
