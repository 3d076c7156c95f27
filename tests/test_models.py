"""Test ML models for holdout performance against baselines, data leakage and persistence."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from marketlake.models import failures, peers, sales, volume
from marketlake.queries import analytics, learning
from marketlake.queries.expected import expand_sql_macros
from marketlake.schemas import REQUEST_SCHEMA
from marketlake.sources.inputs import read_input
from tests.compare import assert_same_table, connect
from tests.helpers import NOON, day, make_request, table, values
from tests.odd_tables import write_tables

COURSE_EXAMPLES_SQL = """
    SELECT id, ln(1 + sold_num) AS actual, incubate_time
    FROM (FROM @products WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, position DESC) = 1)
    WHERE sold_num >= 0"""
# Reference SQL for every column of each query except the last, which is the model output.
DETERMINISTIC_COLUMNS_SQL = {
    learning.forecast_volume: """
        SELECT stock_id, trade_date, ln(trading_volume) AS actual,
               lag(actual) OVER in_order AS baseline
        FROM @current_bars WHERE trading_volume > 0
        WINDOW in_order AS (PARTITION BY stock_id ORDER BY trade_date)
        QUALIFY row_number() OVER in_order > 5 AND trade_date >= '2025-04-01'""",
    learning.predict_fetch_failure: """
        SELECT request_id, first(http_status ORDER BY response_id) IS DISTINCT FROM 200 AS failed
        FROM @requests JOIN bar_responses USING (request_id)
        WHERE sent_at >= '2025-08-01' GROUP BY ALL""",
    learning.predict_course_sales: f"""
        SELECT id, actual FROM ({COURSE_EXAMPLES_SQL}) WHERE incubate_time >= '2024-07'""",
    learning.cluster_symbols: """
        SELECT stock_id, stddev_samp(r) AS volatility, avg(ln(trading_money)) AS log_money,
               avg(ln(close_price)) AS log_close
        FROM @returns WHERE trading_money > 0 GROUP BY ALL HAVING count(*) >= 30""",
}


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.1")


def run_and_validate(spark, query, data_dir):
    result = query(spark, data_dir).toArrow()
    expected = (
        connect(data_dir)
        .sql(expand_sql_macros(DETERMINISTIC_COLUMNS_SQL[query]))
        .to_arrow_table()
    )
    assert_same_table(result.select(result.column_names[:-1]), expected)
    assert np.isfinite(result.columns[-1].to_numpy()).all()
    return result.to_pandas()


def rmse(predicted, actual):
    return np.sqrt(np.mean(np.square(predicted - actual)))


@pytest.mark.parametrize("query", DETERMINISTIC_COLUMNS_SQL)
def test_models_handle_edge_case_and_empty_inputs(spark, odd_dir, empty_dir, query):
    assert len(run_and_validate(spark, query, odd_dir)) > 0
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "query", [learning.market_factor, analytics.comoving_symbol_pairs]
)
def test_vector_queries_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_volume_forecast_outperforms_previous_volume_baseline(spark, sample):
    result = run_and_validate(spark, learning.forecast_volume, sample)
    assert rmse(result.predicted, result.actual) <= 0.92 * rmse(
        result.baseline, result.actual
    )


def test_saved_volume_model_has_no_lookahead_leakage(spark, odd_dir, tmp_path):
    history_df = read_input(spark, odd_dir, "bar_history")
    cutoff = day("2025-05-15")
    volume.train(
        volume.examples(history_df).where(col("trade_date") < cutoff),
        tmp_path / "model",
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    scale = when(col("trade_date") >= cutoff, 1000).otherwise(1)
    forecasts = [
        values(
            volume.forecast(model, volume.examples(bars_df)).where(
                col("trade_date") == cutoff
            ),
            "predicted",
        )
        for bars_df in (
            history_df,
            history_df.withColumn("trading_volume", col("trading_volume") * scale),
        )
    ]
    assert forecasts[0] == forecasts[1] != []


def test_failure_model_meets_auc_threshold(spark, sample):
    result = run_and_validate(spark, learning.predict_fetch_failure, sample)
    num_failed = result.failed.sum()
    num_succeeded = (~result.failed).sum()
    u_statistic = (
        result.probability.rank()[result.failed].sum()
        - num_failed * (num_failed + 1) / 2
    )
    assert result.probability.between(0, 1).all()
    assert u_statistic / (num_failed * num_succeeded) >= 0.65


@pytest.mark.parametrize("failed", [False, True])
def test_saved_single_class_failure_model_scores_unseen_requests(
    spark, tmp_path, failed
):
    train_df = table(spark, REQUEST_SCHEMA, make_request(1, "0050", "twse")).withColumn(
        "failed", lit(failed)
    )
    failures.train(train_df, tmp_path / "model")
    unseen_df = table(
        spark, REQUEST_SCHEMA, (2, NOON, "new", "Other", None, None, None, None)
    )
    scored_df = failures.score(PipelineModel.load(str(tmp_path / "model")), unseen_df)
    assert values(scored_df, "probability") == [float(failed)]


def test_sales_model_outperforms_training_mean_baseline(spark, sample):
    result = run_and_validate(spark, learning.predict_course_sales, sample)
    train_mean_sql = f"SELECT avg(actual) FROM ({COURSE_EXAMPLES_SQL}) WHERE incubate_time < '2024-07'"
    ((train_mean,),) = connect(sample).sql(expand_sql_macros(train_mean_sql)).fetchall()
    assert rmse(result.predicted, result.actual) <= 0.75 * rmse(
        train_mean, result.actual
    )


def test_sales_and_peer_models_train_on_single_row(spark, odd_dir, tmp_path):
    courses_df = sales.examples(read_input(spark, odd_dir, "catalog_pages"))
    train_df = spark.createDataFrame(courses_df.toArrow()[:1])
    estimates = values(
        sales.estimate(sales.train(train_df, tmp_path / "sales"), courses_df),
        "predicted",
    )
    assert estimates == pytest.approx(values(train_df, "actual") * len(estimates))

    features_df = table(
        spark, "volatility double, log_money double, log_close double", (0.1, 2.0, 3.0)
    )
    peers.train(features_df, tmp_path / "peers")
    loaded_model = PipelineModel.load(str(tmp_path / "peers"))
    assert values(peers.assign(loaded_model, features_df), "cluster") == [0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_groups_have_low_within_cluster_variance(spark, data_root, scale):
    result = run_and_validate(spark, learning.cluster_symbols, str(data_root / scale))
    features = result[["volatility", "log_money", "log_close"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    assigned_sq_dist = np.square(
        scaled - scaled.groupby(result.cluster).transform("mean")
    ).sum(axis=1)
    centroids = scaled.groupby(result.cluster).mean().to_numpy()
    nearest_sq_dist = (
        np.square(scaled.to_numpy()[:, None] - centroids).sum(axis=2).min(axis=1)
    )
    assert set(result.cluster) == set(range(8))
    assert assigned_sq_dist.sum() <= 0.36 * np.square(scaled.to_numpy()).sum()
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95


def test_injected_anomalies_rank_first_and_stock_split_is_not_flagged(spark, tmp_path):
    rng = np.random.default_rng(5)
    bars = []
    for row_id, date in enumerate(np.busday_offset("2025-01-01", range(100)).tolist()):
        price = (400 if row_id < 50 else 100) * rng.uniform(0.98, 1.02)
        close = price * rng.uniform(0.98, 1.02)
        shares = int(rng.uniform(1e5, 9e5))
        prices = [price, max(price, close), min(price, close), close, 0.1]
        bars.append(
            [
                row_id,
                NOON,
                date,
                "0050",
                shares,
                int(shares * close),
                *prices,
                shares // 1000,
            ]
        )
    # Inject four synthetic load errors, plus one valid day with no trades.
    bars[10][9] *= 10
    bars[20][4] //= 1000
    bars[30][7:9] = bars[30][8], bars[30][7]
    bars[40][5] = None
    bars[60][4:] = [0] * 8
    ranked = learning.score_suspect_bars(
        spark, write_tables(tmp_path, bar_history=bars)
    ).collect()
    assert {row.row_id: row.reason for row in ranked[:4]} == {
        10: "close_to_open",
        20: "average_to_open",
        30: "high_below_low",
        40: "missing_value",
    }
    assert [row.is_suspect for row in ranked] == [True] * 4 + [False] * 96
