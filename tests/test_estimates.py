"""Tests that approximate query results are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from marketlake.models import factor
from marketlake.queries import analytics, checks, learning
from marketlake.queries.expected import expand_sql_macros
from marketlake.sources.inputs import read_input
from tests.compare import connect
from tests.helpers import rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def run_exact_query(data_dir, sql):
    return connect(data_dir).sql(expand_sql_macros(sql))


def assert_quantiles(estimates, probabilities, sorted_values, relative_error):
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def build_returns_matrix(data_dir, min_days):
    returns = run_exact_query(
        data_dir,
        f"FROM @returns QUALIFY count(*) OVER (PARTITION BY stock_id) >= {min_days}",
    )
    return returns.df().pivot(index="stock_id", columns="trade_date", values="r")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT stock_id),
                  count(DISTINCT (stock_id, trade_date))
           FROM (SELECT *, strftime(trade_date, '%Y-%m') AS month FROM bar_history)
           WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
           GROUP BY ROLLUP (month) ORDER BY 1""",
    )
    actual = rows(checks.approx_history_profile(spark, data_dir))
    for approx_row, exact_row in zip(actual, expected.fetchall(), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_latency_quantiles(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT coalesce(market, 'default'),
                  CASE WHEN http_status = 200 THEN 'succeeded'
                       WHEN http_status IS NULL THEN 'no_reply' ELSE 'failed' END,
                  list(elapsed_ms ORDER BY elapsed_ms)
           FROM bar_responses LEFT JOIN @requests USING (request_id)
           WHERE elapsed_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    actual = rows(checks.approx_fetch_latency(spark, data_dir))
    for row, (*group_key, sorted_values) in zip(
        actual, expected.fetchall(), strict=True
    ):
        assert row[:4] == (*group_key, len(sorted_values), sorted_values[-1])
        assert_quantiles(list(row[4:]), [0.5, 0.95, 0.99], sorted_values, 0.001)


def test_daily_value_quantiles(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT trade_date, list(trading_money ORDER BY trading_money) FROM @current_bars
           WHERE trading_money > 0 GROUP BY ALL ORDER BY 1""",
    )
    actual = rows(analytics.approx_daily_value_quantiles(spark, data_dir))
    for row, (date, sorted_values) in zip(actual, expected.fetchall(), strict=True):
        assert row[:2] == (date, len(sorted_values))
        assert_quantiles(list(row[2:]), [0.1, 0.5, 0.9], sorted_values, 0.01)


def test_comoving_pairs_approximate_brute_force_cosine_similarity(spark, data_dir):
    matrix = build_returns_matrix(data_dir, 60).fillna(0)
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0).dropna()
    cosines = (unit_vectors @ unit_vectors.T).rename_axis(columns="other").stack()
    expected = {
        pair: cosine
        for pair, cosine in cosines[cosines >= 0.85].items()
        if pair[0] < pair[1]
    }
    actual = rows(analytics.comoving_symbol_pairs(spark, data_dir))
    assert all(
        similarity == pytest.approx(expected[a, b]) for a, b, similarity in actual
    )
    assert len(actual) == len({row[:2] for row in actual}) >= 0.9 * len(expected)


def assert_first_singular_vector(actual, data_dir):
    returns = build_returns_matrix(data_dir, 30)
    matrix = returns.fillna(0).to_numpy()
    loadings = matrix @ np.linalg.svd(matrix).Vh[0]
    loadings *= np.sign(loadings.sum())
    squared_norms = np.square(matrix).sum(axis=1)
    explained_ratios = [
        loading**2 / squared_norm if squared_norm else None
        for loading, squared_norm in zip(loadings, squared_norms)
    ]
    assert [row[:2] for row in actual] == list(returns.count(axis=1).items())
    assert [row[2] for row in actual] == pytest.approx(list(loadings), abs=1e-9)
    assert [row[3] for row in actual] == pytest.approx(explained_ratios, abs=1e-9)


def test_market_factor_matches_first_singular_vector(spark, data_dir):
    assert_first_singular_vector(
        rows(learning.market_factor(spark, data_dir)), data_dir
    )


def test_long_history_fallback_matches_first_singular_vector(spark, odd_dir):
    exposures_df = factor.compute_exposures(
        read_input(spark, odd_dir, "bar_history"), widest_gram=10
    )
    assert_first_singular_vector(rows(exposures_df), odd_dir)
