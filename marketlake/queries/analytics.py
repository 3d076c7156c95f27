"""Market and per-symbol analytics computed from the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries.run import QueryRun
from marketlake.reports import margin, market, smoothing, symbols
from marketlake.sources.inputs import read_input


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize advancers, decliners and trading totals per market and day."""
    run = QueryRun(spark, data_dir)
    return market.summarize_markets_by_day(
        run.input("bar_history"), run.input("watchlist")
    )


def top_traded_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten symbols by traded value."""
    return market.rank_most_traded(read_input(spark, data_dir, "bar_history"))


def approx_daily_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of traded value across symbols."""
    return market.estimate_value_quantiles(read_input(spark, data_dir, "bar_history"))


def margin_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily margin balance, valued at the latest known close."""
    run = QueryRun(spark, data_dir)
    return margin.compute_balance_values(
        run.input("margin_csv_lines"), run.input("bar_history")
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return symbols.resample_weekly_and_monthly(
        read_input(spark, data_dir, "bar_history")
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return, moving averages and rolling high."""
    return symbols.compute_rolling_statistics(
        read_input(spark, data_dir, "bar_history")
    )


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's exponential moving averages and relative strength."""
    return smoothing.compute_recursive_indicators(
        read_input(spark, data_dir, "bar_history")
    )


def split_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closing prices for stock splits."""
    return symbols.adjust_closes_for_splits(read_input(spark, data_dir, "bar_history"))


def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's compounded growth, maximum drawdown and volatility."""
    return symbols.compute_performance(read_input(spark, data_dir, "bar_history"))


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the overall market."""
    return symbols.compute_betas(read_input(spark, data_dir, "bar_history"))


def comoving_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols with nearly identical daily returns."""
    return symbols.find_comoving_pairs(read_input(spark, data_dir, "bar_history"))
