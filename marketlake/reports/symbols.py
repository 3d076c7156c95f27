"""Per-symbol time series reports, built from the current bars (at most one per symbol and day)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from marketlake.functions.columns import all_of
from marketlake.operators.history import (
    get_bars_with_return,
    symbol_date_window,
    current_bars,
    daily_return,
    get_priced_bars,
)
from marketlake.operators.similarity import find_similar_pairs
from marketlake.operators.vectors import build_return_vectors
from marketlake.schemas import BAR_COUNT_COLUMNS, BAR_KEY, BAR_PRICE_COLUMNS

# An overnight price basis ratio outside this range is treated as a split or reverse split.
_NORMAL_BASIS_RATIO_RANGE = (0.6, 1.7)


def resample_weekly_and_monthly(history_df: DataFrame) -> DataFrame:
    """Aggregate the days on which a symbol traded into weekly (Monday start) and monthly bars."""
    periods = [
        struct(
            lit(period).alias("period"),
            trunc("trade_date", period).alias("period_start"),
        )
        for period in ("week", "month")
    ]
    return (
        current_bars(history_df)
        .filter(all_of(col(column) > 0 for column in BAR_PRICE_COLUMNS))
        .select("*", inline(array(*periods)))
        .groupBy("stock_id", "period", "period_start")
        .agg(
            count("*").cast("int").alias("days"),
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            *(F.sum(column).alias(column) for column in BAR_COUNT_COLUMNS),
        )
    )


def compute_rolling_statistics(history_df: DataFrame) -> DataFrame:
    """Compute each bar's return, moving averages and rolling high. Partial windows yield null."""
    window = symbol_date_window()

    def apply_rolling(size: int, aggregate: Column) -> Column:
        is_full_window = row_number().over(window) >= size
        return when(is_full_window, aggregate.over(window.rowsBetween(1 - size, 0)))

    return get_priced_bars(history_df).select(
        *BAR_KEY,
        "close_price",
        daily_return().alias("daily_return"),
        *(
            apply_rolling(size, avg("close_price")).alias(f"mean_{size}")
            for size in (5, 20, 60)
        ),
        apply_rolling(60, F.max("close_price")).alias("high_60"),
    )


def adjust_closes_for_splits(history_df: DataFrame) -> DataFrame:
    """Back-adjust closes to each symbol's latest price basis so they are comparable across splits.

    The reported change is relative to the new basis, so close minus change recovers that basis.
    """
    close = col("close_price")
    ratio = col("ratio")
    date_desc_window = Window.partitionBy("stock_id").orderBy(desc("trade_date"))
    later_bars_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_split = ((ratio > 0) & ~ratio.between(*_NORMAL_BASIS_RATIO_RANGE)).eqNullSafe(
        True
    )
    factor = coalesce(product(when(is_split, ratio)).over(later_bars_window), lit(1.0))
    return (
        get_priced_bars(history_df)
        .withColumn(
            "ratio", (close - col("spread")) / lead(close).over(date_desc_window)
        )
        .select(*BAR_KEY, close, is_split.alias("is_split"), factor.alias("factor"))
        .withColumn("adjusted_close", close * col("factor"))
    )


def compute_performance(history_df: DataFrame) -> DataFrame:
    """Compute each symbol's compounded ``growth``, max drawdown (trough / peak) and volatility."""
    cumulative_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        get_bars_with_return(history_df)
        .withColumn("level", product(1 + col("daily_return")).over(cumulative_window))
        .withColumn("peak", greatest(F.max("level").over(cumulative_window), lit(1.0)))
        .groupBy("stock_id")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            max_by("level", "trade_date").alias("growth"),
            F.min(col("level") / col("peak")).alias("worst_ratio"),
            stddev_samp("daily_return").alias("volatility"),
        )
    )


def compute_betas(history_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return."""
    symbol_return = col("daily_return")
    market_return = col("market_return")
    returns_df = get_bars_with_return(history_df).select(*BAR_KEY, symbol_return)
    # Safe to broadcast: one row per trading day, regardless of the number of symbols.
    market_returns_df = returns_df.groupBy("trade_date").agg(
        avg(symbol_return).alias("market_return")
    )
    market_varies = F.min(market_return) < F.max(market_return)
    symbol_varies = F.min(symbol_return) < F.max(symbol_return)
    covariance = covar_pop(symbol_return, market_return)
    beta = when(
        symbol_varies, try_divide(covariance, var_pop(market_return))
    ).otherwise(0.0)
    correlation = try_divide(
        covariance, stddev_pop(symbol_return) * stddev_pop(market_return)
    )
    return (
        returns_df.join(broadcast(market_returns_df), "trade_date")
        .groupBy("stock_id")
        .agg(
            count("*").cast("int").alias("days"),
            when(market_varies, beta).alias("beta"),
            when(market_varies & symbol_varies, correlation).alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )


def find_comoving_pairs(
    history_df: DataFrame, threshold: float = 0.85, min_days: int = 60
) -> DataFrame:
    """Find symbol pairs with highly similar returns, such as funds that track the same index."""
    pairs_df = find_similar_pairs(
        build_return_vectors(history_df, min_days), "stock_id", threshold
    )
    return pairs_df.toDF("stock_a", "stock_b", "similarity")
