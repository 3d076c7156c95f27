"""Queries over the append-only price table, which may hold many rows per symbol and date."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, try_divide, when

from marketlake.functions.columns import all_not_null
from marketlake.operators.keyed import get_latest_by_key
from marketlake.schemas import BAR_COLUMNS, BAR_KEY


def drop_null_keys(history_df: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or trade date."""
    return history_df.filter(all_not_null(BAR_KEY))


def current_bars(history_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest bar per symbol and date, with its ``row_id`` and any ``extra_aggs``.

    The result has at most one row per symbol and calendar day, regardless of reloads. This
    bound keeps downstream per-symbol windows and arrays at a safe size.
    """
    return get_latest_by_key(
        drop_null_keys(history_df).select("row_id", *BAR_COLUMNS),
        BAR_KEY,
        ["row_id"],
        **extra_aggs
    )


def get_priced_bars(history_df: DataFrame) -> DataFrame:
    """Return the current bars with a positive close. A close of 0 means a day without trades."""
    return current_bars(history_df).filter(col("close_price") > 0)


def daily_return() -> Column:
    """Compute ``spread`` over the reference price; null unless that price and the close are positive.

    The data provider reports ``spread`` against the adjusted price after a split or dividend,
    so this return doesn't jump on those days as a close-to-close return would.
    """
    close = col("close_price")
    spread = col("spread")
    return when((close > 0) & (close - spread > 0), try_divide(spread, close - spread))


def get_bars_with_return(history_df: DataFrame) -> DataFrame:
    """Add ``daily_return`` to the current bars and drop the rows where it is null."""
    bars_df = current_bars(history_df).withColumn("daily_return", daily_return())
    return bars_df.filter(isnotnull("daily_return"))


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("stock_id").orderBy("trade_date")
