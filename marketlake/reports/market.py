"""Daily market-wide reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, row_number

from marketlake.operators.history import current_bars
from marketlake.operators.markets import with_market
from marketlake.schemas import BAR_COUNT_COLUMNS

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def summarize_markets_by_day(
    history_df: DataFrame, watchlist_df: DataFrame
) -> DataFrame:
    """Count rising, falling and flat symbols and sum trading activity per market and day."""
    spread = col("spread")
    return (
        with_market(current_bars(history_df), watchlist_df)
        .groupBy("market", "trade_date")
        .agg(
            count("*").alias("symbols"),
            count_if(spread > 0).alias("rising"),
            count_if(spread < 0).alias("falling"),
            count_if(spread == 0).alias("flat"),
            *(F.sum(column).alias(column) for column in BAR_COUNT_COLUMNS),
        )
    )


def rank_most_traded(history_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top symbols by traded value, with their share of the daily total.

    Totals are aggregated separately so that each task only shuffles its local top N per day.
    """
    traded_df = _get_traded_values(history_df)
    traded_value = col("trading_money")
    rank_window = Window.partitionBy("trade_date").orderBy(
        traded_value.desc(), "stock_id"
    )
    top_df = traded_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals_df = traded_df.groupBy("trade_date").agg(
        F.sum(traded_value.cast("double")).alias("total")
    )
    return top_df.join(totals_df, "trade_date").select(
        "trade_date",
        "place",
        "stock_id",
        traded_value,
        (traded_value / col("total")).alias("day_share"),
    )


def estimate_value_quantiles(history_df: DataFrame) -> DataFrame:
    """Estimate daily quantiles of traded value across symbols using mergeable sketches."""
    quantiles = percentile_approx("trading_money", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    quantile_columns = ["p10_money", "p50_money", "p90_money"]
    return (
        _get_traded_values(history_df)
        .groupBy("trade_date")
        .agg(
            count("*").alias("symbols"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(quantile_columns)
            ),
        )
    )


def _get_traded_values(history_df: DataFrame) -> DataFrame:
    bars_df = current_bars(history_df).select("trade_date", "stock_id", "trading_money")
    return bars_df.filter(col("trading_money") > 0)
