"""Reports on margin purchases and short sales. Amounts are in lots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lag, lit, struct, when

from marketlake.operators.csv_lines import get_latest_margin_rows
from marketlake.operators.history import symbol_date_window, get_priced_bars
from marketlake.operators.joins import join_as_of
from marketlake.schemas import BAR_KEY

SHARES_PER_LOT = 1_000
_BALANCE_COLUMNS = ("margin_balance", "short_balance")
_FLOW_COLUMNS = (
    "margin_buy",
    "margin_sell",
    "margin_repaid",
    "short_sell",
    "short_cover",
)


def compute_balance_values(lines_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Value each day's margin balance at the latest known close and compute the short ratio."""
    closes_df = get_priced_bars(history_df).select(
        *BAR_KEY, col("trade_date").alias("price_date"), "close_price"
    )
    priced_df = join_as_of(
        get_latest_margin_rows(lines_df, _BALANCE_COLUMNS),
        closes_df,
        "stock_id",
        "trade_date",
    )
    balance = col("margin_balance").cast("double")
    return priced_df.withColumns(
        {
            "margin_value": balance * SHARES_PER_LOT * col("close_price"),
            "short_ratio": when(balance > 0, col("short_balance") / balance),
        }
    )


def find_balance_breaks(lines_df: DataFrame) -> DataFrame:
    """Find days where the reported balance differs from the previous balance plus net flows."""

    def previous(column: str) -> Column:
        return lag(column).over(symbol_date_window())

    def build_balance_check(side: str, net_flow: Column) -> Column:
        balance_column = f"{side}_balance"
        return struct(
            lit(side).alias("side"),
            previous("trade_date").alias("previous_date"),
            (previous(balance_column) + net_flow).alias("expected"),
            col(balance_column).alias("reported"),
        )

    checks = array(
        build_balance_check(
            "margin", col("margin_buy") - col("margin_sell") - col("margin_repaid")
        ),
        build_balance_check("short", col("short_sell") - col("short_cover")),
    )
    daily_df = get_latest_margin_rows(
        lines_df, [*_BALANCE_COLUMNS, *_FLOW_COLUMNS]
    ).withColumn("checks", checks)
    return daily_df.select(*BAR_KEY, inline("checks")).filter(
        col("expected") != col("reported")
    )
