"""Market labels used to route requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from marketlake.operators.joins import lookup
from marketlake.operators.keyed import get_latest_by_key

DEFAULT_MARKET = "default"
# Exchange-listed and over-the-counter stocks.
MARKETS = ("twse", "tpex")


def market_label() -> Column:
    """Return the ``market`` column with nulls replaced by the default market."""
    return coalesce("market", lit(DEFAULT_MARKET)).alias("market")


def get_watched_symbols(watchlist_df: DataFrame) -> DataFrame:
    """Return one row per watchlist ``stock_id``, with the ``market`` of its latest entry."""
    return get_latest_by_key(watchlist_df, ["stock_id"], ["entry_id"]).select(
        "stock_id", market_label()
    )


def with_market(df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Add ``market`` by ``stock_id``. Symbols not on the watchlist get the default market."""
    joined_df = lookup(df, get_watched_symbols(watchlist_df), ["stock_id"])
    return joined_df.select(*df.columns, market_label())
