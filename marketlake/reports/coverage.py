"""Reports on watchlist coverage, mistyped symbols and load delays."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    max_by,
    translate,
    trim,
)

from marketlake.functions.columns import matching_labels
from marketlake.operators.history import drop_null_keys
from marketlake.operators.markets import MARKETS

_ASCII_ALPHANUMERIC = string.digits + string.ascii_letters
_FULL_WIDTH_ALPHANUMERIC = "".join(
    chr(ord(char) + ord("０") - ord("0")) for char in _ASCII_ALPHANUMERIC
)
# Translation table that normalizes lowercase and full-width characters to uppercase ASCII.
_TRANSLATE_FROM = (
    _ASCII_ALPHANUMERIC + _FULL_WIDTH_ALPHANUMERIC + "\N{IDEOGRAPHIC SPACE}"
)
_TRANSLATE_TO = _ASCII_ALPHANUMERIC.upper() * 2 + " "


def audit_watchlist(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Audit the manually maintained watchlist, returning one row per symbol and ``problem``.

    A symbol whose latest market label is not in ``MARKETS`` is never processed by the consumers
    for those markets.
    """
    watchlist_stats = watchlist.groupBy("stock_id").agg(
        count("*").alias("entries"),
        (F.min("market") != F.max("market")).alias("labels_differ"),
        max_by("market", "entry_id").alias("market"),
    )
    joined = watchlist_stats.join(
        _count_rows_by_symbol(history), "stock_id", "full"
    ).fillna(0)
    entries = col("entries")
    problems = {
        "unwatched": entries == 0,
        "never_stored": col("stored_rows") == 0,
        "entered_again": entries > 1,
        "conflicting_markets": col("labels_differ"),
        "no_market": (entries > 0) & isnull("market"),
        "unknown_market": ~col("market").isin(*MARKETS),
    }
    problem = explode(matching_labels(problems)).alias("problem")
    return joined.select("stock_id", problem, "entries", "stored_rows")


def find_mistyped_symbols(history: DataFrame) -> DataFrame:
    """Find stored symbols that are lowercase, full-width or padded forms of another stored symbol.

    Symbols are matched exactly everywhere, so these rows are missing from the ``intended`` symbol.
    """
    symbol_counts = _count_rows_by_symbol(history)
    normalized = trim(translate("stock_id", _TRANSLATE_FROM, _TRANSLATE_TO)).alias(
        "intended"
    )
    candidates = symbol_counts.select("*", normalized).filter(
        col("intended") != col("stock_id")
    )
    matched = candidates.join(
        symbol_counts.toDF("intended", "intended_rows"), "intended"
    )
    return matched.select("stock_id", "intended", "stored_rows", "intended_rows")


def compute_load_delays(history: DataFrame) -> DataFrame:
    """Count bars loaded by the next day and compute mean and maximum load delay per trading day."""
    first_loads = drop_null_keys(history).groupBy("stock_id", "trade_date")
    first_loads = first_loads.agg(F.min("loaded_at").cast("date").alias("first_loaded"))
    delay = datediff("first_loaded", "trade_date")
    return first_loads.groupBy("trade_date").agg(
        count("*").alias("bars"),
        count_if(delay <= 1).alias("by_next_day"),
        avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("longest_delay_days"),
    )


def _count_rows_by_symbol(history: DataFrame) -> DataFrame:
    rows_with_symbol = history.filter(isnotnull("stock_id"))
    return rows_with_symbol.groupBy("stock_id").agg(count("*").alias("stored_rows"))
