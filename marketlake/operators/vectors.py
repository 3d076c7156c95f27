"""Per-symbol vectors of daily returns, aligned by date."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    pandas_udf,
    posexplode,
    size,
    struct,
    unix_date,
)

from marketlake.operators.history import get_bars_with_return
from marketlake.storage import materialize


class Vectors(NamedTuple):
    """A DataFrame of ``count`` rows, each with a ``vector`` of dimension ``width``."""

    rows: DataFrame
    count: int
    width: int


def build_return_vectors(history_df: DataFrame, min_days: int) -> Vectors:
    """Build a vector for each symbol with at least ``min_days`` returns, counted in ``days``.

    Vectors have one element per date on which any included symbol has a return, with missing
    returns filled with 0. Their dimension is therefore bounded by the date range.
    """
    entries = collect_list(struct(unix_date("trade_date").alias("day"), "daily_return"))
    series_df = (
        get_bars_with_return(history_df)
        .groupBy("stock_id")
        .agg(entries.alias("entries"))
    )
    series_df = series_df.withColumn("days", size("entries")).where(
        col("days") >= min_days
    )
    series_df = materialize(series_df, "returns")
    days_df = series_df.select(posexplode("entries.day").alias("place", "day"))
    # Count each symbol only at its first entry, so one job yields the dates and the symbol count.
    symbol_count = count_if(col("place") == 0).alias("symbols")
    daily_counts = days_df.groupBy("day").agg(symbol_count).collect()
    all_days = np.sort([row["day"] for row in daily_counts])

    @pandas_udf("array<double>")
    def to_dense_vectors(days: pd.Series, returns: pd.Series) -> pd.Series:
        matrix = np.zeros((len(days), len(all_days)))
        for vector, symbol_days, symbol_returns in zip(matrix, days, returns):
            vector[np.searchsorted(all_days, symbol_days)] = symbol_returns
        return pd.Series(list(matrix))

    vector = to_dense_vectors("entries.day", "entries.daily_return").alias("vector")
    total_symbols = sum(row["symbols"] for row in daily_counts)
    return Vectors(
        series_df.select("stock_id", "days", vector), total_symbols, len(all_days)
    )
