"""Recursive indicators: each value depends on the previous one, so window frames can't be used."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from marketlake.operators.history import get_priced_bars
from marketlake.schemas import DATE, DOUBLE, STRING, build_schema

_EMA_SPANS = (12, 26)
_RSI_PERIOD = 14
_INDICATOR_SCHEMA = build_schema(
    stock_id=STRING, trade_date=DATE, ema_12=DOUBLE, ema_26=DOUBLE, rsi_14=DOUBLE
)


def compute_recursive_indicators(history_df: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages and Wilder's RSI for each bar.

    Each symbol's closes are collected into one array, bounded by the number of trading days.
    NumPy then iterates over time steps, vectorized across all symbols in a batch.
    """
    sorted_bars = sort_array(collect_list(struct("trade_date", "close_price")))
    series_df = (
        get_priced_bars(history_df).groupBy("stock_id").agg(sorted_bars.alias("bars"))
    )
    return series_df.mapInArrow(_compute_indicator_batches, _INDICATOR_SCHEMA)


def _compute_indicator_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["bars"].value_lengths().to_numpy()
        symbol_indices = np.repeat(np.arange(len(lengths)), lengths)
        dates, closes = batch["bars"].flatten().flatten()
        closes = closes.to_numpy()
        offsets = np.cumsum(lengths) - lengths
        # Entry n holds the flat-array index of the n-th bar of every symbol that has one.
        step_indices = [offsets[lengths > n] + n for n in range(lengths.max(initial=0))]
        emas = [
            _compute_ema(closes, step_indices, 2 / (span + 1), seeded_by=1)
            for span in _EMA_SPANS
        ]
        rsi = pa.array(_compute_rsi(closes, step_indices), from_pandas=True)
        yield pa.record_batch(
            [batch["stock_id"].take(symbol_indices), dates, *emas, rsi],
            _INDICATOR_SCHEMA.names,
        )


def _compute_rsi(closes: np.ndarray, step_indices: list[np.ndarray]) -> np.ndarray:
    deltas = np.diff(closes, prepend=np.nan)
    avg_gains, avg_losses = (
        _compute_ema(
            np.maximum(signed_deltas, 0),
            step_indices[1:],
            1 / _RSI_PERIOD,
            seeded_by=_RSI_PERIOD,
        )
        for signed_deltas in (deltas, -deltas)
    )
    with np.errstate(invalid="ignore"):
        return 100 * avg_gains / (avg_gains + avg_losses)


def _compute_ema(
    values: np.ndarray, step_indices: list[np.ndarray], alpha: float, seeded_by: int
) -> np.ndarray:
    """Compute each symbol's EMA, seeded with the mean of its first ``seeded_by`` values.

    The result is NaN until the seed period is complete.
    """
    ema = np.full(len(values), np.nan)
    for indices in step_indices[seeded_by - 1 : seeded_by]:
        ema[indices] = (
            sum(values[indices - lag] for lag in range(seeded_by)) / seeded_by
        )
    for indices in step_indices[seeded_by:]:
        ema[indices] = ema[indices - 1] + alpha * (values[indices] - ema[indices - 1])
    return ema
