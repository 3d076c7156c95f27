"""Per-symbol anomaly detection for stored bars.

The features are ratios that are largely independent of price level, so a misplaced decimal point
is flagged but trends and stock splits are not. Each symbol's baseline is its median and
interquartile range, which are robust to the incorrectly loaded bars themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    dayofweek,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from marketlake.functions.columns import all_not_null, all_of, evaluate_once
from marketlake.plans.requests import DAILY_BARS, build_requests
from marketlake.schemas import (
    BAR_COUNT_COLUMNS,
    BAR_KEY,
    BAR_PRICE_COLUMNS,
    BAR_VALUE_COLUMNS,
)

# Scores are robust z-scores. Bars at or above this threshold should be refetched.
SUSPECT_THRESHOLD = 8.0
_INVALID_BAR_SCORE = 1_000.0
_MIN_BARS = 20
_STANDARD_NORMAL_IQR = 1.349
_SUNDAY = 1
# Each feature's SQL expression and minimum standard deviation. The minimum keeps small ticks in
# low-volatility symbols from being flagged.
_FEATURES = {
    "close_to_open": ("ln(try_divide(close_price, open_price))", 0.015),
    "high_to_low": ("ln(try_divide(max_price, min_price))", 0.015),
    "average_to_open": (
        "ln(try_divide(trading_money, trading_volume * open_price))",
        0.015,
    ),
    "value_per_trade": ("ln(try_divide(trading_money, trading_turnover))", 0.4),
}


def compute_feature_quartiles(bars: DataFrame) -> DataFrame:
    """Compute each symbol's bar count (``bars``) and feature quartiles from current bars."""

    def get_quartiles(sorted_values: Column) -> Column:
        indices = [
            (size(sorted_values) * quantile).cast("int")
            for quantile in (0.25, 0.5, 0.75)
        ]
        return array(*(get(sorted_values, index) for index in indices))

    quartile_columns = [
        evaluate_once(sort_array(collect_list(expr(formula))), get_quartiles).alias(
            name
        )
        for name, (formula, _) in _FEATURES.items()
    ]
    return bars.groupBy("stock_id").agg(count("*").alias("bars"), *quartile_columns)


def score(bars: DataFrame, feature_quartiles: DataFrame) -> DataFrame:
    """Return each bar's anomaly ``score``, highest-scoring ``reason`` and ``is_suspect`` flag.

    Invalid values get the top score. A symbol with too few bars for a baseline is often a typo,
    so it scores just below the suspect threshold.
    """
    amounts = [col(column) for column in (*BAR_PRICE_COLUMNS, *BAR_COUNT_COLUMNS)]
    is_untraded = all_of(amount == 0 for amount in amounts)
    has_enough_bars = coalesce("bars", lit(0)) >= _MIN_BARS
    violations = {
        "missing_value": ~all_not_null(BAR_VALUE_COLUMNS),
        "not_positive": (least(*amounts) <= 0) & ~is_untraded,
        "high_below_low": col("max_price") < col("min_price"),
        "sunday": dayofweek("trade_date") == _SUNDAY,
    }
    scores = {
        name: when(condition, _INVALID_BAR_SCORE)
        for name, condition in violations.items()
    }
    scores |= {name: when(has_enough_bars, _robust_z_score(name)) for name in _FEATURES}
    scores["rare_symbol"] = when(~has_enough_bars, SUSPECT_THRESHOLD - 1)
    top_anomaly = greatest(
        *(
            struct(value.alias("score"), lit(name).alias("reason"))
            for name, value in scores.items()
        )
    )
    return (
        bars.join(feature_quartiles, "stock_id", "left")
        .withColumn("worst", top_anomaly)
        .select(
            *BAR_KEY,
            "row_id",
            coalesce("worst.score", lit(0.0)).alias("score"),
            when(isnotnull("worst.score"), col("worst.reason")).alias("reason"),
        )
        .withColumn("is_suspect", col("score") >= SUSPECT_THRESHOLD)
    )


def build_refetch_requests(scores: DataFrame) -> DataFrame:
    """Build one refetch request for each suspect bar."""
    request_params = scores.filter("is_suspect").select(
        col("stock_id").alias("data_id"),
        lit(None).cast("string").alias("market"),
        lit(DAILY_BARS).alias("dataset"),
        col("trade_date").alias("start_date"),
        col("trade_date").alias("end_date"),
    )
    return build_requests(request_params)


def _robust_z_score(feature: str) -> Column:
    formula, min_stddev = _FEATURES[feature]
    q1, median, q3 = (col(feature)[index] for index in range(3))
    robust_stddev = greatest((q3 - q1) / _STANDARD_NORMAL_IQR, lit(min_stddev))
    return F.abs(expr(formula) - median) / robust_stddev
