"""Cluster symbols into peer groups by volatility, liquidity and price level."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, log, stddev_samp

from marketlake.models.fitting import fit_and_save
from marketlake.operators.history import get_bars_with_return
from marketlake.storage import Location

_FEATURES = ("volatility", "log_money", "log_close")


def build_profiles(history: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute features for each symbol with at least ``min_days`` trading days."""
    return (
        get_bars_with_return(history)
        .filter(col("trading_money") > 0)
        .groupBy("stock_id")
        .agg(
            count("*").alias("days"),
            stddev_samp("daily_return").alias("volatility"),
            avg(log("trading_money")).alias("log_money"),
            avg(log("close_price")).alias("log_close"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def train(
    symbols: DataFrame, location: Location, groups: int = 8, seed: int = 0
) -> PipelineModel:
    """Fit k-means on the standardised features, and save the scaler and cluster centroids."""
    stages = [
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=groups, predictionCol="cluster", seed=seed, maxIter=100, tol=0.005),
    ]
    feature_vectors = _with_features(symbols).select("unscaled")
    return fit_and_save(
        stages, feature_vectors, "0 AS cluster", location, fewest_rows=2
    )


def assign(model: PipelineModel, symbols: DataFrame) -> DataFrame:
    """Add each symbol's ``cluster``."""
    return model.transform(_with_features(symbols)).select(*symbols.columns, "cluster")


def _with_features(symbols: DataFrame) -> DataFrame:
    return symbols.withColumn("unscaled", array_to_vector(array(*_FEATURES)))
