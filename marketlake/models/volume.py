"""Forecast a symbol's next log trading volume from its prior bars."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, lag, log, row_number

from marketlake.models.fitting import fit_and_save
from marketlake.operators.history import symbol_date_window, current_bars
from marketlake.schemas import BAR_KEY
from marketlake.storage import Location

_MIN_PRIOR_BARS = 5


def examples(history: DataFrame) -> DataFrame:
    """Return each traded bar's ``actual`` log volume, lagged ``baseline`` and features.

    The baseline is the previous log volume. Features are lags and moving averages relative to it,
    so one model fits symbols of any size. They use only earlier days to avoid look-ahead bias.
    """
    window = symbol_date_window()
    baseline = lag("actual").over(window)
    prior_levels = [lag("actual", offset).over(window) for offset in (2, 3)] + [
        avg("actual").over(window.rowsBetween(start, -1))
        for start in (-5, -20, Window.unboundedPreceding)
    ]
    return (
        current_bars(history)
        .filter(col("trading_volume") > 0)
        .select(*BAR_KEY, log("trading_volume").alias("actual"))
        .withColumns(
            {
                "baseline": baseline,
                "gaps": array(*(level - baseline for level in prior_levels)),
                "earlier_bars": row_number().over(window) - 1,
            }
        )
        .filter(col("earlier_bars") >= _MIN_PRIOR_BARS)
    )


def train(training: DataFrame, location: Location) -> PipelineModel:
    """Fit the change from the baseline by least squares in one pass, and save the model."""
    regression = LinearRegression(
        predictionCol="change", solver="normal", regParam=1e-4
    )
    labelled = _with_features(training).withColumn(
        "label", col("actual") - col("baseline")
    )
    return fit_and_save([regression], labelled, "0D AS change", location)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    predicted = (col("baseline") + col("change")).alias("predicted")
    return model.transform(_with_features(rows)).select(
        *BAR_KEY, "actual", "baseline", predicted
    )


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("gaps"))
