"""Predict course ticket sales on a log scale."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, isnotnull, lit, log1p

from marketlake.models.fitting import fit_and_save
from marketlake.operators.courses import get_latest_observations
from marketlake.storage import Location

# The rating count is excluded to avoid target leakage: it is a consequence of sales.
_NUMERIC_FEATURES = (
    "bookmark_count",
    "price",
    "preordered_price",
    "average_rating",
    "video_length",
)


def get_latest_courses(calls: DataFrame) -> DataFrame:
    """Return the latest observation of each course, with the columns that the model needs."""
    return get_latest_observations(
        calls, ["id"], ["sold_num", "incubate_time", *_NUMERIC_FEATURES]
    )


def examples(calls: DataFrame) -> DataFrame:
    """Build examples from courses with a non-negative sales count and an ``incubate_time``.

    The label, ``actual``, is ln(1 + tickets).
    """
    is_valid = (col("sold_num") >= 0) & isnotnull("incubate_time")
    return (
        get_latest_courses(calls)
        .filter(is_valid)
        .withColumn("actual", log1p("sold_num"))
    )


def train(training: DataFrame, location: Location) -> PipelineModel:
    """Fit a ridge regression in one pass and save the model."""
    regression = LinearRegression(
        labelCol="actual", predictionCol="predicted", solver="normal", regParam=1e-3
    )
    return fit_and_save(
        [regression], _with_features(training), "0D AS predicted", location
    )


def estimate(model: PipelineModel, courses: DataFrame) -> DataFrame:
    """Add ``predicted``, the estimate of ln(1 + tickets)."""
    return model.transform(_with_features(courses)).drop("features")


def _with_features(courses: DataFrame) -> DataFrame:
    """Add log-scaled features, with indicators that let the model impute null and zero values."""
    features = []
    for name in _NUMERIC_FEATURES:
        value = col(name)
        features += [
            log1p(greatest(value, lit(0))),
            value.isNull(),
            value.eqNullSafe(0),
        ]
    feature_array = array(*(feature.cast("double") for feature in features))
    return courses.withColumn("features", array_to_vector(feature_array))
