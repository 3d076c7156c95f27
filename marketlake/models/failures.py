"""Predict the probability that a request's first call fails, using only request features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    datediff,
    floor,
    hour,
    lit,
    log2,
    min_by,
    minute,
    when,
)

from marketlake.models.fitting import fit_and_save
from marketlake.operators.replies import is_successful
from marketlake.operators.requests import deduplicate_requests
from marketlake.storage import Location

_STANDARD_SYMBOL_PATTERN = r"\A[0-9A-Z]{1,12}\z"


def build_examples(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each attempted request, labelled with whether its first call ``failed``."""
    first_calls = responses.groupBy("request_id").agg(
        min_by(~is_successful(), "response_id").alias("failed")
    )
    return deduplicate_requests(requests).join(first_calls, "request_id")


def train(training: DataFrame, location: Location) -> PipelineModel:
    """Fit a logistic regression on the request features and save the model."""
    stages = [
        CountVectorizer(inputCol="traits", outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    labelled = training.select(
        _feature_tokens().alias("traits"), col("failed").cast("double").alias("label")
    )
    return fit_and_save(stages, labelled, "0.5D AS probability", location)


def score(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add each request's failure ``probability``."""
    scored = model.transform(requests.withColumn("traits", _feature_tokens()))
    probability = col("probability")
    if dict(scored.dtypes)["probability"] == "vector":
        probability = vector_to_array(probability)[1]
    return scored.select(*requests.columns, probability.alias("probability"))


def _feature_tokens() -> Column:
    """Encode send time, market, dataset, date range length and symbol format as tokens."""
    days = datediff(coalesce("end_date", col("sent_at").cast("date")), "start_date") + 1
    features = {
        "half_hour": hour("sent_at") * 2 + floor(minute("sent_at") / 30),
        "market": col("market"),
        "dataset": col("dataset"),
        "length": when(days < 1, -1).otherwise(floor(log2(days))),
        "usual_symbol": col("data_id").rlike(_STANDARD_SYMBOL_PATTERN),
    }
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
