"""Shared model training logic. Any saved model can be loaded with ``PipelineModel.load``."""

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from marketlake.storage import Location


def fit_and_save(
    stages: list,
    training: DataFrame,
    fallback_expr: str,
    location: Location,
    fewest_rows: int = 1,
) -> PipelineModel:
    """Fit the stages and save the model at ``location``, which must not exist yet.

    With fewer than ``fewest_rows`` distinct training rows, the model only evaluates the SQL
    expression ``fallback_expr``.
    """
    rows_to_count = training if fewest_rows == 1 else training.distinct()
    if len(rows_to_count.take(fewest_rows)) < fewest_rows:
        model = PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {fallback_expr} FROM __THIS__")]
        )
    else:
        model = Pipeline(stages=stages).fit(training)
    model.save(os.fspath(location))
    return model
