"""Registry of models available for training and scoring from the CLI."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from marketlake.models import failures, peers, sales, volume
from marketlake.operators.requests import deduplicate_requests

Reader = Callable[[str], DataFrame]


class ModelSpec(NamedTuple):
    """Functions that load a model's training and scoring data, train it and apply it."""

    training_rows: Callable[[Reader], DataFrame]
    rows_to_score: Callable[[Reader], DataFrame]
    train: Callable[[DataFrame, str], PipelineModel]
    apply: Callable[[PipelineModel, DataFrame], DataFrame]


MODELS = {
    "volume": ModelSpec(
        lambda read: volume.examples(read("bar_history")),
        lambda read: volume.examples(read("bar_history")),
        volume.train,
        volume.forecast,
    ),
    "failures": ModelSpec(
        lambda read: failures.build_examples(
            read("bar_requests"), read("bar_responses")
        ),
        lambda read: deduplicate_requests(read("bar_requests")),
        failures.train,
        failures.score,
    ),
    "sales": ModelSpec(
        lambda read: sales.examples(read("catalog_pages")),
        lambda read: sales.get_latest_courses(read("catalog_pages")),
        sales.train,
        sales.estimate,
    ),
    "peers": ModelSpec(
        lambda read: peers.build_profiles(read("bar_history")),
        lambda read: peers.build_profiles(read("bar_history")),
        peers.train,
        peers.assign,
    ),
}
