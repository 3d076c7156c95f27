"""Score documents for toxicity and flag them using per-language decision thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketlake.llm import convnet
from marketlake.llm.memory import release_freed_memory, use_small_batches
from marketlake.llm.sampling import sample_texts
from marketlake.llm.words import sanitise_text
from marketlake.operators.joins import LookupTable, lookup
from marketlake.storage import materialize

SAMPLE_BYTES = 16 * 2**20
_TOXIC_FRACTION = 0.25
_THRESHOLD_STEPS = 100
# Languages with fewer labelled documents in either class use the default threshold.
_MIN_CALIBRATION_EXAMPLES = 20


@dataclass(frozen=True)
class ToxicityFilter:
    """A trained network with a ``threshold`` per calibrated ``lang`` and a default for the rest."""

    network: convnet.ConvNet
    thresholds: DataFrame
    default_threshold: float

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), the ``threshold`` for the row's ``lang``, and ``flagged``.

        The score depends only on the full ``text``, and null text is scored as empty. A null or
        unknown language uses the default threshold. Scores at or above the threshold are flagged.
        All rows are preserved, and existing columns with the same names are overwritten.
        """
        scored = documents.drop("score", "threshold", "flagged").select(
            struct("*").alias("row"),
            "lang",
            toxicity_score(self.network, "text").alias("score"),
        )
        threshold = coalesce("threshold", lit(self.default_threshold))
        flagged = col("score") >= threshold
        return lookup(scored, self.thresholds, ["lang"]).select(
            "row.*", "score", threshold.alias("threshold"), flagged.alias("flagged")
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Filter out flagged rows and return the rest unchanged."""
        wrapped = documents.select(struct("*").alias("document"), "text", "lang")
        return self.judge(wrapped).filter(~col("flagged")).select("document.*")


def fit_filter(
    documents: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.5,
    sample_bytes: int = SAMPLE_BYTES,
    settings: convnet.ConvNetSettings = convnet.ConvNetSettings(),
) -> ToxicityFilter:
    """Fit a filter on (``doc_id``, ``text``, ``lang``) and labels (``doc_id``, ``toxic`` 0 or 1).

    The network is trained on at most ``sample_bytes`` of distinct, untruncated texts, with a quarter
    of that budget reserved for toxic examples. Thresholds are calibrated on all labelled documents.

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic.
    If there are no toxic examples, nothing is flagged.
    """
    use_small_batches(documents.sparkSession)
    doc_labels = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("label"))
    )
    texts = documents.select("doc_id", sanitise_text("text").alias("text"), "lang")
    label_lookup = LookupTable(doc_labels, ["doc_id"])
    labelled = label_lookup.join(texts, "inner")
    if not label_lookup.is_broadcast:
        labelled = materialize(labelled, "labelled")
    network = _train(labelled, sample_bytes, settings)
    release_freed_memory(documents.sparkSession)
    scored = labelled.select(
        "lang", "label", toxicity_score(network, "text").alias("score")
    )
    thresholds = materialize(calibrate(scored, default_threshold), "thresholds")
    return ToxicityFilter(network, thresholds, default_threshold)


def toxicity_score(network: convnet.ConvNet, text: str | Column) -> Column:
    """Return the network's predicted probability that the full text is toxic."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.predict(texts))

    # Mark as nondeterministic so Catalyst doesn't copy the UDF into filters and score texts twice.
    return score.asNondeterministic()(sanitise_text(text))


def calibrate(scored: DataFrame, default_threshold: float) -> DataFrame:
    """Return the ``threshold`` that maximises F1 per language from (``lang``, ``label``, ``score``).

    Thresholds are searched in steps of 0.01. Ties go to the one closest to the default.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = (
        scored.filter(isnotnull("lang"))
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    cutoffs = sequence(lit(1), lit(_THRESHOLD_STEPS - 1))
    candidates = histogram.withColumn("cut", explode(cutoffs))
    flagged = (col("step") >= col("cut")).cast("int")
    true_positives = F.sum(flagged * col("toxic"))
    false_positives = F.sum(flagged * col("clean"))
    metrics = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        try_divide(
            2 * true_positives, true_positives + false_positives + F.sum("toxic")
        ).alias("f1"),
        least(F.sum("toxic"), F.sum("clean")).alias("support"),
    )
    sort_key = struct("f1", -F.abs(col("threshold") - default_threshold), "threshold")
    supported = metrics.filter(col("support") >= _MIN_CALIBRATION_EXAMPLES)
    return supported.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def _train(
    labelled: DataFrame, sample_bytes: int, settings: convnet.ConvNetSettings
) -> convnet.ConvNet:
    class_fraction = when(col("label") == 1, _TOXIC_FRACTION).otherwise(
        1 - _TOXIC_FRACTION
    )
    examples = labelled.select(col("doc_id").alias("id"), "label", "text")
    sampled_df = sample_texts(examples, class_fraction * sample_bytes)
    sample = (
        sampled_df.withColumn("lot", xxhash64("text", "label")).toArrow().sort_by("lot")
    )
    labels = sample["label"].to_numpy()
    network = convnet.train(sample["text"].combine_chunks(), labels, settings)
    # Correct the bias: sampling the classes at different rates scales the odds by the rate ratio.
    rates = dict(zip(labels.tolist(), sample["rate"].to_pylist()))
    if len(rates) == 2:
        network.bias += np.log(rates[0] / rates[1])
    return network
