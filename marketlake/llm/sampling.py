"""Deterministic fold assignment and size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    least,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from marketlake.operators.joins import lookup

_UNIFORM_RESOLUTION = 2**52
# A text is only eligible if at least this many texts of its size fit in the budget.
_MIN_TEXTS = 16


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col(key).cast("string").cast("binary")) % num_folds == fold


def uniform(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION


def sample_texts(examples: DataFrame, budget: Column) -> DataFrame:
    """Sample up to ``budget`` bytes of distinct texts per label from (``id``, ``label``, ``text``).

    ``budget`` may depend on the label. The result has ``label``, ``text`` and ``rate``, the label's
    sampling rate. Rows are filtered during the scan, so only about ``budget`` bytes are shuffled,
    and the sample is independent of the partitioning.
    """
    size = octet_length("text")
    eligible = examples.filter(size * _MIN_TEXTS <= budget)
    rates = eligible.groupBy("label").agg(
        least(try_divide(budget, F.sum(size)), lit(1.0)).alias("rate")
    )
    sampled = lookup(eligible, rates, ["label"], "inner").filter(
        uniform("id") < col("rate")
    )
    label_window = Window.partitionBy("label").orderBy(xxhash64("text"))
    cumulative = (
        sampled.drop("id")
        .distinct()
        .withColumn("bytes", F.sum(size).over(label_window))
    )
    return cumulative.filter(col("bytes") <= budget).select("label", "text", "rate")
