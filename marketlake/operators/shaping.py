"""Helpers for tuning query plans without changing their results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from marketlake.session import get_parallelism

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Check whether ``df`` fits within both the minimum split size and the broadcast threshold.

    An input this small is a single task's work anyway, so it needs no skew handling.
    """
    max_bytes = min(_MIN_SPLIT_BYTES, get_broadcast_threshold(df.sparkSession))
    return estimate_size_bytes(df) <= max_bytes


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive parsing.

    ``id_cols`` are columns that identify a row. Large inputs are returned without a shuffle.
    """
    num_partitions = get_parallelism(df.sparkSession)
    if estimate_size_bytes(df) >= num_partitions * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, *id_cols)


def select_with_pushdown_barrier(
    df: DataFrame, *passthrough_cols: str, **expensive_exprs: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and ``expensive_exprs``, evaluating each once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would
    reparse the same string for every condition. Wrapping them in a generator blocks this.
    """
    values = struct(*(expr.alias(name) for name, expr in expensive_exprs.items()))
    return df.select(*passthrough_cols, inline(array(values)))
