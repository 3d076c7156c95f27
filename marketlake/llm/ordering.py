"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

_MIN_SHARD_BITS = 8


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    weight: Column,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in each group.

    Rows are ordered by ``sort_hash``, a 64-bit hash, with the ``ties`` columns as tie-breakers.
    The top bits of the hash split each group into more shards than there are shuffle partitions.
    Only a group's shard totals are shuffled to one partition, so skewed groups stay distributed
    across the cluster. The result doesn't depend on the number of shards. ``df`` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = shiftright(
        sort_hash, 64 - max(num_partitions.bit_length(), _MIN_SHARD_BITS)
    )
    sharded = df.withColumns({"lot": sort_hash, "shard": shard})
    shard_totals = sharded.groupBy(group_col, "shard").agg(F.sum(weight).alias("total"))
    shard_start = _sum_preceding(col("total"), [group_col], "shard")
    shard_offsets = shard_totals.select(
        group_col, "shard", shard_start.alias("shard_start")
    )
    prefix_sum = col("shard_start") + _sum_preceding(
        weight, [group_col, "shard"], "lot", *ties
    )
    return sharded.join(shard_offsets, [group_col, "shard"]).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _sum_preceding(
    value: Column, partition_cols: list[str], *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
