"""SCD Type 2 version history built from each key's successive writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from marketlake.operators.joins import ROWS_PER_TASK, hot_keys, lookup
from marketlake.operators.shaping import is_small
from marketlake.session import get_parallelism
from marketlake.storage import materialize

_CHUNKS_PER_CORE = 8


def versions(
    writes_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Collapse each key's consecutive writes with equal ``value_cols`` (null-safe) into versions.

    ``order_by`` must define a total order and start with the write time. Each version has
    ``version_no`` (from 1), ``valid_from``, ``valid_to`` (null if current) and a ``writes`` count.

    A key with more than ``rows_per_task`` writes is range-partitioned into chunks that are
    processed in parallel, so only the versions at chunk boundaries need to be merged.
    """
    key = list(key)
    df = writes_df.select(*key, *order_by, struct(*value_cols).alias("content"))
    versions_df = _build_group_versions(df, key, order_by)
    if not is_small(df):
        hot_keys_df = broadcast(
            materialize(hot_keys(df, key, rows_per_task), "hot-keys")
        )
        if total_buckets := hot_keys_df.agg(F.sum("shares")).first()[0]:
            num_chunks = min(
                total_buckets, _CHUNKS_PER_CORE * get_parallelism(df.sparkSession)
            )
            hot_versions_df = _build_chunked_versions(
                df.join(hot_keys_df, key, "left_semi"), key, order_by, num_chunks
            )
            versions_df = _build_group_versions(
                df.join(hot_keys_df, key, "left_anti"), key, order_by
            ).unionByName(hot_versions_df)
    return versions_df.select(
        *key, "content.*", "version_no", "valid_from", "valid_to", "writes"
    )


def _build_chunked_versions(
    df: DataFrame, key: list[str], order_by: Sequence[str], num_chunks: int
) -> DataFrame:
    """Build versions per range partition, then merge them.

    Range boundaries are sampled, so the per-chunk versions are materialized to keep them stable.
    """
    chunked_df = df.repartitionByRange(num_chunks, *key, *order_by).withColumn(
        "chunk", spark_partition_id()
    )
    return _merge_chunk_versions(
        materialize(
            _build_group_versions(chunked_df, [*key, "chunk"], order_by), "versions"
        ),
        key,
    )


def _build_group_versions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build the versions within each group. All windows share one shuffle and one sort."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = df.withColumns(
        {
            "place": row_number().over(window),
            "past_end": count("*").over(unbounded_window) + 1,
            "changed": ~col("content").eqNullSafe(lag("content").over(window)),
        }
    )
    return flagged_df.filter("changed").select(
        *group_cols,
        "content",
        row_number().over(window).alias("version_no"),
        col(order_by[0]).alias("valid_from"),
        lead(order_by[0]).over(window).alias("valid_to"),
        (coalesce(lead("place").over(window), "past_end") - col("place")).alias(
            "writes"
        ),
    )


def _merge_chunk_versions(versions_df: DataFrame, key: list[str]) -> DataFrame:
    """Merge versions split by a chunk boundary and renumber all versions across chunks."""
    local_version_no = col("version_no")
    is_boundary = (local_version_no == 1) | isnull("valid_to")
    window = Window.partitionBy(*key).orderBy("chunk", local_version_no)
    is_unchanged = col("content").eqNullSafe(lag("content").over(window))
    boundary_df = (
        versions_df.filter(is_boundary)
        .withColumn(
            "step",
            when(local_version_no > 1, local_version_no - 1)
            .when(is_unchanged, 0)
            .otherwise(1),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
        .withColumn("overall_no", F.sum("step").over(window).cast("int"))
    )
    merged_df = boundary_df.groupBy(*key, col("overall_no").alias("version_no")).agg(
        min_by("content", "chunk").alias("content"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "chunk").alias("valid_to"),
        F.sum("writes").alias("writes"),
    )
    chunk_starts_df = boundary_df.filter(local_version_no == 1).select(
        *key, "chunk", "overall_no"
    )
    interior_df = lookup(
        versions_df.filter(~is_boundary), chunk_starts_df, [*key, "chunk"]
    )
    renumbered_df = interior_df.withColumn(
        "version_no", local_version_no + col("overall_no") - 1
    )
    return merged_df.unionByName(renumbered_df.drop("chunk", "overall_no"))
