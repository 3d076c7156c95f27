"""Last-write-wins deduplication and key-based merges of a batch into stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from marketlake.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TIMESTAMP

# Spark uses hash aggregation for these types. Strings and structs need sort aggregation.
_FIXED_WIDTH_TYPES = (BOOLEAN, DATE, DOUBLE, INT, LONG, TIMESTAMP)


def get_latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, plus any ``extra_aggs``.

    The whole row is kept, so a newer null replaces an older value. Rows that tie on ``order_by``
    must be duplicates. Unlike a window, this uses partial aggregation before the shuffle, so
    hot keys add no extra cost. It also works on streaming DataFrames.
    """
    value_cols = [column for column in df.columns if column not in (*key, *extra_aggs)]
    output_cols = list(dict.fromkeys([*df.columns, *extra_aggs]))
    extra_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    if len(order_by) == 1 and all(
        df.schema[column].dataType in _FIXED_WIDTH_TYPES for column in value_cols
    ):
        latest_values = [
            max_by(column, order_by[0]).alias(column) for column in value_cols
        ]
        return df.groupBy(*key).agg(*latest_values, *extra_exprs).select(*output_cols)
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    flattened_cols = [
        f"winner.{column}" if column in value_cols else column for column in output_cols
    ]
    return df.groupBy(*key).agg(latest_row, *extra_exprs).select(*flattened_cols)


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and replace matching rows. ``batch`` must have one row per key."""
    return stored.join(batch.select(*key), list(key), "left_anti").unionByName(batch)


def insert_missing(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``."""
    return batch.join(stored, list(key), "left_anti")


def update_matched(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching rows with the columns in ``batch``, including nulls, without inserting."""
    update_cols = [column for column in batch.columns if column not in key]
    changes_df = batch.select(*key, struct(*update_cols).alias("change"))
    change = col("change")
    updates = {
        column: when(change.isNotNull(), change[column]).otherwise(col(column))
        for column in update_cols
    }
    return (
        stored.join(changes_df, list(key), "left")
        .withColumns(updates)
        .select(*stored.columns)
    )
