"""Gaps and islands over integer sequences, such as day numbers and page numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_set,
    inline,
    lead,
    shiftright,
    sort_array,
    when,
)

# Values are grouped into blocks of 2 ** _BLOCK_BITS to bound the size of each array.
_BLOCK_BITS = 10


def find_gaps(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return each key's gaps in ``sequence_col`` as inclusive ranges from ``first`` to ``last``.

    Values are deduplicated before the shuffle, and each key's window sees only one row per block.
    """
    blocks_df = df.groupBy(
        *keys, shiftright(sequence_col, _BLOCK_BITS).alias("block")
    ).agg(sort_array(collect_set(sequence_col)).alias("present"))
    present = col("present")
    next_block_start = lead(present[0]).over(Window.partitionBy(*keys).orderBy("block"))
    next_values = array_append(F.slice(present, 2, 2**_BLOCK_BITS), next_block_start)
    adjacent_pairs_df = blocks_df.withColumn("following", next_values).select(
        *keys, inline(arrays_zip("present", "following"))
    )
    return adjacent_pairs_df.filter(col("following") - 1 > present).select(
        *keys, (present + 1).alias("first"), (col("following") - 1).alias("last")
    )


def merge_ranges(
    ranges_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges from ``first`` to ``last``.

    ``sum_cols`` are summed over each merged range. Ranges with the same start are combined
    before the shuffle, so each key's window holds one row per distinct start.
    """
    agg_exprs = [
        F.max("last").alias("last"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    by_start_df = ranges_df.groupBy(*keys, "first").agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = when(
        prev_max_end.isNull() | (col("first") > prev_max_end + 1), col("first")
    )
    return (
        by_start_df.withColumn("opening", island_start)
        .withColumn("island", F.max("opening").over(window))
        .groupBy(*keys, col("island").alias("first"))
        .agg(*agg_exprs)
    )
