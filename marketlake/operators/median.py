"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, median, signum

from marketlake.operators.joins import balanced_join
from marketlake.operators.shaping import is_small

# Histogram bands are log-scaled, so each spans about 0.1% of its values' magnitude.
_BANDS_PER_LOG_UNIT = 1_024


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls. Even-sized groups average the middle two.

    Spark's built-in median holds a whole group in memory, so it is only used for small inputs.
    Otherwise a histogram locates the band containing the median, and only that band is sorted.
    """
    values_df = df.select(*keys, col(column).alias("value")).dropna(subset="value")
    if is_small(values_df):
        return values_df.groupBy(*keys).agg(median("value").alias("median"))
    count = col("count")
    preceding_count = col("before")
    total = col("total")
    band = floor(signum("value") * log1p(F.abs("value")) * _BANDS_PER_LOG_UNIT)
    contains_median = (2 * preceding_count <= total) & (
        2 * (preceding_count + count) >= total
    )
    counts_df = values_df.groupBy(*keys, "value").count().withColumn("band", band)
    median_bands_df = (
        counts_df.groupBy(*keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumn("before", _count_before(keys, "band"))
        .withColumn("total", F.sum(count).over(Window.partitionBy(*keys)))
        .filter(contains_median)
        .drop("count")
    )
    return (
        balanced_join(counts_df, median_bands_df, [*keys, "band"])
        .withColumn("before", preceding_count + _count_before([*keys, "band"], "value"))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg("value").alias("median"))
    )


def _count_before(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("count")
