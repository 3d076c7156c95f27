"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    last,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from marketlake.functions.columns import all_not_null
from marketlake.operators.shaping import (
    get_broadcast_threshold,
    estimate_size_bytes,
    is_small,
)
from marketlake.schemas import LONG
from marketlake.storage import materialize

# A key with more rows than this is considered hot and is split across tasks.
ROWS_PER_TASK = 10_000
# Any key ranked below this limit by row count holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 4_096
_BROADCAST_BYTES = 64 * 2**20


def hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys exceeding ``rows_per_task``, with their salt bucket counts in ``shares``.

    The result has at most ``_MAX_HOT_KEYS`` rows, so it can always be broadcast.
    """
    counts_df = df.groupBy(*keys).count().filter(col("count") > rows_per_task)
    num_buckets = least(
        ceil(col("count") / rows_per_task), lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    top_keys_df = counts_df.orderBy(desc("count"), *keys).limit(_MAX_HOT_KEYS)
    return top_keys_df.select(*keys, num_buckets.alias("shares"))


def balanced_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to ``dim_df``, which has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. Unless either side is small, hot keys are
    salted and only their dimension rows are replicated to each salt bucket. The salt is a hash
    of the row's ids and input partition, so it is stable across task retries and also spreads
    duplicate rows. Fact rows with a null key never match and are spread over all buckets.

    Detecting hot keys takes an extra pass over the keys. If ``fact_df`` is expensive to compute,
    pass the ``source`` it was derived from to count the keys there instead.
    """
    on = list(on)
    if is_small(dim_df) or is_small(fact_df):
        return fact_df.join(dim_df, on, how)
    hot_keys_df = broadcast(
        hot_keys(fact_df if source is None else source, on, rows_per_task)
    )
    num_buckets = coalesce("shares", lit(1))
    id_cols = [field.name for field in fact_df.schema if field.dataType == LONG]
    row_hash = F.hash(spark_partition_id(), *id_cols)
    salt = pmod(
        row_hash, when(all_not_null(on), num_buckets).otherwise(_MAX_SALT_BUCKETS)
    )
    salted_df = fact_df.join(hot_keys_df, on, "left").withColumn("share", salt)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_df = dim_df.join(hot_keys_df, on, "left").withColumn("share", all_salts)
    return (
        salted_df.drop("shares")
        .join(replicated_df.drop("shares"), [*on, "share"], how)
        .drop("share")
    )


class LookupTable:
    """A lookup table with few rows per key that is expected, but not guaranteed, to be small.

    Spark estimates a filtered or aggregated table at roughly the size of its source, which
    causes an unnecessary shuffle of the large side. Such a table is materialized and measured
    once, then broadcast if it is small enough or joined with ``balanced_join`` otherwise.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._fits = False
        if not is_small(df) and get_broadcast_threshold(df.sparkSession) >= 0:
            df = materialize(df, "lookup")
            self._fits = _measure_table_bytes(df) <= _BROADCAST_BYTES
        self._rows = df

    @property
    def is_broadcast(self) -> bool:
        """Whether joins broadcast this table, avoiding a shuffle of the other side."""
        return self._fits or is_small(self._rows)

    def join(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        if self._fits:
            return fact_df.join(broadcast(self._rows), self._on, how)
        return balanced_join(fact_df, self._rows, self._on, how)


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df`` through a single-use ``LookupTable``."""
    return LookupTable(dim_df, on).join(fact_df, how)


def join_as_of(
    left_df: DataFrame, right_df: DataFrame, key: str, day: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    Both sides must have one row per key and date, so the date range bounds each window
    partition. A union and forward fill needs one shuffle and avoids a range join's row explosion.
    """
    value_cols = [column for column in right_df.columns if column not in (key, day)]
    timeline_df = left_df.unionByName(
        right_df.select(key, day, struct(*value_cols).alias("fact")),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, isnull("fact"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline_df.withColumn(
        "latest", last("fact", ignorenulls=True).over(fill_window)
    )
    return filled_df.filter(isnull("fact")).select(*left_df.columns, "latest.*")


def _measure_table_bytes(table: DataFrame) -> int:
    """Return a table's uncompressed size, or its on-disk size if already too large to broadcast."""
    stored_bytes = estimate_size_bytes(table)
    if stored_bytes > _BROADCAST_BYTES:
        return stored_bytes
    return table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
