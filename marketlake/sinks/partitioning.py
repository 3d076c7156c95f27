"""Partitioning strategies for stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod, trunc, xxhash64
from pyspark.sql.types import DataType

from marketlake.functions.columns import integer_divide
from marketlake.functions.text import folder_name
from marketlake.schemas import DATE, LONG, STRING


class Partitioning(NamedTuple):
    """A partition ``column`` whose value is derived from the table's ``source`` column."""

    source: str
    column: str
    type: DataType
    derive: Callable[[Column], Column]

    def value(self) -> Column:
        return self.derive(col(self.source))


def partition_by_day(source_col: str) -> Partitioning:
    return Partitioning(source_col, source_col, DATE, lambda day: day)


def partition_by_month(source_col: str) -> Partitioning:
    return Partitioning(
        source_col, "month", DATE, lambda day: trunc(day.cast("date"), "month")
    )


def partition_by_label(source_col: str) -> Partitioning:
    """Partition by label. The source column is kept, as not every label is a valid folder name."""
    return Partitioning(source_col, f"{source_col}_folder", STRING, folder_name)


def partition_by_hash(source_col: str, num_buckets: int) -> Partitioning:
    """Distribute keys evenly across hash buckets. A large bucket is still written by many tasks."""
    return Partitioning(
        source_col,
        f"bucket_of_{num_buckets}",
        LONG,
        lambda key: pmod(xxhash64(key), num_buckets),
    )


def partition_by_id_range(
    source_col: str, range_size: int = 2**20, num_partitions: int = 64
) -> Partitioning:
    """Partition increasing ids by range, so that a batch of recent ids touches few partitions."""
    column = f"range_of_{range_size}_in_{num_partitions}"
    return Partitioning(
        source_col,
        column,
        LONG,
        lambda key: pmod(integer_divide(key, range_size), num_partitions),
    )
