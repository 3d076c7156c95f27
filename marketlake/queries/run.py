"""Shared inputs, workspace handling and default date ranges for the built-in queries."""

import datetime
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col
from pyspark.sql.types import DataType

from marketlake.functions.calendar import TradingCalendar
from marketlake.plans.requests import RequestScope
from marketlake.sinks.tables import KeyedTable
from marketlake.sinks.versioned import SideOutputs, VersionedTable
from marketlake.sources.file_host import RecordedFileHost
from marketlake.sources.inputs import read_input
from marketlake.sources.price_api import RecordedPriceApi
from marketlake.storage import Location, new_scratch_location
from marketlake.tables import buckets_for

FULL_HISTORY = RequestScope(datetime.date(2024, 1, 1), datetime.date(2025, 6, 17))


class QueryRun:
    """Context for a query run that reads from a data directory and writes to its own workspace."""

    def __init__(self, spark: SparkSession, data_dir: Location):
        self.spark = spark
        self.data_dir = data_dir

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def calendar(self) -> TradingCalendar:
        return TradingCalendar.load(self.input("trading_days"))

    def price_api(self) -> RecordedPriceApi:
        return RecordedPriceApi(self.input("bar_responses"))

    def downloads(self, kind: str) -> tuple[DataFrame, RecordedFileHost]:
        """Return the bulk file URLs for ``kind`` and the recorded host that serves them."""
        attempts = self.input("csv_downloads").filter(col("file_kind") == kind)
        return attempts.select("url"), RecordedFileHost(
            attempts, self.input(f"{kind}_csv_lines")
        )

    @cached_property
    def workspace(self) -> str:
        return new_scratch_location(self.spark, "run")

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def keyed(
        self,
        table_factory: Callable[..., KeyedTable],
        input_name: str,
        **extra_columns: DataType,
    ) -> KeyedTable:
        """Create a keyed table with a bucket count sized for the input table ``input_name``."""
        return table_factory(
            self.spark,
            self.path("keyed"),
            buckets_for(self.input(input_name)),
            **extra_columns,
        )

    def versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    @cached_property
    def aside(self) -> SideOutputs:
        return SideOutputs(self.spark, self.path("aside"))


def split_into_two_loads(df: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two batches at the mean of ``id_column``, lower IDs first."""
    (mean_id,) = df.agg(avg(id_column).try_cast("bigint")).first()
    in_first_batch = col(id_column) <= (mean_id or 0)
    return df.filter(in_first_batch), df.filter(~in_first_batch)
