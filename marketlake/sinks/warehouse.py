"""The warehouse table: partitioned by trading day, with non-null columns and date-bounded reads."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketlake.functions.clock import date_literal
from marketlake.schemas import BAR_SCHEMA, LONG, build_schema
from marketlake.sinks.partitioning import partition_by_day
from marketlake.sinks.tables import PartitionedTable, require_non_null
from marketlake.sinks.versioned import VersionedTable
from marketlake.storage import Folder, Location

WRITE_MODES = ("append", "truncate")


class Warehouse:
    """A day-partitioned table of bars. Truncating it creates a new version and keeps the old one.

    Bulk loads and a stream of pushed records can both write to it, though not concurrently. Pushed
    rows also carry a ``record_id``, which reads return only if ``schema`` includes it.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: StructType = BAR_SCHEMA
    ):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedTable(spark, location)

    def create_if_absent(self) -> None:
        if not self.versions.current():
            with self.versions.next_version() as version:
                self._table(version).create_if_absent()

    def load(self, df: DataFrame, mode: str = "append") -> None:
        """Append ``df``, or replace all existing rows with it if ``mode`` is 'truncate'.

        A null fails the load during the shuffle, before any file is written.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        validated_df = require_non_null(df, self.schema.names)
        if mode == "truncate":
            with self.versions.next_version() as version:
                self._table(version).append(validated_df)
        else:
            self.create_if_absent()
            self._current().append(validated_df)

    def append_once(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Append a streaming micro-batch unless it has already been committed."""
        self.create_if_absent()
        self._current().append_once(
            require_non_null(df, self.schema.names), writer_id, batch_id
        )

    def compact(self) -> set[str]:
        """Compact and return the daily partitions with multiple small files."""
        return self._current().compact()

    def read(
        self,
        start_date: datetime.date | None = None,
        end_date: datetime.date | None = None,
    ) -> DataFrame:
        """Read ``start_date`` to ``end_date`` inclusive, without listing or reading other files."""
        if start_date is None or end_date is None:
            raise ValueError("a warehouse read needs both a first and a last day")
        table = self._current()
        df = table.read_partitions(
            _list_partitions_between(table, start_date, end_date)
        )
        return df.select(*self.schema.names).filter(
            col("trade_date").between(date_literal(start_date), date_literal(end_date))
        )

    def rewrite_days(
        self,
        start_date: datetime.date,
        end_date: datetime.date,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite a date range with ``transform_fn``, which must keep at least one row per day."""
        table = self._current()
        table.recover()
        partitions = _list_partitions_between(table, start_date, end_date)
        transformed_df = transform_fn(
            table.read_partitions(partitions, with_hidden=True)
        )
        table.rewrite_partitions(require_non_null(transformed_df, self.schema.names))

    def _current(self) -> PartitionedTable:
        version = self.versions.current()
        if not version:
            raise FileNotFoundError(
                f"there is no warehouse at {self.versions.folder.path}"
            )
        return self._table(version)

    def _table(self, version: Folder) -> PartitionedTable:
        base_schema = StructType(
            [field for field in self.schema if field.name != "record_id"]
        )
        storage_schema = build_schema(base_schema, record_id=LONG)
        hidden = {"record_id"} - set(self.schema.names)
        partitioning = partition_by_day("trade_date")
        return PartitionedTable(
            self.spark, version.path, storage_schema, partitioning, hidden=hidden
        )


def _list_partitions_between(
    table: PartitionedTable, start_date: datetime.date, end_date: datetime.date
) -> list[str]:
    return [
        day
        for day in table.partitions()
        if start_date.isoformat() <= day <= end_date.isoformat()
    ]
