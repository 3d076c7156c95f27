"""Versioned tables that are replaced in full."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import alongside
from marketlake.sinks.partitioning import Partitioning
from marketlake.sinks.tables import ParquetTable
from marketlake.storage import NO_CHECKSUM_FILE_OPTIONS, Folder, Location, quick_listing

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"version=(\d+)")


class VersionedTable:
    """A table that writes a new version folder each time it is replaced.

    Readers use the latest version marked complete. A replacement is therefore atomic, can change
    the schema, can read the previous data, and leaves that data readable if it fails. Old versions
    are never deleted here; ``superseded`` lists them for retention cleanup.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = Folder(spark, location)

    def replace(
        self, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Replace the data and schema, and return a DataFrame that reads the new version."""
        with self.next_version() as version:
            if partitioning:
                table = ParquetTable(self.spark, version.path, df.schema, partitioning)
                table.append(df)
                return table.read()
            df.write.options(**NO_CHECKSUM_FILE_OPTIONS).mode("append").parquet(
                version.path
            )
            return self.spark.read.schema(df.schema).parquet(version.path)

    def read(self) -> DataFrame:
        version = self.current()
        if not version:
            raise FileNotFoundError(f"{self.folder.path} holds no complete version")
        with quick_listing(self.spark):
            return self.spark.read.parquet(version.path)

    def exists(self) -> bool:
        return self.current() is not None

    def current(self) -> Folder | None:
        """Return the folder of the latest complete version, if any."""
        newest_first = map(self._version, reversed(self._numbers()))
        return next(
            (version for version in newest_first if version.has(_COMPLETE_MARKER)), None
        )

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one."""
        current = self.current()
        paths = [self._version(number).path for number in self._numbers()]
        return paths[: paths.index(current.path)] if current else []

    @contextmanager
    def next_version(self) -> Iterator[Folder]:
        """Yield an empty folder that becomes the current version if the block succeeds."""
        version = self._version(max(self._numbers(), default=0) + 1)
        version.create()
        yield version
        version.mark(_COMPLETE_MARKER)

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _version(self, number: int) -> Folder:
        return self.folder / f"version={number}"


class SideOutputs:
    """A folder of named tables for a job's side outputs: failed, rejected or unprocessed rows.

    A run writes a new table version or appends to one. Reruns never duplicate or delete data.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.folder = Folder(spark, location)
        self.written: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version, rebalanced to avoid small files, and read it back."""
        self.written[name] = self.table(name).replace(df.hint("rebalance"))
        return self.written[name]

    def writing(self, name: str, df: DataFrame) -> AbstractContextManager[None]:
        """Run ``write`` concurrently while the block writes the job's main output."""
        return alongside(self.folder.spark, lambda: self.write(name, df))

    def add(self, name: str, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` that are not yet stored, so reruns are idempotent."""
        table = self.table(name)
        if version := table.current():
            new_df = df.subtract(table.read()).hint("rebalance")
            new_df.write.options(**NO_CHECKSUM_FILE_OPTIONS).mode("append").parquet(
                version.path
            )
            self.written[name] = table.read()
        else:
            self.write(name, df.distinct())

    def read(self, name: str) -> DataFrame:
        """Read side output ``name``: the latest run's write, or the rows appended by all runs."""
        return self.table(name).read()

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.folder.spark, f"{self.folder.path}/{name}")
