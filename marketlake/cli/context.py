"""Build job sources and sinks from command-line options."""

import argparse
import datetime
import os
import sys
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketlake.cli.options import PASSWORD_ENV_VAR
from marketlake.functions.calendar import TradingCalendar
from marketlake.plans.bulk import download_latest
from marketlake.plans.requests import RequestScope
from marketlake.schemas import INPUT_SCHEMAS, REQUEST_SCHEMA
from marketlake.sinks.database import Database, DatabaseTable
from marketlake.sinks.tables import ParquetTable
from marketlake.sinks.versioned import SideOutputs, VersionedTable
from marketlake.sources.file_host import FileHost, LiveFileHost, RecordedFileHost
from marketlake.sources.files import read_csv_files
from marketlake.sources.http import HttpClient
from marketlake.sources.inputs import read_input
from marketlake.sources.price_api import LivePriceApi, PriceApi, RecordedPriceApi
from marketlake.storage import new_scratch_location
from marketlake.streaming.runner import StreamJob, read_input_stream


class Context:
    """The Spark session and parsed options for one command."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def data_dir(self, required_data: str) -> str:
        if not self.options.input:
            raise SystemExit(
                f"this command needs --input, a data folder that holds {required_data}"
            )
        return self.options.input

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir(name), name)

    def stream(self, name: str) -> DataFrame:
        return read_input_stream(self.spark, self.data_dir(name), name)

    def stored(self, location: str, schema: StructType) -> DataFrame:
        """Read the schema's columns from a Parquet table, or its current version if versioned."""
        version = VersionedTable(self.spark, location).current()
        return ParquetTable(
            self.spark, version.path if version else location, schema
        ).read()

    def requests(self) -> DataFrame:
        """Read ``--requests`` (a queue, plan or prior run's backlog), or else the input table."""
        if self.options.requests:
            return self.stored(self.options.requests, REQUEST_SCHEMA)
        return self.input("bar_requests")

    def watchlist(self) -> DataFrame:
        if not self.options.symbol:
            return self.input("watchlist")
        entries = enumerate(entry.partition("=") for entry in self.options.symbol)
        rows = [
            (index, symbol, market or None) for index, (symbol, _, market) in entries
        ]
        return self.spark.createDataFrame(rows, INPUT_SCHEMAS["watchlist"])

    def calendar(self) -> TradingCalendar:
        return TradingCalendar.load(self.input("trading_days"))

    def days(self) -> tuple[datetime.date, datetime.date]:
        return self.options.first_day, self.options.last_day

    def scope(self) -> RequestScope:
        return RequestScope(*self.days(), self.options.dataset)

    def client(self) -> HttpClient:
        options = self.options
        return HttpClient(
            lanes=options.lanes, interval=options.pause, timeout=options.timeout
        )

    def price_api(self) -> PriceApi:
        if self.options.endpoint:
            return LivePriceApi(self.options.endpoint, self.client())
        return RecordedPriceApi(self.input("bar_responses"))

    def addresses(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(url,) for url in self.options.url or []], "url string"
        )

    def file_host(self, file_kind: str) -> FileHost:
        if not self.options.input:
            return LiveFileHost(self.client())
        downloads_df = self.input("csv_downloads").filter(col("file_kind") == file_kind)
        return RecordedFileHost(downloads_df, self.input(f"{file_kind}_csv_lines"))

    def csv_lines(self, file_kind: str, by_content: bool = False) -> DataFrame:
        """Read CSV lines from ``--csv``, ``--url`` or the data directory, in that precedence."""
        if self.options.csv:
            return self.stored_csv_lines()
        if not self.options.url:
            return self.input(f"{file_kind}_csv_lines")
        return download_latest(
            self.addresses(), self.file_host(file_kind), self.aside, by_content
        )

    def stored_csv_lines(self) -> DataFrame:
        files, lines = read_csv_files(self.spark, *self.options.csv)
        self.aside.write("files", files)
        return lines

    def database_table(self, *key_columns: str) -> DatabaseTable | None:
        """Return the target JDBC table, or None if no JDBC URL was given."""
        options = self.options
        if not options.jdbc_url:
            return None
        password = os.environ.get(PASSWORD_ENV_VAR)
        database = Database(
            self.spark,
            options.jdbc_url,
            options.jdbc_user,
            password,
            options.jdbc_class,
        )
        return database.table(options.table, key_columns)

    def table[T](self, factory: Callable[[SparkSession, str], T]) -> T:
        """Open the file-based target table with the given factory."""
        return factory(self.spark, self.options.table)

    def keyed_table[T](
        self, factory: Callable[[SparkSession, str, int | None], T]
    ) -> T:
        return factory(self.spark, self.options.table, self.options.buckets)

    def export[T](self, factory: Callable[..., T]) -> T:
        kwargs = {"prefix": self.options.prefix} if self.options.prefix else {}
        return factory(self.spark, self.options.export, **kwargs)

    @cached_property
    def aside(self) -> SideOutputs:
        location = getattr(self.options, "aside", None)
        return SideOutputs(
            self.spark, location or new_scratch_location(self.spark, "aside")
        )

    def tell_what_was_set_aside(self) -> None:
        for name, df in self.aside.written.items():
            print(
                f"{df.count()} rows in {self.aside.folder.path}/{name}", file=sys.stderr
            )

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=40)

    def run_stream(self, job_type: type[StreamJob], *inputs: object) -> None:
        options = self.options
        job = job_type(
            self.spark,
            options.location,
            options.interval,
            options.table,
            options.buckets,
            options.state_partitions,
        )
        job.start(*inputs).awaitTermination()
        self.deliver(job.read())
