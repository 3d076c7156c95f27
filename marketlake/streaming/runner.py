"""Streaming readers for input tables, and the base class for streaming jobs."""

import json
import math
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.operators.shaping import estimate_size_bytes
from marketlake.schemas import INPUT_SCHEMAS
from marketlake.session import (
    get_parallelism,
    is_local_mode,
    override_conf,
    apply_conf_defaults,
)
from marketlake.sinks.tables import ParquetTable
from marketlake.sources.inputs import get_input_path
from marketlake.storage import NO_CHECKSUM_FILE_OPTIONS, Folder, Location

BatchWriter = Callable[[DataFrame, int], object]

_MIN_FILE_BYTES = 2**18
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: Location,
    schema: StructType,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(os.fspath(folder))


def read_input_stream(
    spark: SparkSession, data_dir: Location, table_name: str
) -> DataFrame:
    """Read an input table as a stream. A single-file table is read as one micro-batch."""
    source = Folder(spark, get_input_path(data_dir, table_name))
    if not source.is_file():
        return read_parquet_stream(spark, source.path, INPUT_SCHEMAS[table_name])
    parent, _, file_name = source.path.rpartition("/")
    return spark.readStream.schema(INPUT_SCHEMAS[table_name]).parquet(
        parent, pathGlobFilter=file_name
    )


def replay(table: DataFrame, inbox: Location, batches: int = 3) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    A table with at least ``batches`` files, all in one directory, is streamed in place. Otherwise
    it is first repartitioned and written to ``inbox``.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    parent_dirs = {file.rpartition("/")[0] for file in files}
    if len(files) >= batches and len(parent_dirs) == 1:
        files_per_batch = math.ceil(len(files) / batches)
        return read_parquet_stream(
            spark, unquote(parent_dirs.pop()), table.schema, files_per_batch
        )
    files_per_batch = min(
        get_parallelism(spark),
        1 + estimate_size_bytes(table) // (batches * _MIN_FILE_BYTES),
    )
    table.repartition(batches * files_per_batch).write.parquet(os.fspath(inbox))
    return read_parquet_stream(spark, inbox, table.schema, files_per_batch)


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column``, however late duplicates arrive. Only IDs are kept in state.

    Spark's streaming deduplication shuffles all rows with the same ID to one task. Duplicates
    within an Arrow batch are dropped before the shuffle so that a hot key does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                np.asarray(batch[id_column]), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``location``.

    With a trigger ``interval`` such as '1 minute', the job runs until stopped. Without one, it
    processes the available data and exits, which suits cron scheduling. Restarting at the same
    location resumes from the checkpoint.

    ``target`` overrides the result table's location, for example to use a table loaded by a batch
    job. ``buckets`` is the bucket count for new keyed tables. ``state_partitions`` is fixed for the
    lifetime of the checkpoint; it defaults to the session's shuffle partition count, or to the
    number of cores if that is unset in local mode.
    """

    table: ParquetTable

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        interval: str | None = None,
        target: Location | None = None,
        buckets: int | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.location = os.fspath(location)
        self.interval = interval
        self.target = target
        self.buckets = buckets
        self.state_partitions = state_partitions
        self._declare_tables()

    def read(self) -> DataFrame:
        """Read the result table as of the last completed micro-batch."""
        return self.table.read()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def result_path(self, name: str) -> Location:
        return self.target or self.path(name)

    def writer_id(self) -> str:
        """Return the checkpoint's query ID, which tables use to track this stream's batches."""
        return json.loads(
            Folder(self.spark, self.path("checkpoint")).read_text("metadata")
        )["id"]

    @abstractmethod
    def _declare_tables(self) -> None:
        """Initialize the result ``table`` and any other tables the job maintains."""

    def _start(self, stream_df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start a query passing each micro-batch's new or updated rows and ID to ``write_batch``."""
        self.table.create_if_absent()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.path("checkpoint"))

    def _start_stateful(
        self, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like ``_start``, for a stream that aggregates, deduplicates or parses.

        Every action on such a micro-batch would recompute it, so it is materialized once in a
        staging directory and ``write_batch`` receives the staged copy.
        """

        def stage_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Folder(self.spark, self.path("batches")).staging() as staging_dir:
                batch_df.write.options(**NO_CHECKSUM_FILE_OPTIONS).mode(
                    "append"
                ).parquet(staging_dir.path)
                write_batch(
                    self.spark.read.schema(batch_df.schema).parquet(staging_dir.path),
                    batch_id,
                )

        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: self.state_partitions}
            if self.state_partitions
            else {}
        )
        local_defaults = (
            {_SHUFFLE_PARTITIONS_KEY: get_parallelism(self.spark)}
            if is_local_mode(self.spark)
            else {}
        )
        with override_conf(self.spark, overrides), apply_conf_defaults(
            self.spark, _ROCKSDB_STATE_CONF | local_defaults
        ):
            return self._start(stream_df, stage_and_write_batch)
