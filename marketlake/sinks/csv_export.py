"""Spreadsheet-ready exports: one CSV file per symbol or category, with a stable file name."""

import csv
import io
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    struct,
    substring,
    to_csv,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from marketlake.functions.csv import BOM
from marketlake.operators.joins import lookup
from marketlake.storage import Folder, Location, materialize, resolve_filesystem

# Use RFC 4180 quoting and preserve text verbatim.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MAX_FILENAME_BYTES = 240
# Characters that some file systems forbid in file names, plus the escape character (%).
_UNSAFE_CHARS_PATTERN = r'[\x00-\x1F\x7F%/\\:*?"<>|]'


class CsvExport:
    """A folder with one file per key, ``<prefix><key>.csv``, in UTF-8 with BOM and header.

    Unsafe file name characters are percent-encoded. If a name would be too long, the key is
    truncated and followed by ``%~`` and a hash of the full key.

    Each key's file is written by a single task. It streams sorted rows, spilling if needed, to
    a hidden temporary file and then renames it, so readers never see a partial file.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType,
        header: Sequence[str],
        prefix: str = "export_",
    ):
        if not prefix[:1].isalnum():
            raise ValueError(
                "the prefix must begin with a letter or digit to keep files visible"
            )
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.header = list(header)
        self.prefix = prefix

    def file_name(self, key: Column) -> Column:
        stem = self._escaped(substring(key, 1, 32))
        hashed_name = concat(stem, lit("%~"), md5(key))
        name = when(self.spells_out(key), self._escaped(key)).otherwise(hashed_name)
        return concat(name, lit(".csv"))

    def spells_out(self, key: Column) -> Column:
        """Return whether the full key fits within the file name length limit."""
        return octet_length(self._escaped(key)) + len(".csv") <= MAX_FILENAME_BYTES

    def write(self, df: DataFrame, key: str, order_by: Sequence[str]) -> None:
        """Overwrite the file for each ``key`` value in ``df``, leaving other files unchanged."""
        line = to_csv(struct(*self.schema.names), CSV_OPTIONS).cast("binary")
        sorted_df = (
            df.dropna(subset=key).repartition(key).sortWithinPartitions(key, *order_by)
        )
        lines_df = sorted_df.select(
            self.file_name(col(key)).alias("name"), line.alias("line")
        )
        header_buffer = io.StringIO()
        csv.writer(header_buffer, lineterminator="\n").writerow(self.header)
        self.folder.create()
        write_partition = partial(
            _write_files, folder=self.folder.uri(), head=BOM + header_buffer.getvalue()
        )
        lines_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
            "append"
        ).save()

    def read_files(self) -> DataFrame:
        """Read all files with this export's prefix, adding a ``file_name`` column."""
        reader = self.spark.read.schema(self.schema).options(
            header=True, multiLine=True, **CSV_OPTIONS
        )
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        df = reader.csv(self.folder.path, pathGlobFilter="*.csv").withColumn(
            "file_name", file_name
        )
        return df.filter(col("file_name").startswith(self._escaped(lit(""))))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the exported rows, adding a 1-based ``row_no`` within each file.

        ``keys_df`` is a single-column DataFrame of distinct keys. If given, only rows for those
        keys are returned, with the key as the first column. Each file is read sequentially by one
        task, so only its starting offset is shuffled rather than its rows.
        """
        indexed_df = self.read_files().withColumn(
            "read_order", monotonically_increasing_id()
        )
        rows_df = materialize(indexed_df, "export")
        offsets_df = rows_df.groupBy("file_name").agg(
            F.min("read_order").alias("first_read")
        )
        if keys_df is not None:
            offsets_df = keys_df.withColumn(
                "file_name", self.file_name(keys_df[0])
            ).join(offsets_df, "file_name")
        row_no = (col("read_order") - col("first_read") + 1).cast("int").alias("row_no")
        key_columns = [] if keys_df is None else keys_df.columns
        joined_df = lookup(rows_df, offsets_df, ["file_name"], "inner")
        return joined_df.select(*key_columns, row_no, *self.schema.names)

    def _escaped(self, key: Column) -> Column:
        def escape(character: Column) -> Column:
            encoded = concat(lit("%"), F.hex(character))
            return when(character.rlike(_UNSAFE_CHARS_PATTERN), encoded).otherwise(
                character
            )

        name = concat(lit(self.prefix), key)
        characters = regexp_extract_all(name, lit("(?s)."), 0)
        escaped = array_join(transform(characters, escape), "")
        return when(name.rlike(_UNSAFE_CHARS_PATTERN), escaped).otherwise(name)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, head: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    file_names = []
    for file_name, chunks in groupby(
        _iter_file_chunks(batches), lambda chunk: chunk[0]
    ):
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as file:
            file.write(head.encode())
            file.writelines(content for _, content in chunks)
        filesystem.move(temp_path, f"{path}/{file_name}")
        file_names.append(file_name)
    yield pa.record_batch({"name": pa.array(file_names, pa.string())})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(file_name, content)`` for each run of lines in a batch that share a file name."""
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        lines_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"]
        )
        for file_name, content in zip(runs.values, pc.binary_join(lines_by_run, b"\n")):
            yield file_name.as_py(), content.as_py() + b"\n"
