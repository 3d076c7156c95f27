"""Reads CSV files from storage as numbered records.

Spark's CSV reader maps all files to one header by position, doesn't expose record numbers, and
reads a multiline file in a single task. The files are therefore read as text, in splits. Records
are numbered within each split, and only the per-split counts are shuffled to compute the offsets.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    xxhash64,
)

from marketlake.functions.csv import ends_in_quotes
from marketlake.operators.csv_records import (
    SPLIT_KEY,
    assemble_multiline_records,
    separate_multiline_files,
)
from marketlake.operators.joins import lookup
from marketlake.storage import Location, materialize, quick_listing


def read_csv_files(
    spark: SparkSession, *locations: Location
) -> tuple[DataFrame, DataFrame]:
    """Return the files at ``locations`` (``file_id``, ``path``) and their records.

    Each record has ``file_id``, ``line_no`` (starting at 1 for the header), ``line_text`` and
    ``file_order``. ``file_id`` is a hash of the path, so it is stable across runs. ``file_order``
    sorts by modification time, then by path.

    Records end in LF or CRLF, and quoted line breaks are preserved unchanged. If a quote is still
    open at the end of a file, each line from that quote onward becomes an unterminated record.
    """
    with quick_listing(spark):
        paths = list(map(os.fspath, locations))
        text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    scanned_df = text_df.select(
        xxhash64(path).alias("file_id"),
        struct(modified_at.alias("modified"), path.alias("path")).alias("file_order"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
        ends_in_quotes(col("value")).alias("opens"),
    )
    lines_df = materialize(scanned_df, "csv-lines")
    single_line_df, multiline_df = separate_multiline_files(lines_df)
    records_df = _number_single_line_records(single_line_df)
    if multiline_df is not None:
        records_df = records_df.union(
            assemble_multiline_records(multiline_df, "file_order")
        )
    files_df = lines_df.select("file_id", "file_order.path").distinct()
    return files_df, records_df.withColumn(
        "line_text", regexp_replace("line_text", r"\r\z", "")
    )


def _number_single_line_records(lines_df: DataFrame) -> DataFrame:
    """Assign line numbers in files with no quoted line breaks, without shuffling the lines."""
    splits_df = lines_df.groupBy(*SPLIT_KEY).agg(
        F.min("read_order").alias("first_read"), count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    offset = F.sum("lines").over(file_window) - col("lines") - col("first_read")
    line_no = (col("read_order") + col("offset") + 1).alias("line_no")
    with_offsets_df = lookup(
        lines_df, splits_df.select(*SPLIT_KEY, offset.alias("offset")), SPLIT_KEY
    )
    return with_offsets_df.select("file_id", line_no, "line_text", "file_order")
