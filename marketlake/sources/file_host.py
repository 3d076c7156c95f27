"""Live and recorded clients for downloading bulk CSV files."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from marketlake.functions.columns import integer_divide
from marketlake.functions.csv import ends_in_quotes
from marketlake.operators.csv_records import (
    assemble_multiline_records,
    separate_multiline_files,
)
from marketlake.operators.joins import balanced_join
from marketlake.schemas import CSV_LINE_SCHEMA
from marketlake.sources.http import HttpClient

_ATTEMPT_COLUMNS = ("file_id", "url", "fetched_at", "http_status", "content_length")
_LINES_PER_SPLIT = 500_000


class Downloads(NamedTuple):
    """Download results: one row per attempt in ``attempts``, and the file contents in ``lines``."""

    attempts: DataFrame
    lines: DataFrame


class FileHost(Protocol):
    def download(self, urls_df: DataFrame) -> Downloads:
        """Download each distinct ``url`` in ``urls_df``."""


@dataclass(frozen=True)
class LiveFileHost:
    """Downloads files on the executors, one at a time per task.

    A quoted line break stays within its record and is normalized to LF.
    """

    client: HttpClient = HttpClient()

    def download(self, urls_df: DataFrame) -> Downloads:
        downloads_df = self.client.download(urls_df.select("url").distinct())
        downloads_df = downloads_df.withColumnRenamed("call_id", "file_id")
        lines_df = downloads_df.filter(isnotnull("line_no")).select(
            *CSV_LINE_SCHEMA.names,
            integer_divide(col("line_no"), _LINES_PER_SPLIT).alias("split"),
            ends_in_quotes(col("line_text")).alias("opens"),
        )
        single_line_df, multiline_df = separate_multiline_files(lines_df)
        records_df = single_line_df.select(*CSV_LINE_SCHEMA.names)
        if multiline_df is not None:
            ordered_df = multiline_df.withColumnRenamed("line_no", "read_order")
            records_df = records_df.union(assemble_multiline_records(ordered_df))
        return Downloads(
            downloads_df.filter(isnull("line_no")).select(*_ATTEMPT_COLUMNS), records_df
        )


@dataclass(frozen=True)
class RecordedFileHost:
    """Replays every recorded download of each requested URL."""

    attempts: DataFrame
    lines: DataFrame

    def download(self, urls_df: DataFrame) -> Downloads:
        distinct_urls_df = urls_df.select("url").distinct()
        attempts_df = balanced_join(
            self.attempts, distinct_urls_df, ["url"], "left_semi"
        )
        return Downloads(attempts_df.select(*_ATTEMPT_COLUMNS), self.lines)
