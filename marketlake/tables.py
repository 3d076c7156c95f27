"""Schemas, keys and partitioning of the tables maintained by the batch jobs.

Keyed price tables are partitioned by month and symbol hash bucket, so correcting one day rewrites
one month, and correcting one symbol's history rewrites one bucket. The bucket count is set when a
table is created; later jobs may omit it.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from marketlake.operators.shaping import estimate_size_bytes
from marketlake.schemas import (
    BAR_SCHEMA,
    BAR_COLUMNS,
    BAR_FIELDS,
    BAR_KEY,
    COURSE_SCHEMA,
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    REQUEST_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from marketlake.sinks.csv_export import CsvExport
from marketlake.sinks.namespace import TableDefinition
from marketlake.sinks.partitioning import (
    Partitioning,
    partition_by_hash,
    partition_by_label,
    partition_by_month,
)
from marketlake.sinks.tables import KeyedTable, ParquetTable, read_table_definition
from marketlake.sources.inputs import get_input_path
from marketlake.storage import Location

KEY_BUCKETS = 4
_BYTES_PER_BUCKET = 4 * 2**30
BY_TRADE_MONTH = partition_by_month("trade_date")
DECLARED_PRICE_TABLES = (
    TableDefinition("bars_heap", BAR_SCHEMA),
    TableDefinition("bars_keyed", BAR_SCHEMA, required=BAR_KEY),
    TableDefinition(
        "bars_warehouse", BAR_SCHEMA, required=BAR_COLUMNS, partitioned_by="trade_date"
    ),
)
_RESPONSE_SCHEMA = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)


def open_input_table(
    spark: SparkSession, data_dir: Location, table_name: str
) -> ParquetTable:
    """Open an input table in ``data_dir``. Each read picks up the files present at that time."""
    return ParquetTable(
        spark, get_input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def bar_heap(spark: SparkSession, location: Location) -> ParquetTable:
    """Open the table of raw bars, including duplicates."""
    return ParquetTable(spark, location, BAR_SCHEMA)


def market_bars(spark: SparkSession, location: Location) -> ParquetTable:
    """Open the table of raw bars partitioned by market."""
    return ParquetTable(
        spark,
        location,
        build_schema(BAR_SCHEMA, market=STRING),
        partition_by_label("market"),
    )


def keyed_bars(
    spark: SparkSession,
    location: Location,
    buckets: int | None = None,
    **extra_columns: DataType
) -> KeyedTable:
    """Open the bar table keyed by symbol and trade date, shared by batch and streaming jobs.

    Fetched bars also store a ``response_id``, hidden from reads unless listed in ``extra_columns``.
    """
    schema = build_schema(BAR_SCHEMA, **(extra_columns | {"response_id": LONG}))
    hidden_columns = {"response_id"} - extra_columns.keys()
    return open_keyed_bar_table(spark, location, schema, buckets, hidden_columns)


def keyed_prices(
    spark: SparkSession, location: Location, buckets: int | None = None
) -> KeyedTable:
    """Open the closing price table keyed by symbol and trade date."""
    schema = build_schema(stock_id=STRING, trade_date=DATE, price=DOUBLE)
    return open_keyed_bar_table(spark, location, schema, buckets)


def open_keyed_bar_table(
    spark: SparkSession,
    location: Location,
    schema: StructType,
    buckets: int | None,
    hidden_columns: Collection[str] = (),
) -> KeyedTable:
    partitionings = BY_TRADE_MONTH, resolve_key_buckets(
        spark, location, "stock_id", buckets
    )
    return KeyedTable(
        spark, location, schema, BAR_KEY, *partitionings, hidden=hidden_columns
    )


def keyed_courses(
    spark: SparkSession, location: Location, buckets: int | None = None
) -> KeyedTable:
    """Open the course table keyed by ID, with first-seen and last-seen timestamps."""
    schema = build_schema(
        COURSE_SCHEMA,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        page_id=LONG,
        position=INT,
    )
    return KeyedTable(
        spark,
        location,
        schema,
        ["id"],
        resolve_key_buckets(spark, location, "id", buckets),
    )


def resolve_key_buckets(
    spark: SparkSession, location: Location, key_column: str, buckets: int | None
) -> Partitioning:
    """Return a hash partitioning on ``key_column``.

    ``buckets`` defaults to the existing table's bucket count, falling back to ``KEY_BUCKETS``.
    """
    if not buckets:
        bucket_match = re.search(
            r"bucket_of_(\d+)", read_table_definition(spark, location)
        )
        buckets = int(bucket_match[1]) if bucket_match else KEY_BUCKETS
    return partition_by_hash(key_column, buckets)


def buckets_for(source: DataFrame) -> int:
    """Estimate the bucket count that gives ``source`` about 100 MB per bucket per month."""
    return estimate_size_bytes(source) // _BYTES_PER_BUCKET + 1


def request_queue(spark: SparkSession, location: Location) -> ParquetTable:
    """Open the queue of pending ingest requests. Its directory can serve as a streaming source."""
    return ParquetTable(spark, location, REQUEST_SCHEMA)


def open_raw_responses(spark: SparkSession, location: Location) -> ParquetTable:
    """Open the table of requests and their raw responses."""
    return ParquetTable(
        spark, location, build_schema(REQUEST_SCHEMA, _RESPONSE_SCHEMA, elapsed_ms=INT)
    )


def open_retry_ledger(spark: SparkSession, location: Location) -> ParquetTable:
    """Open the log of each request's state, totals and last response per pass that attempted it."""
    schema = build_schema(
        REQUEST_SCHEMA, _RESPONSE_SCHEMA, state=STRING, calls=INT, elapsed_ms=LONG
    )
    return ParquetTable(spark, location, schema)


def bar_export(
    spark: SparkSession, location: Location, prefix: str = "TaiwanStockPrice_"
) -> CsvExport:
    """Return a CSV export with one file per symbol, using the price API's field names."""
    return CsvExport(
        spark, location, BAR_SCHEMA, [field.api_name for field in BAR_FIELDS], prefix
    )


def course_export(
    spark: SparkSession, location: Location, prefix: str = "courses_"
) -> CsvExport:
    """Return a CSV export with one file per category."""
    return CsvExport(spark, location, COURSE_SCHEMA, COURSE_SCHEMA.names, prefix)
