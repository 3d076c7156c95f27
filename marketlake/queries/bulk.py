"""Queries that load the bulk CSV files."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake import tables
from marketlake.functions.columns import all_not_null
from marketlake.operators.history import current_bars
from marketlake.plans import bulk
from marketlake.plans.incremental import IncrementalPriceLoad
from marketlake.queries.run import QueryRun, split_into_two_loads
from marketlake.reports import profiles
from marketlake.schemas import BAR_COLUMNS, STRING
from marketlake.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def replace_prices_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the price table with all price files and return it."""
    run = QueryRun(spark, data_dir)
    table = run.versioned("prices")
    bulk.replace_prices(run.input("price_csv_lines"), table, run.aside)
    return table.read()


def replace_prices_from_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the price table with the latest complete download per URL and return it."""
    run = QueryRun(spark, data_dir)
    table = run.versioned("prices")
    bulk.download_and_replace_prices(*run.downloads("price"), table, run.aside)
    return table.read()


def replace_margin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the margin table with the downloaded margin files and profile its columns."""
    run = QueryRun(spark, data_dir)
    table = run.versioned("margin")
    lines = bulk.download_latest(*run.downloads("margin"), run.aside)
    if bulk.replace_margin_data(lines, table, run.aside):
        return profiles.column_profile(table.read(), ["total"])
    return profiles.no_columns(spark, ["total"])


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fully valid price files to the warehouse and return all warehouse rows."""
    run = QueryRun(spark, data_dir)
    warehouse = Warehouse(spark, run.path("warehouse"))
    bulk.load_warehouse(run.input("price_csv_lines"), warehouse, run.aside)
    return warehouse.read(datetime.date.min, datetime.date.max)


def warehouse_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse with stored bars, overwrite it with the latest downloads and return it."""
    run = QueryRun(spark, data_dir)
    warehouse = Warehouse(spark, run.path("warehouse"))
    warehouse.load(run.input("bar_history").filter(all_not_null(BAR_COLUMNS)))
    lines = bulk.download_latest(*run.downloads("price"), run.aside)
    if not bulk.load_warehouse(lines, warehouse, run.aside, "truncate"):
        log.warning("no download had a usable row, so the warehouse was left as it is")
    return warehouse.read(datetime.date.min, datetime.date.max)


def backfill_from_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a keyed table of the current bars from the price files and return it."""
    run = QueryRun(spark, data_dir)
    table = run.keyed(tables.keyed_bars, "bar_history", source=STRING)
    table.upsert(
        current_bars(run.input("bar_history")).withColumn("source", lit("api"))
    )
    bulk.backfill_bars(run.input("price_csv_lines"), table, run.aside)
    return table.read()


def resume_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier price files, then all files twice, and return each line exactly once."""
    run = QueryRun(spark, data_dir)
    lines = run.input("price_csv_lines")
    loader = IncrementalPriceLoad(spark, run.path("prices"), run.path("ledger"))
    first_batch, _ = split_into_two_loads(lines, "file_id")
    for batch in (first_batch, lines, lines):
        loader.run(batch)
    return loader.table.read()
