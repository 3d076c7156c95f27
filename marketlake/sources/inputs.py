"""Read landed input tables with their declared schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import INPUT_SCHEMAS
from marketlake.storage import Location


def get_input_path(data_dir: Location, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{os.fspath(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: Location, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )
