"""Registers tables in the Spark catalog so that they can be queried with SQL."""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from marketlake.schemas import BOOLEAN, LONG, STRING, build_schema
from marketlake.sinks.tables import require_non_null
from marketlake.storage import Folder, Location

# Parquet tables don't preserve NOT NULL, so required columns are stored as a table property.
_REQUIRED_KEY = "marketlake.required"
_LISTING_SCHEMA = build_schema(
    table_name=STRING,
    column_name=STRING,
    data_type=STRING,
    is_required=BOOLEAN,
    is_partition=BOOLEAN,
    row_count=LONG,
)


class TableDefinition(NamedTuple):
    name: str
    schema: StructType
    required: Sequence[str] = ()
    partitioned_by: str | None = None


class Namespace:
    """A catalog database whose tables are stored under one location."""

    def __init__(self, spark: SparkSession, name: str, location: Location):
        self.spark = spark
        self._name = _quote_identifier(name)
        self._path = Folder(spark, location).uri()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {_quote_literal(self._path)}"
        )

    def declare(self, table: TableDefinition) -> None:
        """Create the table if it does not exist. An existing table keeps its data and schema.

        Without a metastore, catalog entries are lost when the session ends. Declaring the table
        again registers the data already stored at its location.
        """
        name = self._qualified(table.name)
        partition_col = table.partitioned_by
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_col)})"
            if partition_col
            else ""
        )
        folder = Folder(self.spark, self._path) / table.name
        is_new = not self.spark.catalog.tableExists(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_quote_literal(folder.path)} "
            f"TBLPROPERTIES ('{_REQUIRED_KEY}' = {_quote_literal(json.dumps(list(table.required)))})"
        )
        folder.create()
        if is_new and partition_col and folder.names():
            self.spark.catalog.recoverPartitions(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name. A null in a required column fails the whole load."""
        required_cols, partition_cols = self._constraints(name)
        df = require_non_null(df.select(*self.read(name).columns), required_cols)
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        df.write.insertInto(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self._name}").collect()
        return sorted(
            table["tableName"] for table in tables if not table["isTemporary"]
        )

    def listing(self) -> DataFrame:
        """Return one row per table and column, including the table's row count."""
        table_dfs = [self._describe(name) for name in self.table_names()]
        if not table_dfs:
            return self.spark.createDataFrame([], _LISTING_SCHEMA)
        return reduce(DataFrame.union, table_dfs)

    def _describe(self, name: str) -> DataFrame:
        df = self.read(name)
        required_cols, partition_cols = self._constraints(name)
        column_structs = [
            struct(
                *map(
                    lit,
                    (
                        name,
                        column,
                        dtype,
                        column in required_cols,
                        column in partition_cols,
                    ),
                )
            )
            for column, dtype in df.dtypes
        ]
        count_df = df.agg(count("*").alias("row_count"))
        return count_df.select(inline(array(*column_structs)), "row_count").toDF(
            *_LISTING_SCHEMA.names
        )

    def _constraints(self, name: str) -> tuple[list[str], list[str]]:
        """Return the table's required columns and partition columns."""
        describe_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(name)} AS JSON"
        )
        metadata = json.loads(describe_df.first()[0])
        required_cols = json.loads(
            metadata.get("table_properties", {}).get(_REQUIRED_KEY, "[]")
        )
        return required_cols, metadata.get("partition_columns", [])

    def _qualified(self, name: str) -> str:
        return f"{self._name}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
