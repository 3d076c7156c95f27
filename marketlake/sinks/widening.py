"""An append-only table with additive schema evolution."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from marketlake.operators.inference import widened
from marketlake.storage import NO_CHECKSUM_FILE_OPTIONS, Folder, Location

_DRAFT_NAME = "draft"


class WideningTable:
    """A Parquet table to which each load may add columns. Existing column types never change.

    Rows written before a column was added read as null in that column.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._schemas = self.folder / "_schemas"

    def schema(self) -> StructType:
        column_counts = [int(name) for name in self._schemas.names() if name.isdigit()]
        if not column_counts:
            return StructType()
        return StructType.fromJson(
            json.loads(self._schemas.read_text(str(max(column_counts))))
        )

    def widen(self, column_types: Mapping[str, DataType]) -> StructType:
        """Create the table if needed, add any missing columns, and return the merged schema."""
        existing_schema = self.schema()
        merged_schema = widened(existing_schema, column_types)
        if len(merged_schema) > len(existing_schema):
            self._schemas.write_text(_DRAFT_NAME, merged_schema.json())
            self._schemas.change_mark(_DRAFT_NAME, str(len(merged_schema)))
        return merged_schema

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must match the table's schema."""
        df.write.options(**NO_CHECKSUM_FILE_OPTIONS).mode("append").parquet(
            self.folder.path
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(self.folder.path)
