"""Tables stored as plain Parquet folders that any tool can read. Each supports a single writer."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    raise_error,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from marketlake.operators import keyed
from marketlake.operators.shaping import get_broadcast_threshold, estimate_size_bytes
from marketlake.schemas import LONG, build_schema
from marketlake.session import cached
from marketlake.sinks.partitioning import Partitioning
from marketlake.storage import (
    NO_CHECKSUM_FILE_OPTIONS,
    Folder,
    Location,
    quick_listing,
    wide_writing,
)

SMALL_FILE_BYTES = 32 * 2**20
_SMALL_FILES_TOLERATED = 16
_SMALL_PARTITION_COUNT = 32

_DEFINITION_FILE = "_DECLARATION"
_STAGING_DIR = "_staging"
_REPLACED_DIR = "_replaced"
_WRITERS_DIR = "_writers"
_INTENT_FILE = "_INTENT"
_STAGED_MARKER = "_STAGED"
_PUBLISHED_MARKER = "_PUBLISHED"

# (existing rows matching the batch's keys, batch, key columns) -> merged rows for those keys
MergeFunction = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make a write of ``df`` fail without committing if any of ``columns`` contains a null.

    Apply this last. A later join or filter would let Catalyst push the check down to rows
    that an earlier filter was meant to remove.
    """
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"required column {name} is null"))
            for name in columns
        }
    )


def read_table_definition(spark: SparkSession, location: Location) -> str:
    """Return the table's stored schema and partitioning, or an empty string if there is none."""
    return Folder(spark, location).read_text(_DEFINITION_FILE)


class ParquetTable:
    """A table with a declared schema and no key. Rows are not deduplicated.

    ``partition_specs`` defines the partition columns. ``hidden`` columns are used only by some
    writers, such as a stream. They are optional on write and excluded from reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType,
        *partition_specs: Partitioning,
        hidden: Collection[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.layout = partition_specs
        self.shown = [name for name in schema.names if name not in hidden]

    def create_if_absent(self) -> None:
        """Create the table, or validate that the existing table has the same definition.

        Writing with a different schema would silently drop existing columns in the next rewrite.
        """
        partition_clause = (
            f" PARTITIONED BY ({', '.join(self._levels())})" if self._levels() else ""
        )
        expected = self.schema.simpleString() + partition_clause
        existing = self.folder.read_text(_DEFINITION_FILE)
        if not existing:
            self.folder.write_text(_DEFINITION_FILE, expected)
        elif existing != expected:
            raise ValueError(
                f"{self.folder.path} is declared as {existing}, not as {expected}"
            )

    def append(self, df: DataFrame) -> None:
        """Append the declared columns of ``df``, creating the table if it does not exist."""
        self.create_if_absent()
        self._write(df, self.folder)

    def read(self) -> DataFrame:
        return self._scan(self.folder).select(*self.shown)

    def read_only(self, *values: object) -> DataFrame:
        """Read the rows where the top-level partition's source column is in ``values``."""
        source_col, partition_col, _, derive = self.layout[0]
        filter_values = lit(list(map(str, values))).cast(
            ArrayType(self.schema[source_col].dataType)
        )
        partition_filter = array_contains(
            transform(filter_values, derive), col(partition_col)
        )
        df = self._scan(self.folder).filter(
            partition_filter & array_contains(filter_values, col(source_col))
        )
        return df.select(*self.shown)

    def _levels(self) -> dict[str, DataType]:
        """Return the partition columns and their types, outermost first."""
        return {spec.column: spec.type for spec in self.layout}

    def _conformed(self, df: DataFrame) -> DataFrame:
        included_cols = {*self.shown, *df.columns}
        return df.select(
            *(name for name in self.schema.names if name in included_cols)
        ).to(self.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and rebalance it by partition, splitting large ones."""
        conformed_df = self._conformed(df)
        partition_exprs = {spec.column: spec.value() for spec in self.layout}
        return (
            conformed_df.withColumns(partition_exprs).hint(
                "rebalance", *partition_exprs
            )
            if partition_exprs
            else conformed_df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**NO_CHECKSUM_FILE_OPTIONS).partitionBy(*self._levels())

    def _write(self, df: DataFrame, target: Folder) -> None:
        with wide_writing(df.sparkSession):
            self._writer(self._arranged(df)).mode("append").parquet(target.path)

    def _scan(
        self, base: Folder, subfolders: Collection[str] | None = None
    ) -> DataFrame:
        derived_cols = {
            name: dtype
            for name, dtype in self._levels().items()
            if name not in self.schema.names
        }
        reader = self.spark.read.schema(build_schema(self.schema, **derived_cols))
        with quick_listing(self.spark):
            if subfolders is None:
                return reader.parquet(base.path)
            paths = sorted(f"{base.path}/{subfolder}" for subfolder in subfolders)
            return reader.option("basePath", base.path).parquet(*paths)


class BatchTable(ParquetTable):
    """A table partitioned by batch id. Writing a batch again overwrites it."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.create_if_absent()
        batch_df = self._arranged(df).withColumn("batch", lit(batch_id).cast(LONG))
        writer = self._writer(batch_df).options(partitionOverwriteMode="dynamic")
        with wide_writing(df.sparkSession):
            writer.mode("overwrite").parquet(self.folder.path)

    def _levels(self) -> dict[str, DataType]:
        return {**super()._levels(), "batch": LONG}


class SideTable(BatchTable):
    """A batch table for a job's low-volume side output, rebalanced to avoid small files."""

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(df).hint("rebalance")


class PartitionedTable(ParquetTable):
    """A table that supports partition-level overwrites and exactly-once appends.

    A partition is identified by its values, joined by slashes. Each change is written once to a
    staging folder and then published by moving it into place. If publishing is interrupted, reads
    get the remaining data from the staging folder, and the next write completes the move.
    """

    def read(self) -> DataFrame:
        return (
            self.read_partitions(self.partitions())
            if self._unpublished()
            else super().read()
        )

    def partitions(self) -> set[str]:
        return self._partitions_in(self.folder) | self._partitions_in(
            self._unpublished()
        )

    def read_partitions(
        self, partitions: Collection[str], with_hidden: bool = False
    ) -> DataFrame:
        """Read the given existing partitions without listing files in any others."""
        staging = self._unpublished()
        published = set(partitions)
        staged = self._partitions_in(staging) & published
        if staged:
            published = (
                published & self._partitions_in(self.folder)
                if _read_staging_manifest(staging)
                else published - staged
            )
        df = self._scan(self.folder, list(map(self._subfolder, published)))
        if staged:
            df = df.unionByName(self._scan(staging, list(map(self._subfolder, staged))))
        return df.select(*(self.schema.names if with_hidden else self.shown))

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._write(df, self.folder)

    def append_once(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Append a batch unless ``writer_id`` has already committed it. Batch ids must increase."""
        self.recover()
        if batch_id > int((self.folder / _WRITERS_DIR).read_text(writer_id) or -1):
            self._change(df, {writer_id: batch_id})

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Call ``recover`` before reading them."""
        self._change(df, {})

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> set[str]:
        """Compact and return the partitions with multiple small files. The data is unchanged."""
        self.recover()
        small_files_df = self._scan(self.folder).filter(
            col("_metadata.file_size") < small_file_bytes
        )
        file_counts_df = small_files_df.groupBy(concat_ws("/", *self._levels())).agg(
            count_distinct("_metadata.file_path").alias("files")
        )
        fragmented = {
            partition for partition, _ in file_counts_df.filter("files > 1").collect()
        }
        if fragmented:
            self.rewrite_partitions(self.read_partitions(fragmented, with_hidden=True))
        return fragmented

    def recover(self) -> None:
        """Create the table if needed, and publish any change that was interrupted after staging."""
        self.create_if_absent()
        if staging := self._unpublished():
            self._publish(staging)

    def superseded(self) -> list[str]:
        """List the folders of replaced partitions for retention cleanup. Reads never use them."""
        replaced_dir = self.folder / _REPLACED_DIR
        return [f"{replaced_dir.path}/{name}" for name in replaced_dir.names()]

    def _change(self, df: DataFrame, manifest: dict[str, int]) -> None:
        """Stage and publish ``df``. Overwrite partitions if ``manifest`` is empty, else append."""
        with (self.folder / _STAGING_DIR).staging() as staging:
            self._write(df, staging)
            staging.write_text(_INTENT_FILE, json.dumps(manifest))
            staging.change_mark(_INTENT_FILE, _STAGED_MARKER)
            self._publish(staging)

    def _publish(self, staging: Folder) -> None:
        if manifest := _read_staging_manifest(staging):
            self._add_files(staging)
            for writer_id, batch_id in manifest.items():
                (self.folder / _WRITERS_DIR).write_text(writer_id, str(batch_id))
        else:
            self._overwrite(staging)
        staging.change_mark(_STAGED_MARKER, _PUBLISHED_MARKER)

    def _add_files(self, staging: Folder) -> None:
        for partition in self._partitions_in(staging) - self._partitions_in(
            self.folder
        ):
            staging.move(self._subfolder(partition), self.folder)
        for file in staging.matching(f"{self._any_subfolder()}/part-*"):
            staging.move(file, self.folder)

    def _overwrite(self, staging: Folder) -> None:
        archive_dir = self.folder / _REPLACED_DIR / staging.path.rpartition("/")[2]
        existing_partitions = self._partitions_in(self.folder)
        for partition in self._partitions_in(staging):
            subfolder = self._subfolder(partition)
            if partition in existing_partitions:
                self.folder.move(subfolder, archive_dir, subfolder.replace("/", ","))
            staging.move(subfolder, self.folder)

    def _unpublished(self) -> Folder | None:
        """Return the staging folder of the unpublished change, if any. There is at most one."""
        staging_root = self.folder / _STAGING_DIR
        staged = (
            name
            for name in staging_root.names()
            if staging_root.has(f"{name}/{_STAGED_MARKER}")
        )
        return next((staging_root / name for name in staged), None)

    def _subfolder(self, partition: str) -> str:
        return "/".join(map("=".join, zip(self._levels(), partition.split("/"))))

    def _any_subfolder(self) -> str:
        return "/".join(f"{column}=*" for column in self._levels())

    def _partitions_in(self, folder: Folder | None) -> set[str]:
        paths = folder.matching(self._any_subfolder()) if folder else []
        return {
            "/".join(segment.partition("=")[2] for segment in path.split("/"))
            for path in paths
        }


class KeyedTable(PartitionedTable):
    """A table with one row per key. A merge writes only the partitions with changed rows.

    A key must always map to the same partition. Merges are idempotent, so an interrupted merge
    can simply be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        *partition_specs: Partitioning,
        hidden: Collection[str] = (),
    ):
        super().__init__(spark, location, schema, *partition_specs, hidden=hidden)
        self.key = list(key)

    def upsert(self, batch_df: DataFrame, version: str | None = None) -> set[str]:
        """Insert new keys, fully replace matching rows, and return the partitions written.

        ``batch_df`` must have one row per key. With a ``version`` column, a row is replaced only by
        a higher version, so batches may arrive out of order. An existing null version ranks lowest.
        """
        self.recover()
        batch_df = self._conformed(batch_df)
        if not (existing_partitions := self.partitions()):
            return self._load(batch_df)
        if (table_df := self._whole_if_small(existing_partitions)) is not None:
            return self._store(self._changes(batch_df, table_df, version))
        with cached(batch_df):
            matched_df = self._matching(
                self._touched(batch_df, existing_partitions), batch_df
            )
            return self._store(self._changes(batch_df, matched_df, version))

    def merge(self, batch_df: DataFrame, merge_fn: MergeFunction) -> set[str]:
        """Merge the batch into the table using ``merge_fn``, and return the partitions written."""
        self.recover()
        if not self.partitions():
            empty_df = self.read_partitions([], with_hidden=True)
            return self._load(merge_fn(empty_df.limit(0), batch_df, self.key))
        with cached(batch_df):
            matched_df = self._matching(self.rows_near(batch_df), batch_df)
            merged_df = self._conformed(merge_fn(matched_df, batch_df, self.key))
            # An insert-only merge yields only new keys, so there are no existing rows to compare.
            existing_df = (
                matched_df.limit(0) if merge_fn is keyed.insert_missing else matched_df
            )
            return self._store(self._changes(merged_df, existing_df))

    def rows_near(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing partitions that ``batch_df`` affects, including hidden columns.

        A small table is returned in full, which is cheaper than computing the affected partitions.
        """
        self.recover()
        table_df = self._whole_if_small(existing_partitions := self.partitions())
        return (
            self._touched(batch_df, existing_partitions)
            if table_df is None
            else table_df
        )

    def _whole_if_small(self, existing_partitions: set[str]) -> DataFrame | None:
        if len(existing_partitions) > _SMALL_PARTITION_COUNT:
            return None
        table_df = self.read_partitions(existing_partitions, with_hidden=True)
        return (
            table_df
            if estimate_size_bytes(table_df) <= get_broadcast_threshold(self.spark)
            else None
        )

    def _touched(self, batch_df: DataFrame, existing_partitions: set[str]) -> DataFrame:
        batch_partitions = {
            value
            for (value,) in batch_df.select(self._partition()).distinct().collect()
        }
        return self.read_partitions(
            batch_partitions & existing_partitions, with_hidden=True
        )

    def _matching(self, df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return df.join(batch_df.select(*self.key), self.key, "left_semi")

    def _changes(
        self, incoming_df: DataFrame, existing_df: DataFrame, version: str | None = None
    ) -> DataFrame:
        """Return the new and changed rows, with a ``known`` flag for keys that already exist.

        With ``version``, only that column and the key are read from the existing rows.
        """
        state = struct(version) if version else struct(*self.shown)
        before = col("before")
        joined_df = incoming_df.join(
            existing_df.select(*self.key, state.alias("before")), self.key, "left"
        )
        changed_df = joined_df.filter(
            before.isNull() | (state > before if version else state != before)
        )
        return changed_df.select(*self.schema.names, before.isNotNull().alias("known"))

    def _load(self, df: DataFrame) -> set[str]:
        self._write(df, self.folder)
        return self.partitions()

    def _store(self, changes_df: DataFrame) -> set[str]:
        """Append insert-only changes. Rewrite partitions on updates or if they need compaction."""
        with cached(changes_df):
            has_updates = dict(
                changes_df.groupBy(self._partition()).agg(bool_or("known")).collect()
            )
            df = changes_df.drop("known")
            existing_df = self.read_partitions(
                self.partitions() & set(has_updates), with_hidden=True
            )
            if any(has_updates.values()) or _needs_compaction(
                existing_df, len(has_updates)
            ):
                self.rewrite_partitions(keyed.upsert(existing_df, df, self.key))
            elif has_updates:
                self._write(df, self.folder)
        return set(has_updates)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(require_non_null(df, self.key))

    def _partition(self) -> Column:
        return concat_ws("/", *(spec.value() for spec in self.layout))


def _needs_compaction(df: DataFrame, num_partitions: int) -> bool:
    max_files = (
        estimate_size_bytes(df) // SMALL_FILE_BYTES
        + num_partitions * _SMALL_FILES_TOLERATED
    )
    return len(df.inputFiles()) > max_files


def _read_staging_manifest(staging: Folder) -> dict[str, int]:
    return json.loads(staging.read_text(_STAGED_MARKER))
