"""Relational database tables accessed through JDBC.

Executors never write directly to the target: Spark commits per task, so a lost executor could
leave a partial or duplicated load. They write to a staging table in parallel, its row count is
validated, and a single set-based statement then applies the load atomically.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import DATE, INT, LONG
from marketlake.session import get_parallelism, is_local_mode
from marketlake.sinks.dialects import get_dialect
from marketlake.storage import Folder, get_shared_dir

_MAX_STAGING_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000


class Database:
    """A database's JDBC URL, credentials and per-job connection limit.

    ``jdbc_class`` is the JDBC driver class, needed if its jar isn't on the JVM's system classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        jdbc_class: str | None = None,
        max_connections: int = 16,
    ):
        self.spark = spark
        self.dialect = get_dialect(url)
        self.connections = min(max_connections, get_parallelism(spark))
        settings = {
            "url": url,
            "user": user,
            "password": password,
            "driver": jdbc_class,
        }
        self.options = {
            name: value for name, value in settings.items() if value is not None
        }
        if jdbc_class:
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                jdbc_class
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.marketlake.jdbc.*``, or an embedded one."""
        url, user, password, jdbc_class = (
            spark.conf.get(f"spark.marketlake.jdbc.{name}", None)
            for name in ("url", "user", "password", "class")
        )
        return (
            cls(spark, url, user, password, jdbc_class) if url else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a Derby database embedded in the driver JVM, for trying out jobs in local mode.

        Executors in other processes can't open it. A cluster needs a database server.
        """
        shared_uri = urlparse(get_shared_dir(spark))
        if not is_local_mode(spark) or shared_uri.scheme not in ("", "file"):
            raise ValueError(
                "set spark.marketlake.jdbc.url to a database that executors can reach"
            )
        derby_home = (
            f"{shared_uri.path}/marketlake/derby-{spark.sparkContext.applicationId}"
        )
        Folder(spark, f"file:{derby_home}").create()
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_home}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{derby_home}/data;create=true")

    def table(self, name: str, key: Sequence[str] = ()) -> "DatabaseTable":
        return DatabaseTable(self, name, key)

    def has_table(self, name: str) -> bool:
        try:
            self.single_row(
                f"SELECT COUNT(*) FROM {self.dialect.quote(name)} WHERE 1 = 0"
            )
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() == self.dialect.no_such_table:
                return False
            raise
        return True

    def table_names(self) -> list[str]:
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            return sorted(
                tables.getString("TABLE_NAME") for _ in iter(tables.next, False)
            )

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def single_row(self, query: str) -> list[str | None]:
        """Run an aggregate query and return the values of its single row as strings."""
        with self._connection() as connection:
            with closing(
                connection.createStatement().executeQuery(query)
            ) as result_set:
                result_set.next()
                column_count = result_set.getMetaData().getColumnCount()
                return [
                    result_set.getString(index + 1) for index in range(column_count)
                ]

    def _connection(self) -> closing:
        connection_args = [
            self.options.get(name) for name in ("url", "user", "password")
        ]
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(*connection_args)
        )


class DatabaseTable:
    """A database table with the same write interface as the Parquet tables."""

    def __init__(self, database: Database, name: str, key: Sequence[str] = ()):
        self.database = database
        self.name = name
        self.key = list(key)
        self._sql = database.dialect

    def exists(self) -> bool:
        return self.database.has_table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating, creating the table if it doesn't exist."""
        with self._staged(df) as staging_table:
            if not self._create_from(staging_table):
                self.database.execute(
                    self._sql.insert(staging_table, self.name, df.columns)
                )

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and fully overwrite matching rows. ``df`` must have one row per key."""
        if not self.key:
            raise ValueError(f"an upsert into {self.name} needs a key")
        with self._staged(df.sortWithinPartitions(*self.key)) as staging_table:
            if not self._create_from(staging_table):
                self.database.execute(
                    self._sql.upsert(staging_table, self.name, df.columns, self.key)
                )

    def replace(self, df: DataFrame) -> None:
        """Replace the data and schema, keeping the old table until the new one is complete."""
        with self._staged(df) as staging_table:
            if not self._create_from(staging_table):
                self.database.execute(
                    *self._keying(staging_table),
                    *self._sql.swap(staging_table, self.name),
                )

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first date or integer column."""
        database = self.database
        table = self._sql.quote(self.name)
        reader = database.spark.read.format("jdbc")
        reader = reader.options(
            **database.options, dbtable=table, fetchsize=_JDBC_BATCH_SIZE
        )
        partition_candidates = [
            f.name for f in reader.load().schema if f.dataType in (DATE, INT, LONG)
        ]
        if partition_candidates:
            column = self._sql.quote(partition_candidates[0])
            lower_bound, upper_bound = database.single_row(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=column, numPartitions=database.connections
                )
                reader = reader.options(lowerBound=lower_bound, upperBound=upper_bound)
        return reader.load()

    def _keying(self, staging_table: str) -> list[str]:
        return [self._sql.add_primary_key(staging_table, self.key)] if self.key else []

    def _create_from(self, staging_table: str) -> bool:
        """Promote ``staging_table`` if the target is missing. Exactly one concurrent writer wins."""
        if self.exists():
            return False
        try:
            self.database.execute(
                *self._keying(staging_table), self._sql.rename(staging_table, self.name)
            )
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield a staging table containing each row of ``df`` exactly once, and drop it on exit."""
        database = self.database
        expected_count = df.count()
        writer = df.write.format("jdbc").mode("append").options(**database.options)
        writer = writer.options(
            numPartitions=database.connections, batchsize=_JDBC_BATCH_SIZE
        )
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex}"
            database.execute(self._sql.create(staging_table, df.schema, self.key))
            try:
                writer.option("dbtable", self._sql.quote(staging_table)).save()
                (actual_count,) = database.single_row(
                    f"SELECT COUNT(*) FROM {self._sql.quote(staging_table)}"
                )
                if int(actual_count) == expected_count:
                    yield staging_table
                    return
            finally:
                if database.has_table(staging_table):
                    database.execute(self._sql.drop(staging_table))
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )
