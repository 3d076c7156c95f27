"""SQL dialects for the supported relational databases."""

from collections.abc import Sequence

from pyspark.sql.types import StructField, StructType

from marketlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MAX_SYMBOL_LENGTH,
    STRING,
)

_SQL_TYPES = {
    BOOLEAN: "BOOLEAN",
    DATE: "DATE",
    DOUBLE: "DOUBLE PRECISION",
    INT: "INTEGER",
    LONG: "BIGINT",
}


class StandardSqlDialect:
    """Standard SQL, as implemented by Apache Derby."""

    quote_mark = '"'
    no_such_table = "42X05"
    text_type = "CLOB"
    # Derby measures length in UTF-16 code units, and one character can take two.
    key_text_type = f"VARCHAR({2 * MAX_SYMBOL_LENGTH})"

    def quote(self, *identifiers: str) -> str:
        quote_char = self.quote_mark
        return ", ".join(
            quote_char + name.replace(quote_char, quote_char * 2) + quote_char
            for name in identifiers
        )

    def create(self, table: str, schema: StructType, key: Sequence[str]) -> str:
        """Build a CREATE TABLE statement whose ``key`` columns can later become the primary key."""
        column_defs = [
            f"{self.quote(f.name)} {self._column_type(f, f.name in key)}"
            for f in schema
        ]
        return f"CREATE TABLE {self.quote(table)} ({', '.join(column_defs)})"

    def add_primary_key(self, table: str, key: Sequence[str]) -> str:
        return f"ALTER TABLE {self.quote(table)} ADD PRIMARY KEY ({self.quote(*key)})"

    def drop(self, table: str) -> str:
        return f"DROP TABLE {self.quote(table)}"

    def rename(self, table: str, new_name: str) -> str:
        return f"RENAME TABLE {self.quote(table)} TO {self.quote(new_name)}"

    def swap(self, source: str, target: str) -> list[str]:
        """Build statements that replace ``target`` with ``source`` with no downtime for readers."""
        return [self.drop(target), self.rename(source, target)]

    def insert(self, source: str, target: str, columns: Sequence[str]) -> str:
        column_list = self.quote(*columns)
        select_sql = f"SELECT {column_list} FROM {self.quote(source)}"
        return f"INSERT INTO {self.quote(target)} ({column_list}) {select_sql}"

    def upsert(
        self, source: str, target: str, columns: Sequence[str], key: Sequence[str]
    ) -> str:
        quoted_columns = [self.quote(column) for column in columns]
        quoted_keys = [self.quote(column) for column in key]
        merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in quoted_keys)
        assignments = ", ".join(
            f"{name} = s.{name}" for name in quoted_columns if name not in quoted_keys
        )
        return (
            f"MERGE INTO {self.quote(target)} t USING {self.quote(source)} s ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)}) "
            f"VALUES ({', '.join(f's.{name}' for name in quoted_columns)})"
        )

    def _column_type(self, field: StructField, is_key: bool) -> str:
        text_type = self.key_text_type if is_key else self.text_type
        column_type = (
            text_type if field.dataType == STRING else _SQL_TYPES[field.dataType]
        )
        return f"{column_type} NOT NULL" if is_key else column_type


class MySqlDialect(StandardSqlDialect):
    """MySQL 8. Text columns use a binary collation because the default is case-insensitive."""

    quote_mark = "`"
    no_such_table = "42S02"
    text_type = "LONGTEXT COLLATE utf8mb4_0900_bin"
    key_text_type = f"VARCHAR({MAX_SYMBOL_LENGTH}) COLLATE utf8mb4_0900_bin"

    def swap(self, source: str, target: str) -> list[str]:
        old_table = f"{source}_old"
        rename_sql = f"{self.rename(target, old_table)}, {self.quote(source)} TO {self.quote(target)}"
        return [rename_sql, self.drop(old_table)]

    def upsert(
        self, source: str, target: str, columns: Sequence[str], key: Sequence[str]
    ) -> str:
        update_columns = [self.quote(column) for column in columns if column not in key]
        assignments = ", ".join(f"{name} = s.{name}" for name in update_columns)
        return f"{self.insert(source, target, columns)} s ON DUPLICATE KEY UPDATE {assignments}"


def get_dialect(url: str) -> StandardSqlDialect:
    for prefix, dialect_class in {
        "jdbc:derby:": StandardSqlDialect,
        "jdbc:mysql:": MySqlDialect,
    }.items():
        if url.startswith(prefix):
            return dialect_class()
    raise ValueError("the database address must start with jdbc:mysql: or jdbc:derby:")
