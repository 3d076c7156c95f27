"""Helpers for comparing query results with DuckDB's results on the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.schemas import INPUT_SCHEMAS
from marketlake.sources.inputs import get_input_path


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = get_input_path(data_dir, table_name)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(file_pattern).create_view(table_name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        for row_index in np.flatnonzero(
            ~_values_match(actual[column], expected[column])
        )[:1]:
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{column} differs:\n{actual_row}\n{expected_row}")


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy().astype(bool)
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy().astype(
        bool
    )
