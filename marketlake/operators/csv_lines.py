"""Parse CSV files stored as rows of ``file_id``, ``line_no`` and ``line_text``.

Every file has its own header, so columns are resolved by name per file. Headers are joined to the
lines without shuffling the lines by file, so a large file is still parsed by many tasks.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    isnotnull,
    lit,
    transform,
    when,
)

from marketlake.functions.columns import all_not_null
from marketlake.functions.convert import convert, to_bulk_day, to_day, to_integer
from marketlake.functions.csv import split_line, strip_bom
from marketlake.operators.joins import lookup
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.shaping import (
    select_with_pushdown_barrier,
    repartition_small_input,
)
from marketlake.schemas import BAR_COLUMNS, BAR_FIELDS, BAR_KEY, DATE, BarField

LINE_KEY = ("file_id", "line_no")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the column names (``header``) of each file that has a first line."""
    header = split_line(strip_bom(col("line_text")))
    return lines.filter(col("line_no") == 1).select("file_id", header.alias("header"))


def select_csv_fields(lines: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Parse data lines into string columns; ``column_mapping`` maps each to its header name.

    Empty or missing fields are null. Empty lines and repeated headers are skipped. A line is
    ``ragged`` if its field count differs from the header's, it has an unclosed quote, or its file
    has no header.
    """
    header_names = lit(list(column_mapping.values())).cast("array<string>")
    field_indices = transform(
        header_names, lambda name: array_position("header", name).cast("int") - 1
    )
    headers = extract_file_headers(lines).withColumn("places", field_indices)
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    parsed = repartition_small_input(data_lines, *LINE_KEY).withColumn(
        "fields", split_line(col("line_text"))
    )
    is_repeated_header = isnotnull("fields") & col("fields").eqNullSafe(col("header"))
    field_count_matches = array_size("fields") == array_size("header")
    field_columns = map(_extract_field_text, range(len(column_mapping)), column_mapping)
    return (
        lookup(parsed, headers, ["file_id"])
        .filter(~is_repeated_header)
        .select(
            *LINE_KEY,
            "line_text",
            (~field_count_matches.eqNullSafe(True)).alias("ragged"),
            *field_columns,
        )
    )


def ragged_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter("ragged").select(*LINE_KEY, "line_text")


def drop_ragged_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~col("ragged"))


def extract_raw_price_fields(lines: DataFrame) -> DataFrame:
    """Extract the ten bar columns as raw strings from the data lines of bulk price files."""
    return select_csv_fields(
        lines, {field.column: field.csv_name for field in BAR_FIELDS}
    )


@cache
def price_value(field: BarField) -> Column:
    """Convert a column from ``extract_raw_price_fields`` to its target type."""
    raw_value = col(field.column)
    return (
        to_bulk_day(raw_value) if field.type == DATE else convert(raw_value, field.type)
    )


def decode_price_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of bulk price files into bars, with null for failed conversions.

    A line is ``complete`` if it isn't ``ragged`` and has all ten values. Only incomplete lines
    keep their ``line_text``, for reporting.
    """
    values = {field.column: price_value(field) for field in BAR_FIELDS}
    typed = select_with_pushdown_barrier(
        extract_raw_price_fields(lines), *LINE_KEY, "line_text", "ragged", **values
    )
    is_complete = ~col("ragged") & all_not_null(BAR_COLUMNS)
    return typed.withColumns(
        {"complete": is_complete, "line_text": when(~is_complete, col("line_text"))}
    )


def get_file_orders(lines: DataFrame) -> DataFrame | None:
    """Return each file's ``file_order``, or None if the column is absent.

    The column is present when file ids don't reflect the order of the files.
    """
    if "file_order" not in lines.columns:
        return None
    return lines.filter(col("line_no") == 1).select("file_id", "file_order")


def get_latest_bulk_bars(
    decoded: DataFrame, file_orders: DataFrame | None = None
) -> DataFrame:
    """Return the latest complete bar per symbol and day.

    Rows are ordered by ``file_orders`` (or by file id if omitted), then by line number.
    """
    complete_bars = decoded.filter("complete").select(*LINE_KEY, *BAR_COLUMNS)
    order_by = LINE_KEY
    if file_orders is not None:
        complete_bars = lookup(complete_bars, file_orders, ["file_id"])
        order_by = ("file_order", "line_no")
    return get_latest_by_key(complete_bars, BAR_KEY, order_by).select(*BAR_COLUMNS)


def get_latest_margin_rows(
    lines: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Return the latest margin row per symbol and day, with ``amount_columns`` as integers.

    Rows are ordered by file id, then by line number.
    """
    column_mapping = {"stock_id": "stock_id", "trade_date": "date"} | {
        name: name for name in amount_columns
    }
    typed = select_with_pushdown_barrier(
        drop_ragged_lines(select_csv_fields(lines, column_mapping)),
        *LINE_KEY,
        "stock_id",
        trade_date=to_day(col("trade_date")),
        **{name: to_integer(col(name)) for name in amount_columns},
    )
    return get_latest_by_key(
        typed.filter(all_not_null(BAR_KEY)), BAR_KEY, LINE_KEY
    ).drop(*LINE_KEY)


def _extract_field_text(index: int, column: str) -> Column:
    """Extract a field as a string column, with null for empty values.

    Written as SQL so that it takes a single JVM call, since files can have thousands of columns.
    """
    return expr(f"nullif(get(fields, get(places, {index})), '') AS `{column}`")
