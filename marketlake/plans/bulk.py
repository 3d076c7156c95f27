"""Load bulk CSV files of prices and margin data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from marketlake.functions.convert import convert
from marketlake.operators.csv_lines import (
    LINE_KEY,
    decode_price_lines,
    get_file_orders,
    get_latest_bulk_bars,
    select_csv_fields,
    ragged_lines,
    drop_ragged_lines,
)
from marketlake.operators.downloads import (
    validate_downloads,
    summarize_downloads_by_url,
    assign_content_file_ids,
)
from marketlake.operators.inference import as_field, discover_columns, typed_table
from marketlake.operators.joins import lookup
from marketlake.operators.keyed import insert_missing
from marketlake.schemas import BAR_COLUMNS
from marketlake.session import cached
from marketlake.sinks.database import DatabaseTable
from marketlake.sinks.tables import KeyedTable
from marketlake.sinks.versioned import SideOutputs, VersionedTable
from marketlake.sinks.warehouse import Warehouse
from marketlake.sources.file_host import FileHost


def download_latest(
    urls: DataFrame, host: FileHost, side_outputs: SideOutputs, by_content: bool = False
) -> DataFrame:
    """Return the lines of each URL's latest complete download. Failures go to a side output.

    Every download gets a new ``file_id``. With ``by_content``, the ID is derived from the URL and
    file content instead, giving the stable IDs that a ledger of loaded files requires.
    """
    attempts, lines = host.download(urls)
    validated = side_outputs.write("downloads", validate_downloads(attempts, lines))
    side_outputs.write("failed_downloads", validated.filter(isnotnull("problem")))
    latest_downloads = summarize_downloads_by_url(validated).select("file_id", "url")
    if by_content:
        return assign_content_file_ids(
            lookup(lines, latest_downloads, ["file_id"], "inner")
        )
    return lookup(lines, latest_downloads.drop("url"), ["file_id"], "left_semi")


def replace_prices(
    lines: DataFrame, table: VersionedTable | DatabaseTable, side_outputs: SideOutputs
) -> None:
    """Overwrite a table's rows and schema with the bars from the price files."""
    with cached(decode_price_lines(lines)) as decoded:
        with side_outputs.writing("ragged_lines", ragged_lines(decoded)):
            table.replace(drop_ragged_lines(decoded).select(*BAR_COLUMNS))


def download_and_replace_prices(
    urls: DataFrame,
    host: FileHost,
    table: VersionedTable | DatabaseTable,
    side_outputs: SideOutputs,
) -> bool:
    """Overwrite a table with each URL's latest complete download.

    If the table exists and every download fails, leave it unchanged and return False.
    """
    lines = download_latest(urls, host, side_outputs)
    if table.exists() and lines.isEmpty():
        return False
    replace_prices(lines, table, side_outputs)
    return True


def replace_margin_data(
    lines: DataFrame, table: VersionedTable | DatabaseTable, side_outputs: SideOutputs
) -> list[str]:
    """Overwrite a table from CSV files, inferring their schema.

    Only ``stock_id`` is always typed as a string. Returns the original header names. If no columns
    are found, there is no schema to apply, so the table is left unchanged.
    """
    header_names = discover_columns(lines)
    with cached(_extract_raw_fields(lines, header_names)) as raw:
        with side_outputs.writing("ragged_lines", ragged_lines(raw)):
            if header_names:
                table.replace(
                    typed_table(
                        drop_ragged_lines(raw), header_names, identifiers=["stock_id"]
                    )
                )
    return list(header_names.values())


def replace_from_csv(
    lines: DataFrame,
    schema: StructType,
    table: VersionedTable | DatabaseTable,
    side_outputs: SideOutputs,
) -> None:
    """Overwrite a table with the CSV columns in ``schema``, plus each record's ``row_no``.

    Fields that are empty, missing or can't be converted to the column's type become null.
    """
    header_names = {f"field_{index}": field.name for index, field in enumerate(schema)}
    columns = [
        as_field(convert(col(name), f.dataType), f)
        for name, f in zip(header_names, schema)
    ]
    with cached(_extract_raw_fields(lines, header_names)) as raw:
        side_outputs.write("ragged_lines", ragged_lines(raw))
        table.replace(
            drop_ragged_lines(raw).select(
                (col("line_no") - 1).alias("row_no"), *columns
            )
        )


def load_warehouse(
    lines: DataFrame,
    warehouse: Warehouse,
    side_outputs: SideOutputs,
    mode: str = "append",
) -> bool:
    """Load price files into the warehouse, rejecting any file that contains an invalid line.

    In truncate mode, if there are no valid rows (e.g. every download failed), leave the existing
    data unchanged and return False.
    """
    with cached(decode_price_lines(lines)) as decoded:
        bad_lines = side_outputs.write("bad_lines", _get_invalid_lines(decoded))
        rejected_files = bad_lines.groupBy("file_id").agg(
            count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line")
        )
        rejected_files = side_outputs.write("rejected_files", rejected_files).select(
            "file_id"
        )
        valid_rows = lookup(decoded, rejected_files, ["file_id"], "left_anti")
        if mode == "truncate" and valid_rows.isEmpty():
            return False
        warehouse.load(valid_rows, mode)
    return True


def backfill_bars(
    lines: DataFrame, table: KeyedTable, side_outputs: SideOutputs
) -> None:
    """Insert missing bars from the price files into the keyed table. Existing rows are unchanged.

    If the table has a ``source`` column, it is set to 'bulk' for the inserted rows.
    """
    with cached(decode_price_lines(lines)) as decoded:
        side_outputs.write("unusable_lines", _get_invalid_lines(decoded))
        latest_bars = get_latest_bulk_bars(decoded, get_file_orders(lines))
        table.merge(latest_bars.withColumn("source", lit("bulk")), insert_missing)


def _extract_raw_fields(lines: DataFrame, header_names: dict[str, str]) -> DataFrame:
    """Extract the named fields from each line, keeping ``line_text`` only for ragged lines."""
    text_if_ragged = when(col("ragged"), col("line_text"))
    return select_csv_fields(lines, header_names).withColumn(
        "line_text", text_if_ragged
    )


def _get_invalid_lines(decoded: DataFrame) -> DataFrame:
    """Return the incomplete lines, each with a rejection ``reason``."""
    null_columns = concat_ws(
        ", ", *(when(isnull(column), column) for column in BAR_COLUMNS)
    )
    reason = when(col("ragged"), "ragged").otherwise(
        concat(lit("no valid "), null_columns)
    )
    return decoded.filter(~col("complete")).select(
        *LINE_KEY, "line_text", reason.alias("reason")
    )
