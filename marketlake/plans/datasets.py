"""Ingest any price API dataset, inferring the schema from its records."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_values,
    posexplode,
    reverse,
    struct,
    substr,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from marketlake.functions.columns import evaluate_once
from marketlake.functions.convert import convert, to_integer
from marketlake.functions.json import STRING_MAP_SCHEMA, extract_objects, mark_numbers
from marketlake.functions.text import folder_name
from marketlake.operators.inference import as_field, header_name
from marketlake.operators.replies import get_failed_replies, is_successful
from marketlake.operators.requests import deduplicate_requests
from marketlake.schemas import DOUBLE, LONG, STRING
from marketlake.sinks.versioned import SideOutputs
from marketlake.sinks.widening import WideningTable
from marketlake.sources.price_api import PriceApi
from marketlake.storage import Location, materialize

_NUMBER_MARKER = "#"


def append_records(
    requests: DataFrame, api: PriceApi, location: Location, side_outputs: SideOutputs
) -> dict[str, WideningTable]:
    """Append every fetched record to its dataset's table under ``location``; return those tables.

    Every field becomes a column, however sparse. A new column is numeric if most of its values are
    unquoted numbers, except ``stock_id``, whose leading zeros matter. Values that fail type
    conversion are stored as null. Those values and any failed requests go to side outputs.
    """
    replies = api.answer(deduplicate_requests(requests))
    failure_columns = (
        "request_id",
        "dataset",
        "data_id",
        "http_status",
        "failure",
        "message",
    )
    side_outputs.write(
        "failed_requests", get_failed_replies(replies).select(*failure_columns)
    )
    records = materialize(_parse_records(replies), "records")
    values = records.select("dataset", "response_id", "position", inline("fields"))
    tables, unconverted = {}, values.limit(0)
    for (dataset, folder), columns in groupby(
        sorted(_infer_column_types(values).collect()), lambda c: c[:2]
    ):
        table = tables[dataset] = WideningTable(
            records.sparkSession, f"{location}/of_{folder}"
        )
        schema = table.widen(
            {
                name: (LONG if is_integral else DOUBLE) if is_numeric else STRING
                for *_, name, is_numeric, is_integral in columns
            }
        )
        in_dataset = col("dataset") == dataset
        table.append(
            records.filter(in_dataset).select(*map(_extract_typed_value, schema))
        )
        for data_type in (LONG, DOUBLE):
            has_type = col("name").isin(
                [header_name(f) for f in schema if f.dataType == data_type]
            )
            conversion_failed = (
                isnotnull("text") & convert(col("text"), data_type).isNull()
            )
            unconverted = unconverted.union(
                values.filter(in_dataset & has_type & conversion_failed)
            )
    side_outputs.write("unconverted_values", unconverted.drop("number"))
    return tables


def _parse_records(replies: DataFrame) -> DataFrame:
    """Return one row per data object, with ``fields`` structs of ``name``, ``text`` and ``number``.

    The parser doesn't report whether a value was quoted, so each body is parsed a second time with
    its unquoted numbers marked. For duplicate field names, the last occurrence is kept.
    """

    def build_field(entry: Column, marked: Column) -> Column:
        is_number = marked.startswith(_NUMBER_MARKER) & (marked != entry["value"])
        text = when(is_number, substr(marked, lit(2))).otherwise(entry["value"])
        return struct(
            entry["key"].alias("name"), text.alias("text"), is_number.alias("number")
        )

    def deduplicate_fields(fields: Column) -> Column:
        return F.filter(
            fields, lambda x, i: array_position(fields["name"], x["name"]) > i
        )

    def build_record(original: Column, marked: Column) -> Column:
        fields = zip_with(map_entries(original), map_values(marked), build_field)
        return evaluate_once(reverse(fields), deduplicate_fields)

    bodies = col("body"), mark_numbers(col("body"), _NUMBER_MARKER)
    records = zip_with(
        *(extract_objects(body, "data", STRING_MAP_SCHEMA) for body in bodies),
        build_record,
    )
    exploded = replies.filter(is_successful()).select(
        "dataset", "response_id", posexplode(records).alias("position", "fields")
    )
    return exploded.filter(isnotnull("fields"))


def _infer_column_types(values: DataFrame) -> DataFrame:
    """Infer whether each dataset field is numeric, and whether all its numbers are integers."""
    numeric_count = count_if("number")
    return (
        values.groupBy("dataset", "name")
        .agg(
            ((2 * numeric_count > count("text")) & (col("name") != "stock_id")).alias(
                "numeric"
            ),
            (
                count(when(col("number"), to_integer(col("text")))) == numeric_count
            ).alias("integers"),
        )
        .select("dataset", folder_name(col("dataset")), "name", "numeric", "integers")
    )


def _extract_typed_value(column: StructField) -> Column:
    index = array_position("fields.name", header_name(column)).cast("int") - 1
    return as_field(convert(get("fields", index)["text"], column.dataType), column)
