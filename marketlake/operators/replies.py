"""Decoding of price API responses and pushed JSON records into typed bars."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from marketlake.functions.columns import all_not_null
from marketlake.functions.json import (
    extract_objects,
    extract_string_field,
    build_string_schema,
    quote_numeric_fields,
)
from marketlake.operators.json_bars import (
    bar_columns,
    has_unknown_field,
    parse_bar,
    parse_bars,
    schema_problems,
)
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.shaping import select_with_pushdown_barrier
from marketlake.schemas import BAR_COLUMNS, BAR_KEY

_INVALID_BAR_FAILURE = "invalid_bar"


def is_successful() -> Column:
    """Check for HTTP status 200. 204 and 206 count as failures because they lack a full body."""
    return col("http_status").eqNullSafe(200)


@cache
def bar_texts(*api_names: str) -> Column:
    """Extract the given bar fields as strings; null if the call failed or ``data`` is unusable."""
    body = quote_numeric_fields(col("body"), {"stock_id"}.intersection(api_names))
    return when(
        is_successful(), extract_objects(body, "data", build_string_schema(api_names))
    )


def bar_count() -> Column:
    """Count the bars in a usable response without decoding any fields."""
    return array_size(bar_texts())


def get_failed_replies(replies_df: DataFrame) -> DataFrame:
    """Return the responses without usable data, with ``failure`` and ``message`` added."""
    failed_df = replies_df.filter(bar_count().isNull())
    return failed_df.withColumns(
        {"failure": _failure_kind(), "message": _failure_message()}
    )


def find_schema_violations(replies_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per bar field that violates the schema, along with ``passthrough_cols``."""
    return _parse_replies(replies_df).select(
        *passthrough_cols, inline(schema_problems("body", "bars"))
    )


def decode_replies(
    replies_df: DataFrame, *passthrough_cols: str, validate: bool = False
) -> DataFrame:
    """Explode responses into one row per bar, keeping one row for each response without bars.

    This lets all downstream outputs share a single parse. Rows contain ``passthrough_cols``,
    ``failure`` and ``message`` (null for a usable response), ``total_bars``, and the bar's
    ``position`` and typed columns. With ``validate``, a schema violation in any bar rejects
    the entire response, which then yields no bars.
    """
    parsed_df = _parse_replies(replies_df)
    bars = col("bars")
    failure = when(bars.isNull(), _failure_kind())
    message = when(bars.isNull(), _failure_message())
    if validate:
        parsed_df = select_with_pushdown_barrier(
            parsed_df, "*", flaw=get(schema_problems("body", "bars"), 0)
        )
        has_violation = isnotnull("flaw")
        reason = format_string(
            "bar %d, %s: %s", "flaw.position", "flaw.field_name", "flaw.problem"
        )
        failure = failure.when(has_violation, _INVALID_BAR_FAILURE)
        message = message.when(has_violation, reason)
        bars = when(~has_violation, bars)
    classified_df = parsed_df.select(
        *passthrough_cols,
        failure.alias("failure"),
        message.alias("message"),
        array_size(bars).alias("total_bars"),
        bars.alias("bars"),
    )
    exploded_df = classified_df.select(
        "*", posexplode_outer("bars").alias("position", "bar")
    )
    return exploded_df.select(
        *passthrough_cols,
        "failure",
        "message",
        "total_bars",
        "position",
        *bar_columns("bar"),
    )


def select_bars(decoded_df: DataFrame) -> DataFrame:
    """Select the bar rows from the output of ``decode_replies``."""
    return decoded_df.filter(isnotnull("position")).drop("failure", "message")


def get_latest_bars(decoded_df: DataFrame) -> DataFrame:
    """Return the last bar of the latest response per symbol and date, with its ``response_id``."""
    order_by = ["response_id", "position"]
    return get_latest_by_key(
        select_bars(decoded_df).select(*order_by, *BAR_COLUMNS), BAR_KEY, order_by
    ).drop("position")


def select_failures(decoded_df: DataFrame) -> DataFrame:
    """Select the failed responses and their messages from the output of ``decode_replies``."""
    failed_df = decoded_df.filter(col("failure") != _INVALID_BAR_FAILURE)
    return failed_df.drop("total_bars", "position", *BAR_COLUMNS)


def select_rejections(decoded_df: DataFrame) -> DataFrame:
    """Select the responses ``decode_replies`` rejected, with the first violation as ``reason``."""
    rejected_df = decoded_df.filter(
        col("failure") == _INVALID_BAR_FAILURE
    ).withColumnRenamed("message", "reason")
    return rejected_df.drop("failure", "total_bars", "position", *BAR_COLUMNS)


def decode_records(records_df: DataFrame, validate: bool = False) -> DataFrame:
    """Add the typed bar columns to records whose ``payload`` is one flat JSON object.

    ``rejection`` is 'unreadable' if the payload isn't a JSON object. With ``validate``, it is
    also set unless the payload has exactly the ten bar fields, all non-null and castable. Only
    rejected records keep their payload.
    """
    typed_df = select_with_pushdown_barrier(
        records_df, "*", bar=parse_bar("payload")
    ).select("*", *bar_columns("bar"))
    rejection = when(isnull("bar"), "unreadable")
    if validate:
        rejection = rejection.when(~all_not_null(BAR_COLUMNS), "missing_or_bad_value")
        rejection = rejection.when(has_unknown_field("payload"), "unknown_field")
    classified_df = typed_df.withColumn("rejection", rejection).drop("bar")
    return classified_df.withColumn(
        "payload", when(isnotnull("rejection"), col("payload"))
    )


def _parse_replies(replies_df: DataFrame) -> DataFrame:
    return select_with_pushdown_barrier(
        replies_df, "*", bars=when(is_successful(), parse_bars("body"))
    )


def _failure_kind() -> Column:
    return (
        when(isnull("http_status"), "no_reply")
        .when(is_successful(), "bad_body")
        .otherwise("http_error")
    )


@cache
def _failure_message() -> Column:
    """Return the API's ``msg`` field, falling back to the raw body."""
    return coalesce(extract_string_field(col("body"), "msg"), "body")
