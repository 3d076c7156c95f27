"""Column expressions that parse and validate JSON-encoded bars.

Most payloads contain plain numeric literals and are parsed directly with a typed schema. Those
with a quoted or invalid number are reparsed as strings and cast field by field, so one bad
value doesn't null out the other fields. The expressions are large, so they are cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    json_object_keys,
    length,
    lit,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from marketlake.functions import json
from marketlake.functions.columns import all_of, evaluate_once
from marketlake.functions.convert import convert, is_finite, to_day
from marketlake.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    MAX_SYMBOL_LENGTH,
    STRING,
    BarField,
    build_schema,
)

_API_FIELD_NAMES = [field.api_name for field in BAR_FIELDS]
_RAW_BAR_SCHEMA = json.build_string_schema(_API_FIELD_NAMES)
# The date stays a string because the JSON parser's date handling is too lenient.
_PARSED_BAR_SCHEMA = build_schema(
    **{f.api_name: STRING if f.type == DATE else f.type for f in BAR_FIELDS}
)


@cache
def parse_bar(column: str) -> Column:
    """Parse a flat JSON object into a bar struct; null if it isn't a valid object."""
    raw_json = col(column)
    raw_bar = json.parse_document(_preserve_symbol_digits(raw_json), _RAW_BAR_SCHEMA)
    fallback_bar = evaluate_once(
        raw_bar, lambda bar: when(bar.isNotNull(), _convert_numbers(bar))
    )
    typed_bar = json.parse_document(raw_json, _PARSED_BAR_SCHEMA.simpleString())
    return coalesce(
        evaluate_once(typed_bar, lambda bar: when(~_is_symbol_ambiguous(bar), bar)),
        fallback_bar,
    )


@cache
def parse_bars(column: str) -> Column:
    """Parse a response body into bars; null unless it is valid JSON with a ``data`` array."""
    raw_json = col(column)
    raw_bars = json.extract_objects(
        _preserve_symbol_digits(raw_json), "data", _RAW_BAR_SCHEMA
    )
    typed_bars = json.extract_array(raw_json, "data", _PARSED_BAR_SCHEMA.simpleString())
    unambiguous_bars = evaluate_once(
        typed_bars, lambda bars: when(~exists(bars, _is_symbol_ambiguous), bars)
    )
    return coalesce(unambiguous_bars, transform(raw_bars, _convert_numbers))


@cache
def bar_columns(column: str) -> tuple[Column, ...]:
    """Return the ten typed columns of the parsed bar in ``column``."""
    return tuple(
        _extract_field_value(col(column), field).alias(field.column)
        for field in BAR_FIELDS
    )


@cache
def schema_problems(body_column: str, bars_column: str) -> Column:
    """Return an array of schema violations, given a response body and its parsed bars.

    Each element has the bar's ``position``, ``field_name``, ``problem`` and ``raw_value``. The
    body isn't reparsed if all bars are complete and its field count rules out extra fields.
    """
    body = col(body_column)
    bars = col(bars_column)
    has_no_extra_fields = json.max_array_field_count(body) == size(bars) * len(
        BAR_FIELDS
    )
    skip_validation = bars.isNull() | (forall(bars, _is_complete) & has_no_extra_fields)
    errors = transform(
        json.extract_objects(body, "data", json.STRING_MAP_SCHEMA),
        _find_validation_errors,
    )
    return when(skip_validation, array()).otherwise(flatten(errors))


def has_unknown_field(column: str) -> Column:
    """Check a JSON object for extra fields, assuming it has all ten bar fields."""
    raw_json = col(column)
    field_names = array_distinct(json_object_keys(raw_json))
    return (json.max_field_count(raw_json) > len(BAR_FIELDS)) & (
        size(field_names) > len(BAR_FIELDS)
    )


def _is_symbol_ambiguous(bar: Column) -> Column:
    return json.may_be_reformatted_number(bar["stock_id"])


def _preserve_symbol_digits(raw_json: Column) -> Column:
    return json.quote_numeric_fields(raw_json, ["stock_id"])


def _convert_numbers(bar: Column) -> Column:
    return struct(
        *(convert(bar[f.name], f.dataType).alias(f.name) for f in _PARSED_BAR_SCHEMA)
    )


def _extract_field_value(bar: Column, field: BarField) -> Column:
    value = bar[field.api_name]
    if field.type == DATE:
        return to_day(value)
    return when(is_finite(value), value) if field.type == DOUBLE else value


def _is_complete(bar: Column) -> Column:
    has_all_fields = all_of(
        _extract_field_value(bar, field).isNotNull() for field in BAR_FIELDS
    )
    return has_all_fields & (length(bar["stock_id"]) <= MAX_SYMBOL_LENGTH)


def _find_validation_errors(bar: Column, position: Column) -> Column:
    """Return the validation errors for one bar, given as a map of strings."""
    required_fields = [
        field.api_name for field in BAR_FIELDS if field.column in BAR_KEY
    ]

    def validate_field(name: Column) -> Column:
        raw_value = bar[name]
        problem = (
            when(~name.isin(_API_FIELD_NAMES), "unknown")
            .when(raw_value.isNull(), when(name.isin(required_fields), "missing"))
            .when(
                (name == "stock_id") & (length(raw_value) > MAX_SYMBOL_LENGTH),
                "too_long",
            )
        )
        for data_type in (DATE, LONG, DOUBLE):
            expects_type = name.isin(
                [f.api_name for f in BAR_FIELDS if f.type == data_type]
            )
            problem = problem.when(
                expects_type & convert(raw_value, data_type).isNull(), "bad_value"
            )
        return struct(
            position.alias("position"),
            name.alias("field_name"),
            problem.alias("problem"),
            raw_value.alias("raw_value"),
        )

    field_names = array_union(lit(required_fields), coalesce(map_keys(bar), array()))
    return F.filter(
        transform(field_names, validate_field),
        lambda result: result["problem"].isNotNull(),
    )
