"""Strict JSON parsing that rejects a document unless the entire input is valid."""

import uuid
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substring_index,
    when,
    zip_with,
)

from marketlake.functions.columns import evaluate_once

STRING_MAP_SCHEMA = "map<string,string>"

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,}\]])"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def build_string_schema(paths: Sequence[str]) -> str:
    """Build a DDL struct schema that reads the fields at the dotted ``paths`` as strings."""
    fields = [path.split(".") for path in paths]
    return f"struct<{','.join(f'`{name}`:{_build_nested_schema(rest, 'string')}' for name, *rest in fields)}>"


def parse_document(text: Column, data_type: str) -> Column:
    """Parse a JSON string, returning null unless all of it is valid and matches ``data_type``.

    ``from_json`` ignores trailing content after the first value. Wrapping the input in an envelope
    forces a full parse, since the envelope only validates if the input is exactly one value.
    A random sentinel key prevents the input from closing the envelope and injecting a new one.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"":['), text, lit(f'],"{_SENTINEL_KEY}":[]}}}}')
    )
    schema = f"{_SENTINEL_KEY} map<string,array<{data_type}>>, misfit string"

    def unwrap_value(parsed: Column) -> Column:
        envelope = parsed[_SENTINEL_KEY]
        has_expected_keys = (size(envelope) == 2) & envelope[_SENTINEL_KEY].isNotNull()
        is_valid = (
            has_expected_keys
            & parsed["misfit"].isNull()
            & (array_size(envelope[""]) == 1)
        )
        return when(is_valid, envelope[""][0])

    return evaluate_once(from_json(wrapped, schema, _PARSER_OPTIONS), unwrap_value)


def quote_numeric_fields(text: Column, field_names: Collection[str]) -> Column:
    """Quote the numeric values of the given fields in a JSON string.

    Otherwise the parser reformats decimals read into a string field, e.g. 12.50 becomes 12.5.
    """
    if not field_names:
        return text
    field_pattern = rf'"({"|".join(field_names)})"\s*+:\s*+({_NUMBER_PATTERN})'
    return regexp_replace(text, field_pattern, '"$1":"$2"')


def may_be_reformatted_number(field: Column) -> Column:
    """Check whether a string field looks like a number reformatted by the parser."""
    return field.rlike(r'\A(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z').eqNullSafe(True)


def mark_numbers(text: Column, marker: str) -> Column:
    """Convert every unquoted JSON number to a string prefixed with ``marker``."""
    prefix_pattern = r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return regexp_replace(
        text, f"{prefix_pattern}({_NUMBER_PATTERN})", f'$1"{marker}$2"'
    )


def extract_array(text: Column, path: str, element_type: str) -> Column:
    """Extract the JSON array at the dotted ``path``, or null if any element has the wrong type."""
    path_parts = path.split(".")
    document = parse_document(
        text, _build_nested_schema(path_parts, f"array<{element_type}>")
    )
    return reduce(lambda value, name: value[name], path_parts, document)


def extract_objects(text: Column, path: str, object_type: str) -> Column:
    """Extract the object array at the dotted ``path``, or null if the input or array is missing.

    Non-object elements keep their position but have no field values. Well-formed input is
    parsed once; only input with such elements falls back to per-element parsing.
    """

    def parse_element(element: Column, variant: Column) -> Column:
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(~is_string, from_json(element, object_type))

    variants = coalesce(extract_array(text, path, "variant"), array())
    fallback = zip_with(extract_array(text, path, "string"), variants, parse_element)
    return coalesce(extract_array(text, path, object_type), fallback)


def max_field_count(text: Column) -> Column:
    """Count colons as a cheap upper bound on the number of fields in a JSON string."""
    return octet_length(text) - octet_length(replace(text, lit(":")))


def max_array_field_count(text: Column) -> Column:
    """Return an upper bound on the field count between the first ``[`` and the last ``]``."""
    before = substring_index(text, "[", 1)
    after = substring_index(text, "]", -1)
    return max_field_count(text) - max_field_count(before) - max_field_count(after)


def extract_string_field(text: Column, name: str) -> Column:
    """Extract a top-level field from a valid JSON object, or null if it is not a string."""
    value = parse_document(text, _build_nested_schema([name], "variant"))[name]
    return evaluate_once(
        value,
        lambda variant: when(
            schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )


def _build_nested_schema(path_parts: Sequence[str], leaf_type: str) -> str:
    return reduce(
        lambda inner, name: f"struct<`{name}`:{inner}>", reversed(path_parts), leaf_type
    )
