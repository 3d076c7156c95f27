"""Parse CSV lines whose field count isn't known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from marketlake.functions.columns import evaluate_once

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# Matches any complete fields followed by a quoted field left unclosed at the end of the line.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def ends_in_quotes(line: Column, began_in_quotes: bool = False) -> Column:
    """Check whether the line ends inside a quoted field, so its record continues on the next."""
    text = concat(lit('"'), line) if began_in_quotes else line
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, rf"\A{BOM}", "")


def split_line(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is malformed."""

    def unquote_if_valid(fields: Column) -> Column:
        return when(array_join(fields, ",") == line, transform(fields, _unquote))

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))
    return when(
        line.contains('"'), evaluate_once(raw_fields, unquote_if_valid)
    ).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
