"""Strict conversions from strings. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for data feeds: they trim whitespace, parse ``2025`` as a
date and accept ``NaN`` or ``1d`` as numbers. Each conversion therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substring, when
from pyspark.sql.types import DataType

from marketlake.schemas import DATE, DOUBLE, LONG, STRING

_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_BULK_DATE_PATTERN = (
    r"\A(?!0000)\d{4}([-/])\d\d\1\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def to_day(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_bulk_day(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd or yyyy/MM/dd format, dropping an optional time suffix."""
    date_str = replace(substring(text, 1, 10), lit("/"), lit("-"))
    return when(text.rlike(_BULK_DATE_PATTERN), date_str.try_cast("date"))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


_CONVERSIONS = {LONG: to_integer, DOUBLE: to_double, DATE: to_day}


def convert(text: Column, target_type: DataType) -> Column:
    """Convert ``text`` to ``target_type``, returning it unchanged for the string type."""
    return text if target_type == STRING else _CONVERSIONS[target_type](text)
