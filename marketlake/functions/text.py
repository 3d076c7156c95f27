"""Column functions for encoding arbitrary text as URL parameters and folder names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    replace,
    substring,
    url_encode,
    when,
)

_SAFE_NAME_PATTERN = r"\A[0-9A-Za-z][0-9A-Za-z_.-]{0,63}\z"


def encode_parameter(value: Column) -> Column:
    """Form-encode a value, leaving exactly the RFC 3986 unreserved characters unescaped."""
    encoded = url_encode(value.cast("string"))
    return replace(replace(encoded, lit("*"), lit("%2A")), lit("%7E"), lit("~"))


def build_url(endpoint: str, **parameters: Column) -> Column:
    """Append encoded query parameters to ``endpoint`` in the given order, skipping nulls."""
    pairs = [
        concat(lit(f"{name}="), encode_parameter(value))
        for name, value in parameters.items()
    ]
    separator = "&" if "?" in endpoint else "?"
    return concat(lit(endpoint + separator), concat_ws("&", *pairs))


def folder_name(key: Column) -> Column:
    """Return a short, filesystem-safe ASCII name that is unique to the key.

    Safe keys such as ``00679B`` are used as is. Other keys get a readable prefix and a hash suffix.
    """
    prefix = substring(regexp_replace(key, "[^0-9A-Za-z]+", "_"), 1, 32)
    return when(key.rlike(_SAFE_NAME_PATTERN), key).otherwise(
        concat(prefix, lit("~"), md5(key))
    )
