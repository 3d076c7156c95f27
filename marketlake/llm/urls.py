"""Column expressions for parsing and normalising URLs."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
    substring_index,
    translate,
    when,
)

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.hk",
    "com.mx",
    "com.sg",
    "com.tr",
    "com.tw",
    "edu.au",
    "edu.tw",
    "github.io",
    "gov.tw",
    "gov.uk",
    "net.au",
    "org.au",
    "org.tw",
    "org.uk",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: str | Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return _extract_url_part(url, 2)


def normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")


def extract_suffix_and_domain(
    host: Column, compound_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a host's public suffix and registered domain. An IP address is its own domain."""
    num_labels = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        is_compound = substring_index(host, ".", -length).isin(*compound_suffixes)
        num_labels = when(is_compound, length).otherwise(num_labels)
    suffix, domain = (
        call_function("substring_index", host, lit("."), -count)
        for count in (num_labels, num_labels + 1)
    )
    is_ip = host.rlike(r"^[\d.]+$|^\[")
    return when(is_ip, "").otherwise(suffix), when(is_ip, host).otherwise(domain)


def url_key(url: str | Column) -> Column:
    """Build the SURT sort key used by web archives, such as ``com,example,blog)/a?x=1&y=2``.

    The key is lowercase and omits the scheme, user info, ``www.``, default port and fragment. Host
    labels are reversed and query parameters are sorted, so a site's pages sort together.
    """
    host = extract_host(url)
    labels = split(regexp_replace(normalise_host(host), r"^www\d*\.", ""), r"\.")
    port = regexp_extract(host, r":(?!(?:80|443)$)\d+$", 0)
    parameters = array_remove(
        split(lower(substr(_extract_url_part(url, 3), lit(2))), "&"), ""
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    path = coalesce(nullif(lower(extract_path(url)), lit("")), lit("/"))
    host_key = concat(array_join(reverse(labels), ","), port, lit(")"))
    return concat(host_key, concat_ws("?", path, query))


def _extract_url_part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
