"""Parse course catalog pages."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, posexplode, when

from marketlake.functions.columns import integer_divide
from marketlake.functions.convert import convert, empty_to_null, to_integer
from marketlake.functions.json import (
    extract_objects,
    parse_document,
    build_string_schema,
    quote_numeric_fields,
)
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.replies import is_successful
from marketlake.operators.shaping import (
    select_with_pushdown_barrier,
    repartition_small_input,
)
from marketlake.schemas import COURSE_FIELDS, STRING

LINK_PREFIX = "https://courses.example/courses/"
# A crawl is one pass over one category.
CRAWL_KEY = ("crawl_id", "category")
# Orders a course's observations from oldest to newest: by page, then by position on the page.
OBSERVATION_ORDER = ("page_id", "position")

_PRODUCT_FIELDS = {field.column: field for field in COURSE_FIELDS if field.api_path}
PRODUCT_COLUMNS = tuple(_PRODUCT_FIELDS)


def plan_crawls(first_calls: DataFrame) -> DataFrame:
    """Read each crawl's ``stated_count`` and ``planned_pages`` from its unpaginated first call.

    Both are null if that call failed or lacks a valid count and page size.
    """
    body = parse_document(
        col("body"), f"struct<_metadata:{build_string_schema(['count', 'limit'])}>"
    )
    pagination = select_with_pushdown_barrier(
        first_calls, *CRAWL_KEY, paging=when(is_successful(), body["_metadata"])
    )
    count = to_integer(col("paging.count"))
    limit = to_integer(col("paging.limit"))
    is_valid = (count >= 0) & (limit > 0)
    page_count = when(count == 0, 0).otherwise(integer_divide(count - 1, limit) + 1)
    return pagination.select(
        *CRAWL_KEY,
        when(is_valid, count).alias("stated_count"),
        when(is_valid, page_count).alias("planned_pages"),
    )


def parse_products(
    pages: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Replace each page's body with ``products``, which is null for failed or invalid pages.

    Only the fields needed for ``columns`` are parsed, so long descriptions are skipped unless
    requested.
    """
    return select_with_pushdown_barrier(
        pages, "*", products=_parse_products(*columns)
    ).drop("body")


def flatten_products(
    pages: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Explode ``products`` into rows with the page's columns, ``position`` and ``columns``."""
    exploded = pages.select("*", posexplode("products").alias("position", "product"))
    typed = exploded.withColumns(
        {column: _cast_course_field(column) for column in columns}
    )
    return typed.drop("products", "product")


def course_link(prefix: str = LINK_PREFIX) -> Column:
    return concat(lit(prefix), "id")


def extract_observations(
    calls: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Extract ``columns`` for every occurrence of a course with an ``id`` on a numbered page."""
    columns = list(dict.fromkeys(["id", *columns]))
    pages = repartition_small_input(
        calls.filter(is_successful() & isnotnull("page_no")), "page_id"
    )
    products = flatten_products(parse_products(pages, columns), columns)
    return products.filter(isnotnull("id")).drop("http_status", "page_no")


def get_latest_observations(
    calls: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest observation for each value of ``key``."""
    return get_latest_by_key(
        extract_observations(calls, columns), key, OBSERVATION_ORDER
    ).select(*key, *columns)


@cache
def _parse_products(*columns: str) -> Column:
    fields = [_PRODUCT_FIELDS[column] for column in columns]
    string_fields = [
        field.api_path.rpartition(".")[2] for field in fields if field.type == STRING
    ]
    body = quote_numeric_fields(col("body"), string_fields)
    product_schema = build_string_schema([field.api_path for field in fields])
    return when(
        is_successful(),
        extract_objects(body, "data.courseData.products", product_schema),
    )


@cache
def _cast_course_field(column: str) -> Column:
    field = _PRODUCT_FIELDS[column]
    raw_value = col(f"product.{field.api_path}")
    return (
        empty_to_null(raw_value)
        if field.type == STRING
        else convert(raw_value, field.type)
    )
