"""Schema definitions and the column name mappings for each source."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


class BarField(NamedTuple):
    column: str
    type: DataType
    api_name: str
    csv_name: str


class CourseField(NamedTuple):
    column: str
    type: DataType
    api_path: str | None


# A bar holds one symbol's data for one trading day. Each column is mapped to its name in the
# price API's JSON and in the bulk price files.
BAR_FIELDS = (
    BarField("trade_date", DATE, "date", "Date"),
    BarField("stock_id", STRING, "stock_id", "StockID"),
    BarField("trading_volume", LONG, "Trading_Volume", "TradeVolume"),
    BarField("trading_money", LONG, "Trading_money", "TradeValue"),
    BarField("open_price", DOUBLE, "open", "Open"),
    BarField("max_price", DOUBLE, "max", "Max"),
    BarField("min_price", DOUBLE, "min", "Min"),
    BarField("close_price", DOUBLE, "close", "Close"),
    BarField("spread", DOUBLE, "spread", "Change"),
    BarField("trading_turnover", LONG, "Trading_turnover", "Transaction"),
)
BAR_SCHEMA = build_schema(**{field.column: field.type for field in BAR_FIELDS})
BAR_COLUMNS = tuple(BAR_SCHEMA.names)
BAR_KEY = ("stock_id", "trade_date")
BAR_VALUE_COLUMNS = tuple(column for column in BAR_COLUMNS if column not in BAR_KEY)
BAR_COUNT_COLUMNS = tuple(field.column for field in BAR_FIELDS if field.type == LONG)
BAR_PRICE_COLUMNS = ("open_price", "max_price", "min_price", "close_price")
MAX_SYMBOL_LENGTH = 50

# Course columns, mapped to their JSON paths in a catalog API product. The two without a path
# are added by the crawl.
COURSE_FIELDS = (
    CourseField("id", STRING, "_id"),
    CourseField("category", STRING, None),
    CourseField("uniquename", STRING, "uniquename"),
    CourseField("title", STRING, "title"),
    CourseField("status", STRING, "status"),
    CourseField("link", STRING, None),
    CourseField("price", DOUBLE, "price"),
    CourseField("preordered_price", DOUBLE, "preOrderedPrice"),
    CourseField("average_rating", DOUBLE, "averageRating"),
    CourseField("num_rating", LONG, "numRating"),
    CourseField("owner_name", STRING, "owner.name"),
    CourseField("sold_num", LONG, "numSoldTickets"),
    CourseField("bookmark_count", LONG, "bookmarkCount"),
    CourseField("meta_description", STRING, "metaDescription"),
    CourseField("cover_image", STRING, "coverImage.url"),
    CourseField("incubate_time", STRING, "incubateTime"),
    CourseField("publish_time", STRING, "publishTime"),
    CourseField("video_length", DOUBLE, "totalVideoLengthInSeconds"),
)
COURSE_SCHEMA = build_schema(**{field.column: field.type for field in COURSE_FIELDS})
COURSE_COLUMNS = tuple(COURSE_SCHEMA.names)

REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    sent_at=TIMESTAMP,
    market=STRING,
    dataset=STRING,
    data_id=STRING,
    start_date=DATE,
    end_date=DATE,
    on_failure=STRING,
)
CSV_LINE_SCHEMA = build_schema(file_id=LONG, line_no=LONG, line_text=STRING)

# Landing tables used as job inputs. Timestamps are in UTC, and ids increase in write order.
INPUT_SCHEMAS = {
    "bar_history": build_schema(
        build_schema(row_id=LONG, loaded_at=TIMESTAMP), BAR_SCHEMA
    ),
    "watchlist": build_schema(entry_id=LONG, stock_id=STRING, market=STRING),
    "trading_days": build_schema(trade_date=DATE),
    "bar_requests": REQUEST_SCHEMA,
    "bar_responses": build_schema(
        response_id=LONG,
        request_id=LONG,
        attempt=INT,
        fetched_at=TIMESTAMP,
        elapsed_ms=INT,
        http_status=INT,
        body=STRING,
    ),
    "bar_records": build_schema(record_id=LONG, received_at=TIMESTAMP, payload=STRING),
    "price_revisions": build_schema(
        revision_id=LONG,
        received_at=TIMESTAMP,
        stock_id=STRING,
        trade_date=STRING,
        price=DOUBLE,
    ),
    "csv_downloads": build_schema(
        file_id=LONG,
        file_kind=STRING,
        url=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        content_length=LONG,
    ),
    "price_csv_lines": CSV_LINE_SCHEMA,
    "margin_csv_lines": CSV_LINE_SCHEMA,
    "catalog_pages": build_schema(
        page_id=LONG,
        crawl_id=LONG,
        category=STRING,
        page_no=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
}
