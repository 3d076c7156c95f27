"""Price data quality checks: schema validation, consistency rules and source reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    explode,
    forall,
    greatest,
    inline,
    lag,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from marketlake.functions.calendar import TradingCalendar
from marketlake.functions.columns import all_not_null, matching_labels
from marketlake.operators.csv_lines import (
    decode_price_lines,
    get_latest_bulk_bars,
    extract_raw_price_fields,
    price_value,
)
from marketlake.operators.history import (
    symbol_date_window,
    current_bars,
    get_priced_bars,
)
from marketlake.operators.keyed import get_latest_by_key
from marketlake.operators.replies import (
    decode_records,
    find_schema_violations,
    is_successful,
)
from marketlake.operators.shaping import repartition_small_input
from marketlake.schemas import (
    BAR_COLUMNS,
    BAR_FIELDS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BarField,
)

# Relative tolerance for an average price outside the day's range: odd lots trade at other prices.
_AVERAGE_TOLERANCE = 0.01
# Half the minimum tick size.
_SPREAD_TOLERANCE = 0.005


def find_invalid_fields(responses_df: DataFrame) -> DataFrame:
    """Find every field in the fetched bars that violates the declared schema.

    ``problem`` is 'missing', 'too_long', 'bad_value' or 'unknown'.
    """
    return find_schema_violations(
        repartition_small_input(responses_df.filter(is_successful()), "response_id"),
        "response_id",
    )


def count_required_field_violations(lines_df: DataFrame) -> DataFrame:
    """Count the values that would fail a warehouse load, per price file and required column."""
    is_well_formed = ~col("ragged")
    ragged_count = count_if("ragged")
    checked_count = count_if(is_well_formed)

    def count_violations(field: BarField) -> Column:
        non_empty_count = count(when(is_well_formed, col(field.column)))
        parsed_count = count(when(is_well_formed, price_value(field)))
        return struct(
            lit(field.csv_name).alias("column_name"),
            ragged_count.alias("ragged_lines"),
            checked_count.alias("checked_lines"),
            (checked_count - non_empty_count).alias("empty_values"),
            (non_empty_count - parsed_count).alias("bad_values"),
        )

    def has_no_violations(counts: Column) -> Column:
        return (
            counts["ragged_lines"] + counts["empty_values"] + counts["bad_values"] == 0
        )

    # Placeholder rows keep files with no data lines in the report without affecting the counts.
    file_ids_df = lines_df.select("file_id").distinct()
    return (
        extract_raw_price_fields(lines_df)
        .unionByName(file_ids_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(array(*map(count_violations, BAR_FIELDS)).alias("columns"))
        .select(
            "file_id",
            inline("columns"),
            forall("columns", has_no_violations).alias("loadable"),
        )
    )


def find_rule_violations(history_df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return one row per current bar and violated ``rule``. Having no trades is not a violation."""
    low, high = col("min_price"), col("max_price")
    volume = col("trading_volume")
    average_price = when(volume > 0, try_divide("trading_money", volume))
    rules = {
        "missing_value": ~all_not_null(BAR_VALUE_COLUMNS),
        "negative": least(
            *(column for column in BAR_VALUE_COLUMNS if column != "spread")
        )
        < 0,
        "price_order": (least("open_price", "close_price", high) < low)
        | (greatest("open_price", "close_price") > high),
        "average_outside": (average_price < (1 - _AVERAGE_TOLERANCE) * low)
        | (average_price > (1 + _AVERAGE_TOLERANCE) * high),
        "closed_day": ~calendar.is_open(col("trade_date")),
    }
    rule = explode(matching_labels(rules)).alias("rule")
    return current_bars(history_df).select(*BAR_KEY, rule, "row_id")


def find_spread_mismatches(
    history_df: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Find bars whose reported change disagrees with the stored closes, with the likely ``cause``.

    'gap' means trading days are missing between bars; 'zero_spread' usually indicates a dividend.
    """
    window = symbol_date_window()
    lagged_df = get_priced_bars(history_df).select(
        *BAR_KEY,
        lag("trade_date").over(window).alias("previous_date"),
        lag("close_price").over(window).alias("previous_close"),
        "close_price",
        "spread",
    )
    spread_error = F.abs(col("close_price") - col("previous_close") - col("spread"))
    skipped_days = calendar.days_before(col("trade_date")) - calendar.days_through(
        col("previous_date")
    )
    cause = (
        when(skipped_days > 0, "gap")
        .when(col("spread") == 0, "zero_spread")
        .otherwise("other")
    )
    return lagged_df.filter(spread_error > _SPREAD_TOLERANCE).withColumns(
        {"skipped_days": skipped_days, "cause": cause}
    )


def reconcile_sources(history_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare the current bars with the bars in the bulk price files by key."""
    stored, bulk = col("stored"), col("bulk")
    joined_df = _pack_bar_values(current_bars(history_df), "stored").join(
        _pack_bar_values(get_latest_bulk_bars(decode_price_lines(lines_df)), "bulk"),
        list(BAR_KEY),
        "full",
    )
    diff_count = when(
        stored.isNotNull() & bulk.isNotNull(), size(_diff_bar_values(stored, bulk))
    )
    match_status = (
        when(bulk.isNull(), "only_stored")
        .when(stored.isNull(), "only_bulk")
        .when(stored == bulk, "equal")
        .otherwise("differs")
    )
    return joined_df.select(
        *BAR_KEY,
        match_status.alias("verdict"),
        diff_count.alias("differing"),
        stored["close_price"].alias("stored_close"),
        bulk["close_price"].alias("bulk_close"),
    )


def preview_upsert(history_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Dry-run an upsert of the pushed records and return the action for each key."""
    bars_df = decode_records(repartition_small_input(records_df, "record_id")).select(
        "record_id", *BAR_COLUMNS
    )
    batch_df = get_latest_by_key(
        bars_df.filter(all_not_null(BAR_KEY)), BAR_KEY, ["record_id"]
    )
    stored = col("stored")
    incoming = struct(*BAR_VALUE_COLUMNS)
    action = (
        when(stored.isNull(), "insert")
        .when(stored == incoming, "unchanged")
        .otherwise("update")
    )
    changed_columns = when(
        stored != incoming, array_join(_diff_bar_values(stored, incoming), ",")
    )
    return batch_df.join(
        _pack_bar_values(current_bars(history_df), "stored"), list(BAR_KEY), "left"
    ).select(
        *BAR_KEY,
        "record_id",
        action.alias("action"),
        changed_columns.alias("changed_columns"),
    )


def _pack_bar_values(bars_df: DataFrame, struct_name: str) -> DataFrame:
    return bars_df.select(*BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias(struct_name))


def _diff_bar_values(left: Column, right: Column) -> Column:
    """Return the names of value columns that differ between two bars, using null-safe equality."""
    return matching_labels(
        {name: ~left[name].eqNullSafe(right[name]) for name in BAR_VALUE_COLUMNS}
    )
