"""Tests for column expressions against plain Python results. Malformed inputs are synthetic."""

import csv
import datetime
import itertools
import json
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col, lit, struct

from marketlake.functions import convert
from marketlake.functions.calendar import TradingCalendar
from marketlake.functions.clock import timestamp_literal, slot_start
from marketlake.functions.csv import split_line
from marketlake.functions.json import (
    STRING_MAP_SCHEMA,
    extract_objects,
    parse_document,
    extract_string_field,
)
from marketlake.functions.text import build_url, encode_parameter, folder_name
from marketlake.operators.json_bars import parse_bar, parse_bars
from tests.helpers import day, table
from tests.odd_tables import SYMBOLS


def apply(spark, function, inputs, input_type="string"):
    df = table(spark, f"value {input_type}", *((value,) for value in inputs))
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            convert.to_integer,
            {"007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1},
            ["12.5", "12.0", "1,234", "+1", " 1", "1\n", "１", "--", str(2**63)],
        ),
        (
            convert.to_double,
            {"1": 1.0, "-0.25": -0.25, "+.5": 0.5, "1.2345E7": 12345000.0},
            ["X0.00", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1 ", "."],
        ),
        (
            convert.to_day,
            {"2024-02-29": day("2024-02-29")},
            [
                "2025",
                "2025-02-29",
                "2025-6-2",
                "2025/06/02",
                "0000-01-01",
                "2025-06-02 00:00:00",
            ],
        ),
        (
            convert.to_bulk_day,
            dict.fromkeys(
                ["2025-06-02", "2025/06/02", "2025/06/02 23:59:59"], day("2025-06-02")
            ),
            ["114/06/03", "2025-06/02", "2025-06-02 24:00:00", "2025-06-02T00:00:00"],
        ),
    ],
)
def test_conversions_are_strict(spark, function, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "", None])
    assert apply(spark, function, expected) == expected


def test_split_line_matches_csv_module_for_all_short_lines(spark):
    def parse_fields(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a", ', repeat=n)
    ]
    assert apply(spark, split_line, lines) == {
        line: parse_fields(line) for line in lines
    }


def test_split_line_handles_very_long_quoted_field(spark):
    text = 'x"' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert apply(spark, split_line, [line]) == {line: ["1", text]}


def test_parse_document_requires_fully_valid_json_object(spark):
    valid = ' {"a": "x", "b": null}\n'
    truncated = [valid[:length] for length in range(len(valid) - 1)]
    with_trailing_data = [
        valid + suffix for suffix in ("x", "}", "]", "{}", ',"c":1', ",1")
    ]
    with_trailing_data += [
        valid + suffix for suffix in ('],"x":[1', '],"":[{}', ']},"x":{"":[{}', "]}}")
    ]
    invalid = [
        *truncated,
        *with_trailing_data,
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "[{}]",
        "null",
        None,
    ]
    actual = apply(
        spark,
        lambda column: parse_document(column, STRING_MAP_SCHEMA),
        [valid, *invalid],
    )
    assert actual == {valid: {"a": "x", "b": None}} | dict.fromkeys(invalid)


def test_extract_objects_replaces_non_object_elements_with_null(spark):
    text = json.dumps({"a": {"b": [1, {"c": 2}, '{"c": 3}', None, [{"c": 4}]]}})
    actual = apply(
        spark, lambda column: extract_objects(column, "a.b", STRING_MAP_SCHEMA), [text]
    )
    assert actual[text] == [None, {"c": "2"}, None, None, None]


def test_numeric_literal_in_string_field_is_preserved(spark):
    numbers = ["12345678.5", "12.50", "1e5", "1e999", "-0", "50"]
    expected = {f'{{"stock_id" : {number} }}': number for number in numbers}
    json_fragment = '"stock_id":1.50,'
    expected |= {
        '{"stock_id": 01.5}': None,
        json.dumps({"stock_id": json_fragment, "open": "x"}): json_fragment,
    }

    def parse_symbols(template, parser):
        df = table(
            spark, "bar string, text string", *((b, template % b) for b in expected)
        )
        return dict(df.select("bar", parser("text")["stock_id"]).collect())

    assert parse_symbols("%s", parse_bar) == expected
    assert (
        parse_symbols('{"data": [%s]}', lambda column: parse_bars(column)[0])
        == expected
    )


def test_extract_string_field_returns_only_string_values(spark):
    expected = {
        '{"m": " a\\n"}': " a\n",
        '{"m": 1}': None,
        '{"m": null}': None,
        '{"M": "a"}': None,
    }
    assert (
        apply(spark, lambda column: extract_string_field(column, "m"), expected)
        == expected
    )


def test_encode_parameter_matches_quote_plus(spark):
    inputs = [*SYMBOLS, "".join(map(chr, range(1, 128))), "%7E"]
    assert apply(spark, encode_parameter, inputs) == {
        text: quote_plus(text) for text in inputs
    }


def test_build_url_omits_null_parameters(spark):
    actual = apply(
        spark,
        lambda column: build_url("https://x.example/?k=1", a=column, b=lit(2)),
        ["&", None],
    )
    assert actual == {
        "&": "https://x.example/?k=1&a=%26&b=2",
        None: "https://x.example/?k=1&b=2",
    }


def test_folder_names_are_short_safe_and_distinct(spark):
    names = apply(spark, folder_name, [*SYMBOLS, "long" * 200, "long" * 201])
    assert names["00679B"] == "00679B"
    assert len(set(names.values())) == len(names)
    assert all(
        0 < len(name) <= 65 and quote_plus(name) == name for name in names.values()
    )


def test_slots_start_at_midnight_and_noon_in_taipei(spark):
    parse_ts = datetime.datetime.fromisoformat
    expected = {
        parse_ts("2025-03-09 02:30"): parse_ts("2025-03-08 16:00"),
        parse_ts("2025-03-09 04:00"): parse_ts("2025-03-09 04:00"),
        parse_ts("2025-03-09 15:59:59.999999"): parse_ts("2025-03-09 04:00"),
        parse_ts("1969-12-31 17:00"): parse_ts("1969-12-31 16:00"),
    }
    assert apply(spark, slot_start, expected, "timestamp_ntz") == expected
    local_noon = timestamp_literal(parse_ts("2025-07-01 12:00+08:00"))
    assert spark.range(1).select(local_noon).first()[0] == parse_ts("2025-07-01 04:00")


@pytest.mark.parametrize("chosen", [(3, 4, 8), (0, 4, 13)])
def test_calendar_counts_trading_days_inside_and_outside_its_date_range(spark, chosen):
    days = [day("2025-06-01") + datetime.timedelta(offset) for offset in range(12)]
    days = [day("1600-01-01"), *days, datetime.date.max]
    trading_days = [days[index] for index in chosen]
    calendar = TradingCalendar(trading_days)

    def build_calendar_struct(date):
        return struct(
            calendar.days_before(date),
            calendar.days_through(date),
            calendar.is_open(date),
        )

    assert apply(spark, build_calendar_struct, days, "date") == {
        date: (
            sum(d < date for d in trading_days),
            sum(d <= date for d in trading_days),
            date in trading_days,
        )
        for date in days
    }
    assert apply(spark, calendar.day_numbered, [1, 2, 3], "int") == dict(
        enumerate(trading_days, start=1)
    )
