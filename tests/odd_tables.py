"""Small edge-case input tables for tests. All data, including malformed text, is synthetic."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.functions.csv import BOM
from marketlake.schemas import BAR_FIELDS, INPUT_SCHEMAS
from marketlake.sources.inputs import get_input_path

SYMBOLS = [
    *(
        "0050",
        "50",
        "00679B",
        "00679b",
        " 0050",
        "0050 ",
        "００５０",
        "",
        "..",
        "_x",
        "a/b=c%20d",
    ),
    *(
        'q"u,o\\te',
        "#1 *~+&",
        "null",
        "__HIVE_DEFAULT_PARTITION__",
        "😀" * 50,
        "X" * 51,
        "～",
    ),
]
MARKETS = ["twse", "tpex", "TWSE", None, "", "上市/櫃"]
PRICE_HEADER = ",".join(field.csv_name for field in BAR_FIELDS)
_START = datetime.datetime(2025, 7, 31, 3, 30)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            get_input_path(folder, name),
        )
    return str(folder)


def make_api_bar(**overrides: object) -> dict:
    """Build a valid bar in the API's format, then apply the given field overrides."""
    bar = {
        "date": "2025-06-02",
        "stock_id": "0050",
        "Trading_Volume": 1000,
        "Trading_money": 2**40,
    }
    prices = {"open": 10.0, "max": 11.5, "min": 9.5, "close": 11, "spread": -0.25}
    return bar | prices | {"Trading_turnover": 7} | overrides


def make_api_body(*bars: object) -> str:
    return json.dumps({"msg": "ok", "data": bars}, ensure_ascii=False)


def make_catalog_body(*products: object, count: object = 3, limit: object = 2) -> str:
    pagination = {"limit": limit, "count": count}
    return json.dumps(
        {"_metadata": pagination, "data": {"courseData": {"products": products}}}
    )


def make_line_rows(lines_by_file: dict[int, list[str | None]]) -> list[tuple]:
    """Return a (file_id, line_no, text) row for each line, skipping lines that are None."""
    return [
        (file_id, line_no, text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    calendar = [
        day for day in _days(datetime.date(2025, 3, 3), 110) if day.weekday() < 5
    ]
    prices = make_line_rows(_make_price_files())
    margins = make_line_rows(_make_margin_files())
    return {
        "trading_days": [(day,) for day in calendar if day.day != 14],
        "bar_history": _make_bar_history(rng, calendar),
        "watchlist": [
            (n, rng.choice([*SYMBOLS, "never"]), rng.choice(MARKETS)) for n in range(40)
        ],
        "bar_requests": _make_requests(rng),
        "bar_responses": _responses(rng) + _make_outage_responses(),
        "bar_records": _make_records(rng),
        "price_revisions": _make_revisions(rng),
        "csv_downloads": _make_downloads("price", prices)
        + _make_downloads("margin", margins),
        "price_csv_lines": prices,
        "margin_csv_lines": margins,
        "catalog_pages": _make_catalog_responses(rng),
    }


def _days(start: datetime.date, count: int) -> list[datetime.date]:
    return [start + datetime.timedelta(offset) for offset in range(count)]


def _random_boundary_timestamp(rng: random.Random) -> datetime.datetime:
    """Return a timestamp within one microsecond of a slot, bucket or deadline boundary."""
    minutes = 5 * rng.randrange(12) + rng.choice([0, 0, 0, 24 * 60])
    return _START + datetime.timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 1, -1])
    )


def _duplicate_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_bar_history(rng: random.Random, calendar: list[datetime.date]) -> list[tuple]:
    bars = []
    for symbol in SYMBOLS[:4]:
        close = 100.0
        for day in calendar:
            open_ = close * rng.choices([1, 0.25, 2], [40, 1, 1])[0]
            close = open_ + rng.randint(-8, 8) * open_ / 256
            if rng.random() < 0.9:
                volume = rng.randint(1, 10**6)
                prices = (
                    open_,
                    max(open_, close),
                    min(open_, close),
                    close,
                    close - open_,
                )
                bars.append((day, symbol, volume, int(volume * close), *prices, 9))
    bars += [(day, "flat", 1, 10, 10.0, 10.0, 10.0, 10.0, 0.0, 1) for day in calendar]
    boundary_days = [datetime.date(2023, 12, 31), datetime.date(2025, 3, 31), None]
    edge_days = [
        *boundary_days,
        *_days(datetime.date(2025, 5, 31), 4),
        *_days(calendar[-4], 3),
    ]
    for _ in range(300):
        volume, amount, trades = rng.choices(
            [None, 0, -5, 7, 2**40], [1, 1, 1, 6, 2], k=3
        )
        prices = rng.choices([None, 0.0, -1.5, 10.0, 12345678.9], [1, 1, 1, 12, 1], k=5)
        bars.append(
            (
                rng.choice(edge_days),
                rng.choice([*SYMBOLS, None]),
                volume,
                amount,
                *prices,
                trades,
            )
        )
    for _ in range(300):
        close = rng.choices([11.0, 12.0, None], [6, 1, 1])[0]
        bars.append(
            (
                datetime.date(2025, 6, 2),
                "0050",
                1000,
                2**40,
                10.0,
                11.5,
                9.5,
                close,
                -0.25,
                7,
            )
        )
    rng.shuffle(bars)
    timestamps = [
        datetime.datetime(2025, 4, 1) + datetime.timedelta(days)
        for days in (-200, -1, 0, 1, 90)
    ]
    return [(3 * i, rng.choice(timestamps), *bar) for i, bar in enumerate(bars)]


def _make_requests(rng: random.Random) -> list[tuple]:
    date_bounds = [None, *_days(datetime.date(2025, 5, 28), 12)]
    policies = ["retry", "retry", "requeue", "requeue", "discard", "RETRY", None]
    requests = [
        (
            request_id,
            _random_boundary_timestamp(rng),
            rng.choice(MARKETS),
            rng.choice(["TaiwanStockPrice", "Other"]),
            rng.choice([*SYMBOLS, None, *["0050"] * 9]),
            *rng.choices(date_bounds, k=2),
            rng.choice(policies),
        )
        for request_id in range(200)
    ]
    high_retry_request = (999, _START, None, "Other", "0050", None, None, "requeue")
    return _duplicate_and_shuffle(rng, [*requests, high_retry_request])


def _make_edge_case_bars(rng: random.Random) -> list[object]:
    overrides = [
        *(
            {"date": day}
            for day in ("2025", "2025-02-30", "2025-6-2", "114/06/03", None, 20250602)
        ),
        *(
            {"date": day}
            for day in (" 2025-06-02", "2025-06-02\n", "2024-02-29", "1500-03-01")
        ),
        *({"stock_id": symbol} for symbol in (*SYMBOLS, None, 2330, "a:b]")),
        *(
            {"Trading_Volume": n}
            for n in (12.5, 12.0, "12", "+12", "1,234", 2**63, -(2**63), "", True)
        ),
        *(
            {"open": n}
            for n in (
                "--",
                "NaN",
                "1e999",
                "1d",
                " 1",
                "1e3",
                ".5",
                None,
                [1],
                {"a": 1},
            )
        ),
        {"remark": None},
        {"Open": 1},
    ]
    shuffled = dict(rng.sample(list(make_api_bar().items()), 10))
    with_renamed_key = {
        name.replace("spread", "change"): value
        for name, value in make_api_bar().items()
    }
    non_bars = [None, 7, "text", [], {}, json.dumps(make_api_bar())]
    return [
        *(make_api_bar(**fields) for fields in overrides),
        shuffled,
        with_renamed_key,
        *non_bars,
    ]


def _make_malformed_payloads(valid: str) -> list[str | None]:
    with_trailing_data = [
        valid + suffix for suffix in (" x", "}", "]", valid, ',"a":1', ",{}")
    ]
    others = [
        None,
        "",
        " ",
        "null",
        "<html>down</html>",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    return [valid[:-1], valid[:-2], valid[:40], *with_trailing_data, *others]


def _random_bar(rng: random.Random) -> dict:
    day = f"2025-0{rng.choice([5, 6])}-0{rng.randint(1, 4)}"
    fields = {
        "close": rng.choice([11, 12.5, None]),
        "Trading_Volume": rng.choice([1000, 5, None]),
    }
    return make_api_bar(date=day, stock_id=rng.choice(SYMBOLS[:4]), **fields)


def _responses(rng: random.Random) -> list[tuple]:
    daily_bars = [
        make_api_bar(date=str(day)) for day in _days(datetime.date(2024, 12, 1), 61)
    ]
    bodies = [
        *(make_api_body(_random_bar(rng), bar) for bar in _make_edge_case_bars(rng)),
        *_make_malformed_payloads(make_api_body(make_api_bar())),
        *(json.dumps({"data": data, "msg": 5}) for data in (None, {}, "", 3, [])),
        json.dumps(
            {"more": [{"a": 1}], "data": [make_api_bar()], "note": "a:b"}, indent=2
        ),
        make_api_body(*daily_bars),
        make_api_body(*daily_bars[1:]),
    ]
    error_bodies = [
        '{"msg":" wait\\n\\u66f4 "}',
        '{"msg":null}',
        '{"msg":{"a":1}}',
        '{"msg":"cut',
        None,
    ]
    calls = [(request_id, 1, 200, body) for request_id, body in enumerate(bodies)]
    for request_id in range(len(bodies), 210):
        for attempt in sorted(rng.choices(range(1, 6), k=rng.choice([0, 1, 4, 12]))):
            status = rng.choices([200, 206, 429, 500, None], [2, 1, 2, 4, 3])[0]
            bars = [_random_bar(rng) for _ in range(rng.randrange(4))]
            body = (
                make_api_body(*bars)
                if status in (200, 206)
                else rng.choice(error_bodies)
            )
            calls.append((request_id, attempt, status, body))
    calls += [
        (999, attempt, 200 if attempt >= 90 else 429, make_api_body())
        for attempt in range(1, 95)
    ]
    rng.shuffle(calls)
    return [
        (
            i,
            request_id,
            attempt,
            _random_boundary_timestamp(rng),
            rng.choice([None, *range(30)]),
            status,
            body,
        )
        for i, (request_id, attempt, status, body) in enumerate(calls)
    ]


def _make_outage_responses() -> list[tuple]:
    """Simulate an outage across midnight, 50% failures and a gap in 10-minute buckets from 23:40."""
    buckets = [
        [503],
        [None, 200, 500],
        [500, 500],
        [500, 200],
        [None],
        [],
        [502],
        [429],
    ]
    start = datetime.datetime(2025, 7, 4, 23, 40)
    calls = [
        (bucket, status)
        for bucket, statuses in enumerate(buckets)
        for status in statuses
    ]
    return [
        (
            5000 + n,
            300 + n % 3,
            1,
            start + datetime.timedelta(minutes=10 * bucket),
            1,
            status,
            None,
        )
        for n, (bucket, status) in enumerate(calls)
    ]


def _make_records(rng: random.Random) -> list[tuple]:
    bars = [*(_random_bar(rng) for _ in range(60)), *_make_edge_case_bars(rng)]
    payloads = [
        *map(json.dumps, bars),
        *_make_malformed_payloads(json.dumps(make_api_bar())),
    ]
    return _duplicate_and_shuffle(
        rng,
        [
            (n, _random_boundary_timestamp(rng), payload)
            for n, payload in enumerate(payloads)
        ],
    )


def _make_revisions(rng: random.Random) -> list[tuple]:
    days = [
        "2025-06-02",
        "2025-06-03",
        "2025-03-31",
        "2020-01-01",
        "2025-02-30",
        "",
        None,
    ]
    symbols = [*SYMBOLS, None]
    prices = [None, 1.0, 1004.0, 0.1]
    revisions = [
        (
            i,
            _random_boundary_timestamp(rng),
            rng.choice(symbols),
            rng.choice(days),
            rng.choice(prices),
        )
        for i in range(300)
    ]
    return _duplicate_and_shuffle(rng, revisions)


def _make_price_files() -> dict[int, list[str | None]]:
    values = "1000,1099511627776,10.0,11.5,9.5,11,-0.25,7"
    valid = f"2025-06-02,0050,{values}"
    quoted_header = ",".join(f'"{name}"' for name in PRICE_HEADER.split(","))
    edge_days = [
        "2025/06-02",
        "2025-06-02 25:00:00",
        "2025-06-02T00:00:00",
        "114/06/03",
        "2025",
        "",
    ]
    return {
        1: [
            BOM + PRICE_HEADER,
            valid,
            valid,
            "",
            PRICE_HEADER,
            quoted_header,
            f"2025/06/03,50,{values}",
        ],
        2: [
            BOM + quoted_header,
            f'"2025/06/09 13:30:00","q""u,o\\te",{values}',
            f"2020-01-01, 7,{values}",
        ],
        3: [
            ",".join(reversed(line.split(",")))
            for line in (PRICE_HEADER, valid.replace("11,", "12,"))
        ],
        4: [
            PRICE_HEADER,
            valid,
            valid + ",",
            valid[:-2],
            f'2025-06-02,"0050,{values}',
            " ",
            valid + '"',
        ],
        5: [
            PRICE_HEADER,
            *(f"{day},0050,{values}" for day in edge_days),
            f'2025-06-02,"",{values}',
        ],
        6: [
            PRICE_HEADER,
            '2025-06-04,0050,12.5,"1,234",--,X0.00,,NaN,1e999, 7',
            "," * 9,
        ],
        7: [PRICE_HEADER.replace("Change", "change"), valid],
        8: [None, PRICE_HEADER, valid],
        9: [PRICE_HEADER],
        10: ["", valid],
        11: [PRICE_HEADER + ",Remark", f'2025-06-05,a"b,{values},"x, y"'],
    }


def _make_margin_files() -> dict[int, list[str | None]]:
    header = (
        "date,stock_id,margin_buy,margin_sell,margin_repaid,margin_balance,"
        "short_sell,short_cover,short_balance,note"
    )
    earlier = [
        "2025-06-02,0050,5,2,1,100,1,0,10,",
        '2025-06-03,0050,5,2,1,102,1,0,12,"a, ""b"""',
    ]
    later = ["2025-06-08,0050,5,2,1,90,1.5,0,13,", "2025-06-09,0050,,0,0,0,0,0,-0,更正"]
    edge_cases = [
        "2020-01-01,0050,0,0,0,7,0,0,1,",
        "2025-06-02,777,1,1,1,1,1,1,1,",
        ",,1,1,1,1,1,1,1,",
        "1,2",
    ]
    return {
        101: [header, *earlier, header, "", *edge_cases],
        102: [BOM + header, *earlier[:1], *later],
        103: [header, *edge_cases],
        104: [header, *later],
        105: [
            "stock_id,Note,note,,a.b `c`,rate,big",
            f"007,1,x,2025-01-01,-0.0,1,{2**63}",
            "7,01,,,0,2.5,1",
        ],
        106: ["stock_id,unused"],
        107: [None, "1,2"],
    }


def _make_downloads(kind: str, lines: list[tuple]) -> list[tuple]:
    """Build download rows. The first four share a URL; the third is truncated, the fourth fails."""
    downloads = []
    for i, file_id in enumerate(sorted({file_id for file_id, _, _ in lines})):
        size = sum(
            len(text.encode()) + 1
            for source_id, _, text in lines
            if source_id == file_id
        )
        content_length = {2: size + 1, 4: None}.get(i, size)
        url = f"https://files.example/{kind}/{max(i, 3)}"
        downloads.append(
            (file_id, kind, url, _START, 500 if i == 3 else 200, content_length)
        )
    empty_download = (downloads[-1][0] + 1, kind, downloads[0][2], _START, 200, None)
    return [*downloads, empty_download]


def _random_product(rng: random.Random) -> object:
    texts = [
        " padded ",
        'a,"b"\\',
        "two\nlines",
        "cr\rcrlf\r\n",
        "課程😀",
        "",
        "#",
        "\\",
        None,
        12,
    ]
    product = {
        "_id": rng.choice([*(f"c{i}" for i in range(30)), "", None, 7]),
        "uniquename": rng.choice([*(f"name-{i}" for i in range(400)), "", None]),
        "title": rng.choice(texts),
        "status": rng.choice(["PUBLISHED"] * 5 + ["published", None]),
        "price": rng.choice([100, 250.5, "300", "free", None, 0, -5]),
        "averageRating": rng.choice([4.5, 3, None]),
        "numRating": rng.choice([0, 2, 10, 2.5]),
        "owner": rng.choice(
            [{"name": rng.choice(texts)}] * 9 + [{}, None, "someone", [{"name": "x"}]]
        ),
        "numSoldTickets": rng.choice([0, 5, "5", 90, -1, None]),
        "metaDescription": rng.choice(texts),
        "coverImage": rng.choice([{"url": "https://img.example/1", "width": 1}, None]),
        "incubateTime": rng.choice(["2024-06-30", "2024-07-01", None]),
    }
    partial_product = dict(rng.sample(list(product.items()), 11))
    return rng.choices([partial_product, None, 3], [30, 1, 1])[0]


def _make_catalog_responses(rng: random.Random) -> list[tuple]:
    pagination_cases = [
        (7, 2),
        (6, 2),
        ("4", "2"),
        (0, 2),
        (5, 0),
        (-1, 2),
        (2.5, 1),
        (None, 2),
        (10**12, 3),
    ]
    calls = []
    for crawl_id, (count, limit) in enumerate(
        pagination_cases + pagination_cases[:2] * 6
    ):
        category = rng.choice(["design", "Design", "photo/video & 手作"])
        for page_no in [None, *rng.choices([None, 0, 1, 1, 2, 2, 3, 4, 2000], k=6)]:
            body = make_catalog_body(
                *(_random_product(rng) for _ in range(rng.randrange(4))),
                count=count,
                limit=limit,
            )
            outcomes = [
                (200, body),
                (200, body[:-3]),
                (200, '{"data":{}}'),
                (502, body),
                (None, None),
            ]
            calls.append(
                (
                    crawl_id,
                    category,
                    page_no,
                    *rng.choices(outcomes, [16, 1, 1, 1, 1])[0],
                )
            )
    linked_products = [
        {"_id": f"link-{n // 2 * 7 % 41:02}", "uniquename": f"chain-{(n + 1) // 2}"}
        for n in range(80)
    ]
    calls.append((99, "unplanned", 1, 200, make_catalog_body(*linked_products)))
    complete_body = make_catalog_body({"_id": "a"}, {"_id": "b"}, count=2)
    calls += [
        (100, "whole", None, 200, complete_body),
        (100, "whole", 1, 200, complete_body),
    ]
    rng.shuffle(calls)
    return [
        (i, *call[:3], _random_boundary_timestamp(rng), *call[3:])
        for i, call in enumerate(calls)
    ]
