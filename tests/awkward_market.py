"""A small synthetic market dataset covering the edge cases the jobs must handle.

The malformed cells, strings and bytes in this module are intentional test data.
"""

import math
import random
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barmill.functions.dates import day_range
from barmill.schema import BAR_FIELDS, DELIVERY_FIELDS, FEED_SCHEMA, REPORT_SCHEMA
from tests.builders import HEADER, make_arrow_table, make_bar, record

BOM = "\N{BYTE ORDER MARK}"

DAYS = day_range(date(2022, 4, 11), date(2022, 7, 29))
WEEKDAYS = [day for day in DAYS if day.weekday() < 5]

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_ISINS = [
    "xx0000000001",
    "XX0000000001 ",
    "NA",
    "",
    "\N{FULLWIDTH TILDE}",
    "\N{ROCKET}",
]
ISINS = [f"XX{i:010}" for i in range(1, 13)] + EDGE_CASE_ISINS
TIMES = [
    "00:00",
    "09:00",
    "09:30",
    "10:00",
    "10:01",
    "10:59",
    "11:00",
    "14:59",
    "15:00",
    "23:45",
]
EDGE_CASE_TIMES = [
    "9:05",
    "10.15",
    "10:15:00",
    "24:00",
    "10:60",
    "10:15\n",
    " 10:15",
    "",
]
EDGE_CASE_TEXTS = [
    'Quote "A", Series B',
    '"',
    '""',
    "  padded  ",
    "two\nlines",
    "windows\r\nend",
    "lone\rreturn",
    "ends in return\r",
    "back\\slash\\",
    "#hash",
    "NA",
    "",
    " ",
    "Söhne 青岚",
    f"{BOM}marked",
    "long " * 2000,
]

_PRICE_CELLS = [
    "1e2",
    "-3.5",
    "+.5",
    "7.",
    "0",
    " 1",
    "1 ",
    "1d",
    "0x1p3",
    "inf",
    "1,5",
    ".",
]
_INTEGER_CELLS = [
    "640.0",
    "6.4e2",
    "+7",
    "-0",
    "1.5",
    "1e-30",
    "9k",
    str(2**63),
    " 1",
    "4000000000",
]
EDGE_CASE_CELLS = {
    "string": ["a,b", 'say "hi"', " NA", "na", " ", "ünï"],
    "date": [
        "2022-02-30",
        "2022-7-5",
        "05.07.2022",
        "2022-07-05 ",
        "2022-07-05T00",
        "2023-01-02",
    ],
    "double": _PRICE_CELLS,
    "long": _INTEGER_CELLS,
}
LAYOUTS = [
    BAR_FIELDS.names,
    BAR_FIELDS.names[::-1],
    DELIVERY_FIELDS.names,
    ["Remark", *BAR_FIELDS.names, "StartPrice"],
    [name for name in BAR_FIELDS.names if name != "Mnemonic"],
    ["isin", *BAR_FIELDS.names[1:]],
]


def write_market_tables(data_dir: Path, empty: bool = False) -> str:
    """Write all market tables to ``data_dir`` as Parquet, with schemas only if ``empty``."""
    tables = {
        "bars": (FEED_SCHEMA, _generate_bars),
        "source_lines": (
            "object_key string, line_no bigint, line_text string, last_modified timestamp_ntz",
            _generate_source_lines,
        ),
        "import_files": (
            "object_key string, file_bytes binary, field_sep string, text_encoding string",
            _generate_import_files,
        ),
        "run_ledger": (
            "source_date string, datetime_of_processing string",
            _generate_ledger,
        ),
        "report_archive": (f"run_ts timestamp_ntz, {REPORT_SCHEMA}", _generate_archive),
        "instruments": (
            """isin string, mnemonic string, security_desc string, security_type string,
               sector string, peer_group_id bigint""",
            _generate_instruments,
        ),
        "wide_peer_groups": (
            "isin string, wide_group_id bigint",
            _generate_wide_groups,
        ),
        "corporate_actions": (
            """action_id bigint, isin string, ex_date date, action_type string,
               split_ratio double, cash_amount double""",
            _generate_corporate_actions,
        ),
        "fx_rates": (
            "currency string, rate_date date, units_per_eur double, published_at timestamp_ntz",
            _generate_fx_rates,
        ),
        "trading_calendar": (
            "calendar_date date, is_trading_day boolean, open_time string, close_time string",
            _generate_calendar,
        ),
    }
    for name, (schema, generate_rows) in tables.items():
        table = make_arrow_table(
            schema, [] if empty else generate_rows(random.Random(name))
        )
        pq.write_table(table, data_dir / f"{name}.parquet", write_statistics=False)
    return str(data_dir)


def generate_edge_case_files(rng: random.Random) -> dict[str, str]:
    """Return file contents by object key, covering several column layouts and malformed inputs."""
    valid_row = record(ISINS[0], "2022-07-05", "10:00", 5.0)
    files = {
        "2022-07-05/zero bytes.csv": "",
        "2022-07-05/only_line_ends.csv": "\n\r\n\n",
        "2022-07-05/only_mark.csv": BOM,
        "2022-07-05/header_only.csv": f"{HEADER}\r\n",
        "2022-07-05/all_missing.csv": f'{HEADER}\nNA,"",null\n,,,,,,,,,beyond\n"N/A',
        "2022-07-05/late_header.csv": f"{BOM}\r\n\n{HEADER}\n{valid_row}",
        "2022-07-05/joined.csv": "\n".join(
            [HEADER, valid_row, HEADER, HEADER, BOM + valid_row, " ", ",,"]
        ),
        "2022-07-05/open_quote.csv": f'{HEADER}\n{valid_row[:-2]}"10\n"{valid_row}\n{valid_row}\r\r',
        "2022-07-05/other_column.csv": f"{HEADER},Remark\n,,,,,,,,,only this",
        "2022-07-05/deep/a+b %41 [x]{y},ü.txt": f"{HEADER}\nlone\rreturn{valid_row}",
        "2022-07-05/long_cell.csv": f'{HEADER}\n"'
        + 'a"",' * 20_000
        + f'"{valid_row[12:]}',
        "2022-07-05/_late/.hidden 10:00.csv._COPYING_": f"{HEADER}\r\n{valid_row}\r\n",
        "2022-07-05/plain.gz": f"{BOM}{HEADER}\n\n{valid_row}",
        "2022-07-05_flat": f'"ISIN"{HEADER[4:]}\n{valid_row}',
        "2022-06-31/no_such_day.csv": f"{HEADER}\n{valid_row}",
        "staging/2022-07-05/parked.csv": f"{HEADER}\n{valid_row}",
        "notes/readme.txt": "Remark\n12\n-7",
    }
    for i, day in enumerate([*DAYS[6:11], *DAYS[28:32], *DAYS[60::3]] * 2):
        files[f"{day}/{day}_BARS_{i}.csv"] = _generate_delivery(rng, day, ",")
    return files


def _generate_delivery(rng: random.Random, day: date, separator: str) -> str:
    header = rng.choice(LAYOUTS)

    def generate_cell(column: str) -> str:
        is_known = column in DELIVERY_FIELDS.names
        dtype = DELIVERY_FIELDS[column].dataType.typeName() if is_known else "string"
        text = {
            "string": rng.choice(
                TIMES + EDGE_CASE_TIMES[:3] if column == "Time" else ISINS[:4]
            ),
            "date": str(day + timedelta(rng.choice([0] * 12 + [-1, -3, 2]))),
            "double": f"{rng.uniform(1, 90):.3f}",
            "long": str(rng.randrange(-5, 900)),
        }[dtype]
        if rng.random() < 0.06:
            text = rng.choice([*EDGE_CASE_CELLS[dtype], "", "NaN", "#N/A N/A"])
        should_quote = separator in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    widths = [len(header)] * 20 + [3, len(header) + 1]
    rows = [
        [*map(generate_cell, header), "beyond"][: rng.choice(widths)] for _ in range(25)
    ]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    return line_ending.join(separator.join(row) for row in [header, *rows, rows[0]])


def _generate_bars(rng: random.Random) -> Iterator[dict]:
    bars = list(_generate_traded_bars(rng))
    hot_key_bars = [bar for bar in bars if bar["trade_date"] == WEEKDAYS[30]][:3]
    bars += hot_key_bars * (len(bars) // 6)
    for i, day in enumerate(WEEKDAYS[:30]):
        bars += [
            make_bar("STILL", day, "12:00", 7.0),
            make_bar("DOUBLING", day, "12:00", 2.0**i),
        ]
    bars += [
        make_bar(ISINS[0], "2021-12-31", "23:50", 1.015),
        make_bar(ISINS[0], "2022-01-01", "00:20", 0.125),
        # This local time falls in the Central European DST gap.
        make_bar(ISINS[0], "2022-03-27", "02:30", 2.675),
        make_bar(
            ISINS[1], "2023-01-02", "10:00", 0.545, arrived_at=datetime(2022, 5, 2, 12)
        ),
        make_bar(
            ISINS[2], "9999-12-30", "10:00", 3.0, arrived_at=datetime(2022, 5, 2, 12)
        ),
        make_bar(
            ISINS[3], "1899-12-30", "10:00", 3.0, arrived_at=datetime(2022, 5, 2, 12)
        ),
        make_bar("NEVER COMPLETE", "2022-05-02", "10:00", 1.0, mnemonic=None),
    ]
    rng.shuffle(bars)
    yield from bars


def _generate_traded_bars(rng: random.Random) -> Iterator[dict]:
    market_returns = {day: rng.gauss(0, 0.015) for day in DAYS}
    for i, isin in enumerate(ISINS):
        base_price = rng.uniform(5, 80)
        for day in DAYS:
            base_price *= 1 + market_returns[day] + rng.gauss(0, 0.002 * (1 + i % 7))
            is_traded = rng.random() < (0.9 if day.weekday() < 5 else 0.03)
            for _ in range(rng.randrange(1, 6) * is_traded):
                price = round(
                    base_price * rng.choice([1, 1, 1.001, 0.998, 1.03 ** (i % 2)]), 3
                )
                delay = timedelta(
                    hours=rng.choice([18] * 12 + [24, 90]), seconds=rng.randrange(3)
                )
                bar = make_bar(
                    isin,
                    day,
                    rng.choice(TIMES),
                    price,
                    rng.choice([1, 20, 300, 300, 4000]),
                    mnemonic=rng.choice(["MAIN"] * 9 + ["ALT"]),
                    min_price=round(price * 0.995, 3),
                    max_price=round(price * 1.005, 3),
                    security_id=i // 2,
                    security_desc=rng.choice(EDGE_CASE_TEXTS),
                    currency=rng.choice(
                        ["EUR"] * 5 + ["USD", "GBP", "NZD", "unknown", None]
                    ),
                    number_of_trades=rng.choice([1, 5, None]),
                    arrived_at=datetime.combine(day, time()) + delay,
                )
                yield _corrupt_bar(rng, bar) if i > 5 and rng.random() < 0.15 else bar


def _corrupt_bar(rng: random.Random, bar: dict) -> dict:
    price_column = rng.choice(
        ["start_price", "start_price", "end_price", "min_price", "max_price"]
    )
    return bar | rng.choice(
        [
            {rng.choice([name for name in bar if name != "arrived_at"]): None},
            {price_column: rng.choice([math.nan, 0.0, -1.5, 10 * bar["start_price"]])},
            {"traded_volume": rng.choice([0, -5000, 2**33])},
            {"trade_time": rng.choice(EDGE_CASE_TIMES)},
        ]
    )


def _generate_source_lines(rng: random.Random) -> Iterator[tuple]:
    for key, text in generate_edge_case_files(rng).items():
        last_modified = datetime(2022, 7, rng.choice([1, 1, 1, 22, 25, 28]), 22)
        for line_no, line in enumerate(text.split("\n"), start=1):
            yield key, line_no, line, last_modified - timedelta(days=line_no % 3)


def _generate_import_files(rng: random.Random) -> Iterator[tuple]:
    dialects = [
        (None, None),
        (";", "ISO-8859-1"),
        ("\t", "UTF-16"),
        ("|", "UTF-8"),
        ("^", None),
    ]
    for i, (separator, encoding) in enumerate(dialects * 2):
        content = _generate_delivery(rng, DAYS[i], separator or ",").encode(
            encoding or "UTF-8"
        )
        yield f"imports/{i}.csv", content, separator, encoding
    valid_csv = f"{HEADER}\n{record(ISINS[0], '2022-07-05', '10:00', 5.0)}"
    yield "imports/marked.csv", (BOM + valid_csv).encode(), None, None
    yield "imports/zero_bytes.csv", b"", "!", "UTF-16"
    yield "imports/not_utf8.csv", valid_csv.encode() + b"\n\xff", None, "UTF-8"
    yield "imports/odd_length.csv", valid_csv.encode("UTF-16") + b"x", "\t", "UTF-16"
    yield "imports/other_encoding.csv", valid_csv.encode(), None, "utf-8"
    yield "imports/long_separator.csv", valid_csv.encode(), ",,", None


def _generate_ledger(rng: random.Random) -> Iterator[tuple]:
    timestamps = [
        "2022-07-01 22:00:00",
        "2022-07-23",
        "2022-07-23T22:00:00",
        "2022-07-23 24:00:00",
    ]
    for day in DAYS[:-5]:
        for _ in range(
            0 if day.day in (10, 11) and day.month > 4 else rng.choice([1, 1, 2])
        ):
            yield f"{day}{rng.choice(['', '', ' 00:00:00', 'x'])}", rng.choice(
                [*timestamps, None]
            )
    for text in [
        None,
        "2022-5-10",
        " 2022-05-10",
        "2022-02-30",
        "source_date",
        *EDGE_CASE_TEXTS,
    ]:
        yield text, text


def _generate_archive(rng: random.Random) -> Iterator[tuple]:
    for isin in ISINS[::2]:
        for day in DAYS[5:12]:
            for run_day in rng.sample(range(1, 9), rng.randrange(4)):
                prices = [rng.choice([10.0] * 6 + [10.01, math.nan]) for _ in range(4)]
                change = rng.choice([None, None, 1.5, math.nan])
                yield datetime(2022, 5, run_day, 22), isin, day, *prices, rng.choice(
                    [5, 5, 6]
                ), change


def _generate_instruments(rng: random.Random) -> Iterator[tuple]:
    for i, isin in enumerate([*ISINS[:-2], "STILL", "DOUBLING", "UNTRADED"]):
        security_type = rng.choice(["share", "all", None])
        sector = rng.choice(["mining", "unknown", None])
        group_id = {9: 2, 10: 2, 11: None}.get(i, 1)
        yield isin, rng.choice(["MAIN", "OLD", None]), rng.choice(
            EDGE_CASE_TEXTS
        ), security_type, sector, group_id


def _generate_wide_groups(rng: random.Random) -> Iterator[tuple]:
    for isin in [*ISINS[1:], "STILL", "DOUBLING", "UNTRADED"]:
        yield isin, rng.choice([7] * 12 + [8, None])


def _generate_corporate_actions(rng: random.Random) -> Iterator[tuple]:
    values = [2.0, 2.0, 0.1, 3.0, 0.0, -2.0, math.nan, None]
    ex_dates = [*DAYS[::6], None, date(2022, 1, 3), date(2022, 7, 31), date(2022, 8, 1)]
    for action_id in range(150):
        action_type = rng.choice(
            ["split", "split", "dividend", "dividend", "meeting", "Split"]
        )
        action = (
            rng.choice(ISINS),
            rng.choice(ex_dates),
            action_type,
            *rng.choices(values, k=2),
        )
        yield from [(action_id, *action)] * rng.choice([1, 1, 2])


def _generate_fx_rates(rng: random.Random) -> Iterator[tuple]:
    for currency, days in (
        ("USD", DAYS[10:90]),
        ("GBP", DAYS[:40:3]),
        ("EUR", DAYS[:2]),
    ):
        for day in days:
            for _ in range(rng.randrange(3)):
                rate = rng.choice(
                    [rng.uniform(0.8, 1.2)] * 4 + [0.0, -1.0, math.nan, None]
                )
                yield currency, day, rate, datetime.combine(
                    day, time(rng.choice([16, 17]))
                )


def _generate_calendar(rng: random.Random) -> Iterator[tuple]:
    sessions = [("09:00", "17:30")] * 8 + [
        ("9:00", "17:30"),
        ("15:00", "09:00"),
        (None, "14:00"),
    ]
    for day in day_range(date(2022, 4, 1), date(2022, 7, 31)):
        yield day, day.weekday() < 5 and rng.random() < 0.95, *rng.choice(sessions)
