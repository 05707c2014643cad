"""Test data builders. All instruments, prices and files in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barmill.schema import BAR_FIELDS, FEED_SCHEMA

HEADER = ",".join(BAR_FIELDS.names)

# Includes names that Spark's built-in readers would skip, reject or treat as compressed.
EDGE_CASE_FILE_NAMES = [
    "a.csv",
    "_b.csv",
    ".c.csv",
    "_late/d.csv",
    "e._COPYING_",
    "09:00.csv",
    "plain.gz",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = (column.split() for column in schema.split(","))
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_bar(
    isin: str,
    bar_date: date | str,
    bar_time: str,
    price: float,
    volume: int = 10,
    **other,
) -> dict:
    """Build a complete, on-time bar with equal OHLC prices; ``other`` adds or overrides columns."""
    bar_date = day(bar_date) if isinstance(bar_date, str) else bar_date
    prices = dict.fromkeys(
        ("start_price", "end_price", "min_price", "max_price"), price
    )
    return {
        "isin": isin,
        "mnemonic": "MAIN",
        "trade_date": bar_date,
        "trade_time": bar_time,
        **prices,
        "traded_volume": volume,
        "currency": "EUR",
        "arrived_at": datetime.combine(bar_date, time(23, 59, 59)),
        **other,
    }


def make_bars_df(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, FEED_SCHEMA, bars)


def record(
    isin: str, bar_date: str, bar_time: str, price: float, volume: int = 10
) -> str:
    """Build a complete CSV line matching ``HEADER``."""
    return f"{isin},MAIN,{bar_date},{bar_time},{price},{price},{price},{price},{volume}"


def make_delivery_csv(*records: str) -> str:
    return "\n".join((HEADER, *records))


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def snapshot_files(root: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under ``root`` by path, for detecting changes."""
    return {
        str(path): path.read_bytes() for path in Path(root).rglob("*") if path.is_file()
    }
