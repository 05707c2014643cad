"""Aggregation of bars into OHLCV (open, high, low, close, volume) candles.

A candle stores the time of its first and last bar as well as their prices. This allows partial
aggregation before the shuffle, however many bars an instrument has, and lets candles be rolled up
into longer intervals or merged with late-arriving bars. Ties on time are broken by price.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, greatest, lag, least

from barmill.operators.bars import COMPLETE_BARS_SQL, standardize_bars
from barmill.schema import DAY_KEY, TABLE_ROLES, BarRoles

CANDLE_COLUMNS = ("first_bar", "last_bar", "low", "high", "volume", "bar_count")
CANDLE_SCHEMA = """
    first_bar struct<trade_time string, start_price double>,
    last_bar struct<trade_time string, start_price double>,
    low double, high double, volume bigint, bar_count bigint
"""


def to_candles(bars: DataFrame, *keys: str) -> DataFrame:
    """Convert each bar to a single-bar candle."""
    return bars.selectExpr(
        *keys,
        "struct(trade_time, start_price) AS first_bar",
        "struct(trade_time, start_price) AS last_bar",
        "min_price AS low",
        "max_price AS high",
        "traded_volume AS volume",
        "1L AS bar_count",
    )


def combine_candles(candles: DataFrame, *keys: str) -> DataFrame:
    """Merge the candles of each group into one."""
    return candles.groupBy(*keys).agg(
        expr("min(first_bar) AS first_bar"),
        expr("max(last_bar) AS last_bar"),
        expr("min(low) AS low"),
        expr("max(high) AS high"),
        expr("sum(volume) AS volume"),
        expr("sum(bar_count) AS bar_count"),
    )


def merge_candle(candles: DataFrame, struct_col: str) -> DataFrame:
    """Merge the candle in ``struct_col`` into each row's candle. Either may be null."""
    return candles.withColumns(
        {
            "first_bar": least("first_bar", f"{struct_col}.first_bar"),
            "last_bar": greatest("last_bar", f"{struct_col}.last_bar"),
            "low": least("low", f"{struct_col}.low"),
            "high": greatest("high", f"{struct_col}.high"),
            "volume": expr(f"coalesce(volume, 0) + coalesce({struct_col}.volume, 0)"),
            "bar_count": expr(
                f"coalesce(bar_count, 0) + coalesce({struct_col}.bar_count, 0)"
            ),
        }
    )


def aggregate_bars(bars: DataFrame, *keys: str) -> DataFrame:
    """Aggregate bars into one candle per group."""
    return bars.groupBy(*keys).agg(
        expr("min(struct(trade_time, start_price)) AS first_bar"),
        expr("max(struct(trade_time, start_price)) AS last_bar"),
        expr("min(min_price) AS low"),
        expr("max(max_price) AS high"),
        expr("sum(traded_volume) AS volume"),
        expr("count(*) AS bar_count"),
    )


def with_open_close(candles: DataFrame) -> DataFrame:
    """Add ``open`` and ``close``, the start prices of the first and last bar respectively."""
    return candles.selectExpr(
        "*", "first_bar.start_price AS open", "last_bar.start_price AS close"
    )


def compute_daily_prices(bars: DataFrame, roles: BarRoles = TABLE_ROLES) -> DataFrame:
    """Aggregate complete bars into one unrounded candle per instrument and day.

    Includes ``open`` and ``close``. Unused measures are pruned from the plan and cost nothing.
    """
    return with_open_close(aggregate_bars(standardize_bars(bars, roles), *DAY_KEY))


def instrument_window() -> WindowSpec:
    """Return a per-instrument window ordered by date. On daily rows, the date range bounds its size."""
    return Window.partitionBy("isin").orderBy("trade_date")


def cumulative_window() -> WindowSpec:
    """Return a window over an instrument's daily rows up to and including the current row."""
    return instrument_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a window over an instrument's last ``num_rows`` daily rows, including the current."""
    return instrument_window().rowsBetween(1 - num_rows, Window.currentRow)


def preceding_window(num_rows: int | None = None) -> WindowSpec:
    """Return a window over an instrument's ``num_rows`` preceding daily rows (unbounded if None)."""
    return instrument_window().rowsBetween(
        Window.unboundedPreceding if num_rows is None else -num_rows, -1
    )


def with_previous_close(daily_prices: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``previous_date`` from each instrument's preceding row."""
    window = instrument_window()
    return daily_prices.withColumns(
        {
            "previous_close": lag("close").over(window),
            "previous_date": lag("trade_date").over(window),
        }
    )


def daily_prices_sql(bars_sql: str) -> str:
    """Build DuckDB SQL for ``with_previous_close(compute_daily_prices(...))`` over ``bars_sql``."""
    return f"""
        SELECT *, lag(close) OVER history AS previous_close,
            lag(trade_date) OVER history AS previous_date
        FROM (
            SELECT isin, trade_date,
                first(start_price ORDER BY trade_time, start_price) AS open,
                last(start_price ORDER BY trade_time, start_price) AS close,
                min(min_price) AS low, max(max_price) AS high,
                sum(traded_volume)::BIGINT AS volume, count(*) AS bar_count
            FROM ({bars_sql})
            GROUP BY isin, trade_date
        )
        WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
    """


DAILY_PRICES_SQL = daily_prices_sql(COMPLETE_BARS_SQL)
