"""The daily report: open, close, low, high, volume and percent change per instrument and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barmill.defaults import FIRST_REPORT_DAY
from barmill.functions.dates import as_day
from barmill.functions.prices import percent_change, round_to_cents, round_to_cents_sql
from barmill.operators.bars import COMPLETE_BARS_SQL, filter_complete_bars
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    daily_prices_sql,
    with_previous_close,
)
from barmill.operators.joins import join_lookup
from barmill.schema import DAY_KEY, REPORT_NAMES, TABLE_ROLES, BarRoles, ReportNames
from barmill.sources.tables import read_table


def with_change(daily_prices: DataFrame) -> DataFrame:
    """Add the unrounded percent ``change`` from ``previous_close`` to ``close``."""
    return daily_prices.withColumn("change", percent_change("close", "previous_close"))


def report_measures(names: ReportNames = REPORT_NAMES) -> list[Column]:
    """Return the six report measures for ``with_change`` output, rounding doubles to two decimals."""
    return [
        round_to_cents("open").alias(names.open),
        round_to_cents("close").alias(names.close),
        round_to_cents("low").alias(names.low),
        round_to_cents("high").alias(names.high),
        col("volume").alias(names.volume),
        round_to_cents("change").alias(names.change),
    ]


def daily_report(
    bars: DataFrame,
    cutoff: date | str | None = None,
    roles: BarRoles = TABLE_ROLES,
    names: ReportNames = REPORT_NAMES,
) -> DataFrame:
    """Build one report row per instrument and day with complete bars, from ``cutoff`` on.

    The change is relative to the instrument's previous date in ``bars``, however long ago, even if
    it is before the cutoff. It is null if there is no such date or its close is zero. Bars are not
    deduplicated. Only daily aggregates are shuffled.
    """
    daily_prices = with_change(with_previous_close(compute_daily_prices(bars, roles)))
    if cutoff is not None:
        daily_prices = daily_prices.filter(f"trade_date >= DATE '{as_day(cutoff)}'")
    key_cols = [col(key).alias(name) for key, name in zip(DAY_KEY, names.keys(roles))]
    return daily_prices.select(*key_cols, *report_measures(names))


def join_daily_prices(bars: DataFrame) -> DataFrame:
    """Enrich each complete bar with its day's opening and closing price and the previous close.

    Uses a join because a window would sort all bars of a high-volume day in one task.
    """
    daily_prices = with_previous_close(compute_daily_prices(bars)).selectExpr(
        *DAY_KEY,
        "open AS opening_price_eur",
        "close AS closing_price_eur",
        "previous_close AS prev_closing_price",
        "bar_count",
    )
    complete_bars = filter_complete_bars(bars).select(
        *DAY_KEY, "trade_time", "start_price"
    )
    return join_lookup(complete_bars, daily_prices, DAY_KEY, "bar_count").drop(
        "bar_count"
    )


def daily_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report for the bars in ``data_dir``, from the first report day on."""
    return daily_report(read_table(spark, data_dir, "bars"), FIRST_REPORT_DAY)


def unrounded_daily_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's underlying measures at full precision, along with the previous close."""
    daily_prices = with_change(
        with_previous_close(compute_daily_prices(read_table(spark, data_dir, "bars")))
    )
    return daily_prices.selectExpr(
        *DAY_KEY,
        "open AS opening_price",
        "close AS closing_price",
        "low AS minimum_price",
        "high AS maximum_price",
        "volume",
        "bar_count",
        "previous_date",
        "previous_close",
        "change AS change_pct",
    )


def bars_with_open_close_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete bars in ``data_dir``, enriched with their daily prices."""
    return join_daily_prices(read_table(spark, data_dir, "bars"))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

CHANGE_SQL = "(close - previous_close) / nullif(previous_close, 0) * 100"

REPORT_MEASURES_SQL = f"""
    {round_to_cents_sql("open")} AS opening_price_eur, {round_to_cents_sql("close")} AS closing_price_eur,
    {round_to_cents_sql("low")} AS minimum_price_eur, {round_to_cents_sql("high")} AS maximum_price_eur,
    volume AS daily_traded_volume, {round_to_cents_sql(CHANGE_SQL)} AS change_prev_closing_pct
"""


def report_sql(bars: str) -> str:
    """Build DuckDB SQL for the report over a query of complete bars, without a cutoff."""
    return f"SELECT isin, trade_date, {REPORT_MEASURES_SQL} FROM ({daily_prices_sql(bars)})"


FULL_REPORT_SQL = report_sql(COMPLETE_BARS_SQL)

DAILY_REPORT_SQL = (
    f"SELECT * FROM ({FULL_REPORT_SQL}) WHERE trade_date >= '{FIRST_REPORT_DAY}'"
)

UNROUNDED_DAILY_PRICES_SQL = f"""
    SELECT isin, trade_date, open AS opening_price, close AS closing_price, low AS minimum_price,
        high AS maximum_price, volume, bar_count, previous_date, previous_close,
        {CHANGE_SQL} AS change_pct
    FROM ({DAILY_PRICES_SQL})
"""

BARS_WITH_OPEN_CLOSE_SQL = f"""
    SELECT isin, trade_date, trade_time, start_price, open AS opening_price_eur,
        close AS closing_price_eur, previous_close AS prev_closing_price
    FROM ({COMPLETE_BARS_SQL}) JOIN ({DAILY_PRICES_SQL}) USING (isin, trade_date)
"""
