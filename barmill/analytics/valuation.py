"""Hourly price snapshots and forward-filled daily closes for valuing holdings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lag, lead, struct

from barmill.functions.dates import timestamp_at_minute, calendar_days
from barmill.operators.bars import TIMED_BARS_SQL, get_timestamped_bars
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    instrument_window,
)
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table

SNAPSHOT_HOURS = range(10, 19)


def hourly_price_snapshots(
    bars: DataFrame, hours: Sequence[int] = SNAPSHOT_HOURS
) -> DataFrame:
    """Return each instrument's latest price at or before each of ``hours`` on the days it trades.

    Snapshots before a day's first bar use the last bar of an earlier day. One aggregate per hour
    replaces an as-of join, so only one row per instrument and day is shuffled.
    """
    daily_ticks = (
        get_timestamped_bars(bars)
        .withColumn("tick", struct("bar_ts", "start_price"))
        .groupBy(*DAY_KEY)
        .agg(
            F.max("tick").alias("last_tick"),
            *(
                expr(f"max(IF(minute <= {60 * hour}, tick, NULL)) AS by_{hour}")
                for hour in hours
            ),
        )
        .withColumn("carried", lag("last_tick").over(instrument_window()))
    )
    stack_args = ", ".join(
        f"{60 * hour}, coalesce(by_{hour}, carried)" for hour in hours
    )
    return (
        daily_ticks.selectExpr(
            *DAY_KEY, f"stack({len(hours)}, {stack_args}) AS (minute, tick)"
        )
        .filter("tick IS NOT NULL")
        .select(
            "isin",
            timestamp_at_minute("trade_date", "minute").alias("snapshot_ts"),
            expr("tick.start_price AS last_price"),
            expr("tick.bar_ts AS price_ts"),
        )
    )


def calendar_filled_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a close for every trading day from an instrument's first to its last day with bars.

    Days without bars are forward-filled with the latest close and have zero volume.
    """
    trading_days = calendar.filter("is_trading_day").select("calendar_date")
    min_date, max_date = trading_days.agg(
        F.min("calendar_date"), F.max("calendar_date")
    ).first()
    # Clamp to the calendar range so a bar with a wrong year cannot explode into centuries of rows.
    fill_dates = calendar_days(
        f"greatest(trade_date, DATE '{min_date or date.max}')",
        f"least(coalesce(date_sub(next_date, 1), trade_date), DATE '{max_date or date.min}')",
    )
    return (
        compute_daily_prices(bars)
        .withColumn("next_date", lead("trade_date").over(instrument_window()))
        .withColumn("calendar_date", explode(fill_dates))
        # Safe to broadcast: the calendar has one row per day regardless of the number of bars.
        .join(broadcast(trading_days), "calendar_date", "left_semi")
        .selectExpr(
            "isin",
            "calendar_date",
            "close AS closing_price",
            "trade_date AS close_date",
            "IF(trade_date = calendar_date, volume, 0) AS volume",
            "trade_date < calendar_date AS is_filled",
        )
    )


def hourly_price_snapshots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly price snapshots from 10:00 to 18:00 for each instrument in ``data_dir``."""
    return hourly_price_snapshots(read_table(spark, data_dir, "bars"))


def calendar_filled_closes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each instrument's closes over the trading calendar in ``data_dir``."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return calendar_filled_closes(read_table(spark, data_dir, "bars"), calendar)


# DuckDB reference SQL, used by the tests to verify the Spark queries.

HOURLY_PRICE_SNAPSHOTS_SQL = f"""
    WITH ticks AS (
        SELECT isin, bar_ts, max(start_price) AS price FROM ({TIMED_BARS_SQL}) GROUP BY isin, bar_ts
    ), snapshots AS (
        SELECT isin, day + to_hours(unnest(generate_series(10, 18))) AS snapshot_ts
        FROM (SELECT DISTINCT isin, bar_ts::DATE AS day FROM ticks)
    )
    SELECT snapshots.isin, snapshot_ts, price AS last_price, bar_ts AS price_ts
    FROM snapshots ASOF JOIN ticks ON snapshots.isin = ticks.isin AND snapshot_ts >= bar_ts
"""

CALENDAR_FILLED_CLOSES_SQL = f"""
    WITH daily AS ({DAILY_PRICES_SQL}), wanted AS (
        SELECT isin, calendar_date
        FROM (SELECT isin, min(trade_date) AS since, max(trade_date) AS till FROM daily GROUP BY 1)
        JOIN trading_calendar ON is_trading_day AND calendar_date BETWEEN since AND till
    )
    SELECT wanted.isin, calendar_date, close AS closing_price, trade_date AS close_date,
        CASE WHEN trade_date = calendar_date THEN volume ELSE 0 END AS volume,
        trade_date < calendar_date AS is_filled
    FROM wanted ASOF JOIN daily ON wanted.isin = daily.isin AND calendar_date >= trade_date
"""
