"""Audits for missing and late bars, used to detect outages before a report is relied on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from barmill.functions.dates import MINUTE_PATTERN, is_valid_hhmm, minute_of_day
from barmill.operators.bars import (
    COMPLETE_BARS_SQL,
    TIMED_BARS_SQL,
    filter_complete_bars,
    is_late,
    get_timestamped_bars,
)
from barmill.operators.candles import instrument_window
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table
from barmill.workspace import materialize

# Matches loosely formatted times, such as 9:05, 10.15 or 10:15:00.
_LENIENT_TIME_PATTERN = "^ *([01]?[0-9]|2[0-3])[:.]([0-5][0-9])"


def hourly_delivery_coverage(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return delivery statistics per session hour, including hours with no bars.

    Covers the first through the last day that has bars.
    """
    hourly_stats = materialize(
        get_timestamped_bars(bars)
        .groupBy("trade_date", expr("CAST(minute DIV 60 AS int) AS trade_hour"))
        .agg(
            expr("count(*) AS bar_count"),
            expr("count(DISTINCT isin) AS instrument_count"),
            expr("min(arrived_at) AS first_arrival"),
            expr("max(arrived_at) AS last_arrival"),
        )
    )
    first_day, last_day = hourly_stats.agg(
        F.min("trade_date"), F.max("trade_date")
    ).first()
    expected_hours = (
        _parse_sessions(calendar)
        .filter(col("trade_date").between(lit(first_day), lit(last_day)))
        .withColumn("trade_hour", expr("explode(sequence(0, 23))"))
        .filter("is_trading_day AND trade_hour BETWEEN opens DIV 60 AND closes DIV 60")
        .select("trade_date", "trade_hour")
    )
    coverage = expected_hours.join(hourly_stats, ["trade_date", "trade_hour"], "left")
    return coverage.fillna(0, ["bar_count", "instrument_count"])


def instrument_trading_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each instrument's gaps: missing trading days between two days with complete bars.

    Non-trading days neither count toward nor split a gap, and bars dated on them are ignored.
    """
    calendar_window = Window.partitionBy("is_trading_day").orderBy("calendar_date")
    trading_days = calendar.filter("is_trading_day").select(
        col("calendar_date").alias("trade_date"),
        row_number().over(calendar_window).alias("day_no"),
        lag("calendar_date").over(calendar_window).alias("day_before"),
        lead("calendar_date").over(calendar_window).alias("day_after"),
    )
    instrument_days = filter_complete_bars(bars).select(*DAY_KEY).distinct()
    return (
        # Safe to broadcast: the calendar has one row per day, regardless of the number of bars.
        instrument_days.join(broadcast(trading_days), "trade_date")
        .select(
            "isin",
            lag("day_after").over(instrument_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(instrument_window()) - 1).alias(
                "missed_days"
            ),
        )
        .filter("missed_days > 0")
    )


def off_session_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count complete bars outside trading sessions by day and reason.

    The report includes these bars. A bar with an unparseable time is counted only if its date is
    a non-trading day or is missing from the calendar.
    """
    hour_expr, minute_expr = (
        f"try_cast(regexp_extract(trade_time, '{_LENIENT_TIME_PATTERN}', {group}) AS int)"
        for group in (1, 2)
    )
    reason_expr = """
        CASE WHEN is_trading_day IS NULL THEN 'unknown_day'
            WHEN NOT is_trading_day THEN 'closed_day'
            WHEN minute < opens THEN 'before_open' WHEN minute > closes THEN 'after_close' END
    """
    return (
        filter_complete_bars(bars)
        .groupBy("trade_date", "trade_time")
        .agg(expr("count(*) AS bars"), expr("sum(traded_volume) AS volume"))
        .withColumn("minute", expr(f"{hour_expr} * 60 + {minute_expr}"))
        .join(_parse_sessions(calendar), "trade_date", "left")
        .groupBy("trade_date", expr(f"{reason_expr} AS reason"))
        .agg(expr("sum(bars) AS bar_count"), expr("sum(volume) AS volume"))
        .filter("reason IS NOT NULL")
    )


def delivery_delay_profile(bars: DataFrame) -> DataFrame:
    """Compute the p50, p99 and maximum arrival delay of complete bars for each day.

    Delays are whole minutes since the start of the trade date, and show how long a run must wait
    before treating a day as complete. The percentiles are exact: they are computed from a
    histogram with one row per day and minute of delay.
    """
    day_window = Window.partitionBy("trade_date")
    delay_expr = (
        "(arrived_at - CAST(trade_date AS timestamp_ntz)) DIV INTERVAL 1 MINUTE"
    )
    return (
        filter_complete_bars(bars)
        .groupBy("trade_date", expr(f"{delay_expr} AS delay"))
        .agg(count("*").alias("bars"), count_if(is_late()).alias("late_bars"))
        .withColumn("arrived", F.sum("bars").over(day_window.orderBy("delay")))
        .withColumn("total", F.sum("bars").over(day_window))
        .groupBy("trade_date")
        .agg(
            expr("sum(bars) AS bar_count"),
            expr("sum(late_bars) AS late_bars"),
            expr("min(delay) FILTER (WHERE 2 * arrived >= total) AS p50_minutes"),
            expr(
                "min(delay) FILTER (WHERE 100 * arrived >= 99 * total) AS p99_minutes"
            ),
            expr("max(delay) AS max_minutes"),
        )
    )


def _parse_sessions(calendar: DataFrame) -> DataFrame:
    """Return each day's ``opens`` and ``closes`` in minutes since midnight, or null if invalid."""
    return calendar.select(
        col("calendar_date").alias("trade_date"),
        "is_trading_day",
        when(is_valid_hhmm("open_time"), minute_of_day("open_time")).alias("opens"),
        when(is_valid_hhmm("close_time"), minute_of_day("close_time")).alias("closes"),
    )


def hourly_delivery_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars delivered for each session hour in the trading calendar."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return hourly_delivery_coverage(read_table(spark, data_dir, "bars"), calendar)


def instrument_trading_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days on which an instrument has no report row."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return instrument_trading_gaps(read_table(spark, data_dir, "bars"), calendar)


def off_session_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that fall outside the trading calendar's sessions."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return off_session_bars(read_table(spark, data_dir, "bars"), calendar)


def delivery_delay_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bar arrival delays for each day."""
    return delivery_delay_profile(read_table(spark, data_dir, "bars"))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

HOURLY_DELIVERY_COVERAGE_SQL = f"""
    WITH timed AS (SELECT *, hour(bar_ts) AS bar_hour FROM ({TIMED_BARS_SQL})), hours AS (
        SELECT calendar_date, unnest(generate_series(
            TRY_CAST(left(open_time, 2) AS INT), TRY_CAST(left(close_time, 2) AS INT)
        ))::INT AS trade_hour
        FROM trading_calendar
        WHERE is_trading_day AND regexp_full_match(open_time, '{MINUTE_PATTERN}')
            AND regexp_full_match(close_time, '{MINUTE_PATTERN}')
            AND calendar_date >= (SELECT min(trade_date) FROM timed)
            AND calendar_date <= (SELECT max(trade_date) FROM timed)
    )
    SELECT calendar_date AS trade_date, trade_hour, count(isin) AS bar_count,
        count(DISTINCT isin) AS instrument_count, min(arrived_at) AS first_arrival,
        max(arrived_at) AS last_arrival
    FROM hours LEFT JOIN timed ON timed.trade_date = calendar_date AND bar_hour = trade_hour
    GROUP BY calendar_date, trade_hour
"""

INSTRUMENT_TRADING_GAPS_SQL = f"""
    WITH days AS (SELECT calendar_date FROM trading_calendar WHERE is_trading_day), steps AS (
        SELECT isin, trade_date,
            lead(trade_date) OVER (PARTITION BY isin ORDER BY trade_date) AS next
        FROM (SELECT DISTINCT isin, trade_date FROM ({COMPLETE_BARS_SQL}))
        WHERE trade_date IN (SELECT calendar_date FROM days)
    )
    SELECT isin, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end,
        count(*)::INT AS missed_days
    FROM steps JOIN days ON calendar_date > trade_date AND calendar_date < next
    GROUP BY isin, trade_date
"""

OFF_SESSION_BARS_SQL = f"""
    SELECT trade_date,
        CASE WHEN calendar_date IS NULL THEN 'unknown_day' WHEN NOT is_trading_day THEN 'closed_day'
            WHEN regexp_full_match(open_time, '{MINUTE_PATTERN}') AND clock < open_time
                THEN 'before_open'
            WHEN regexp_full_match(close_time, '{MINUTE_PATTERN}') AND clock > close_time
                THEN 'after_close'
        END AS reason,
        count(*) AS bar_count, sum(traded_volume)::BIGINT AS volume
    FROM (
        SELECT *, lpad(nullif(regexp_extract(trade_time, '{_LENIENT_TIME_PATTERN}', 1), ''), 2, '0')
            || ':' || regexp_extract(trade_time, '{_LENIENT_TIME_PATTERN}', 2) AS clock
        FROM ({COMPLETE_BARS_SQL})
    )
    LEFT JOIN trading_calendar ON calendar_date = trade_date
    WHERE reason IS NOT NULL
    GROUP BY trade_date, reason
"""

DELIVERY_DELAY_PROFILE_SQL = f"""
    SELECT trade_date, len(delays) AS bar_count, late_bars,
        delays[(len(delays) + 1) // 2] AS p50_minutes,
        delays[(99 * len(delays) + 99) // 100] AS p99_minutes, delays[-1] AS max_minutes
    FROM (
        SELECT trade_date, count(*) FILTER (arrived_at::DATE > trade_date) AS late_bars,
            list_sort(list(date_sub('minute', trade_date::TIMESTAMP, arrived_at))) AS delays
        FROM ({COMPLETE_BARS_SQL})
        GROUP BY trade_date
    )
"""
