"""Trend indicators on closing prices. Windows count only days on which the instrument has bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    inline,
    lag,
    row_number,
    stddev_samp,
    zip_with,
)

from barmill.functions.sequences import collect_in_date_order, scan_left
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    instrument_window,
    trailing_window,
    cumulative_window,
    with_previous_close,
)
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table


def moving_average_bands(bars: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Compute short and long moving averages with Bollinger Bands around the long average.

    The bands are two sample standard deviations above and below the average. Each value is null
    until its window is full.
    """
    return (
        compute_daily_prices(bars)
        .withColumns(
            {
                "day_no": row_number().over(instrument_window()),
                "short_mean": avg("close").over(trailing_window(short)),
                "long_mean": avg("close").over(trailing_window(long)),
                "spread": stddev_samp("close").over(trailing_window(long)),
            }
        )
        .selectExpr(
            *DAY_KEY,
            "close AS closing_price",
            f"IF(day_no >= {short}, short_mean, NULL) AS average_{short}",
            f"IF(day_no >= {long}, long_mean, NULL) AS average_{long}",
            f"IF(day_no >= {long}, long_mean + 2 * spread, NULL) AS upper_band",
            f"IF(day_no >= {long}, long_mean - 2 * spread, NULL) AS lower_band",
        )
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line over the full price history."""
    fast_col, slow_col = f"ema_{fast}", f"ema_{slow}"
    return (
        compute_daily_prices(bars)
        .groupBy("isin")
        .agg(collect_in_date_order("close").alias("days"))
        .select("isin", "days.trade_date", "days.close")
        .withColumn(fast_col, _exponential_average("close", fast))
        .withColumn(slow_col, _exponential_average("close", slow))
        .withColumn(
            "macd",
            zip_with(
                fast_col, slow_col, lambda fast_ema, slow_ema: fast_ema - slow_ema
            ),
        )
        .withColumn("macd_signal", _exponential_average("macd", signal))
        .select(
            "isin",
            inline(arrays_zip("trade_date", fast_col, slow_col, "macd", "macd_signal")),
        )
    )


def relative_strength_index(bars: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's RSI: smoothed gain as a percentage of smoothed gain plus smoothed loss."""
    gain = "greatest(close - previous_close, 0)"
    loss = "greatest(previous_close - close, 0)"
    return _wilder_averages(
        bars, span, average_gain=gain, average_loss=loss
    ).withColumn(
        "rsi", F.expr("try_divide(100 * average_gain, average_gain + average_loss)")
    )


def average_true_range(bars: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's ATR. True range is the daily range extended to the previous close."""
    true_range = "greatest(high, previous_close) - least(low, previous_close)"
    return _wilder_averages(bars, span, average_true_range=true_range)


def price_streaks(bars: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive rising or falling closes. An unchanged close ends a streak."""
    direction = (
        "CASE signum(close - previous_close) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END"
    )
    return (
        with_previous_close(compute_daily_prices(bars))
        .withColumn("direction", F.expr(direction))
        .withColumn("before", lag("direction").over(instrument_window()))
        .withColumn(
            "run_no",
            F.expr("count_if(NOT direction <=> before)").over(cumulative_window()),
        )
        .filter("direction IS NOT NULL")
        .groupBy("isin", "run_no")
        .agg(
            F.expr("min(trade_date) AS first_date"),
            F.expr("max(trade_date) AS last_date"),
            F.expr("min(direction) AS direction"),
            F.expr("CAST(count(*) AS int) AS streak_days"),
            F.expr("min_by(previous_close, trade_date) AS base_close"),
            F.expr("max_by(close, trade_date) AS last_close"),
        )
        .filter(f"streak_days >= {min_days}")
        .drop("run_no")
    )


def _exponential_average(array_col: str, span: int) -> Column:
    alpha = 2 / (span + 1)
    return scan_left(
        F.expr(f"{array_col}[0]"),
        F.expr(f"slice({array_col}, 2, size({array_col}))"),
        lambda average, value: average + alpha * (value - average),
    )


def _wilder_averages(bars: DataFrame, span: int, **exprs: str) -> DataFrame:
    """Apply Wilder's smoothing to each named SQL expression over days with a previous close.

    Output starts at each instrument's ``span``-th such day.
    """
    return (
        with_previous_close(compute_daily_prices(bars))
        .filter("previous_close IS NOT NULL")
        .groupBy("isin")
        .agg(
            collect_in_date_order(
                *(f"{expr} AS {name}" for name, expr in exprs.items())
            ).alias("days")
        )
        .filter(f"size(days) >= {span}")
        .select(
            "isin",
            F.expr(f"slice(days.trade_date, {span}, size(days)) AS trade_date"),
            *(_wilder_average(f"days.{name}", span).alias(name) for name in exprs),
        )
        .select("isin", inline(arrays_zip("trade_date", *exprs)))
    )


def _wilder_average(array_col: str, span: int) -> Column:
    return scan_left(
        F.expr(
            f"aggregate(slice({array_col}, 1, {span}), 0D, (sum, value) -> sum + value) / {span}"
        ),
        F.expr(f"slice({array_col}, {span + 1}, size({array_col}))"),
        lambda average, value: ((span - 1) * average + value) / span,
    )


def moving_average_bands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-day moving averages and Bollinger Bands from the closes in ``data_dir``."""
    return moving_average_bands(read_table(spark, data_dir, "bars"))


def exponential_average_macd_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD(12, 26, 9) and its signal line from the closes in ``data_dir``."""
    return macd(read_table(spark, data_dir, "bars"))


def relative_strength_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index from the closes in ``data_dir``."""
    return relative_strength_index(read_table(spark, data_dir, "bars"))


def average_true_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day average true range for each instrument in ``data_dir``."""
    return average_true_range(read_table(spark, data_dir, "bars"))


def price_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more rising or falling closes in ``data_dir``."""
    return price_streaks(read_table(spark, data_dir, "bars"))


# DuckDB reference SQL, used by the tests to verify the Spark queries.

MOVING_AVERAGE_BANDS_SQL = f"""
    SELECT isin, trade_date, close AS closing_price,
        CASE WHEN count(*) OVER five = 5 THEN avg(close) OVER five END AS average_5,
        CASE WHEN count(*) OVER twenty = 20 THEN avg(close) OVER twenty END AS average_20,
        average_20 + 2 * stddev_samp(close) OVER twenty AS upper_band,
        average_20 - 2 * stddev_samp(close) OVER twenty AS lower_band
    FROM ({DAILY_PRICES_SQL})
    WINDOW five AS (PARTITION BY isin ORDER BY trade_date ROWS 4 PRECEDING),
        twenty AS (PARTITION BY isin ORDER BY trade_date ROWS 19 PRECEDING)
"""


def _exponential_average_sql(expr: str, span: int) -> str:
    reducer = f"lambda e, x: e + 2 / {span + 1} * (x - e)"
    return f"list_reduce(list({expr}) OVER (PARTITION BY isin ORDER BY trade_date), {reducer})"


EXPONENTIAL_AVERAGE_MACD_SQL = f"""
    SELECT *, ema_12 - ema_26 AS macd,
        {_exponential_average_sql("ema_12 - ema_26", 9)} AS macd_signal
    FROM (
        SELECT isin, trade_date, {_exponential_average_sql("close", 12)} AS ema_12,
            {_exponential_average_sql("close", 26)} AS ema_26
        FROM ({DAILY_PRICES_SQL})
    )
"""


def _wilder_average_sql(array_col: str) -> str:
    reducer = "lambda average, x: (13 * average + x) / 14"
    return (
        f"list_reduce([list_sum({array_col}[:14]) / 14] || {array_col}[15:], {reducer})"
    )


RELATIVE_STRENGTH_INDEX_SQL = f"""
    SELECT isin, trade_date, {_wilder_average_sql("gains")} AS average_gain,
        {_wilder_average_sql("losses")} AS average_loss,
        100 * average_gain / nullif(average_gain + average_loss, 0) AS rsi
    FROM (
        SELECT isin, trade_date, list(greatest(close - previous_close, 0)) OVER history AS gains,
            list(greatest(previous_close - close, 0)) OVER history AS losses
        FROM ({DAILY_PRICES_SQL})
        WHERE previous_close IS NOT NULL
        WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
    )
    WHERE len(gains) >= 14
"""

AVERAGE_TRUE_RANGE_SQL = f"""
    SELECT isin, trade_date, {_wilder_average_sql("ranges")} AS average_true_range
    FROM (
        SELECT isin, trade_date, list(greatest(high, previous_close) - least(low, previous_close))
            OVER (PARTITION BY isin ORDER BY trade_date) AS ranges
        FROM ({DAILY_PRICES_SQL})
        WHERE previous_close IS NOT NULL
    )
    WHERE len(ranges) >= 14
"""

PRICE_STREAKS_SQL = f"""
    SELECT isin, min(trade_date) AS first_date, max(trade_date) AS last_date,
        CASE WHEN heading > 0 THEN 'up' ELSE 'down' END AS direction, count(*)::INT AS streak_days,
        first(previous_close ORDER BY trade_date) AS base_close,
        last(close ORDER BY trade_date) AS last_close
    FROM (
        SELECT *, sign(close - previous_close) AS heading,
            row_number() OVER (PARTITION BY isin ORDER BY trade_date)
                - row_number() OVER (PARTITION BY isin, heading ORDER BY trade_date) AS island
        FROM ({DAILY_PRICES_SQL})
    )
    WHERE heading <> 0
    GROUP BY isin, heading, island
    HAVING count(*) >= 3
"""
