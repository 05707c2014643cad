"""Risk metrics per instrument: volatility, drawdown, overnight gaps and volume spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    row_number,
    sort_array,
    stddev_samp,
)

from barmill.analytics.returns import (
    DAILY_RETURNS_SQL,
    TRADING_DAYS_PER_YEAR,
    daily_returns,
)
from barmill.functions.prices import percent_change
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    preceding_window,
    instrument_window,
    trailing_window,
    cumulative_window,
    with_previous_close,
)
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table


def rolling_volatility(bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute volatility and the worst return over each instrument's trailing ``span`` returns.

    Volatility is the annualised sample standard deviation.
    """
    return (
        daily_returns(bars)
        .withColumns(
            {
                "return_no": row_number().over(instrument_window()),
                "deviation": stddev_samp("daily_return").over(trailing_window(span)),
                "worst_return": F.min("daily_return").over(trailing_window(span)),
            }
        )
        .filter(f"return_no >= {span}")
        .selectExpr(
            *DAY_KEY,
            f"deviation * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility",
            "worst_return",
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown with its peak, trough and recovery dates.

    Only positive closes are used. Ties between peaks or drawdowns resolve to the earliest date.
    The dates are null for an instrument with no drawdown.
    """
    trough_expr = expr(
        "min(struct(-(1 - close / peak) AS depth, trade_date AS day, peak))"
    )
    return (
        compute_daily_prices(bars)
        .filter("close > 0")
        .withColumn("peak", F.max("close").over(cumulative_window()))
        .withColumn("trough", trough_expr.over(Window.partitionBy("isin")))
        .withColumn("fell", expr("trough.depth < 0"))
        .groupBy("isin")
        .agg(
            expr("max(1 - close / peak) AS max_drawdown"),
            expr(
                "min(trade_date) FILTER (WHERE fell AND close = trough.peak) AS peak_date"
            ),
            expr("min(trough.day) FILTER (WHERE fell) AS trough_date"),
            expr("""min(trade_date)
                   FILTER (WHERE fell AND trade_date > trough.day AND close >= trough.peak)
                   AS recovery_date"""),
        )
    )


def overnight_gaps(bars: DataFrame, min_gap_pct: float = 2.0) -> DataFrame:
    """Find days that open at least ``min_gap_pct`` percent above or below the previous close.

    ``gap_closed`` indicates whether the price returned to the previous close that day.
    """
    return (
        with_previous_close(compute_daily_prices(bars))
        .withColumn("gap_pct", percent_change("open", "previous_close"))
        .filter(f"previous_close > 0 AND abs(gap_pct) >= {min_gap_pct}")
        .selectExpr(
            *DAY_KEY,
            "previous_close",
            "open AS opening_price",
            "gap_pct",
            "IF(gap_pct > 0, low <= previous_close, high >= previous_close) AS gap_closed",
        )
    )


def volume_spikes(bars: DataFrame, span: int = 20, factor: float = 3.0) -> DataFrame:
    """Find days whose volume exceeds ``factor`` times the median of the previous ``span`` days."""
    median_expr = f"(double(earlier[{(span - 1) // 2}]) + earlier[{span // 2}]) / 2"
    return (
        compute_daily_prices(bars)
        .withColumn(
            "earlier", sort_array(collect_list("volume").over(preceding_window(span)))
        )
        .withColumn(
            "usual_volume", expr(f"IF(size(earlier) = {span}, {median_expr}, NULL)")
        )
        .filter(f"usual_volume > 0 AND volume > {factor} * usual_volume")
        .selectExpr(
            *DAY_KEY, "volume", "usual_volume", "volume / usual_volume AS volume_ratio"
        )
    )


def rolling_volatility_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day volatility and worst return for each instrument in ``data_dir``."""
    return rolling_volatility(read_table(spark, data_dir, "bars"))


def max_drawdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown for each instrument in ``data_dir``."""
    return max_drawdown(read_table(spark, data_dir, "bars"))


def overnight_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in ``data_dir`` that open at least 2% above or below the previous close."""
    return overnight_gaps(read_table(spark, data_dir, "bars"))


def volume_spikes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in ``data_dir`` whose volume exceeds three times the prior 20-day median."""
    return volume_spikes(read_table(spark, data_dir, "bars"))


# DuckDB reference SQL, used by the tests to verify the Spark queries.

ROLLING_VOLATILITY_SQL = f"""
    SELECT isin, trade_date, stddev_samp(daily_return) OVER twenty * sqrt(252) AS volatility,
        min(daily_return) OVER twenty AS worst_return
    FROM ({DAILY_RETURNS_SQL})
    WINDOW twenty AS (PARTITION BY isin ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER twenty = 20
"""

MAX_DRAWDOWN_SQL = f"""
    WITH closes AS (
        SELECT isin, trade_date, close,
            max(close) OVER (PARTITION BY isin ORDER BY trade_date) AS peak
        FROM ({DAILY_PRICES_SQL})
        WHERE close > 0
    ), worst AS (
        SELECT isin, peak, 1 - close / peak AS fall,
            CASE WHEN fall > 0 THEN trade_date END AS trough_date
        FROM closes
        QUALIFY row_number() OVER (PARTITION BY isin ORDER BY fall DESC, trade_date) = 1
    )
    SELECT isin, fall AS max_drawdown,
        min(trade_date) FILTER (close = worst.peak AND fall > 0) AS peak_date, trough_date,
        min(trade_date) FILTER (close >= worst.peak AND trade_date > trough_date) AS recovery_date
    FROM worst JOIN closes USING (isin)
    GROUP BY isin, fall, trough_date
"""

OVERNIGHT_GAPS_SQL = f"""
    SELECT isin, trade_date, previous_close, open AS opening_price,
        (open - previous_close) / previous_close * 100 AS gap_pct,
        CASE WHEN gap_pct > 0 THEN low <= previous_close ELSE high >= previous_close END
            AS gap_closed
    FROM ({DAILY_PRICES_SQL})
    WHERE previous_close > 0 AND (gap_pct >= 2 OR gap_pct <= -2)
"""

VOLUME_SPIKES_SQL = f"""
    SELECT isin, trade_date, volume, median(volume) OVER earlier AS usual_volume,
        volume / nullif(usual_volume, 0) AS volume_ratio
    FROM ({DAILY_PRICES_SQL})
    WINDOW earlier AS (
        PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 20 AND usual_volume > 0 AND volume > 3 * usual_volume
"""
