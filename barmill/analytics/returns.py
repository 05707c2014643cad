"""Daily returns, the shared input for the risk and similarity metrics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from barmill.functions.sequences import collect_in_date_order
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    with_previous_close,
)
from barmill.schema import DAY_KEY

# Clip returns so that decimal-point errors and unadjusted splits do not dominate averages.
RETURN_LIMIT = 0.1

# Minimum number of returns required to compute a statistic for an instrument or a pair.
MIN_RETURNS = 20

TRADING_DAYS_PER_YEAR = 252


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the close-to-close ``daily_return``, skipping days without a positive close."""
    return (
        with_previous_close(compute_daily_prices(bars).filter("close > 0"))
        .filter("previous_close IS NOT NULL")
        .selectExpr(
            *DAY_KEY, "previous_date", "close / previous_close - 1 AS daily_return"
        )
    )


def clipped_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns clipped to ``[-RETURN_LIMIT, RETURN_LIMIT]``."""
    clip_expr = f"greatest(-{RETURN_LIMIT}D, least({RETURN_LIMIT}D, daily_return))"
    return daily_returns(bars).withColumn("daily_return", expr(clip_expr))


def collect_return_series(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Aggregate returns into one row per instrument with at least ``min_returns`` returns.

    The ``days`` (since the Unix epoch) and ``returns`` arrays are sorted by date, and their size
    is bounded by the number of calendar days.
    """
    return (
        returns.groupBy("isin")
        .agg(
            collect_in_date_order("unix_date(trade_date) AS day", "daily_return").alias(
                "path"
            )
        )
        .filter(f"size(path) >= {min_returns}")
        .selectExpr("isin", "path.day AS days", "path.daily_return AS returns")
    )


def get_distinct_days(series: DataFrame) -> np.ndarray:
    """Return the sorted distinct days across all return series."""
    days = series.select(explode("days")).distinct().collect()
    return np.array(sorted(day for (day,) in days), dtype=np.int32)


# Equivalent returns in DuckDB SQL, used to build the reference queries for the tests.

DAILY_RETURNS_SQL = f"""
    SELECT isin, trade_date,
        close / lag(close) OVER (PARTITION BY isin ORDER BY trade_date) - 1 AS daily_return
    FROM ({DAILY_PRICES_SQL})
    WHERE close > 0
    QUALIFY daily_return IS NOT NULL
"""

LIMITED_RETURNS_SQL = f"""
    SELECT isin, trade_date, greatest(-0.1, least(0.1, daily_return)) AS daily_return
    FROM ({DAILY_RETURNS_SQL})
"""
