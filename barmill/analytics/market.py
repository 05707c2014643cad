"""Market-wide analytics: top movers, market breadth and beta."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number

from barmill.analytics.returns import LIMITED_RETURNS_SQL, MIN_RETURNS, clipped_returns
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    preceding_window,
    with_previous_close,
)
from barmill.operators.report import CHANGE_SQL, with_change
from barmill.sources.tables import read_table
from barmill.workspace import materialize


def top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers, breaking ties by ascending ISIN.

    The close and previous close must both be positive. Spark also applies the rank limit within
    each task, which avoids shuffling all of a day's rows.
    """
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("change").desc(), "isin"
    )
    return (
        with_change(with_previous_close(compute_daily_prices(bars)))
        .filter("close > 0 AND previous_close > 0 AND change != 0")
        .withColumn("side", expr("IF(change > 0, 'gainer', 'loser')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {places}")
        .selectExpr(
            "trade_date",
            "side",
            "place",
            "isin",
            "close AS closing_price",
            "change AS change_pct",
        )
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Count daily advances, declines, new highs and lows, and compute the advance-decline line."""
    daily_counts = (
        with_previous_close(compute_daily_prices(bars))
        .withColumn("best", F.max("close").over(preceding_window()))
        .withColumn("worst", F.min("close").over(preceding_window()))
        .groupBy("trade_date")
        .agg(
            expr("count_if(close > previous_close) AS advancing"),
            expr("count_if(close < previous_close) AS declining"),
            expr("count_if(close = previous_close) AS unchanged"),
            expr("count_if(previous_close IS NULL) AS first_seen"),
            expr("count_if(close > best) AS new_highs"),
            expr("count_if(close < worst) AS new_lows"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    advance_decline_line = expr("sum(advancing - declining)").over(
        Window.orderBy("trade_date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def market_beta(bars: DataFrame) -> DataFrame:
    """Fit an OLS regression of each instrument's clipped returns on the mean market return."""
    returns = materialize(clipped_returns(bars).drop("previous_date"))
    market_returns = returns.groupBy("trade_date").agg(
        expr("avg(daily_return) AS market")
    )
    has_variance = "min(market) < max(market)"
    return (
        # Safe to broadcast: one row per calendar day, regardless of the number of instruments.
        returns.join(broadcast(market_returns), "trade_date")
        .groupBy("isin")
        .agg(
            expr("CAST(count(*) AS int) AS return_count"),
            expr(f"IF({has_variance}, regr_slope(daily_return, market), NULL) AS beta"),
            expr(
                f"IF({has_variance}, regr_intercept(daily_return, market), NULL) AS alpha"
            ),
        )
        .filter(f"return_count >= {MIN_RETURNS}")
    )


def top_movers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day in ``data_dir``."""
    return top_movers(read_table(spark, data_dir, "bars"))


def market_breadth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth for each day in ``data_dir``."""
    return market_breadth(read_table(spark, data_dir, "bars"))


def market_beta_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beta and alpha for each instrument in ``data_dir``."""
    return market_beta(read_table(spark, data_dir, "bars"))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

TOP_MOVERS_SQL = f"""
    SELECT trade_date, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
        (row_number() OVER ranking)::INT AS place, isin, close AS closing_price, change_pct
    FROM (SELECT *, {CHANGE_SQL} AS change_pct FROM ({DAILY_PRICES_SQL}))
    WHERE close > 0 AND previous_close > 0 AND change_pct <> 0
    WINDOW ranking AS (PARTITION BY trade_date, change_pct > 0 ORDER BY abs(change_pct) DESC, isin)
    QUALIFY place <= 10
"""

MARKET_BREADTH_SQL = f"""
    SELECT *,
        (sum(advancing - declining) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
    FROM (
        SELECT trade_date, count(*) FILTER (close > previous_close) AS advancing,
            count(*) FILTER (close < previous_close) AS declining,
            count(*) FILTER (close = previous_close) AS unchanged,
            count(*) - count(previous_close) AS first_seen,
            count(*) FILTER (close > best) AS new_highs, count(*) FILTER (close < worst) AS new_lows
        FROM (
            SELECT *, max(previous_close) OVER history AS best,
                min(previous_close) OVER history AS worst
            FROM ({DAILY_PRICES_SQL})
            WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
        )
        GROUP BY trade_date
    )
"""

MARKET_BETA_SQL = f"""
    SELECT isin, count(*)::INT AS return_count,
        CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
        avg(daily_return) - beta * avg(market) AS alpha
    FROM (
        SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market
        FROM ({LIMITED_RETURNS_SQL})
    )
    GROUP BY isin
    HAVING count(*) >= 20
"""
