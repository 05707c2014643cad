"""Weekly backtest of momentum portfolios (Jegadeesh and Titman, 1993)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, product, trunc, unix_date

from barmill.analytics.corporate_actions import aggregate_daily_actions
from barmill.operators.bars import COMPLETE_BARS_SQL, filter_complete_bars
from barmill.operators.ranks import with_ranks
from barmill.sources.tables import read_table
from barmill.workspace import materialize


def momentum_backtest(
    bars: DataFrame, actions: DataFrame, portfolios: int = 5, formation_weeks: int = 4
) -> DataFrame:
    """Assign instruments to quantile portfolios each week and compute each portfolio's returns.

    Instruments are ranked by split-adjusted growth over the ``formation_weeks`` preceding the
    holding week, so portfolio 1 holds the worst performers. A constituent with no close in the
    holding week has a zero return. ``portfolio_value`` compounds the weekly mean returns from 100.
    """
    closes = materialize(_weekly_closes(bars, actions))
    weekly_window = Window.partitionBy("isin").orderBy(unix_date("week"))
    formation_days = 7 * formation_weeks
    constituents = (
        closes.withColumns(
            {
                "formed": F.max("close").over(
                    weekly_window.rangeBetween(-formation_days, -formation_days)
                ),
                "held": F.max("close").over(weekly_window.rangeBetween(7, 7)),
            }
        )
        .filter("formed IS NOT NULL")
        .selectExpr(
            "date_add(week, 7) AS week_start",
            "isin",
            f"{_growth_expr('formed', 'close')} AS past_growth",
            f"coalesce({_growth_expr('close', 'held')} - 1, 0) AS week_return",
        )
        .join(
            closes.selectExpr("week AS week_start").distinct(),
            "week_start",
            "left_semi",
        )
    )
    portfolio_window = Window.partitionBy("portfolio_no").orderBy("week_start")
    return (
        with_ranks(constituents, ["week_start"], ["past_growth", "isin"])
        .groupBy(
            "week_start",
            expr(
                f"int(({portfolios} * rank + group_size - 1) DIV group_size) AS portfolio_no"
            ),
        )
        .agg(count("*").alias("member_count"), avg("week_return").alias("mean_return"))
        .withColumn(
            "portfolio_value",
            100 * product(1 + col("mean_return")).over(portfolio_window),
        )
    )


def _weekly_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each instrument's last bar per ``week`` as ``close``, with date-sorted ``splits``."""
    splits = (
        aggregate_daily_actions(
            actions.filter("action_type = 'split' AND split_ratio < double('inf')")
        )
        .filter("ratio IS NOT NULL")
        .groupBy("isin")
        .agg(expr("sort_array(collect_list(struct(trade_date, ratio))) AS splits"))
    )
    return (
        filter_complete_bars(bars)
        .filter("start_price > 0 AND start_price < double('inf')")
        .groupBy("isin", trunc("trade_date", "week").alias("week"))
        .agg(expr("max(struct(trade_date, trade_time, start_price)) AS close"))
        .join(splits, "isin", "left")
    )


def _growth_expr(start_col: str, end_col: str) -> str:
    is_in_period = f"one.trade_date > {start_col}.trade_date AND one.trade_date <= {end_col}.trade_date"
    split_factor = f"aggregate(splits, 1D, (product, one) -> product * IF({is_in_period}, one.ratio, 1))"
    return (
        f"{end_col}.start_price * coalesce({split_factor}, 1) / {start_col}.start_price"
    )


def momentum_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly returns for five momentum portfolios of the instruments in ``data_dir``."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return momentum_backtest(read_table(spark, data_dir, "bars"), actions)


# Equivalent DuckDB SQL, used by the tests as a reference for the query above.

MOMENTUM_BACKTEST_SQL = f"""
    WITH closes AS (
        SELECT isin, date_trunc('week', trade_date)::DATE AS week, max(trade_date) AS day,
            last(start_price ORDER BY trade_date, trade_time, start_price) AS price
        FROM ({COMPLETE_BARS_SQL})
        WHERE start_price > 0 AND isfinite(start_price)
        GROUP BY isin, week
    ), splits AS (
        SELECT DISTINCT action_id, isin, ex_date, split_ratio FROM corporate_actions
        WHERE action_type = 'split' AND split_ratio > 0 AND isfinite(split_ratio)
    ), growths AS (
        SELECT isin, later.week, later.week - earlier.week AS days, later.price * coalesce((
            SELECT product(split_ratio ORDER BY ex_date) FROM splits
            WHERE splits.isin = later.isin AND ex_date > earlier.day AND ex_date <= later.day
        ), 1) / earlier.price AS growth
        FROM closes later JOIN closes earlier USING (isin)
        WHERE later.week - earlier.week IN (7, 28)
    ), members AS (
        SELECT past.week + 7 AS week_start, coalesce(held.growth - 1, 0) AS week_return,
            ceil(5 * row_number() OVER (PARTITION BY past.week ORDER BY past.growth, past.isin)
                / count(*) OVER (PARTITION BY past.week))::INT AS portfolio_no
        FROM growths past
        LEFT JOIN growths held ON held.isin = past.isin AND held.week = past.week + 7
            AND held.days = 7
        WHERE past.days = 28 AND past.week + 7 IN (SELECT week FROM closes)
    )
    SELECT week_start, portfolio_no, count(*) AS member_count, avg(week_return) AS mean_return,
        100 * product(1 + avg(week_return)) OVER (PARTITION BY portfolio_no ORDER BY week_start)
            AS portfolio_value
    FROM members
    GROUP BY week_start, portfolio_no
"""
