"""Split and dividend adjustments for unadjusted bar prices.

Corporate actions and closes are merged into one time series per instrument, so window functions
can be used instead of range joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    product,
    row_number,
)

from barmill.defaults import AS_OF_DAY
from barmill.functions.dates import as_day
from barmill.functions.prices import percent_change
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    preceding_window,
    instrument_window,
    cumulative_window,
    with_previous_close,
)
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table
from barmill.workspace import materialize

_GROWTH_EXPR = "(close * ratio + dividend) / previous_close AS growth"


def aggregate_daily_actions(actions: DataFrame) -> DataFrame:
    """Aggregate the split ``ratio`` and ``dividend`` per instrument and ex-date, null if absent.

    Duplicate action records are counted once. Non-positive values are ignored.
    """

    def valid_value_expr(column: str, action_type: str) -> str:
        return f"IF(action_type = '{action_type}' AND nanvl({column}, 0) > 0, {column}, NULL)"

    return (
        actions.filter("ex_date IS NOT NULL")
        .selectExpr(
            "action_id",
            "isin",
            "ex_date AS trade_date",
            f"{valid_value_expr('split_ratio', 'split')} AS ratio",
            f"{valid_value_expr('cash_amount', 'dividend')} AS dividend",
        )
        .distinct()
        .groupBy(*DAY_KEY)
        .agg(product("ratio").alias("ratio"), F.sum("dividend").alias("dividend"))
    )


def split_adjusted_report(
    bars: DataFrame, actions: DataFrame, as_of: date | str
) -> DataFrame:
    """Back-adjust daily closes and volumes for splits with an ex-date on or before ``as_of``."""
    effective_actions = aggregate_daily_actions(actions).filter(
        f"trade_date <= DATE '{as_day(as_of)}'"
    )
    later_days_window = (
        Window.partitionBy("isin")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        compute_daily_prices(bars)
        .join(effective_actions, list(DAY_KEY), "full")
        .withColumn(
            "split_factor", coalesce(product("ratio").over(later_days_window), lit(1.0))
        )
        .filter("close IS NOT NULL")
        .selectExpr(
            *DAY_KEY,
            "split_factor",
            "try_divide(close, split_factor) AS adjusted_close",
            "volume * split_factor AS adjusted_volume",
        )
        .withColumn("previous", lag("adjusted_close").over(instrument_window()))
        .withColumn("adjusted_change_pct", percent_change("adjusted_close", "previous"))
        .drop("previous")
    )


def join_closes_with_actions(daily_prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each positive close with the previous close and the actions between the two.

    The actions are aggregated into a split ``ratio`` and a ``dividend``.
    """
    return (
        daily_prices.filter("close > 0")
        .join(aggregate_daily_actions(actions), list(DAY_KEY), "full")
        # Actions on days without a close are grouped with the next close.
        .withColumn("step", count("close").over(preceding_window()))
        .groupBy("isin", "step")
        .agg(
            expr("max(trade_date) AS trade_date"),
            expr("max(close) AS close"),
            coalesce(product("ratio"), lit(1.0)).alias("ratio"),
            expr("coalesce(sum(dividend), 0) AS dividend"),
        )
        .filter("close IS NOT NULL")
        .drop("step")
        .transform(with_previous_close)
    )


def total_return_series(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the close-to-close growth factor and the total return index (base 100)."""
    return (
        join_closes_with_actions(compute_daily_prices(bars), actions)
        .selectExpr(*DAY_KEY, _GROWTH_EXPR)
        .withColumn(
            "return_index",
            product(expr("coalesce(growth, 100)")).over(cumulative_window()),
        )
    )


def unexplained_price_jumps(
    bars: DataFrame, actions: DataFrame, factor: float = 1.4
) -> DataFrame:
    """Find closes that rise or fall by ``factor`` or more after adjusting for corporate actions.

    A jump reversed by the next close is a ``spike``, usually a bad price, and that next close is
    its ``rebound``. A jump that persists is a ``level_shift``, which suggests a missing or incorrect
    action record, and a jump with no next close is ``unconfirmed``. Non-positive closes are
    reported as ``not_positive`` with null growth and are excluded from jump detection.
    """

    def is_jump(growth: str) -> str:
        return f"({growth} >= {factor} OR {growth} * {factor} <= 1)"

    daily_closes = materialize(compute_daily_prices(bars).select(*DAY_KEY, "close"))
    is_reversal = f"{is_jump('growth')} AND {is_jump('before')} AND NOT {is_jump('growth * before')}"
    # Consecutive reversals alternate between a rebound and a new spike.
    run_start = F.max(expr("IF(undoes, NULL, close_no)")).over(cumulative_window())
    jumps = (
        join_closes_with_actions(daily_closes, actions)
        .selectExpr(*DAY_KEY, _GROWTH_EXPR)
        .withColumn("before", lag("growth").over(instrument_window()))
        .withColumns(
            {
                "undoes": expr(is_reversal),
                "close_no": row_number().over(instrument_window()),
            }
        )
        .withColumn("is_rebound", (col("close_no") - run_start) % 2 == 1)
        .withColumn("is_spike", lead("is_rebound").over(instrument_window()))
        .filter(is_jump("growth"))
        .selectExpr(
            *DAY_KEY,
            "growth",
            """CASE WHEN is_rebound THEN 'rebound' WHEN is_spike THEN 'spike'
                WHEN NOT is_spike THEN 'level_shift' ELSE 'unconfirmed' END AS jump_kind""",
        )
    )
    return jumps.union(
        daily_closes.filter("close <= 0").selectExpr(*DAY_KEY, "NULL", "'not_positive'")
    )


def split_adjusted_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closes and volumes from ``data_dir``, adjusted for splits through ``AS_OF_DAY``."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return split_adjusted_report(
        read_table(spark, data_dir, "bars"), actions, AS_OF_DAY
    )


def total_return_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total return series for each instrument in ``data_dir``."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return total_return_series(read_table(spark, data_dir, "bars"), actions)


def unexplained_price_jumps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps in ``data_dir`` that are not explained by splits or dividends."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return unexplained_price_jumps(read_table(spark, data_dir, "bars"), actions)


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_SPLITS_SQL = """
    SELECT DISTINCT action_id, isin, ex_date, split_ratio FROM corporate_actions
    WHERE action_type = 'split' AND split_ratio > 0 AND NOT isnan(split_ratio)
"""

_DIVIDENDS_SQL = """
    SELECT DISTINCT action_id, isin, ex_date, cash_amount FROM corporate_actions
    WHERE action_type = 'dividend' AND cash_amount > 0 AND NOT isnan(cash_amount)
"""

SPLIT_ADJUSTED_REPORT_SQL = f"""
    WITH adjusted AS (
        SELECT isin, trade_date, coalesce((
            SELECT product(split_ratio) FROM ({_SPLITS_SQL}) splits
            WHERE splits.isin = daily.isin AND ex_date > trade_date AND ex_date <= '{AS_OF_DAY}'
        ), 1) AS split_factor, close, volume
        FROM ({DAILY_PRICES_SQL}) daily
    )
    SELECT isin, trade_date, split_factor, close / split_factor AS adjusted_close,
        volume * split_factor AS adjusted_volume,
        (adjusted_close - lag(adjusted_close) OVER history)
            / nullif(lag(adjusted_close) OVER history, 0) * 100 AS adjusted_change_pct
    FROM adjusted
    WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
"""

CLOSES_WITH_ACTIONS_SQL = f"""
    SELECT *,
        coalesce((
            SELECT product(split_ratio) FROM ({_SPLITS_SQL}) splits
            WHERE splits.isin = closes.isin AND ex_date > previous_date AND ex_date <= trade_date
        ), 1) AS ratio,
        coalesce((
            SELECT sum(cash_amount) FROM ({_DIVIDENDS_SQL}) dividends
            WHERE dividends.isin = closes.isin AND ex_date > previous_date AND ex_date <= trade_date
        ), 0) AS dividend
    FROM (
        SELECT isin, trade_date, close, lag(close) OVER history AS previous_close,
            lag(trade_date) OVER history AS previous_date
        FROM ({DAILY_PRICES_SQL})
        WHERE close > 0
        WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
    ) closes
"""

TOTAL_RETURN_SERIES_SQL = f"""
    SELECT isin, trade_date, (close * ratio + dividend) / previous_close AS growth,
        100 * coalesce(product(growth) OVER (PARTITION BY isin ORDER BY trade_date), 1)
            AS return_index
    FROM ({CLOSES_WITH_ACTIONS_SQL})
"""

UNEXPLAINED_PRICE_JUMPS_SQL = f"""
    WITH RECURSIVE closes AS MATERIALIZED (
        SELECT *, coalesce(growth >= 1.4 OR growth * 1.4 <= 1, false) AS is_jump,
            row_number() OVER (PARTITION BY isin ORDER BY trade_date) AS close_no
        FROM ({TOTAL_RETURN_SERIES_SQL})
    ), walk AS (
        SELECT *, false AS is_rebound FROM closes WHERE close_no = 1
        UNION ALL
        SELECT later.*, later.is_jump AND walk.is_jump AND NOT walk.is_rebound
            AND abs(ln(later.growth * walk.growth)) < ln(1.4)
        FROM walk JOIN closes later ON later.isin = walk.isin AND later.close_no = walk.close_no + 1
    )
    SELECT isin, trade_date, growth,
        CASE WHEN is_rebound THEN 'rebound' WHEN lead(is_rebound) OVER history THEN 'spike'
            WHEN lead(isin) OVER history IS NULL THEN 'unconfirmed'
            ELSE 'level_shift' END AS jump_kind
    FROM walk
    WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
    QUALIFY is_jump
    UNION ALL
    SELECT isin, trade_date, NULL, 'not_positive' FROM ({DAILY_PRICES_SQL}) WHERE close <= 0
"""
