"""Report metrics aggregated over intraday and multi-day periods."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import explode, expr, lag, lit

from barmill.functions.dates import timestamp_at_minute
from barmill.functions.prices import round_to_cents, round_to_cents_sql
from barmill.operators.bars import (
    COMPLETE_BARS_SQL,
    TIMED_BARS_SQL,
    get_timestamped_bars,
)
from barmill.operators.candles import (
    compute_daily_prices,
    aggregate_bars,
    with_open_close,
)
from barmill.operators.report import CHANGE_SQL, with_change
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table

# Target rows per task, counting each bar once per candle width.
TASK_ROWS = 750_000


def intraday_candles(
    bars: DataFrame, widths: Sequence[int] = (5, 15, 60), task_rows: int = TASK_ROWS
) -> DataFrame:
    """Aggregate bars into unrounded candles for each width in minutes, aligned to midnight.

    Bars are pre-aggregated once at the greatest common divisor of the widths. The partial
    aggregates are repartitioned by instrument and day, then exploded into one row per width.

    Each task holds all its candles in memory, but Spark would size partitions only by the
    compressed partial aggregates. The bars are therefore counted first to choose a partition count
    that caps each task at about ``task_rows`` candles. Materialize ``bars`` if it is expensive to
    recompute.
    """
    min_partitions = math.ceil(bars.count() * len(set(widths)) / task_rows)
    num_partitions = max(
        min_partitions, bars.sparkSession.sparkContext.defaultParallelism
    )
    binned_bars = get_timestamped_bars(bars).withColumn(
        "slot", expr(f"minute - minute % {math.gcd(*widths)}")
    )
    return (
        with_open_close(aggregate_bars(binned_bars, *DAY_KEY, "slot"))
        .repartition(num_partitions, *DAY_KEY)
        .withColumn("width_minutes", explode(lit(sorted(set(widths)))))
        .withColumn(
            "candle_start",
            timestamp_at_minute("trade_date", "slot - slot % width_minutes"),
        )
        .groupBy("width_minutes", *DAY_KEY, "candle_start")
        .agg(
            expr("min_by(open, slot) AS opening_price"),
            expr("max_by(close, slot) AS closing_price"),
            expr("min(low) AS minimum_price"),
            expr("max(high) AS maximum_price"),
            expr("sum(volume) AS volume"),
            expr("sum(bar_count) AS bar_count"),
        )
        .drop("trade_date")
    )


def period_report(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Build the report by week (starting Monday), month, quarter or year, rounded to two decimals.

    Percent change is relative to the instrument's previous period of the same type that has bars.
    """
    period_window = Window.partitionBy("isin", "period_type").orderBy("period_start")
    return (
        compute_daily_prices(bars)
        # Partition by ISIN so the aggregation and the window share one shuffle of the daily rows.
        .repartition("isin")
        .withColumn("period_type", explode(lit(list(periods))))
        .groupBy(
            "isin",
            "period_type",
            expr("trunc(trade_date, period_type) AS period_start"),
        )
        .agg(
            expr("min_by(open, trade_date) AS open"),
            expr("max_by(close, trade_date) AS close"),
            expr("min(low) AS low"),
            expr("max(high) AS high"),
            expr("sum(volume) AS volume"),
            expr("CAST(count(*) AS int) AS active_days"),
        )
        .withColumn("previous_close", lag("close").over(period_window))
        .transform(with_change)
        .select(
            "period_type",
            "isin",
            "period_start",
            round_to_cents("open").alias("opening_price"),
            round_to_cents("close").alias("closing_price"),
            round_to_cents("low").alias("minimum_price"),
            round_to_cents("high").alias("maximum_price"),
            "volume",
            "active_days",
            round_to_cents("change").alias("change_pct"),
        )
    )


def intraday_candles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 15- and 60-minute candles from the bars in ``data_dir``."""
    return intraday_candles(read_table(spark, data_dir, "bars"))


def weekly_monthly_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly and monthly report from the bars in ``data_dir``."""
    return period_report(read_table(spark, data_dir, "bars"))


# DuckDB reference SQL, used by the tests to verify the Spark queries.

CANDLE_PRICES_SQL = """
    first(start_price ORDER BY trade_time, start_price) AS opening_price,
    last(start_price ORDER BY trade_time, start_price) AS closing_price,
    min(min_price) AS minimum_price, max(max_price) AS maximum_price,
    sum(traded_volume)::BIGINT AS volume, count(*) AS bar_count
"""

INTRADAY_CANDLES_SQL = f"""
    SELECT width_minutes, isin, time_bucket(to_minutes(width_minutes), bar_ts) AS candle_start,
        {CANDLE_PRICES_SQL}
    FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM ({TIMED_BARS_SQL}))
    GROUP BY width_minutes, isin, candle_start
"""

WEEKLY_MONTHLY_REPORT_SQL = f"""
    WITH periods AS (
        SELECT period_type, isin, date_trunc(period_type, trade_date)::DATE AS period_start,
            first(start_price ORDER BY trade_date, trade_time, start_price) AS open,
            last(start_price ORDER BY trade_date, trade_time, start_price) AS close,
            min(min_price) AS low, max(max_price) AS high, sum(traded_volume)::BIGINT AS volume,
            count(DISTINCT trade_date)::INT AS active_days
        FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM ({COMPLETE_BARS_SQL}))
        GROUP BY period_type, isin, period_start
    )
    SELECT period_type, isin, period_start, {round_to_cents_sql("open")} AS opening_price,
        {round_to_cents_sql("close")} AS closing_price, {round_to_cents_sql("low")} AS minimum_price,
        {round_to_cents_sql("high")} AS maximum_price, volume, active_days,
        {round_to_cents_sql(CHANGE_SQL)} AS change_pct
    FROM (
        SELECT *,
            lag(close) OVER (PARTITION BY period_type, isin ORDER BY period_start) AS previous_close
        FROM periods
    )
"""
