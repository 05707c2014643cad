"""Intraday analytics: turnover, running totals, volume profile and realized volatility.

Bars are pre-aggregated to one row per minute or time slot, so window sizes stay bounded as the bar
count grows. The running totals skip this step where there is already about one bar per minute.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    ln,
    pmod,
    xxhash64,
)

from barmill.operators.bars import (
    COMPLETE_BARS_SQL,
    TIMED_BARS_SQL,
    filter_complete_bars,
    get_timestamped_bars,
)
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table

# Above this many bars per minute in a shuffle partition, pre-aggregation is worth a second shuffle.
CROWDED_MINUTE_BARS = 1.5

_MINUTE_KEY = (*DAY_KEY, "trade_time")


def daily_vwap_turnover(bars: DataFrame) -> DataFrame:
    """Compute volume, turnover, VWAP and trade count per instrument, day and currency.

    Only bars with a positive price and volume are included.
    """
    return (
        filter_complete_bars(bars)
        .filter("traded_volume > 0 AND start_price > 0")
        .fillna("unknown", ["currency"])
        .groupBy(*DAY_KEY, "currency")
        .agg(
            expr("sum(traded_volume) AS volume"),
            expr("sum(start_price * traded_volume) AS turnover"),
            expr("sum(start_price * traded_volume) / sum(traded_volume) AS vwap"),
            expr("sum(number_of_trades) AS trade_count"),
        )
    )


def running_intraday_totals(bars: DataFrame) -> DataFrame:
    """Compute each instrument's running intraday low, high and volume at every trade time.

    Ordered by time and price, the last bar of a minute holds that minute's totals, so one shuffle
    by instrument and day is enough. Only bars in skewed partitions are pre-aggregated by minute, so
    that no task receives every bar of a hot key. Skew detection scans the key columns eagerly, so
    materialize ``bars`` first if it is expensive to compute.
    """
    complete_bars = filter_complete_bars(bars).select(
        *_MINUTE_KEY, "start_price", "min_price", "max_price", "traded_volume"
    )
    is_skewed = _is_in_skewed_partition(bars)
    preaggregated_bars = (
        complete_bars.filter(is_skewed)
        .groupBy(*_MINUTE_KEY)
        .agg(
            expr("max(start_price) AS start_price"),
            expr("min(min_price) AS min_price"),
            expr("max(max_price) AS max_price"),
            expr("sum(traded_volume) AS traded_volume"),
        )
    )
    day_window = Window.partitionBy(*DAY_KEY).orderBy("trade_time", "start_price")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        complete_bars.filter(~is_skewed)
        .unionByName(preaggregated_bars)
        .select(
            *_MINUTE_KEY,
            "start_price",
            F.min("min_price").over(running_window).alias("running_low"),
            F.max("max_price").over(running_window).alias("running_high"),
            F.sum("traded_volume").over(running_window).alias("running_volume"),
            lead("trade_time").over(day_window).alias("next_time"),
        )
        .filter("next_time IS DISTINCT FROM trade_time")
        .drop("next_time")
        .withColumnRenamed("start_price", "last_price")
    )


def _is_in_skewed_partition(bars: DataFrame) -> Column:
    """Build a predicate for bars whose ``DAY_KEY`` shuffle partition has too many bars per minute."""
    num_partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash(*DAY_KEY), lit(num_partitions))
    distinct_minutes = approx_count_distinct(xxhash64(*_MINUTE_KEY))
    partition_skew = (
        filter_complete_bars(bars, _MINUTE_KEY)
        .groupBy(partition_id)
        .agg(count("*") > CROWDED_MINUTE_BARS * distinct_minutes)
    )
    return partition_id.isin(
        [partition for partition, is_skewed in partition_skew.collect() if is_skewed]
    )


def intraday_volume_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each instrument's distribution of positive volume by time slot, across all days."""
    return (
        get_timestamped_bars(bars)
        .filter("traded_volume > 0")
        .groupBy(*DAY_KEY, expr(f"minute - minute % {slot_minutes} AS slot"))
        .agg(expr("sum(traded_volume) AS volume"))
        .groupBy("isin", "slot")
        .agg(
            expr("sum(volume) AS volume"), expr("CAST(count(*) AS int) AS active_days")
        )
        .withColumn("total", F.sum("volume").over(Window.partitionBy("isin")))
        .selectExpr(
            "isin",
            "format_string('%02d:%02d', slot DIV 60, slot % 60) AS slot_start",
            "volume",
            "active_days",
            "volume / total AS volume_share",
        )
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute daily realized volatility as the square root of the sum of squared log returns.

    Returns are taken between successive minutes that have a positive price.
    """
    day_window = Window.partitionBy(*DAY_KEY).orderBy("minute")
    return (
        get_timestamped_bars(bars)
        .filter("start_price > 0")
        .groupBy(*DAY_KEY, "minute")
        .agg(F.max("start_price").alias("price"))
        .withColumn("step", ln(col("price") / lag("price").over(day_window)))
        .filter("step IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(
            expr("CAST(count(*) AS int) AS step_count"),
            expr("sqrt(sum(step * step)) AS realized_volatility"),
        )
    )


def daily_vwap_turnover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover and VWAP for each instrument in ``data_dir``."""
    return daily_vwap_turnover(read_table(spark, data_dir, "bars"))


def running_intraday_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute running totals for each instrument and day in ``data_dir``."""
    return running_intraday_totals(read_table(spark, data_dir, "bars"))


def intraday_volume_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the half-hourly volume profile for each instrument in ``data_dir``."""
    return intraday_volume_profile(read_table(spark, data_dir, "bars"))


def realized_volatility_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility for each instrument and day in ``data_dir``."""
    return realized_volatility(read_table(spark, data_dir, "bars"))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

DAILY_VWAP_TURNOVER_SQL = f"""
    SELECT isin, trade_date, coalesce(currency, 'unknown') AS currency,
        sum(traded_volume)::BIGINT AS volume, sum(start_price * traded_volume) AS turnover,
        turnover / volume AS vwap, sum(number_of_trades)::BIGINT AS trade_count
    FROM ({COMPLETE_BARS_SQL})
    WHERE traded_volume > 0 AND start_price > 0
    GROUP BY 1, 2, 3
"""

RUNNING_INTRADAY_TOTALS_SQL = f"""
    SELECT DISTINCT isin, trade_date, trade_time,
        max(start_price) OVER (PARTITION BY isin, trade_date, trade_time) AS last_price,
        min(min_price) OVER day AS running_low, max(max_price) OVER day AS running_high,
        (sum(traded_volume) OVER day)::BIGINT AS running_volume
    FROM ({COMPLETE_BARS_SQL})
    WINDOW day AS (PARTITION BY isin, trade_date ORDER BY trade_time)
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
    SELECT isin, strftime(time_bucket(INTERVAL 30 MINUTE, bar_ts), '%H:%M') AS slot_start,
        sum(traded_volume)::BIGINT AS volume, count(DISTINCT trade_date)::INT AS active_days,
        sum(traded_volume) / sum(sum(traded_volume)) OVER (PARTITION BY isin) AS volume_share
    FROM ({TIMED_BARS_SQL})
    WHERE traded_volume > 0
    GROUP BY isin, slot_start
"""

REALIZED_VOLATILITY_SQL = f"""
    SELECT isin, trade_date, count(step)::INT AS step_count,
        sqrt(sum(step * step)) AS realized_volatility
    FROM (
        SELECT isin, trade_date, ln(max(start_price) / lag(max(start_price)) OVER day) AS step
        FROM ({TIMED_BARS_SQL})
        WHERE start_price > 0
        GROUP BY isin, trade_date, trade_time
        WINDOW day AS (PARTITION BY isin, trade_date ORDER BY trade_time)
    )
    GROUP BY isin, trade_date
    HAVING count(step) > 0
"""
