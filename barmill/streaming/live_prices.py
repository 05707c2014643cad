"""Streaming price tables: the daily report, intraday candles and the latest-price board."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.dates import timestamp_at_minute
from barmill.operators.bars import get_timestamped_bars
from barmill.operators.candles import (
    CANDLE_SCHEMA,
    to_candles,
    combine_candles,
    with_open_close,
)
from barmill.plans.report_revision import revise_report
from barmill.schema import BAR_COLUMNS, DAY_KEY
from barmill.sources.partitioned_table import PartitionedTable
from barmill.streaming.runner import Schedule

BOARD_BUCKETS = 128

_CANDLE_KEY = (*DAY_KEY, "candle_start")


def start_daily_report(
    bars: DataFrame, table: PartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update a ``revisable_table`` to match the report over all bars received."""
    return schedule.start(
        bars.select(*BAR_COLUMNS), table, partial(revise_report, table)
    )


def candle_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the candle table, with one row per instrument and interval, partitioned by day."""
    schema = f"""
        isin string, trade_date date, candle_start timestamp_ntz, {CANDLE_SCHEMA}, batch_id bigint
    """
    return PartitionedTable(
        spark, location, schema, ("trade_date",), ("isin", "candle_start")
    )


def start_candles(
    bars: DataFrame, table: PartitionedTable, schedule: Schedule, minutes: int = 30
) -> StreamingQuery:
    """Merge incoming bars into the stored candles for their trade dates."""
    candle_start = timestamp_at_minute("trade_date", f"minute - minute % {minutes}")
    candles = to_candles(
        get_timestamped_bars(bars).withColumn("candle_start", candle_start),
        *_CANDLE_KEY,
    )
    return schedule.fold(
        candles, table, lambda df: combine_candles(df, *_CANDLE_KEY), _CANDLE_KEY
    )


def read_candles(table: PartitionedTable) -> DataFrame:
    """Return the current candles, including those whose interval is still open."""
    return with_open_close(table.read()).selectExpr(
        "isin",
        "candle_start",
        "open AS opening_price",
        "close AS closing_price",
        "low AS minimum_price",
        "high AS maximum_price",
        "volume",
        "bar_count",
    )


def board_table(
    spark: SparkSession, location: str, buckets: int = BOARD_BUCKETS
) -> PartitionedTable:
    """Return the table of each instrument's latest bar date, time and price, and that day's volume.

    A batch rewrites only its instruments' buckets, so more buckets make small batches cheaper.
    """
    schema = """
        isin string, trade_date date, trade_time string, last_price double, day_volume bigint,
        bucket int, batch_id bigint
    """
    return PartitionedTable(spark, location, schema, ("bucket",), ("isin",), buckets)


def start_price_board(
    bars: DataFrame, table: PartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest prices. Older bars never replace newer ones but may add to daily volume."""
    quotes = (
        get_timestamped_bars(bars)
        .withColumnsRenamed(
            {"start_price": "last_price", "traded_volume": "day_volume"}
        )
        .select(*DAY_KEY, "trade_time", "last_price", "day_volume")
        .withColumn("bucket", table.bucket_of("isin"))
    )
    return schedule.fold(quotes, table, _get_latest_quotes, ["isin"])


def read_board(table: PartitionedTable) -> DataFrame:
    """Return the latest price and daily volume for each instrument."""
    return table.read().drop("bucket", "batch_id")


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return (
        quotes.groupBy(*DAY_KEY, "bucket")
        .agg(
            expr("max(struct(trade_time, last_price)) AS tick"),
            expr("sum(day_volume) AS day_volume"),
        )
        .groupBy("isin", "bucket")
        .agg(
            expr(
                "max(struct(trade_date, tick.trade_time, tick.last_price, day_volume)) AS day"
            )
        )
        .select("isin", "bucket", "day.*")
    )
