"""Alert once per instrument and day, when the move from the opening price first hits a threshold.

A late bar can change the opening price, and so update or retract the alert. For any opening price,
the first price to reach the threshold is a new daily high or low. The table therefore stores only
these running extremes, with the alert flagged among them, and never needs the other bars again.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, first, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from barmill.operators.bars import get_timestamped_bars
from barmill.schema import DAY_KEY
from barmill.sources.partitioned_table import PartitionedTable
from barmill.streaming.runner import Schedule


def alert_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of running extremes per instrument and day; ``is_alert`` flags the alert."""
    schema = """
        isin string, trade_date date, trade_time string, price double, opening_price double,
        is_alert boolean, batch_id bigint
    """
    return PartitionedTable(
        spark, location, schema, ("trade_date",), ("is_alert", "isin")
    )


def start_price_alerts(
    bars: DataFrame,
    table: PartitionedTable,
    schedule: Schedule,
    threshold: float = 0.03,
) -> StreamingQuery:
    """Maintain alerts for positive prices at least ``threshold`` (a fraction) from the open."""
    prices = get_timestamped_bars(bars).selectExpr(
        *DAY_KEY, "trade_time", "start_price AS price"
    )
    positive_prices = prices.filter("price > 0")
    return schedule.fold(
        positive_prices,
        table,
        lambda df: _flag_alerts(df, threshold),
        DAY_KEY,
        thin=_find_candidate_extremes,
    )


def read_alerts(table: PartitionedTable) -> DataFrame:
    """Return the active alerts."""
    return (
        table.read()
        .filter("is_alert")
        .selectExpr(
            *DAY_KEY,
            "opening_price",
            "trade_time AS alert_time",
            "price AS alert_price",
            "IF(price > opening_price, 'up', 'down') AS direction",
        )
    )


def _find_candidate_extremes(prices: DataFrame) -> DataFrame:
    """Pre-filter to each input partition's running extremes, a superset of the daily ones.

    This limits skew: no window partition is larger than one input partition, even on a busy day.
    """
    tagged_df = prices.withColumn("slice_no", spark_partition_id())
    return _find_running_extremes(
        tagged_df, _chronological_window(*DAY_KEY, "slice_no")
    ).drop("slice_no")


def _flag_alerts(prices: DataFrame, threshold: float) -> DataFrame:
    """Keep each day's running extremes and flag the first to move ``threshold`` from the open."""
    day_window = _chronological_window(*DAY_KEY)
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _find_running_extremes(prices, day_window)
        .withColumn("opening_price", first("price").over(running_window))
        .withColumn("is_far", expr(_reaches_threshold_sql("price", threshold)))
        .withColumn(
            "is_alert", col("is_far") & (count_if("is_far").over(running_window) == 1)
        )
    )


def _find_running_extremes(prices: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the first price and each new high or low in every window partition."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    extremes = {
        "low": F.min("price").over(preceding),
        "high": F.max("price").over(preceding),
    }
    return (
        prices.withColumns(extremes)
        .filter("low IS NULL OR price < low OR price > high")
        .drop(*extremes)
    )


def _chronological_window(*keys: str) -> WindowSpec:
    """Return a window over ``keys`` ordered by time, breaking ties by ascending price."""
    return Window.partitionBy(*keys).orderBy("trade_time", "price")


def _reaches_threshold_sql(price_col: str, threshold: float) -> str:
    return f"abs({price_col} - opening_price) >= {threshold} * opening_price"
