"""Trading activity: one-hour sliding windows per sector, and sessions per instrument."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc
from pyspark.sql.streaming import StreamingQuery

from barmill.analytics.sectors import with_classifications
from barmill.operators.bars import get_timestamped_bars
from barmill.schema import DAY_KEY
from barmill.sources.partitioned_table import PartitionedTable
from barmill.streaming.runner import Schedule

SESSION_GAP_MINUTES = 30


def sector_activity_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of totals per sector and window, partitioned by month as it is small."""
    schema = """
        sector string, window_start timestamp_ntz, bar_count bigint, volume bigint,
        month_start date, batch_id bigint
    """
    return PartitionedTable(
        spark, location, schema, ("month_start",), ("window_start",)
    )


def start_sector_activity(
    bars: DataFrame,
    instruments: DataFrame,
    table: PartitionedTable,
    schedule: Schedule,
    slide_minutes: int = 15,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Aggregate bar count and volume per sector over sliding windows.

    Each batch is pre-aggregated by instrument and slide interval before joining the instrument
    master, to avoid join skew. Only sector totals are expanded into the overlapping windows.
    """
    slide = f"{slide_minutes} minutes"
    duration = f"{slide_minutes * slides_per_window} minutes"
    activity_df = get_timestamped_bars(bars).select(
        "isin",
        F.window("bar_ts", slide).start.alias("step_start"),
        expr("1L AS bar_count"),
        expr("traded_volume AS volume"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_classifications(
            _aggregate_activity(batch_df, "isin", "step_start"), instruments, "sector"
        )
        windowed_df = (
            _aggregate_activity(enriched_df, "sector", "step_start")
            .withColumn("window_start", F.window("step_start", duration, slide).start)
            .withColumn(
                "month_start", trunc(expr("CAST(window_start AS date)"), "month")
            )
            .drop("step_start")
        )
        keys = ("sector", "window_start", "month_start")
        table.fold(
            windowed_df, batch_id, lambda df: _aggregate_activity(df, *keys), keys
        )

    return schedule.start(activity_df, table, write_batch)


def read_sector_activity(table: PartitionedTable) -> DataFrame:
    """Return the current totals for each sector and window."""
    return table.read().drop("month_start", "batch_id")


def spell_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the activity session table. A session spanning midnight has one row per day."""
    schema = """
        isin string, trade_date date, first_bar_ts timestamp_ntz, last_bar_ts timestamp_ntz,
        bar_count bigint, volume bigint, batch_id bigint
    """
    return PartitionedTable(
        spark, location, schema, ("trade_date",), ("isin", "first_bar_ts")
    )


def start_trading_spells(
    bars: DataFrame, table: PartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Sessionize each instrument's bars, splitting on gaps longer than ``SESSION_GAP_MINUTES``.

    Spark's session windows need a watermark and would drop late bars. Here an arbitrarily late bar
    can extend a stored session or merge two sessions into one row.
    """
    single_bar_sessions = get_timestamped_bars(bars).selectExpr(
        *DAY_KEY,
        "bar_ts AS first_bar_ts",
        "bar_ts AS last_bar_ts",
        "1L AS bar_count",
        "traded_volume AS volume",
    )

    def merge_daily_sessions(sessions: DataFrame) -> DataFrame:
        # Pre-aggregate so that each window partition has at most one row per minute of the day.
        sessions_by_start = sessions.groupBy(*DAY_KEY, "first_bar_ts").agg(
            *_session_agg_exprs()
        )
        return _merge_sessions(sessions_by_start, *DAY_KEY)

    return schedule.fold(single_bar_sessions, table, merge_daily_sessions, DAY_KEY)


def read_activity_sessions(table: PartitionedTable) -> DataFrame:
    """Return the current sessions, merged across day boundaries."""
    return _merge_sessions(table.read(), "isin")


def _activity_agg_exprs() -> list[Column]:
    return [expr("sum(bar_count) AS bar_count"), expr("sum(volume) AS volume")]


def _aggregate_activity(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*_activity_agg_exprs())


def _session_agg_exprs() -> list[Column]:
    return [expr("max(last_bar_ts) AS last_bar_ts"), *_activity_agg_exprs()]


def _merge_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_bar_ts")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap_count = expr(
        f"count_if(first_bar_ts > reached + INTERVAL {SESSION_GAP_MINUTES} MINUTES)"
    )
    return (
        sessions.withColumn("reached", F.max("last_bar_ts").over(preceding_window))
        .withColumn("spell_no", gap_count.over(window))
        .groupBy(*keys, "spell_no")
        .agg(expr("min(first_bar_ts) AS first_bar_ts"), *_session_agg_exprs())
        .drop("spell_no")
    )
