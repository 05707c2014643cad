"""Start streaming jobs by name with their default parameters."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barmill.errors import SettingsError
from barmill.plans.report_revision import revisable_table
from barmill.streaming import activity, alerts, intake, live_prices
from barmill.streaming.runner import Schedule, read_bar_stream

# Jobs whose only input is the bar stream: name -> (table factory, start function).
_BAR_JOBS = {
    "deduplicate": (intake.unique_bar_table, intake.start_deduplication),
    "route": (intake.route_tables, intake.start_routing),
    "daily-report": (revisable_table, live_prices.start_daily_report),
    "candles": (live_prices.candle_table, live_prices.start_candles),
    "price-board": (live_prices.board_table, live_prices.start_price_board),
    "alerts": (alerts.alert_table, alerts.start_price_alerts),
    "spells": (activity.spell_table, activity.start_trading_spells),
}

STREAM_JOBS = ("ingest", *_BAR_JOBS, "sector-activity")


def start_job(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    location: str,
    schedule: Schedule,
    instruments_path: str | None = None,
) -> StreamingQuery:
    """Start one of ``STREAM_JOBS``, reading from ``landing_dir`` and writing to ``location``."""
    if name == "ingest":
        return intake.start_file_ingest(
            landing_dir, intake.ingested_table(spark, location), schedule
        )
    bars = read_bar_stream(spark, landing_dir)
    if name == "sector-activity":
        if instruments_path is None:
            raise SettingsError(
                "Sector activity needs the location of the instrument master"
            )
        instruments = spark.read.parquet(instruments_path)
        table = activity.sector_activity_table(spark, location)
        return activity.start_sector_activity(bars, instruments, table, schedule)
    table_factory, start_query = _BAR_JOBS[name]
    return start_query(bars, table_factory(spark, location), schedule)
