"""Report audits: missing percent changes, restatements, and feed and ledger reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, datediff, expr, lag, length, struct, when

from barmill.functions.dates import (
    TIMESTAMP_PATTERN,
    parse_day_prefix,
    parse_day_sql,
    parse_timestamp,
)
from barmill.functions.prices import round_to_cents, round_to_cents_sql
from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    daily_prices_sql,
    with_previous_close,
)
from barmill.operators.report import CHANGE_SQL, with_change
from barmill.schema import DAY_KEY, FILE_ROLES, REPORT_NAMES
from barmill.sources.line_archive import ARCHIVED_BARS_SQL, parse_archived_bars
from barmill.sources.tables import read_table


def lookback_loss_audit(bars: DataFrame, lookback_days: int = 1) -> DataFrame:
    """Find the percent changes that nightly runs leave null, and the lookback each one needs."""
    return (
        with_change(with_previous_close(compute_daily_prices(bars)))
        .withColumn("lookback_days", datediff("trade_date", "previous_date"))
        .filter(f"lookback_days > {lookback_days} AND previous_close != 0")
        .withColumn("lost_change_pct", round_to_cents("change"))
        .select(*DAY_KEY, "previous_date", "lookback_days", "lost_change_pct")
    )


def report_restatements(archive: DataFrame) -> DataFrame:
    """Find archived rows whose measures changed since the previous run for that ISIN and day."""
    run_window = Window.partitionBy(*DAY_KEY).orderBy("run_ts")
    changed_count_expr = " + ".join(
        f"IF({name} <=> old.{name}, 0, 1)" for name in REPORT_NAMES.measures
    )
    return (
        archive.withColumn(
            "old", lag(struct("run_ts", *REPORT_NAMES.measures)).over(run_window)
        )
        .selectExpr(
            *DAY_KEY,
            "run_ts",
            "old.run_ts AS previous_run_ts",
            f"{changed_count_expr} AS changed_measures",
            f"old.{REPORT_NAMES.close} AS old_close",
            f"{REPORT_NAMES.close} AS new_close",
            f"old.{REPORT_NAMES.volume} AS old_volume",
            f"{REPORT_NAMES.volume} AS new_volume",
        )
        .filter("previous_run_ts IS NOT NULL AND changed_measures > 0")
    )


def feed_reconciliation(
    bars: DataFrame, file_bars: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare daily closes and volumes between the main feed and the delivered files.

    Two closes agree if they differ by at most ``tolerance`` times the main feed's close.
    """
    main_daily = compute_daily_prices(bars).selectExpr(
        *DAY_KEY, "close AS main_close", "volume AS main_volume"
    )
    file_daily = compute_daily_prices(file_bars, FILE_ROLES).selectExpr(
        *DAY_KEY, "close AS file_close", "volume AS file_volume"
    )
    return main_daily.join(file_daily, list(DAY_KEY), "full").selectExpr(
        *DAY_KEY,
        "main_close",
        "file_close",
        "main_volume",
        "file_volume",
        f"""CASE WHEN file_close IS NULL THEN 'main_only' WHEN main_close IS NULL THEN 'files_only'
            WHEN abs(file_close - main_close) <= {tolerance} * abs(main_close) THEN 'agree'
            ELSE 'differ' END AS match_status""",
    )


def ledger_output_reconciliation(
    archive: DataFrame, ledger_entries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Reconcile ledger entries with archived reports by date and run timestamp, to the second.

    A report without an entry is ``unrecorded``, or ``unverifiable`` if its date has an entry with
    no full timestamp. An entry without a report is ``no_output``, or ``closed_day`` if its date is
    a non-trading day.
    """
    join_keys = ["source_date", "run_ts"]
    has_full_timestamp = length("datetime_of_processing") == len("yyyy-MM-dd HH:mm:ss")
    ledger_runs = (
        ledger_entries.groupBy(
            parse_day_prefix("source_date").alias("source_date"),
            when(has_full_timestamp, parse_timestamp("datetime_of_processing")).alias(
                "run_ts"
            ),
        )
        .agg(count("*").alias("entry_count"))
        .filter("source_date IS NOT NULL")
    )
    truncated_ts_expr = (
        "run_ts - make_dt_interval(0, 0, 0, extract(SECOND FROM run_ts) % 1) AS run_ts"
    )
    report_runs = archive.groupBy(
        expr("trade_date AS source_date"), expr(truncated_ts_expr)
    ).agg(count("*").alias("report_rows"))
    missing_ts_dates = ledger_runs.filter("run_ts IS NULL").selectExpr(
        "source_date", "true AS has_untimed"
    )
    calendar_dates = calendar.selectExpr(
        "calendar_date AS source_date", "is_trading_day"
    )
    return (
        ledger_runs.filter("run_ts IS NOT NULL")
        .join(report_runs, join_keys, "full")
        .join(missing_ts_dates, "source_date", "left")
        .join(calendar_dates, "source_date", "left")
        .selectExpr(
            *join_keys,
            "coalesce(entry_count, 0) AS entry_count",
            "coalesce(report_rows, 0) AS report_rows",
            """CASE WHEN entry_count > 0 AND report_rows > 0 THEN 'matched'
                WHEN report_rows > 0 THEN IF(has_untimed, 'unverifiable', 'unrecorded')
                ELSE IF(NOT is_trading_day, 'closed_day', 'no_output') END AS match_status""",
        )
    )


def lookback_loss_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the percent changes left null by a lookback of one calendar day."""
    return lookback_loss_audit(read_table(spark, data_dir, "bars"))


def report_restatements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restated rows in the report archive."""
    return report_restatements(read_table(spark, data_dir, "report_archive"))


def feed_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bars table with the delivered files in the line archive."""
    file_bars = parse_archived_bars(read_table(spark, data_dir, "source_lines"))
    return feed_reconciliation(read_table(spark, data_dir, "bars"), file_bars)


def ledger_output_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report archive with the run ledger."""
    table_names = ("report_archive", "run_ledger", "trading_calendar")
    return ledger_output_reconciliation(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

LOOKBACK_LOSS_AUDIT_SQL = f"""
    SELECT isin, trade_date, previous_date, (trade_date - previous_date)::INT AS lookback_days,
        {round_to_cents_sql(CHANGE_SQL)} AS lost_change_pct
    FROM ({DAILY_PRICES_SQL})
    WHERE trade_date - previous_date > 1 AND previous_close <> 0
"""

_CHANGED_MEASURES_SQL = " + ".join(
    f"(later.{name} IS DISTINCT FROM earlier.{name})::INT"
    for name in REPORT_NAMES.measures
)

REPORT_RESTATEMENTS_SQL = f"""
    SELECT later.isin, later.trade_date, later.run_ts, earlier.run_ts AS previous_run_ts,
        {_CHANGED_MEASURES_SQL} AS changed_measures,
        earlier.closing_price_eur AS old_close, later.closing_price_eur AS new_close,
        earlier.daily_traded_volume AS old_volume, later.daily_traded_volume AS new_volume
    FROM report_archive later ASOF JOIN report_archive earlier
        ON later.isin = earlier.isin AND later.trade_date = earlier.trade_date
        AND later.run_ts > earlier.run_ts
    WHERE changed_measures > 0
"""

_FILE_BARS_SQL = f"""
    SELECT "ISIN" AS isin, "Date" AS trade_date, "Time" AS trade_time, "StartPrice" AS start_price,
        "MinPrice" AS min_price, "MaxPrice" AS max_price, "TradedVolume" AS traded_volume
    FROM ({ARCHIVED_BARS_SQL})
"""

FEED_RECONCILIATION_SQL = f"""
    SELECT isin, trade_date, feed.close AS main_close, files.close AS file_close,
        feed.volume AS main_volume, files.volume AS file_volume,
        CASE WHEN files.isin IS NULL THEN 'main_only' WHEN feed.isin IS NULL THEN 'files_only'
            WHEN abs(files.close - feed.close) <= 0.01 * abs(feed.close) THEN 'agree'
            ELSE 'differ' END AS match_status
    FROM ({DAILY_PRICES_SQL}) feed
    FULL JOIN ({daily_prices_sql(_FILE_BARS_SQL)}) files USING (isin, trade_date)
"""

LEDGER_OUTPUT_RECONCILIATION_SQL = f"""
    WITH entries AS (
        SELECT {parse_day_sql("left(source_date, 10)")} AS day,
            CASE WHEN regexp_full_match(datetime_of_processing, '{TIMESTAMP_PATTERN.removesuffix("?")}')
                THEN TRY_CAST(datetime_of_processing AS TIMESTAMP) END AS stamp
        FROM run_ledger
    ), events AS (
        SELECT day, stamp, true AS is_entry FROM entries WHERE day IS NOT NULL AND stamp IS NOT NULL
        UNION ALL
        SELECT trade_date, date_trunc('second', run_ts), false FROM report_archive
    )
    SELECT day AS source_date, stamp AS run_ts, entry_count, report_rows,
        CASE WHEN entry_count > 0 AND report_rows > 0 THEN 'matched'
            WHEN report_rows > 0 AND day IN (SELECT day FROM entries WHERE stamp IS NULL)
                THEN 'unverifiable'
            WHEN report_rows > 0 THEN 'unrecorded'
            WHEN day IN (SELECT calendar_date FROM trading_calendar WHERE NOT is_trading_day)
                THEN 'closed_day'
            ELSE 'no_output' END AS match_status
    FROM (
        SELECT day, stamp, count(*) FILTER (is_entry) AS entry_count,
            count(*) FILTER (NOT is_entry) AS report_rows
        FROM events
        GROUP BY day, stamp
    )
"""
