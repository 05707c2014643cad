"""Run ledger queries: processed dates, missing dates, and the date a run resumes from.

An entry's date is parsed from the first ten characters of ``source_date``. Entries without a valid
date are ignored.
"""

from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, explode, expr

from barmill.defaults import AS_OF_DAY, FIRST_REPORT_DAY
from barmill.functions.dates import (
    TIMESTAMP_PATTERN,
    as_day,
    calendar_days,
    parse_day_prefix,
    parse_day_sql,
    parse_timestamp,
)
from barmill.sources.tables import read_table

PERIOD_KEY = ("first_date", "as_of")


def create_periods(
    spark: SparkSession, bounds: Iterable[tuple[date | str, date | str]]
) -> DataFrame:
    """Create a DataFrame of ``first_date``, ``as_of`` pairs. Strings must be strict ``yyyy-MM-dd``."""
    rows = [
        {"first_date": as_day(start), "as_of": as_day(end)} for start, end in bounds
    ]
    schema = pa.schema([(name, pa.date32()) for name in PERIOD_KEY])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def get_processed_days(entries: DataFrame) -> DataFrame:
    """Return the entry count and first and last valid processing timestamp per source date."""
    parsed_entries = entries.select(
        parse_day_prefix("source_date").alias("source_date"),
        parse_timestamp("datetime_of_processing").alias("stamp"),
    )
    return (
        parsed_entries.filter("source_date IS NOT NULL")
        .groupBy("source_date")
        .agg(
            expr("count(*) AS entry_count"),
            expr("min(stamp) AS first_processed"),
            expr("max(stamp) AS last_processed"),
        )
    )


def find_missing_days(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per period and ``missing_date`` with no ledger entry, including weekends."""
    expected_days = periods.withColumn(
        "missing_date", explode(calendar_days("first_date", "as_of"))
    )
    processed_days = entries.select(
        parse_day_prefix("source_date").alias("missing_date")
    ).distinct()
    return expected_days.join(processed_days, "missing_date", "left_anti")


def find_ledger_gaps(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each missing day with the start and length of its gap of consecutive missing days."""
    row_number = F.row_number().over(
        Window.partitionBy(*PERIOD_KEY).orderBy("missing_date")
    )
    gap_window = Window.partitionBy(*PERIOD_KEY, "gap")
    return (
        find_missing_days(entries, periods)
        .withColumn("gap", date_sub("missing_date", row_number))
        .select(
            *PERIOD_KEY,
            "missing_date",
            F.min("missing_date").over(gap_window).alias("gap_start"),
            count("*").over(gap_window).cast("int").alias("gap_days"),
        )
    )


def find_cutoffs(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each period's earliest missing day as ``cutoff``, omitting fully processed periods."""
    missing_days = find_missing_days(entries, periods)
    return missing_days.groupBy(*PERIOD_KEY).agg(F.min("missing_date").alias("cutoff"))


def build_date_plan(
    entries: DataFrame, periods: DataFrame, lookback_days: int = 1
) -> DataFrame:
    """Return one row per period and day to scan, flagging the days to record in the ledger.

    A run reprocesses every day from its cutoff on, recorded or not, since backfilling a day alters
    the next day's percent change. The lookback days only supply previous closes.
    """
    scan_dates = calendar_days(f"date_sub(cutoff, {lookback_days})", "as_of")
    return (
        find_cutoffs(entries, periods)
        .withColumn("scan_date", explode(scan_dates))
        .selectExpr(
            *PERIOD_KEY,
            "scan_date",
            "cutoff",
            "CAST(scan_date AS string) AS key_prefix",
            "scan_date >= cutoff AS to_record",
        )
    )


def processed_ledger_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often and when each day was processed, according to the ledger in ``data_dir``."""
    return get_processed_days(read_table(spark, data_dir, "run_ledger"))


def missing_ledger_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report days missing from the ledger in ``data_dir``, grouped into gaps."""
    periods = create_periods(spark, [(FIRST_REPORT_DAY, AS_OF_DAY)])
    return find_ledger_gaps(read_table(spark, data_dir, "run_ledger"), periods).drop(
        *PERIOD_KEY
    )


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

PROCESSED_LEDGER_DATES_SQL = f"""
    SELECT day AS source_date, count(*) AS entry_count, min(stamp) AS first_processed,
        max(stamp) AS last_processed
    FROM (
        SELECT {parse_day_sql("left(source_date, 10)")} AS day,
            CASE WHEN regexp_full_match(datetime_of_processing, '{TIMESTAMP_PATTERN}')
                THEN TRY_CAST(datetime_of_processing AS TIMESTAMP) END AS stamp
        FROM run_ledger
    )
    WHERE day IS NOT NULL
    GROUP BY day
"""

MISSING_LEDGER_DATES_SQL = f"""
    WITH missing AS (
        SELECT day::DATE AS missing_date
        FROM generate_series(DATE '{FIRST_REPORT_DAY}', DATE '{AS_OF_DAY}', INTERVAL 1 DAY) t(day)
        EXCEPT
        SELECT source_date FROM ({PROCESSED_LEDGER_DATES_SQL})
    ), starts AS (
        SELECT missing_date AS gap_start FROM missing
        WHERE missing_date - 1 NOT IN (SELECT missing_date FROM missing)
    )
    SELECT missing_date, gap_start, (count(*) OVER (PARTITION BY gap_start))::INT AS gap_days
    FROM missing ASOF JOIN starts ON missing_date >= gap_start
"""
