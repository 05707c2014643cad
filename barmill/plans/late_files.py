"""Reopen processed days that received files after their last run.

A late-arriving file does not trigger reprocessing on its own. The report job rereads the day when
it plans from a ledger that excludes that day's entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from barmill.functions.dates import parse_day_prefix, parse_day_sql
from barmill.operators.ledger_days import PROCESSED_LEDGER_DATES_SQL, get_processed_days
from barmill.sources.ledger import write_ledger
from barmill.sources.line_archive import get_file_arrival_times
from barmill.sources.listing import FileSet, list_files
from barmill.sources.tables import read_table
from barmill.workspace import materialize, new_scratch_path


def find_days_with_late_files(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per processed day with a file that arrived strictly after its last run.

    ``files`` has one row per ``object_key`` with its ``last_modified``. Days without a parseable
    processing timestamp are skipped.
    """
    # Safe to broadcast: one row per calendar day, regardless of ledger size.
    last_runs = broadcast(
        get_processed_days(entries).select("source_date", "last_processed")
    )
    return (
        files.withColumn("source_date", parse_day_prefix("object_key"))
        .join(last_runs, "source_date")
        .groupBy("source_date", "last_processed")
        .agg(
            expr("count_if(last_modified > last_processed) AS late_files"),
            expr("count(*) AS all_files"),
            expr("max(last_modified) AS last_landed"),
        )
        .filter("late_files > 0")
    )


def exclude_days(entries: DataFrame, days: DataFrame) -> DataFrame:
    """Drop entries whose ``source_date`` is in ``days``, keeping those with unparseable dates."""
    parsed = entries.withColumn("day", parse_day_prefix("source_date"))
    return parsed.join(days.selectExpr("source_date AS day"), "day", "left_anti").drop(
        "day"
    )


def find_stale_days(entries: DataFrame, source: str) -> DataFrame:
    """Return the processed days that have late-arriving files in the ``source`` directory.

    Arrival times are read in the session time zone, which must match that of the run timestamps.
    """
    files = list_files(FileSet.of_all_days(entries.sparkSession, source))
    return find_days_with_late_files(entries, files)


def reopen_late_days(entries: DataFrame, files: DataFrame, location: str) -> DataFrame:
    """Write a new ledger that excludes days with late files, and return those days."""
    late_days = materialize(find_days_with_late_files(entries, files))
    write_ledger(exclude_days(entries, late_days), location)
    return late_days


def late_file_reopen_query(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return days with late files in the line archive, and write a ledger that excludes them."""
    files = get_file_arrival_times(read_table(spark, data_dir, "source_lines"))
    location = ledger or new_scratch_path(spark, "reopened-ledger")
    return reopen_late_days(read_table(spark, data_dir, "run_ledger"), files, location)


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark queries.

LATE_FILE_REOPEN_SQL = f"""
    SELECT source_date, last_processed, count(*) FILTER (landed > last_processed) AS late_files,
        count(*) AS all_files, max(landed) AS last_landed
    FROM (
        SELECT {parse_day_sql("left(object_key, 10)")} AS source_date, max(last_modified) AS landed
        FROM source_lines
        GROUP BY object_key
    )
    JOIN ({PROCESSED_LEDGER_DATES_SQL}) USING (source_date)
    GROUP BY source_date, last_processed
    HAVING max(landed) > last_processed
"""
