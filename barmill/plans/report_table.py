"""Consolidate overlapping run outputs into a single current report table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from barmill.operators.report import DAILY_REPORT_SQL, daily_report_query
from barmill.schema import DAY_KEY, REPORT_NAMES, REPORT_SCHEMA
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.tables import read_table
from barmill.workspace import materialize, new_scratch_path

_MEASURES = ", ".join(REPORT_NAMES.measures)


def get_latest_versions(archive: DataFrame) -> DataFrame:
    """Return the latest run's full row for each instrument and day, with its version count."""
    return (
        archive.groupBy(*DAY_KEY)
        .agg(
            expr(f"max(struct(run_ts, {_MEASURES})) AS latest"),
            expr("min(run_ts) AS first_run_ts"),
            expr("count(*) AS version_count"),
        )
        .select(*DAY_KEY, "latest.*", "first_run_ts", "version_count")
    )


def compact_archive(archive: DataFrame, location: str) -> PartitionedTable:
    """Write the latest version of each archived report row to a table partitioned by day."""
    schema = f"""
        {REPORT_SCHEMA}, run_ts timestamp_ntz, first_run_ts timestamp_ntz, version_count bigint
    """
    table = PartitionedTable(
        archive.sparkSession, location, schema, ("trade_date",), ("isin",)
    )
    table.replace(get_latest_versions(archive))
    return table


def report_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the report table. ``merge_action`` reflects the last merge into a row's partition."""
    schema = f"{REPORT_SCHEMA}, merge_action string"
    return PartitionedTable(spark, location, schema, ("trade_date",), ("isin",))


def merge_report(table: PartitionedTable, report: DataFrame) -> None:
    """Upsert ``report`` into the table, rewriting only the date partitions it covers.

    Merging the same report again leaves the measures unchanged, so replays and restarts are safe.
    """
    projection = (*DAY_KEY, f"struct({_MEASURES}) AS measures")
    incoming = materialize(report.selectExpr(*projection))
    stored = table.read(table.partitions_of(incoming)).selectExpr(*projection)
    merged = (
        stored.withColumnRenamed("measures", "old")
        .join(incoming.withColumnRenamed("measures", "new"), list(DAY_KEY), "full")
        .selectExpr(
            *DAY_KEY,
            "coalesce(new, old) AS measures",
            """CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated'
               END AS merge_action""",
        )
    )
    table.replace(merged.select(*DAY_KEY, "measures.*", "merge_action"))


def report_archive_compaction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the report archive in ``data_dir`` into a new table and return its rows."""
    archive = read_table(spark, data_dir, "report_archive")
    return compact_archive(archive, new_scratch_path(spark, "compacted-report")).read()


def report_table_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a report table from the archive in ``data_dir``, then upsert the daily report."""
    table = report_table(spark, new_scratch_path(spark, "report-table"))
    archived = get_latest_versions(read_table(spark, data_dir, "report_archive"))
    table.replace(archived.withColumn("merge_action", lit("kept")))
    merge_report(table, daily_report_query(spark, data_dir))
    return table.read()


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark queries.

REPORT_ARCHIVE_COMPACTION_SQL = f"""
    SELECT isin, trade_date, {_MEASURES}, run_ts, min(run_ts) OVER versions AS first_run_ts,
        count(*) OVER versions AS version_count
    FROM report_archive
    WINDOW versions AS (PARTITION BY isin, trade_date)
    QUALIFY run_ts = max(run_ts) OVER versions
"""

REPORT_TABLE_UPSERT_SQL = f"""
    WITH stored AS (SELECT isin, trade_date, {_MEASURES} FROM ({REPORT_ARCHIVE_COMPACTION_SQL})),
        fresh AS ({DAILY_REPORT_SQL})
    SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN fresh USING (isin, trade_date)
    UNION ALL
    SELECT *, 'updated' FROM fresh SEMI JOIN stored USING (isin, trade_date)
    UNION ALL
    SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (isin, trade_date)
"""
