"""Build the report in monthly batches, preserving percent changes across batch boundaries.

A fixed lookback window misses instruments that rarely trade. Instead, each batch writes a snapshot
of every instrument's last close for the next batch. Snapshots are partitioned by month, so a rerun
starts from the same closes and overwrites its previous output with identical rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lead, trunc

from barmill.operators.candles import (
    DAILY_PRICES_SQL,
    compute_daily_prices,
    instrument_window,
    with_previous_close,
)
from barmill.operators.report import REPORT_MEASURES_SQL, report_measures, with_change
from barmill.schema import DAY_KEY, REPORT_SCHEMA
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.tables import read_table
from barmill.workspace import materialize, new_scratch_path


def carried_report_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the report table, including the baseline date of each percent change."""
    schema = f"{REPORT_SCHEMA}, previous_date date"
    return PartitionedTable(spark, location, schema, ("trade_date",), ("isin",))


def last_close_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of month-end snapshots of each instrument's latest unrounded close."""
    schema = "isin string, trade_date date, close double, month_start date"
    return PartitionedTable(spark, location, schema, ("month_start",))


def load_month(
    bars: DataFrame,
    month_start: date,
    report: PartitionedTable,
    closes: PartitionedTable,
) -> None:
    """Load one month into the report and snapshot its last closes. Load earlier months first."""
    in_month = (
        f"trade_date BETWEEN DATE '{month_start}' AND last_day(DATE '{month_start}')"
    )
    prior_months = [
        month for month in closes.partitions() if month < month_start.isoformat()
    ]
    snapshot = closes.read(prior_months[-1:]).drop("month_start")

    daily = compute_daily_prices(bars.filter(in_month)).unionByName(
        snapshot, allowMissingColumns=True
    )
    is_last = lead("trade_date").over(instrument_window()).isNull()
    rows = materialize(
        with_change(with_previous_close(daily)).select(
            *DAY_KEY,
            *report_measures(),
            "previous_date",
            "close",
            is_last.alias("is_last"),
        )
    )
    report.replace(rows.filter(in_month))
    closes.replace(
        rows.filter("is_last").selectExpr("*", f"DATE '{month_start}' AS month_start")
    )


def load_months(
    bars: DataFrame, report: PartitionedTable, closes: PartitionedTable
) -> None:
    """Load each month in ``bars`` in chronological order.

    After an interruption, or when new bars arrive, resume from the latest month with a snapshot.
    """
    resume_at = max(closes.partitions(), default="")
    months = bars.select(trunc("trade_date", "month")).dropna().distinct().collect()
    for (month_start,) in sorted(months):
        if month_start.isoformat() >= resume_at:
            load_month(bars, month_start, report, closes)


def carried_close_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the report for the bars in ``data_dir`` month by month, then return it."""
    report = carried_report_table(spark, new_scratch_path(spark, "carried-report"))
    closes = last_close_table(spark, new_scratch_path(spark, "last-closes"))
    load_months(read_table(spark, data_dir, "bars"), report, closes)
    return report.read()


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark queries.

CARRIED_CLOSE_REPORT_SQL = f"""
    SELECT isin, trade_date, {REPORT_MEASURES_SQL}, previous_date FROM ({DAILY_PRICES_SQL})
"""
