"""Incremental report job: plan from the ledger, read deliveries, publish, then update the ledger.

The report is written before its days are recorded, giving at-least-once semantics. A run that fails
in between is retried under a new output name, so a day may be published twice but is never lost.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barmill.errors import SettingsError
from barmill.functions.columns import quoted
from barmill.functions.dates import as_day, day_range
from barmill.operators.ledger_days import find_cutoffs, create_periods
from barmill.operators.report import daily_report
from barmill.plans.late_files import find_stale_days
from barmill.plans.settings import JobSettings
from barmill.sources import storage
from barmill.sources.deliveries import read_bars
from barmill.sources.ledger import read_ledger, record_days
from barmill.sources.listing import FileSet
from barmill.sources.sinks import read_output, write_in_format
from barmill.workspace import materialize

log = logging.getLogger(__name__)

# Sentinel cutoff for a run with no days to process.
NO_CUTOFF = date(9999, 12, 1)


@dataclass(frozen=True)
class RunPlan:
    """Date range of a run, starting at ``cutoff``, the earliest day missing from the ledger.

    ``stale_days`` are processed days treated as missing because files arrived after their last run.
    """

    cutoff: date
    as_of: date
    lookback_days: int
    stale_days: tuple[date, ...] = ()

    @property
    def days_to_record(self) -> list[date]:
        """All days from ``cutoff`` through ``as_of``, even if already recorded or without files."""
        return day_range(self.cutoff, self.as_of)

    @property
    def days_to_scan(self) -> list[date]:
        """The days to record, preceded by the lookback days needed for previous closes."""
        if not self.days_to_record:
            return []
        return day_range(self.cutoff - timedelta(days=self.lookback_days), self.as_of)


@dataclass(frozen=True)
class RunResult:
    """Result of a run. ``output`` is the report location, or None if the report was empty."""

    plan: RunPlan
    run_time: datetime
    output: str | None


def run_report_job(
    spark: SparkSession,
    settings: JobSettings,
    as_of: date | str,
    run_time: datetime | None = None,
) -> RunResult:
    """Run the incremental report job through ``as_of``.

    ``as_of`` must be the last day with complete deliveries, since recorded days are not reread.
    ``run_time`` sets the output name and the ledger timestamp; it defaults to the current time.
    """
    return _execute_plan(
        spark, settings, plan_run(spark, settings, as_of), run_time or datetime.now()
    )


def run_backfill(
    spark: SparkSession,
    settings: JobSettings,
    as_of: date | str,
    chunk_days: int = 28,
    clock: Callable[[], datetime] = datetime.now,
) -> Iterator[RunResult]:
    """Backfill in runs of at most ``chunk_days`` days, yielding each result as it completes.

    Each run is planned from the stored ledger, so an interruption loses only the current chunk.
    """
    if chunk_days < 1:
        raise SettingsError("A chunk must have at least one day")
    while (plan := plan_run(spark, settings, as_of)).days_to_record:
        chunk = replace(plan, as_of=plan.days_to_record[:chunk_days][-1])
        yield _execute_plan(spark, settings, chunk, clock())
        # Advance past this chunk so that files still arriving for it cannot stall the backfill.
        settings = replace(settings, first_date=chunk.as_of + timedelta(days=1))


def plan_run(spark: SparkSession, settings: JobSettings, as_of: date | str) -> RunPlan:
    """Determine where to resume. An invalid ledger fails here, before anything is written."""
    entries = read_ledger(spark, settings.ledger)
    first_date, as_of = as_day(settings.first_date), as_day(as_of)
    cutoff_row = find_cutoffs(
        entries, create_periods(spark, [(first_date, as_of)])
    ).first()
    stale_rows = (
        find_stale_days(entries, settings.source).collect()
        if settings.reopen_late_days
        else []
    )
    stale_days = tuple(sorted(row.source_date for row in stale_rows))
    reopened_days = [day for day in stale_days if first_date <= day <= as_of]
    cutoff = min([cutoff_row.cutoff if cutoff_row else NO_CUTOFF, *reopened_days])
    return RunPlan(cutoff, as_of, settings.lookback_days, stale_days)


def publish_report(
    spark: SparkSession, settings: JobSettings, plan: RunPlan, run_time: datetime
) -> str | None:
    """Write the planned report sorted by key and return its location, or None if it is empty.

    Bars are grouped by trade date, not file date. Existing output is never overwritten, since it
    may contain days that this run does not cover.
    """
    output = settings.report_location(run_time)
    if storage.exists(spark, output):
        raise SettingsError(
            f"{output} exists; use another run time or a finer key time format"
        )
    files = FileSet.of_days(spark, settings.source, plan.days_to_scan)
    bars = read_bars(files, settings.roles.file_schema(), settings.csv)
    report = materialize(
        daily_report(bars, plan.cutoff, settings.roles, settings.names)
    )
    if report.isEmpty():
        if bars.isEmpty() and not files.listing.isEmpty():
            log.warning(
                "No delivered record has all of the columns %s", settings.roles.columns
            )
        return None
    keys = map(quoted, settings.names.keys(settings.roles))
    write_in_format(report.orderBy(*keys), output, settings.file_format)
    return output


def read_report(
    spark: SparkSession, settings: JobSettings, run_time: datetime
) -> DataFrame:
    """Return the report published for ``run_time``, or an empty DataFrame if there is none."""
    schema = settings.names.schema(settings.roles)
    return read_output(
        spark, settings.report_location(run_time), settings.file_format, schema
    )


def _execute_plan(
    spark: SparkSession, settings: JobSettings, plan: RunPlan, run_time: datetime
) -> RunResult:
    if not plan.days_to_record:
        log.info("All days through %s are recorded; nothing to do", plan.as_of)
        return RunResult(plan, run_time, None)
    log.info("Reporting from %s through %s", plan.cutoff, plan.as_of)
    output = publish_report(spark, settings, plan, run_time)
    record_days(spark, settings.ledger, plan.days_to_record, run_time)
    log.info(
        "Recorded %d days; report: %s", len(plan.days_to_record), output or "empty"
    )
    return RunResult(plan, run_time, output)
