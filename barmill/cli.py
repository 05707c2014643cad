"""Command-line interface: ``python -m barmill <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from barmill.catalog import get_builtin_queries
from barmill.errors import BarmillError, SettingsError
from barmill.functions.dates import as_day
from barmill.plans.ingest import ingest_deliveries, loaded_table, quarantine_table
from barmill.plans.report_job import (
    RunPlan,
    RunResult,
    plan_run,
    run_backfill,
    run_report_job,
)
from barmill.plans.settings import load_settings
from barmill.session import build_session
from barmill.sources.listing import FileSet
from barmill.sources.sinks import FORMATS, write_in_format
from barmill.streaming.jobs import STREAM_JOBS, start_job
from barmill.streaming.runner import Schedule

log = logging.getLogger("barmill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(options.log_level)
    try:
        options.command(options)
    except BarmillError as error:
        log.error("%s", error)
        return 2
    return 0


def _handle_plan(options: argparse.Namespace) -> None:
    """Show which days a run would report."""
    settings = load_settings(options.settings)
    print(
        _describe_plan(
            plan_run(build_session(settings.spark_settings), settings, options.as_of)
        )
    )


def _run(options: argparse.Namespace) -> None:
    """Publish the report from the earliest unprocessed day onward and update the ledger."""
    settings = load_settings(options.settings)
    spark = build_session(settings.spark_settings)
    print(_describe_run(run_report_job(spark, settings, options.as_of)))


def _handle_backfill(options: argparse.Namespace) -> None:
    """Backfill reports in chunks, so that an interruption loses at most one chunk."""
    settings = load_settings(options.settings)
    spark = build_session(settings.spark_settings)
    for result in run_backfill(spark, settings, options.as_of, options.chunk_days):
        print(_describe_run(result))


def _handle_ingest(options: argparse.Namespace) -> None:
    """Load CSV deliveries into a bar table and quarantine invalid records."""
    spark = build_session()
    if options.days:
        files = FileSet.of_days(spark, options.source, options.days)
    else:
        files = FileSet.of_all_days(spark, options.source)
    quarantine = quarantine_table(spark, options.quarantine)
    ingest_deliveries(files, loaded_table(spark, options.table), quarantine)


def _handle_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    schedule = Schedule(options.checkpoint, options.interval)
    streaming_query = start_job(
        build_session(),
        options.job,
        options.landing,
        options.table,
        schedule,
        options.instruments,
    )
    streaming_query.awaitTermination()


def _handle_list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(get_builtin_queries().items()):
        print(f"{name}: {query.__doc__}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    query = get_builtin_queries().get(options.name)
    if query is None:
        raise SettingsError(
            f"There is no query {options.name!r}; see the command 'list'"
        )
    result = query(build_session(), options.data_dir)
    if options.output:
        write_in_format(result, options.output, options.format)
    else:
        result.show(truncate=False)


def _describe_plan(plan: RunPlan) -> str:
    return (
        f"{plan.cutoff} through {plan.as_of}" if plan.days_to_record else "up to date"
    )


def _describe_run(result: RunResult) -> str:
    return f"{_describe_plan(result.plan)}: {result.output or 'no report written'}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barmill", description="Reports from intraday bars."
    )
    parser.add_argument(
        "--log-level", choices=["INFO", "WARNING", "ERROR"], default="INFO"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    plan = add_command("plan", _handle_plan)
    run = add_command("run", _run)
    backfill = add_command("backfill", _handle_backfill)
    for job_parser in (plan, run, backfill):
        job_parser.add_argument(
            "settings", help="a .toml, .json or .yaml settings file"
        )
        job_parser.add_argument(
            "--as-of",
            type=as_day,
            default=date.today() - timedelta(days=1),
            help="the last day whose deliveries are complete, as yyyy-MM-dd (default: yesterday)",
        )
    backfill.add_argument(
        "--chunk-days", type=int, default=28, help="days per run (default: 28)"
    )

    ingest = add_command("ingest", _handle_ingest)
    ingest.add_argument("source", help="the folder of the deliveries")
    ingest.add_argument("table", help="the location of the bar table")
    ingest.add_argument("quarantine", help="the location of the quarantine")
    ingest.add_argument(
        "--days", type=as_day, nargs="+", help="the days to load (default: all)"
    )

    stream = add_command("stream", _handle_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "landing", help="the folder of Parquet bars, or of CSV files for ingest"
    )
    stream.add_argument("table", help="the location of the job's table")
    stream.add_argument("checkpoint", help="the location of the job's progress")
    stream.add_argument(
        "--interval", help="such as '1 minute' (default: catch up, then stop)"
    )
    stream.add_argument(
        "--instruments", help="the Parquet instrument master, for sector-activity"
    )

    add_command("list", _handle_list)
    query = add_command("query", _query)
    query.add_argument("name", help="a name shown by the command 'list'")
    query.add_argument(
        "data_dir", help="the folder that holds bars.parquet and the other tables"
    )
    query.add_argument(
        "--output", help="a new location for the result (default: show its start)"
    )
    query.add_argument("--format", choices=FORMATS, default="parquet")
    return parser
