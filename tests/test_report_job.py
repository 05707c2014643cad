import os
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count, islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from barmill.errors import LedgerSchemaError, SettingsError
from barmill.plans import report_job
from barmill.plans.late_files import reopen_late_days
from barmill.plans.report_job import (
    NO_CUTOFF,
    plan_run,
    read_report,
    run_backfill,
    run_report_job,
)
from barmill.plans.settings import JobSettings
from barmill.schema import ReportNames
from barmill.sources import storage
from barmill.sources.ledger import read_ledger, record_days
from barmill.sources.listing import FileSet
from tests.builders import (
    EDGE_CASE_FILE_NAMES,
    day,
    make_delivery_csv,
    record,
    snapshot_files,
    write_files,
)
from tests.comparison import collect_sorted_rows

EVENING = datetime(2022, 5, 9, 22)
LATER = datetime(2022, 5, 9, 22, 30)
NEXT_WEEK = datetime(2022, 5, 16, 22)

EXISTING_LEDGER_CSV = (
    'source_date,datetime_of_processing\n2022-05-05,2022-05-06\n,\n"not, a day",x'
)

# Example input: nine bars over five days, as (day index, CSV fields from the Time column onward).
EXAMPLE_BARS = [
    (0, "12:00,20.19,18.45,18.20,20.33,877"),
    (1, "15:00,18.27,21.19,18.27,21.34,987"),
    (2, "13:00,20.21,18.27,18.21,20.42,633"),
    (2, "14:00,18.27,21.19,18.27,21.34,455"),
    (3, "07:00,20.58,19.27,18.89,20.58,9066"),
    (3, "08:00,19.27,21.14,19.27,21.14,1220"),
    (4, "07:00,23.58,23.58,23.58,23.58,1035"),
    (4, "08:00,23.58,24.22,23.31,24.34,1028"),
    (4, "09:00,24.22,22.21,22.21,25.01,1523"),
]

# Expected open, close, low, high and volume for each day in EXAMPLE_BARS.
EXPECTED_DAILY_ROWS = [
    (20.19, 20.19, 18.20, 20.33, 877),
    (18.27, 18.27, 18.27, 21.34, 987),
    (20.21, 18.27, 18.21, 21.34, 1088),
    (20.58, 19.27, 18.89, 21.14, 10286),
    (23.58, 24.22, 22.21, 25.01, 3586),
]

# One instrument from Thursday, 5 May to the next Monday, with no files on the weekend.
WEEK_DELIVERIES = {
    f"{trade_date}/bars.csv": make_delivery_csv(record("A", trade_date, "09:00", price))
    for trade_date, price in {
        "2022-05-05": 8.0,
        "2022-05-06": 10.0,
        "2022-05-09": 11.0,
    }.items()
}


def job(base_dir, files, first_date, **overrides):
    source = write_files(base_dir / "source", files)
    return JobSettings(
        source,
        str(base_dir / "target"),
        str(base_dir / "ledger"),
        first_date,
        **overrides,
    )


def read_price_changes(spark, settings, run_time):
    return {
        row[1].day: row[-1]
        for row in collect_sorted_rows(read_report(spark, settings, run_time))
    }


def recorded(spark, settings):
    return [
        (day(source_date).day, processed_at[11:16])
        for source_date, processed_at in collect_sorted_rows(
            read_ledger(spark, settings.ledger)
        )
    ]


@pytest.mark.parametrize(
    ("day_zero", "step", "first_date", "expected_changes"),
    [
        ("2021-04-15", 1, "2021-04-17", {2: 0.0, 3: 5.47, 4: 25.69}),
        ("2022-02-06", -1, "2022-02-03", {3: -20.44, 2: -5.19, 1: 0.0, 0: 10.51}),
    ],
)
def test_example_bars_produce_expected_report_and_ledger(
    spark, tmp_path, day_zero, step, first_date, expected_changes
):
    days = [day(day_zero) + timedelta(step * index) for index in range(5)]
    files = {
        f"{days[index]}/{fields[:2]}.csv": make_delivery_csv(
            f"A,MAIN,{days[index]},{fields}"
        )
        for index, fields in EXAMPLE_BARS
    }
    settings = job(tmp_path, files, first_date)
    run_report_job(spark, settings, max(days), EVENING)
    assert collect_sorted_rows(read_report(spark, settings, EVENING)) == [
        ("A", days[index], *EXPECTED_DAILY_ROWS[index], change)
        for index, change in expected_changes.items()
    ]
    assert recorded(spark, settings) == [
        (days[index].day, "22:00") for index in expected_changes
    ]


def test_output_is_sorted_and_named_by_run_time(spark, tmp_path):
    records = [
        record(isin, f"2022-05-0{day_of_month}", "09:00", 1.0)
        for day_of_month in (6, 5)
        for isin in "cBaD"
    ]
    settings = job(
        tmp_path, {"2022-05-05.csv": make_delivery_csv(*records)}, "2022-05-05"
    )
    output_path = Path(run_report_job(spark, settings, "2022-05-05", EVENING).output)
    assert (
        output_path == tmp_path / "target/report1/daily_report1_20220509_220000.parquet"
    )
    rows = pq.read_table(sorted(output_path.glob("*.parquet"))).to_pylist()
    assert [(row["ISIN"], row["Date"].day) for row in rows] == [
        (isin, day_of_month) for isin in "BDac" for day_of_month in (5, 6)
    ]


def test_job_reprocesses_from_ledger_gap_and_rerun_is_noop(spark, tmp_path):
    names = ReportNames(change="change_prev_closing_%")
    settings = job(
        tmp_path, WEEK_DELIVERIES, "2022-05-05", file_format="csv", names=names
    )
    record_days(spark, settings.ledger, [day("2022-05-05"), day("2022-05-09")], EVENING)

    run_report_job(spark, settings, "2022-05-09", LATER)
    assert read_price_changes(spark, settings, LATER) == {6: 25.0, 9: 10.0}
    assert [day_of_month for day_of_month, _ in recorded(spark, settings)] == [
        5,
        6,
        7,
        8,
        9,
        9,
    ]

    before = snapshot_files(tmp_path)
    rerun = run_report_job(spark, replace(settings, source="gone"), "2022-05-09")
    assert (rerun.plan.cutoff, rerun.output) == (NO_CUTOFF, None)
    assert snapshot_files(tmp_path) == before


@pytest.mark.parametrize(("lookback_days", "change"), [(1, None), (3, 10.0)])
def test_monday_change_requires_lookback_past_weekend(
    spark, tmp_path, lookback_days, change
):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-09", lookback_days=lookback_days)
    run_report_job(spark, settings, "2022-05-09", EVENING)
    assert read_price_changes(spark, settings, EVENING) == {9: change}


def test_days_without_bars_are_recorded_but_write_no_report(spark, tmp_path):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-07")
    assert run_report_job(spark, settings, "2022-05-08", EVENING).output is None
    assert not (tmp_path / "target").exists()
    assert recorded(spark, settings) == [(7, "22:00"), (8, "22:00")]


def test_warns_when_files_contain_no_complete_bars(spark, tmp_path, caplog):
    settings = job(tmp_path, {"2022-05-05.csv": "Other,Header\n1,2"}, "2022-05-05")
    assert run_report_job(spark, settings, "2022-05-05", EVENING).output is None
    assert "No delivered record has all of the columns" in caplog.text


def test_days_are_reprocessed_when_run_fails_before_ledger_update(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-06")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(report_job, "record_days", raise_interrupted)
        run_report_job(spark, settings, "2022-05-07", EVENING)
    assert recorded(spark, settings) == []

    run_report_job(spark, settings, "2022-05-07", LATER)
    assert (
        read_price_changes(spark, settings, EVENING)
        == read_price_changes(spark, settings, LATER)
        == {6: 25.0}
    )
    assert recorded(spark, settings) == [(6, "22:30"), (7, "22:30")]


def test_invalid_ledger_or_missing_source_fails_before_any_write(spark, tmp_path):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-05")
    invalid_ledger_path = write_files(
        tmp_path / "wrong", {"ledger.csv": "day,datetime_of_processing"}
    )
    before = snapshot_files(tmp_path)
    with pytest.raises(LedgerSchemaError):
        run_report_job(
            spark, replace(settings, ledger=invalid_ledger_path), "2022-05-09"
        )
    with pytest.raises(SettingsError, match="does not exist"):
        run_report_job(
            spark, replace(settings, source=str(tmp_path / "typo")), "2022-05-09"
        )
    assert snapshot_files(tmp_path) == before


def test_restarted_backfill_skips_completed_chunks(spark, tmp_path):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-05")
    clock = (EVENING + timedelta(minutes=minutes) for minutes in count()).__next__
    runs = list(islice(run_backfill(spark, settings, "2022-05-09", 2, clock), 1))
    runs += run_backfill(spark, settings, "2022-05-09", 2, clock)
    assert [(run.plan.cutoff.day, run.plan.as_of.day) for run in runs] == [
        (5, 6),
        (7, 8),
        (9, 9),
    ]
    assert [run.output is not None for run in runs] == [True, False, True]
    assert [day_of_month for day_of_month, _ in recorded(spark, settings)] == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_backfill_chunk_does_not_overwrite_existing_output(spark, tmp_path):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-05")
    with pytest.raises(SettingsError, match="exists; use another run time"):
        list(run_backfill(spark, settings, "2022-05-06", 1, lambda: EVENING))
    assert read_price_changes(spark, settings, EVENING) == {5: None}


def test_late_arriving_file_is_processed_only_after_its_day_is_reopened(
    spark, tmp_path
):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-05")
    for relative_path in WEEK_DELIVERIES:
        os.utime(
            Path(settings.source, relative_path), (0, datetime(2022, 5, 1).timestamp())
        )
    run_report_job(spark, settings, "2022-05-06", EVENING)
    late_files = {
        "2022-05-06/late.csv": make_delivery_csv(
            record("A", "2022-05-06", "17:00", 12.0)
        )
    }
    write_files(Path(settings.source), late_files)
    os.utime(Path(settings.source, *late_files), (0, datetime(2022, 5, 12).timestamp()))
    assert run_report_job(spark, settings, "2022-05-06", LATER).output is None

    reopen_settings = replace(settings, reopen_late_days=True)
    run_report_job(spark, reopen_settings, "2022-05-06", NEXT_WEEK)
    assert read_price_changes(spark, settings, NEXT_WEEK) == {6: 50.0}
    assert run_report_job(spark, reopen_settings, "2022-05-06").plan.cutoff == NO_CUTOFF


def test_next_run_reprocesses_reopened_days(spark, tmp_path):
    settings = job(tmp_path, WEEK_DELIVERIES, "2022-05-05")
    record_days(spark, settings.ledger, [day("2022-05-05"), day("2022-05-06")], EVENING)
    os.utime(
        Path(settings.source, "2022-05-05/bars.csv"),
        (0, datetime(2022, 5, 5).timestamp()),
    )

    reopened_settings = replace(settings, ledger=str(tmp_path / "reopened"))
    listing = FileSet.of_all_days(spark, settings.source).listing
    reopen_late_days(
        read_ledger(spark, settings.ledger), listing, reopened_settings.ledger
    )
    run_report_job(spark, reopened_settings, "2022-05-06", LATER)
    assert read_price_changes(spark, reopened_settings, LATER) == {6: 25.0}
    assert recorded(spark, reopened_settings) == [(5, "22:00"), (6, "22:30")]


def test_volume_includes_files_with_edge_case_names(spark, tmp_path):
    files = {
        f"2022-05-05/{name}": WEEK_DELIVERIES["2022-05-05/bars.csv"]
        for name in EDGE_CASE_FILE_NAMES
    }
    settings = job(tmp_path, files, "2022-05-05")
    run_report_job(spark, settings, "2022-05-05", EVENING)
    assert read_report(
        spark, settings, EVENING
    ).first().daily_traded_volume == 10 * len(files)


@pytest.mark.parametrize("name", ["meta.csv", "_meta.csv"])
def test_job_appends_to_single_file_ledger_in_place(spark, tmp_path, name):
    ledger_path = Path(
        write_files(tmp_path / "kept", {name: EXISTING_LEDGER_CSV}), name
    )
    settings = replace(
        job(tmp_path, WEEK_DELIVERIES, "2022-05-05"), ledger=str(ledger_path)
    )
    before = snapshot_files(tmp_path)
    assert plan_run(spark, settings, "2022-05-07").cutoff == day("2022-05-06")
    assert snapshot_files(tmp_path) == before

    run_report_job(spark, settings, "2022-05-07", EVENING)
    expected_csv = (
        f"{EXISTING_LEDGER_CSV}\n2022-05-06,{EVENING}\n2022-05-07,{EVENING}\n"
    )
    assert snapshot_files(ledger_path.parent) == {
        str(ledger_path): expected_csv.encode()
    }
    before = snapshot_files(tmp_path)
    assert run_report_job(spark, settings, "2022-05-07", LATER).plan.cutoff == NO_CUTOFF
    assert snapshot_files(tmp_path) == before


def test_ledger_file_is_unchanged_on_invalid_header_or_write_failure(
    spark, tmp_path, monkeypatch
):
    class FailingFileSystem(LocalFileSystem):
        def move(self, *_):
            raise OSError("made to fail")

    write_files(
        tmp_path,
        {"good.csv": EXISTING_LEDGER_CSV, "wrong.csv": EXISTING_LEDGER_CSV.upper()},
    )
    before = snapshot_files(tmp_path)
    with pytest.raises(LedgerSchemaError):
        record_days(spark, str(tmp_path / "wrong.csv"), [day("2022-05-06")], EVENING)
    monkeypatch.setattr(
        storage, "for_tasks", lambda _, location: (FailingFileSystem(), location)
    )
    with pytest.raises(OSError, match="made to fail"):
        record_days(spark, str(tmp_path / "good.csv"), [day("2022-05-06")], EVENING)
    assert before.items() <= snapshot_files(tmp_path).items()
