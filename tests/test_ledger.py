from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barmill.errors import LedgerSchemaError, SettingsError
from barmill.functions.dates import as_day
from barmill.operators.ledger_days import build_date_plan, create_periods
from barmill.plans.report_job import NO_CUTOFF, plan_run
from barmill.plans.settings import JobSettings
from barmill.sources.ledger import read_ledger, record_days
from tests.builders import day, snapshot_files, write_files
from tests.comparison import collect_sorted_rows

AS_OF = date(2022, 3, 3)
RUN_TIME = datetime(2022, 3, 3, 22, 0, 5)
LEDGER_HEADER = "source_date,datetime_of_processing"


def days_ago(days):
    return AS_OF - timedelta(days)


@pytest.mark.parametrize(
    ("recorded", "first_date", "cutoff", "days_to_scan"),
    [
        ([4, 3], days_ago(1), days_ago(1), 3),
        ([4, 3], days_ago(4), days_ago(2), 4),
        ([4, 3], days_ago(7), days_ago(7), 9),
        ([1, 0], days_ago(0), NO_CUTOFF, 0),
        ([], days_ago(2), days_ago(2), 4),
        ([], days_ago(-1), NO_CUTOFF, 0),
    ],
)
def test_run_resumes_from_earliest_unprocessed_date(
    spark, tmp_path, recorded, first_date, cutoff, days_to_scan
):
    ledger_path = str(tmp_path / "ledger")
    record_days(spark, ledger_path, [days_ago(days) for days in recorded], RUN_TIME)

    plan = plan_run(
        spark, JobSettings("unused", "unused", ledger_path, first_date), AS_OF
    )
    assert (plan.cutoff, len(plan.days_to_scan)) == (cutoff, days_to_scan)
    assert plan.days_to_record == plan.days_to_scan[1:]

    date_plan_df = build_date_plan(
        read_ledger(spark, ledger_path), create_periods(spark, [(first_date, AS_OF)])
    )
    assert collect_sorted_rows(date_plan_df.select("scan_date", "to_record")) == [
        (scan_date, scan_date in plan.days_to_record) for scan_date in plan.days_to_scan
    ]


def test_record_days_appends_without_deduplicating(spark, tmp_path):
    existing_csv = f"\N{BOM}{LEDGER_HEADER}\r\n2022-03-01,2022-03-02\r\n,\r\n"
    ledger_path = write_files(tmp_path, {"old.csv": existing_csv, "zero_bytes.csv": ""})
    before = snapshot_files(ledger_path)
    assert record_days(spark, ledger_path, [day("2022-03-01"), AS_OF], RUN_TIME)
    assert before.items() <= snapshot_files(ledger_path).items()
    assert collect_sorted_rows(read_ledger(spark, ledger_path)) == [
        (None, None),
        ("2022-03-01", "2022-03-02"),
        ("2022-03-01", "2022-03-03 22:00:05"),
        ("2022-03-03", "2022-03-03 22:00:05"),
    ]


def test_record_days_writes_nothing_for_empty_input(spark, tmp_path):
    assert not record_days(spark, str(tmp_path / "ledger"), [], RUN_TIME)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "header",
    [
        "datetime_of_processing,source_date",
        LEDGER_HEADER.upper(),
        f"{LEDGER_HEADER},x",
        "day",
    ],
)
def test_invalid_header_in_any_ledger_file_raises_schema_error(spark, tmp_path, header):
    ledger_path = write_files(tmp_path, {"a.csv": LEDGER_HEADER, "b.csv": header})
    before = snapshot_files(ledger_path)
    with pytest.raises(LedgerSchemaError):
        read_ledger(spark, ledger_path)
    with pytest.raises(LedgerSchemaError):
        record_days(spark, ledger_path, [AS_OF], RUN_TIME)
    assert snapshot_files(ledger_path) == before


def test_unreachable_ledger_is_not_treated_as_missing(spark):
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        read_ledger(spark, "nowhere://bucket/ledger")


@given(st.dates())
def test_as_day_accepts_date_or_iso_string(value):
    assert as_day(value) == as_day(value.isoformat()) == value


@pytest.mark.parametrize(
    "text", ["20220420", "2022-4-20", "2022-02-30", "2022-04-20 ", RUN_TIME]
)
def test_create_periods_rejects_invalid_dates(spark, text):
    with pytest.raises(SettingsError):
        create_periods(spark, [(text, AS_OF)])
