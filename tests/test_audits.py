"""Tests for the ledger, delivery and bar audits, using synthetic data and hand-computed results."""

from datetime import datetime

import pytest

from barmill.analytics.corporate_actions import unexplained_price_jumps
from barmill.audits import coverage, source_files
from barmill.audits.reports import ledger_output_reconciliation
from barmill.operators.ledger_days import (
    find_ledger_gaps,
    create_periods,
    get_processed_days,
)
from barmill.sources.ledger import LEDGER_SCHEMA
from barmill.sources.line_archive import parse_archived_bars
from tests.builders import (
    HEADER,
    make_bar,
    make_bars_df,
    day,
    make_delivery_csv,
    make_df,
    record,
)
from tests.comparison import collect_sorted_rows
from tests.test_worked_examples import ACTION_SCHEMA, closes

MONDAY = "2022-05-02"
TUESDAY = "2022-05-03"
SATURDAY = "2022-05-07"
TWO_BAR_CSV = make_delivery_csv(
    record("A", MONDAY, "09:00", 1.0, 5), record("B", MONDAY, "09:00", 2.0, 7)
)


def may_date(day_of_month, hour=None, minute=0):
    return (
        day(f"2022-05-{day_of_month:02}")
        if hour is None
        else datetime(2022, 5, day_of_month, hour, minute)
    )


def make_archive_df(spark, files):
    """Build a line archive DataFrame whose files arrive one hour apart, in the given order."""
    schema = "object_key string, line_no bigint, line_text string, last_modified timestamp_ntz"
    rows = [
        (key, line_no, line, may_date(3, hour))
        for hour, (key, text) in enumerate(files.items())
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    return make_df(spark, schema, rows)


@pytest.fixture
def calendar(spark):
    """Return a trading calendar for 2 to 10 May, with weekday sessions from 09:00 to 10:30."""
    schema = "calendar_date date, is_trading_day boolean, open_time string, close_time string"
    sessions = {True: ("09:00", "10:30"), False: (None, None)}
    rows = [
        (may_date(n), n not in (7, 8), *sessions[n not in (7, 8)]) for n in range(2, 11)
    ]
    return make_df(spark, schema, rows)


def test_processed_days_count_all_entries_but_ignore_invalid_timestamps(spark):
    entries = [
        (MONDAY, "2022-05-04 22:00:00"),
        (f"{MONDAY} 00:00", "2022-05-03"),
        (MONDAY, "2022-05-09T22:00:00"),
        (TUESDAY, None),
        ("2022-02-30", "2022-05-03"),
        (None, None),
    ]
    assert collect_sorted_rows(
        get_processed_days(make_df(spark, LEDGER_SCHEMA, entries))
    ) == [
        (may_date(2), 3, may_date(3, 0), may_date(4, 22)),
        (may_date(3), 1, None, None),
    ]


def test_missing_days_are_grouped_into_gaps(spark):
    ledger_df = make_df(
        spark, LEDGER_SCHEMA, [(str(may_date(n)), None) for n in (1, 3, 6, 6, 9)]
    )
    gaps = find_ledger_gaps(
        ledger_df, create_periods(spark, [(may_date(2), may_date(7))])
    )
    assert [(row[2].day, row[3].day, row[4]) for row in collect_sorted_rows(gaps)] == [
        (2, 2, 1),
        (4, 4, 2),
        (5, 4, 2),
        (7, 7, 1),
    ]


def test_reconciles_ledger_with_reports_by_run_and_date(spark, calendar):
    run_ts = "2022-05-09 22:00:00"
    entries = [
        (MONDAY, run_ts),
        (MONDAY, run_ts),
        (TUESDAY, "2022-05-09"),
        (SATURDAY, run_ts),
    ]
    entries += [("2022-05-05", run_ts), ("no day", run_ts)]
    reports = [
        (may_date(9, 22).replace(microsecond=n), may_date(n)) for n in (2, 2, 2, 3, 4)
    ]
    reports_df = make_df(spark, "run_ts timestamp_ntz, trade_date date", reports)
    result = ledger_output_reconciliation(
        reports_df, make_df(spark, LEDGER_SCHEMA, entries), calendar
    )
    assert collect_sorted_rows(result) == [
        (may_date(2), may_date(9, 22), 2, 3, "matched"),
        (may_date(3), may_date(9, 22), 0, 1, "unverifiable"),
        (may_date(4), may_date(9, 22), 0, 1, "unrecorded"),
        (may_date(5), may_date(9, 22), 1, 0, "no_output"),
        (may_date(7), may_date(9, 22), 1, 0, "closed_day"),
    ]


def test_resent_file_audit_matches_by_content_and_ignores_uningested_files(spark):
    files = {
        "staging/a.csv": TWO_BAR_CSV,
        f"{MONDAY}/a.csv": TWO_BAR_CSV,
        f"{MONDAY}/windows.csv": "\N{BOM}"
        + TWO_BAR_CSV.replace("\n", "\r\n\r\n")
        + "\r\n",
        f"{MONDAY}/twice_x.csv": f"{TWO_BAR_CSV}\nx\nx",
        f"{MONDAY}/twice_y.csv": f"{TWO_BAR_CSV}\ny\ny",
        f"{MONDAY}/header.csv": HEADER,
        f"{TUESDAY}/header.csv": HEADER,
    }
    assert collect_sorted_rows(
        source_files.resent_file_audit(make_archive_df(spark, files))
    ) == [(f"{MONDAY}/windows.csv", f"{MONDAY}/a.csv", may_date(3, 2), 2)]


def test_classifies_empty_header_only_and_all_null_files(spark):
    files = {
        "a": "",
        "b": f"{HEADER}\n",
        "c": "ISIN,x\nNA,\n,",
        "d": f"{TWO_BAR_CSV}\n,,",
    }
    assert collect_sorted_rows(
        source_files.blank_file_audit(make_archive_df(spark, files))
    ) == [
        ("a", "empty", 0, 0, 9),
        ("b", "header_only", 0, 0, 0),
        ("c", "all_missing", 2, 2, 8),
        ("d", "data", 3, 1, 0),
    ]


def test_integer_column_with_nulls_is_inferred_as_double(spark):
    result = source_files.infer_column_types(
        make_archive_df(spark, {"a": "n,gap,at\n1,2,09:00\n-3,NA,4"})
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        ("n", "bigint", 0),
        ("gap", "double", 1),
        ("at", "string", 0),
    ]


def test_misfiled_bars_and_changed_headers_are_counted(spark):
    files = {
        f"{MONDAY}/a": TWO_BAR_CSV,
        f"{TUESDAY}/a": TWO_BAR_CSV,
        f"{TUESDAY}/b": "ISIN\nA",
        "x": "",
    }
    archive_df = make_archive_df(spark, files)
    assert collect_sorted_rows(
        source_files.misfiled_bar_audit(parse_archived_bars(archive_df))
    ) == [(may_date(3), may_date(2), 1, 2, 1, 12)]
    assert collect_sorted_rows(source_files.header_layouts(archive_df)) == [
        ("ISIN", 1, 1, may_date(3), may_date(3)),
        (HEADER, 2, 4, may_date(2), may_date(3)),
    ]


def test_hourly_coverage_includes_hours_without_bars(spark, calendar):
    overrides = {"arrived_at": may_date(2, 10)}
    bars = [make_bar(isin, MONDAY, "09:59", 1.0, **overrides) for isin in "AAB"]
    assert collect_sorted_rows(
        coverage.hourly_delivery_coverage(make_bars_df(spark, bars), calendar)
    ) == [
        (may_date(2), 9, 3, 2, may_date(2, 10), may_date(2, 10)),
        (may_date(2), 10, 0, 0, None, None),
    ]


def test_trading_gaps_ignore_weekends(spark, calendar):
    bars = make_bars_df(
        spark, [make_bar("A", may_date(n), "09:00", 1.0) for n in (3, 4, 7, 10)]
    )
    assert collect_sorted_rows(coverage.instrument_trading_gaps(bars, calendar)) == [
        ("A", may_date(5), may_date(9), 3)
    ]


def test_counts_off_session_bars_regardless_of_time_format(spark, calendar):
    times_by_date = {
        MONDAY: ["08:59", "8:55", "09:00", "9:06", "10:30", "10.31", "noon"],
        SATURDAY: ["09:05", "9:06", "noon"],
        "2022-06-01": ["09:05"],
    }
    bars = make_bars_df(
        spark,
        [
            make_bar("A", date, time, 1.0)
            for date in times_by_date
            for time in times_by_date[date]
        ],
    )
    assert collect_sorted_rows(coverage.off_session_bars(bars, calendar)) == [
        (may_date(2), "after_close", 1, 10),
        (may_date(2), "before_open", 2, 20),
        (may_date(7), "closed_day", 3, 30),
        (day("2022-06-01"), "unknown_day", 1, 10),
    ]


def test_day_completion_uses_last_arrival_regardless_of_bar_time(spark):
    arrivals = {
        "09:00": may_date(2, 10),
        "09:30": may_date(2, 10),
        "17:00": may_date(2, 18),
        "9:06": may_date(7, 0, 1),
    }
    bars = [
        make_bar("A", MONDAY, time, 1.0, arrived_at=arrival)
        for time, arrival in arrivals.items()
    ]
    assert collect_sorted_rows(
        coverage.delivery_delay_profile(make_bars_df(spark, bars))
    ) == [(may_date(2), 4, 1, 600, 7201, 7201)]


@pytest.mark.parametrize(
    ("prices", "kinds"),
    [
        ((8, 80, 8, 80, 8), ["spike", "rebound", "spike", "rebound"]),
        ((8, 80, 8, 80, 80), ["spike", "rebound", "level_shift"]),
        ((8, 8, 80), ["unconfirmed"]),
        ((8, 0, 8, -1), ["not_positive", "not_positive"]),
    ],
)
def test_classifies_price_jumps_by_next_close(spark, prices, kinds):
    result = unexplained_price_jumps(
        closes(spark, *map(float, prices)), make_df(spark, ACTION_SCHEMA, [])
    )
    assert [row[-1] for row in collect_sorted_rows(result)] == kinds
