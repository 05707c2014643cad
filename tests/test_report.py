import math
from dataclasses import replace

import pytest

from barmill.errors import MissingColumnError, SettingsError
from barmill.operators.bars import clean_bars
from barmill.operators.report import daily_report
from barmill.schema import BAR_COLUMNS, TABLE_ROLES, BarRoles, ReportNames
from tests.builders import make_bar, make_bars_df, day
from tests.comparison import collect_sorted_rows

MONDAY = "2022-05-02"
TUESDAY = "2022-05-03"
FRIDAY = "2022-04-29"


def collect_price_changes(report_df):
    return [row[-1] for row in collect_sorted_rows(report_df)]


def test_close_is_the_start_price_of_the_last_bar(spark):
    bars = [
        make_bar("A", MONDAY, "14:00", 11.0, 5, end_price=99.0, max_price=12.5),
        make_bar("A", MONDAY, "09:00", 10.0, 7, min_price=9.5),
    ]
    assert collect_sorted_rows(daily_report(make_bars_df(spark, bars))) == [
        ("A", day(MONDAY), 10.0, 11.0, 9.5, 12.5, 12, None)
    ]


def test_missing_values_drop_bars_only_for_configured_source_columns(spark):
    bars = [
        make_bar("A", MONDAY, "09:00", 1.0, mnemonic=None),
        make_bar("A", MONDAY, "09:01", 2.0, end_price=math.nan),
        make_bar("A", MONDAY, "09:02", 3.0, currency=None),
    ]
    assert collect_sorted_rows(daily_report(make_bars_df(spark, bars))) == [
        ("A", day(MONDAY), 3.0, 3.0, 3.0, 3.0, 10, None)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_ties_and_duplicates_aggregate_deterministically_under_any_partitioning(
    spark, partitions
):
    bars = [make_bar("A", MONDAY, "09:00", price) for price in (2.0, 3.0, 1.0, 2.0)]
    assert collect_sorted_rows(
        daily_report(make_bars_df(spark, bars).repartition(partitions))
    ) == [("A", day(MONDAY), 1.0, 3.0, 1.0, 3.0, 40, None)]


def test_change_uses_pre_cutoff_close_of_same_instrument_only(spark):
    bars = [
        make_bar("A", FRIDAY, "09:00", 10.0),
        make_bar("A", MONDAY, "09:00", 11.0),
        make_bar("B", MONDAY, "09:00", 50.0),
    ]
    assert collect_price_changes(daily_report(make_bars_df(spark, bars), MONDAY)) == [
        10.0,
        None,
    ]


def test_change_is_null_after_a_zero_close_and_uses_unrounded_closes(spark):
    closes = {"A": (0.0, 5.0), "B": (0.004, 0.005)}
    bars = [
        make_bar(isin, trade_date, "09:00", price)
        for isin, prices in closes.items()
        for trade_date, price in zip((MONDAY, TUESDAY), prices)
    ]
    assert collect_price_changes(daily_report(make_bars_df(spark, bars), TUESDAY)) == [
        None,
        25.0,
    ]


def test_prices_round_to_two_decimals_from_binary_float_value(spark):
    prices = [1.015, 0.125, 0.545, 2.675, -0.001]
    bars = [
        make_bar(str(index), MONDAY, "09:00", price)
        for index, price in enumerate(prices)
    ]
    open_prices = [
        row[2] for row in collect_sorted_rows(daily_report(make_bars_df(spark, bars)))
    ]
    assert list(map(str, open_prices)) == ["1.01", "0.12", "0.55", "2.68", "0.0"]


def test_custom_column_names_support_special_characters(spark):
    column_names = (
        "paper.id",
        "code",
        "the day",
        "at",
        "first",
        "last`price",
        "lo",
        "hi",
        "units",
    )
    bars = make_bars_df(
        spark,
        [
            make_bar("A", MONDAY, "09:00", 1.0, end_price=2.0),
            make_bar("A", TUESDAY, "09:00", 3.0),
        ],
    )
    roles = BarRoles(
        column_names, "paper.id", "the day", "at", "last`price", "lo", "hi", "units"
    )
    report_df = daily_report(
        bars.select(*BAR_COLUMNS).toDF(*column_names),
        TUESDAY,
        roles,
        ReportNames("o", "c", "l", "h", "v", "change_%", date="day"),
    )
    assert report_df.columns == ["paper.id", "day", "o", "c", "l", "h", "v", "change_%"]
    assert collect_price_changes(report_df) == [50.0]


@pytest.mark.parametrize("operator", [daily_report, clean_bars])
def test_missing_source_column_raises(spark, operator):
    with pytest.raises(MissingColumnError, match="mnemonic"):
        operator(make_bars_df(spark, []).drop("mnemonic"))


def test_role_must_reference_a_source_column():
    with pytest.raises(SettingsError, match="vwap"):
        replace(TABLE_ROLES, price="vwap")
