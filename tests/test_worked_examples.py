"""Tests for audits and analytics on small hand-checkable cases, mostly with non-default parameters."""

import math
from datetime import date, datetime, timedelta

import pytest

from barmill.analytics import (
    corporate_actions,
    intraday,
    market,
    periods,
    risk,
    sectors,
    trend,
)
from barmill.analytics.currencies import euro_converted_report
from barmill.analytics.momentum import momentum_backtest
from barmill.analytics.peers import (
    closest_peers,
    comovement_clusters,
    peer_correlations,
)
from barmill.analytics.valuation import calendar_filled_closes, hourly_price_snapshots
from barmill.audits.bar_quality import (
    bar_quality_profile,
    price_outlier_bars,
    repeated_bar_audit,
)
from barmill.audits.reports import (
    feed_reconciliation,
    lookback_loss_audit,
    report_restatements,
)
from barmill.operators.report import join_daily_prices
from barmill.plans.instrument_master import build_mnemonic_history
from barmill.plans.report_table import compact_archive
from barmill.schema import BAR_COLUMNS, BAR_FIELDS, REPORT_SCHEMA
from tests.builders import make_bar, make_bars_df, make_df
from tests.comparison import assert_same_rows, collect_sorted_rows

ACTION_SCHEMA = """
    action_id bigint, isin string, ex_date date, action_type string, split_ratio double,
    cash_amount double
"""


def date_at_offset(offset):
    """Return the date `offset` days after Monday, 2 May 2022."""
    return date(2022, 5, 2) + timedelta(offset)


def closes(spark, *prices):
    """Build a DataFrame with one bar per day for one instrument, skipping days priced None."""
    daily_prices = [
        (offset, price) for offset, price in enumerate(prices) if price is not None
    ]
    return make_bars_df(
        spark,
        [
            make_bar("A", date_at_offset(offset), "12:00", price)
            for offset, price in daily_prices
        ],
    )


def test_macd_seeds_emas_with_first_close(spark):
    result_df = trend.macd(
        closes(spark, 8.0, 12.0, None, 4.0), fast=1, slow=3, signal=3
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (8, 8, 0, 0),
        (12, 10, 2, 1),
        (4, 7, -3, -1),
    ]


def test_rsi_is_seeded_with_simple_averages(spark):
    result_df = trend.relative_strength_index(
        closes(spark, 10.0, 16.0, 14.0, 14.0), span=2
    )
    assert collect_sorted_rows(result_df) == [
        ("A", date_at_offset(2), 3, 1, 75),
        ("A", date_at_offset(3), 1.5, 0.5, 75),
    ]


def test_moving_average_bands_are_null_until_window_is_full(spark):
    result_df = trend.moving_average_bands(
        closes(spark, 1.0, 2.0, 3.0), short=2, long=3
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == [
        (None, None, None, None),
        (1.5, None, None, None),
        (2.5, 2, 4, 0),
    ]


def test_streak_ends_on_unchanged_close_but_not_on_gap(spark):
    result_df = trend.price_streaks(
        closes(spark, 1.0, 2.0, None, 3.0, 3.0, 4.0), min_days=2
    )
    assert collect_sorted_rows(result_df) == [
        ("A", date_at_offset(1), date_at_offset(3), "up", 2, 1, 3)
    ]


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    result_df = risk.max_drawdown(closes(spark, 8.0, 8.0, 0.0, 6.0, 6.0, 8.0, 6.0))
    assert collect_sorted_rows(result_df) == [
        ("A", 0.25, date_at_offset(0), date_at_offset(3), date_at_offset(5))
    ]


def test_returns_skip_non_positive_closes(spark):
    result_df = risk.rolling_volatility(closes(spark, 4.0, 0.0, 6.0, 3.0), span=2)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("A", date_at_offset(3), math.sqrt(0.5 * 252), -0.5)],
    )


def test_top_movers_breaks_ties_by_isin(spark):
    last_prices = {"B": 3.0, "A": 3.0, "C": 1.0, "D": 2.0}
    bars = [make_bar(isin, date_at_offset(0), "12:00", 2.0) for isin in last_prices]
    bars += [
        make_bar(isin, date_at_offset(1), "12:00", price)
        for isin, price in last_prices.items()
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            market.top_movers(make_bars_df(spark, bars), places=1)
        )
    ] == [
        ("gainer", 1, "A", 3, 50),
        ("loser", 1, "C", 1, -50),
    ]


def test_corporate_actions_on_day_without_bars_apply_once_at_next_close(spark):
    split = (1, "A", date_at_offset(1), "split", 2.0, None)
    dividend = (2, "A", date_at_offset(2), "dividend", None, 5.0)
    actions_df = make_df(
        spark,
        ACTION_SCHEMA,
        [split, split, dividend, (3, "A", date_at_offset(9), "split", 7.0, None)],
    )
    bars_df = closes(spark, 100.0, None, 60.0)
    adjusted_df = corporate_actions.split_adjusted_report(
        bars_df, actions_df, as_of=date_at_offset(8)
    )
    assert [row[2:] for row in collect_sorted_rows(adjusted_df)] == [
        (2, 50, 20, None),
        (1, 60, 10, 20),
    ]
    total_return_df = corporate_actions.total_return_series(bars_df, actions_df)
    assert [row[2:] for row in collect_sorted_rows(total_return_df)] == [
        (None, 100),
        (1.25, 125),
    ]


def test_price_jumps_distinguish_decimal_error_from_unreported_split(spark):
    bars_df = closes(spark, 8.0, 80.0, 8.0, 8.0, 4.0, 4.0)
    result_df = corporate_actions.unexplained_price_jumps(
        bars_df, make_df(spark, ACTION_SCHEMA, [])
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (10, "spike"),
        (0.1, "rebound"),
        (0.5, "level_shift"),
    ]


def test_latest_fx_rate_revision_applies_from_rate_date(spark):
    schema = "currency string, rate_date date, units_per_eur double, published_at timestamp_ntz"
    rates = [
        ("USD", date_at_offset(1), 5.0, datetime(2022, 5, 3)),
        ("USD", date_at_offset(1), 2.0, datetime(2022, 5, 4)),
    ]
    bars = [
        make_bar("A", date_at_offset(offset), "12:00", 10.0, currency="USD")
        for offset in (0, 400)
    ]
    assert collect_sorted_rows(
        euro_converted_report(make_bars_df(spark, bars), make_df(spark, schema, rates))
    ) == [
        ("A", date_at_offset(0), None, None, None, None, None, 1),
        ("A", date_at_offset(400), 5, 5, 5, 5, 10, 0),
    ]


def test_snapshot_before_first_bar_uses_previous_day_price(spark):
    result_df = hourly_price_snapshots(closes(spark, 1.0, 2.0), hours=[11, 12])
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        (datetime(2022, 5, 2, 12), 1),
        (datetime(2022, 5, 3, 11), 1),
        (datetime(2022, 5, 3, 12), 2),
    ]


def test_candle_widths_need_not_be_multiples_of_each_other(spark):
    bars = [
        make_bar("A", date_at_offset(0), f"00:0{minute}", float(minute))
        for minute in (3, 5, 7)
    ]
    result_df = periods.intraday_candles(make_bars_df(spark, bars), widths=[4, 6])
    assert [
        (row[0], row[2].minute, *row[3:5]) for row in collect_sorted_rows(result_df)
    ] == [
        (4, 0, 3, 3),
        (4, 4, 5, 7),
        (6, 0, 3, 5),
        (6, 6, 7, 7),
    ]


def test_period_report_computes_quarter_over_quarter_change(spark):
    result_df = periods.period_report(
        closes(spark, 1.0, 2.0, *[None] * 60, 3.0), ["quarter"]
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (date(2022, 4, 1), 1, 2, 1, 2, 20, 2, None),
        (date(2022, 7, 1), 3, 3, 3, 3, 10, 1, 50),
    ]


def test_outliers_include_duplicates_and_exclude_price_at_threshold(spark):
    prices = [1.0, 3.0, 3.0, 3.0, 9.0, 9.5, 9.5]
    bars_df = make_bars_df(
        spark, [make_bar("A", date_at_offset(0), "12:00", price) for price in prices]
    )
    assert [
        row[3:] for row in collect_sorted_rows(price_outlier_bars(bars_df, factor=3))
    ] == [(9.5, 3, 7)] * 2


def test_lookback_audit_flags_only_gaps_longer_than_lookback(spark):
    result_df = lookback_loss_audit(
        closes(spark, 1.0, None, 2.0, None, None, 3.0), lookback_days=2
    )
    assert collect_sorted_rows(result_df) == [
        ("A", date_at_offset(5), date_at_offset(2), 3, 50)
    ]


def test_joins_daily_open_and_close_to_each_bar(spark):
    prices = [
        (0, "10:00", 3.0),
        (0, "09:00", 2.0),
        (0, "09:00", 1.0),
        (0, "10:00", 2.5),
    ]
    prices.append((3, "09:00", 7.0))
    bars = [
        make_bar("A", date_at_offset(offset), time, price, end_price=99.0)
        for offset, time, price in prices
    ]
    bars.append(make_bar("A", date_at_offset(0), "17:00", 50.0, mnemonic=None))
    assert [
        row[1:]
        for row in collect_sorted_rows(join_daily_prices(make_bars_df(spark, bars)))
    ] == [
        (date_at_offset(0), "09:00", 1, 1, 3, None),
        (date_at_offset(0), "09:00", 2, 1, 3, None),
        (date_at_offset(0), "10:00", 2.5, 1, 3, None),
        (date_at_offset(0), "10:00", 3, 1, 3, None),
        (date_at_offset(3), "09:00", 7, 7, 7, 3),
    ]


def test_reverting_to_previous_mnemonic_creates_new_version(spark):
    bars = [
        make_bar("A", date_at_offset(n), "09:00", 1.0, mnemonic="X", security_id=4)
        for n in (0, 1, 2, 5)
    ]
    bars.append(
        make_bar("A", date_at_offset(2), "17:00", 1.0, mnemonic="Y", security_id=4)
    )
    assert collect_sorted_rows(build_mnemonic_history(make_bars_df(spark, bars))) == [
        (4, 1, "X", date_at_offset(0), date_at_offset(2)),
        (4, 2, "Y", date_at_offset(2), date_at_offset(5)),
        (4, 3, "X", date_at_offset(5), None),
    ]


def test_latest_run_overwrites_entire_row_and_restatements_are_reported(
    spark, tmp_path
):
    run_timestamps = [datetime(2022, 5, day, 22) for day in (2, 3, 4)]
    measures = [(1.0, 2.0, 1.0, 2.0, 10, 5.0)] * 2 + [(1.0, 1.5, 1.0, 2.0, 10, None)]
    rows = [
        (run_ts, "A", date_at_offset(0), *values)
        for run_ts, values in zip(run_timestamps, measures)
    ]
    archive_df = make_df(spark, f"run_ts timestamp_ntz, {REPORT_SCHEMA}", rows)
    compacted_df = compact_archive(archive_df, str(tmp_path)).read()
    assert collect_sorted_rows(compacted_df) == [
        ("A", date_at_offset(0), *measures[2], run_timestamps[2], run_timestamps[0], 3)
    ]
    assert collect_sorted_rows(report_restatements(archive_df)) == [
        (
            "A",
            date_at_offset(0),
            run_timestamps[2],
            run_timestamps[1],
            2,
            2,
            1.5,
            10,
            10,
        )
    ]


def test_true_range_uses_previous_close(spark):
    result_df = trend.average_true_range(closes(spark, 10.0, 14.0, 12.0, 12.0), span=2)
    assert collect_sorted_rows(result_df) == [
        ("A", date_at_offset(2), (4 + 2) / 2),
        ("A", date_at_offset(3), (3 + 0) / 2),
    ]


def test_computes_intraday_metrics(spark):
    ticks = [
        ("09:00", 2.0, 10),
        ("09:00", 4.0, 30),
        ("09:29", 8.0, 0),
        ("09:30", 2.0, 40),
    ]
    bars_df = make_bars_df(
        spark,
        [make_bar("A", date_at_offset(0), *tick, number_of_trades=2) for tick in ticks],
    )
    assert collect_sorted_rows(intraday.daily_vwap_turnover(bars_df)) == [
        ("A", date_at_offset(0), "EUR", 80, 220, 2.75, 6)
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(intraday.running_intraday_totals(bars_df))
    ] == [
        ("09:00", 4, 2, 4, 40),
        ("09:29", 8, 2, 8, 40),
        ("09:30", 2, 2, 8, 80),
    ]
    assert collect_sorted_rows(intraday.intraday_volume_profile(bars_df)) == [
        ("A", "09:00", 40, 1, 0.5),
        ("A", "09:30", 40, 1, 0.5),
    ]
    expected_volatility = math.hypot(math.log(2), math.log(4))
    assert_same_rows(
        collect_sorted_rows(intraday.realized_volatility(bars_df)),
        [("A", date_at_offset(0), 2, expected_volatility)],
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_running_totals_count_duplicates_and_skip_incomplete_bars(
    spark, monkeypatch, is_crowded
):
    monkeypatch.setattr(intraday, "CROWDED_MINUTE_BARS", 0 if is_crowded else 1000)
    base_bar = make_bar("A", date_at_offset(0), "10:00", 4.0)
    bars = [
        base_bar,
        base_bar,
        make_bar("A", date_at_offset(0), "10:00", -1.0, -5, max_price=9.0),
    ]
    bars += [
        make_bar("A", date_at_offset(0), "9:00", 3.0),
        make_bar("A", date_at_offset(0), "", 2.0),
        make_bar("A", date_at_offset(1), "9:00", 7.0),
    ]
    bars += [
        base_bar | {column: None}
        for column in ("isin", "mnemonic", "trade_date", "trade_time")
    ]
    bars += [base_bar | {"start_price": math.nan}, base_bar | {"traded_volume": None}]
    assert collect_sorted_rows(
        intraday.running_intraday_totals(make_bars_df(spark, bars))
    ) == [
        ("A", date_at_offset(0), "", 2, 2, 2, 10),
        ("A", date_at_offset(0), "10:00", 4, -1, 9, 25),
        ("A", date_at_offset(0), "9:00", 3, -1, 9, 35),
        ("A", date_at_offset(1), "9:00", 7, 7, 7, 10),
    ]
    assert intraday.running_intraday_totals(make_bars_df(spark, [])).isEmpty()


def test_sector_rollup_and_chained_index_keep_unknown_instruments_separate(spark):
    instruments = [("A", "mining", "share"), ("B", "mining", "bond")]
    master_df = make_df(
        spark, "isin string, sector string, security_type string", instruments
    )
    prices = {"A": (100.0, 104.0, 208.0), "B": (50.0, 50.0), "C": (7.0,)}
    bars = [
        make_bar(isin, date_at_offset(n), "12:00", p, 1)
        for isin in prices
        for n, p in enumerate(prices[isin])
    ]
    bars_df = make_bars_df(spark, bars)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            sectors.sector_turnover_rollup(bars_df, master_df)
        )
    ] == [
        (0, "all", "all", 3, 6, 519),
        (1, "mining", "all", 2, 5, 512),
        (1, "unknown", "all", 1, 1, 7),
        (2, "mining", "bond", 1, 2, 100),
        (2, "mining", "share", 1, 3, 412),
        (2, "unknown", "unknown", 1, 1, 7),
    ]
    assert_same_rows(
        collect_sorted_rows(sectors.sector_index_levels(bars_df, master_df)),
        [
            ("mining", date_at_offset(1), 2, 0.02, 102.0),
            ("mining", date_at_offset(2), 1, 0.1, 112.2),
        ],
    )


def test_forward_fills_close_on_trading_days_only(spark):
    calendar_rows = [(date_at_offset(offset), offset != 2) for offset in range(6)]
    calendar_df = make_df(
        spark, "calendar_date date, is_trading_day boolean", calendar_rows
    )
    result_df = calendar_filled_closes(closes(spark, 5.0, None, None, 6.0), calendar_df)
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (date_at_offset(0), 5, date_at_offset(0), 10, False),
        (date_at_offset(1), 5, date_at_offset(0), 0, True),
        (date_at_offset(3), 6, date_at_offset(3), 10, False),
    ]


def test_new_high_must_exceed_all_previous_closes(spark):
    result_df = market.market_breadth(closes(spark, 5.0, 3.0, 4.0, 6.0))
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (0, 0, 0, 1, 0, 0, 0),
        (0, 1, 0, 0, 0, 1, -1),
        (1, 0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 1, 0, 1),
    ]


def test_audits_count_dropped_implausible_and_duplicate_bars(spark):
    valid = make_bar("XX0000000001", date_at_offset(0), "09:00", 1.0)
    corrected = valid | {"traded_volume": 4, "arrived_at": datetime(2022, 5, 9)}
    invalid = make_bar("x", date_at_offset(0), "9:05", 0.0, -1, min_price=0.5)
    bars_df = make_bars_df(
        spark, [valid, valid, corrected, invalid, valid | {"end_price": math.nan}]
    )
    assert collect_sorted_rows(bar_quality_profile(bars_df)) == [
        (date_at_offset(0), 5, 1, 10, 1, 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(repeated_bar_audit(bars_df)) == [
        ("XX0000000001", date_at_offset(0), 2, 1, 24, 4)
    ]


def test_feed_reconciliation_uses_one_percent_tolerance(spark):
    file_bars_df = (
        closes(spark, 101.0, 101.5, None, 3.0)
        .select(*BAR_COLUMNS)
        .toDF(*BAR_FIELDS.names)
    )
    result_df = feed_reconciliation(closes(spark, 100.0, 100.0, 100.0), file_bars_df)
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        "agree",
        "differ",
        "main_only",
        "files_only",
    ]


def test_peer_analytics_handle_correlated_anticorrelated_and_constant_prices(spark):
    price_pairs = {
        "A": (16.0, 17.0),
        "B": (32.0, 34.0),
        "C": (17.0, 16.0),
        "D": (5.0, 5.0),
    }
    bars = [
        make_bar(isin, date_at_offset(n), "12:00", price_pairs[isin][n % 2])
        for isin in price_pairs
        for n in range(21)
    ]
    bars_df = make_bars_df(spark, bars)
    peer_group_df = make_df(
        spark, "isin string, peer_group_id bigint", [(isin, 9) for isin in price_pairs]
    )
    assert_same_rows(
        collect_sorted_rows(peer_correlations(bars_df, peer_group_df)),
        [("A", "B", 9, 20, 1.0), ("A", "C", 9, 20, -1.0), ("B", "C", 9, 20, -1.0)],
    )
    assert_same_rows(
        collect_sorted_rows(
            closest_peers(bars_df, peer_group_df, count=1, block_rows=1)
        ),
        [
            ("A", 1, "B", 9, 20, 1.0),
            ("B", 1, "A", 9, 20, 1.0),
            ("C", 1, "A", 9, 20, -1.0),
        ],
    )
    expected_clusters = [("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("D", "D", 1)]
    assert (
        collect_sorted_rows(comovement_clusters(bars_df, peer_group_df))
        == expected_clusters
    )
    expected_betas = [("A", 4.0), ("B", 4.0), ("C", -4.0), ("D", 0.0)]
    assert_same_rows(
        collect_sorted_rows(market.market_beta(bars_df).select("isin", "beta")),
        expected_betas,
    )


def test_momentum_portfolios_rank_by_split_adjusted_return_and_hold_next_week(spark):
    weekly_prices = {
        "A": (10.0, 6.0, 9.0, 4.5),
        "B": (10.0, 11.0, None, 20.0),
        "C": (10.0, 9.0, 4.5, 9.0),
    }
    bars = [
        make_bar(isin, date_at_offset(7 * n), "12:00", p)
        for isin in weekly_prices
        for n, p in enumerate(weekly_prices[isin])
        if p
    ]
    splits_df = make_df(
        spark, ACTION_SCHEMA, [(1, "A", date_at_offset(7), "split", 2.0, None)] * 2
    )
    result_df = momentum_backtest(
        make_bars_df(spark, bars), splits_df, portfolios=2, formation_weeks=1
    )
    assert collect_sorted_rows(result_df) == [
        (date_at_offset(14), 1, 1, -0.5, 50),
        (date_at_offset(14), 2, 2, 0.25, 125),
        (date_at_offset(21), 1, 1, 1, 100),
        (date_at_offset(21), 2, 1, -0.5, 62.5),
    ]
