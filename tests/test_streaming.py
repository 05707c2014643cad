"""Tests for streaming jobs, covering restarts between batches and replay after a simulated failure."""

import os
from collections import Counter
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barmill.errors import SettingsError
from barmill.plans.report_revision import read_current_report, revisable_table
from barmill.schema import FEED_SCHEMA
from barmill.streaming import activity, alerts, intake, live_prices
from barmill.streaming.runner import Schedule, read_bar_stream
from tests.builders import (
    EDGE_CASE_FILE_NAMES,
    make_arrow_table,
    make_bar,
    make_bars_df,
    day,
    make_delivery_csv,
    make_df,
    record,
    write_files,
)
from tests.comparison import collect_sorted_rows

MONDAY = "2022-05-02"
TUESDAY = "2022-05-03"
WEDNESDAY = "2022-05-04"


class FailBeforeCommitSchedule(Schedule):
    """Fails the query after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, stream_df, table, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("cut off")

        return super().start(stream_df, table, write_and_fail)


class StreamHarness:
    """Writes bars to a landing directory and runs a streaming job until all input is processed."""

    def __init__(self, spark, base_dir, table_factory, start):
        self.table = table_factory(spark, str(base_dir / "table"))
        self._landing = write_files(base_dir / "landing", {})
        self._progress = str(base_dir / "progress")
        self._start = start
        self._numbers = count()

    def deliver(self, *bars, cut_off=False):
        file_path = f"{self._landing}/{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(FEED_SCHEMA, bars), file_path)
        if cut_off:
            with pytest.raises(StreamingQueryException, match="cut off"):
                self._run(FailBeforeCommitSchedule(self._progress))
        self._run(Schedule(self._progress))
        return self.table

    def _run(self, schedule):
        bars_df = read_bar_stream(self.table.spark, self._landing)
        self._start(bars_df, self.table, schedule).awaitTermination()


def at(time_str):
    return datetime.fromisoformat(f"{MONDAY} {time_str}")


def test_ingests_each_file_once_regardless_of_modification_time(spark, tmp_path):
    csv_text = make_delivery_csv(record("A", MONDAY, "09:00", 1.0), "incomplete")
    source = write_files(
        tmp_path / "source",
        {f"{MONDAY}/a [1].csv": csv_text, "staging/a.csv": csv_text},
    )
    table = intake.ingested_table(spark, str(tmp_path / "table"))
    checkpoint_dir = str(tmp_path / "progress")
    intake.start_file_ingest(source, table, Schedule(checkpoint_dir)).awaitTermination()

    write_files(
        tmp_path / "source", {f"{TUESDAY}_resent": csv_text, f"{TUESDAY}/empty.csv": ""}
    )
    os.utime(f"{source}/{TUESDAY}_resent", (86400, 86400))
    with pytest.raises(StreamingQueryException, match="cut off"):
        intake.start_file_ingest(
            source, table, FailBeforeCommitSchedule(checkpoint_dir)
        ).awaitTermination()
    intake.start_file_ingest(source, table, Schedule(checkpoint_dir)).awaitTermination()
    assert [row[0] for row in collect_sorted_rows(table.read())] == [
        f"{MONDAY}/a [1].csv",
        f"{TUESDAY}_resent",
    ]


def test_ingests_edge_case_file_names_and_files_added_during_downtime(spark, tmp_path):
    file_keys = sorted(f"{MONDAY}/{name}" for name in EDGE_CASE_FILE_NAMES)
    csv_text = make_delivery_csv(record("A", MONDAY, "09:00", 1.0))
    source = write_files(tmp_path / "source", dict.fromkeys(file_keys[:3], csv_text))
    table = intake.ingested_table(spark, str(tmp_path / "table"))
    checkpoint_dir = str(tmp_path / "progress")
    with pytest.raises(StreamingQueryException, match="cut off"):
        intake.start_file_ingest(
            source, table, FailBeforeCommitSchedule(checkpoint_dir)
        ).awaitTermination()
    write_files(tmp_path / "source", dict.fromkeys(file_keys[3:], csv_text))
    for _ in range(2):
        intake.start_file_ingest(
            source, table, Schedule(checkpoint_dir)
        ).awaitTermination()
        assert [row[0] for row in collect_sorted_rows(table.read())] == file_keys


def test_rejects_new_checkpoint_for_populated_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, intake.route_tables, intake.start_routing)
    tables = harness.deliver(make_bar("A", MONDAY, "09:00", 1.0))
    bars_df = read_bar_stream(spark, str(tmp_path / "landing"))
    with pytest.raises(SettingsError, match="holds batches"):
        intake.start_routing(
            bars_df, tables, Schedule(str(tmp_path / "other progress"))
        )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {})
    table = live_prices.board_table(spark, str(tmp_path / "table"))
    schedule = Schedule(str(tmp_path / "progress"), interval="200 milliseconds")
    query = live_prices.start_price_board(
        read_bar_stream(spark, landing_dir), table, schedule
    )
    try:
        for time, price in (("09:00", 1.0), ("09:01", 2.0)):
            bars_df = make_bars_df(spark, [make_bar("A", MONDAY, time, price)])
            bars_df.write.parquet(landing_dir, mode="append")
            query.processAllAvailable()
            assert live_prices.read_board(table).first().last_price == price
    finally:
        query.stop()


def test_drops_duplicates_and_keeps_corrections(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, intake.unique_bar_table, intake.start_deduplication
    )
    original = make_bar("A", MONDAY, "09:00", 1.0)
    harness.deliver(original, original)
    duplicate = original | {"arrived_at": datetime(2030, 1, 1)}
    corrected = original | {"traded_volume": 11}
    table = harness.deliver(duplicate, corrected, cut_off=True)
    assert collect_sorted_rows(table.read().select("traded_volume", "batch_id")) == [
        (10, 0),
        (11, 1),
    ]


def test_routes_each_bar_to_exactly_one_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, intake.route_tables, intake.start_routing)
    on_time_bar = make_bar("A", MONDAY, "09:00", 1.0)
    late_bar = on_time_bar | {"arrived_at": datetime(2022, 5, 3)}
    harness.deliver(on_time_bar, late_bar)
    tables = harness.deliver(
        on_time_bar, late_bar | {"traded_volume": None}, cut_off=True
    )
    assert collect_sorted_rows(intake.count_bars_by_route(tables)) == [
        (day(MONDAY), "on_time", 2, 20),
        (day(TUESDAY), "late", 1, 10),
        (day(TUESDAY), "rejected", 1, 0),
    ]


def test_late_bar_revises_its_day_and_next_day_price_change(spark, tmp_path):
    def collect_volumes_and_changes(table):
        return [row[-2:] for row in collect_sorted_rows(read_current_report(table))]

    harness = StreamHarness(
        spark, tmp_path, revisable_table, live_prices.start_daily_report
    )
    harness.deliver(make_bar("A", MONDAY, "09:00", 10.0))
    table = harness.deliver(make_bar("A", WEDNESDAY, "09:00", 30.0))
    assert collect_volumes_and_changes(table) == [(10, None), (10, 200.0)]
    harness.deliver(
        make_bar("A", MONDAY, "17:00", 16.0),
        make_bar("A", TUESDAY, "09:00", 20.0),
        cut_off=True,
    )
    assert collect_volumes_and_changes(table) == [(20, None), (10, 25.0), (10, 50.0)]


def test_late_bar_updates_existing_candle_row(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, live_prices.candle_table, live_prices.start_candles
    )
    harness.deliver(
        make_bar("A", MONDAY, "09:29", 2.0), make_bar("A", MONDAY, "09:30", 3.0)
    )
    table = harness.deliver(make_bar("A", MONDAY, "09:00", 5.0), cut_off=True)
    assert collect_sorted_rows(live_prices.read_candles(table)) == [
        ("A", at("09:00"), 5.0, 2.0, 2.0, 5.0, 20, 2),
        ("A", at("09:30"), 3.0, 3.0, 3.0, 3.0, 10, 1),
    ]


def test_out_of_order_bar_updates_board_volume_but_not_last_price(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, live_prices.board_table, live_prices.start_price_board
    )
    harness.deliver(
        make_bar("A", TUESDAY, "12:00", 2.0), make_bar("B", MONDAY, "12:00", 7.0)
    )
    table = harness.deliver(
        make_bar("A", MONDAY, "17:00", 9.0),
        make_bar("A", TUESDAY, "09:00", 8.0),
        make_bar("B", TUESDAY, "09:00", 6.0, 1),
        cut_off=True,
    )
    assert collect_sorted_rows(live_prices.read_board(table)) == [
        ("A", day(TUESDAY), "12:00", 2.0, 20),
        ("B", day(TUESDAY), "09:00", 6.0, 1),
    ]


def test_late_bars_retract_and_reissue_alert(spark, tmp_path):
    def collect_active_alerts(table):
        return [row[2:] for row in collect_sorted_rows(alerts.read_alerts(table))]

    harness = StreamHarness(
        spark, tmp_path, alerts.alert_table, alerts.start_price_alerts
    )
    prices = {"10:00": 100.0, "10:30": 101.0, "10:45": 100.5, "11:00": 103.0}
    table = harness.deliver(
        *(make_bar("A", MONDAY, time, price) for time, price in prices.items())
    )
    assert collect_active_alerts(table) == [(100.0, "11:00", 103.0, "up")]
    assert (
        collect_active_alerts(
            harness.deliver(make_bar("A", MONDAY, "09:30", 100.1), cut_off=True)
        )
        == []
    )
    assert collect_active_alerts(
        harness.deliver(make_bar("A", MONDAY, "09:00", 98.0))
    ) == [(98.0, "10:30", 101.0, "up")]


def test_alerts_ignore_invalid_and_duplicate_bars(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, alerts.alert_table, alerts.start_price_alerts
    )
    early_bar = make_bar("A", MONDAY, "08:00", 50.0)
    invalid_bars = [
        early_bar | {column: None}
        for column in ("isin", "mnemonic", "trade_date", "trade_time")
    ]
    invalid_bars += [
        early_bar | {"start_price": price} for price in (None, float("nan"), 0.0, -1.0)
    ]
    invalid_bars += [early_bar | {"trade_time": time} for time in ("", "8:00", "24:00")]
    assert harness.deliver().read().isEmpty()
    assert harness.deliver(*invalid_bars).read().isEmpty()

    valid_bars = [
        make_bar("A", MONDAY, "09:00", 100.0),
        make_bar("A", MONDAY, "10:00", 96.0),
    ]
    for _ in range(2):
        table = harness.deliver(*invalid_bars, *valid_bars, *valid_bars)
        assert collect_sorted_rows(alerts.read_alerts(table)) == [
            ("A", day(MONDAY), 100, "10:00", 96, "down")
        ]


def test_day_split_across_files_yields_one_alert_revisable_within_same_minute(
    spark, tmp_path
):
    def collect_active_alerts(table):
        return [row[2:] for row in collect_sorted_rows(alerts.read_alerts(table))]

    harness = StreamHarness(
        spark, tmp_path, alerts.alert_table, alerts.start_price_alerts
    )
    for price in (99.0, 102.0, 104.0, 106.0):
        bars = [
            make_bar("A", MONDAY, "10:00", price),
            make_bar("A", MONDAY, "11:00", 90.0),
        ]
        pq.write_table(
            make_arrow_table(FEED_SCHEMA, bars),
            tmp_path / "landing" / f"{price}.parquet",
        )
    table = harness.deliver(make_bar("A", MONDAY, "09:30", 100.0), cut_off=True)
    assert collect_active_alerts(table) == [(100.0, "10:00", 104.0, "up")]
    assert collect_active_alerts(
        harness.deliver(make_bar("A", MONDAY, "09:30", 98.0))
    ) == [(98.0, "10:00", 102.0, "up")]


def test_late_bar_merges_two_sessions_into_one_row(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, activity.spell_table, activity.start_trading_spells
    )
    table = harness.deliver(
        *(make_bar("A", MONDAY, time, 1.0) for time in ("09:00", "10:00", "10:31"))
    )
    assert table.read().count() == 3
    harness.deliver(make_bar("A", MONDAY, "09:30", 1.0), cut_off=True)
    assert table.read().count() == 2
    assert collect_sorted_rows(activity.read_activity_sessions(table)) == [
        ("A", at("09:00"), at("10:00"), 3, 30),
        ("A", at("10:31"), at("10:31"), 1, 10),
    ]


def test_sector_activity_counts_each_bar_in_four_sliding_windows(spark, tmp_path):
    instruments_df = make_df(
        spark, "isin string, sector string", [("A", "mining"), ("B", None)]
    )

    def start_query(bars_df, table, schedule):
        return activity.start_sector_activity(bars_df, instruments_df, table, schedule)

    harness = StreamHarness(
        spark, tmp_path, activity.sector_activity_table, start_query
    )
    harness.deliver(
        make_bar("A", MONDAY, "09:14", 1.0), make_bar("B", MONDAY, "09:00", 1.0)
    )
    new_bars = [
        make_bar("A", MONDAY, "09:45", 1.0),
        make_bar("C", MONDAY, "09:00", 1.0),
    ]
    table = harness.deliver(*new_bars, cut_off=True)
    rows = collect_sorted_rows(activity.read_sector_activity(table))
    assert [row[2] for row in rows if row[0] == "mining"] == [1, 1, 1, 2, 1, 1, 1]
    assert rows[0] == ("mining", at("08:15"), 1, 10)
    assert Counter(row[2:] for row in rows if row[0] == "unknown") == {(2, 20): 4}
