"""Tests for the output and idempotency of jobs that incrementally update stored tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barmill.operators.bars import is_late
from barmill.operators.report import FULL_REPORT_SQL, daily_report
from barmill.plans import carried_closes, report_revision
from barmill.plans.corrected_bars import _get_latest_versions, merge_bars
from barmill.plans.ingest import (
    count_ingested_records,
    ingest_deliveries,
    loaded_table,
    quarantine_table,
)
from barmill.plans.instrument_master import master_table, merge_master, store_master
from barmill.plans.report_table import merge_report, report_table
from barmill.sources.listing import FileSet
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.tables import read_table
from barmill.streaming.live_prices import board_table
from barmill.workspace import materialize
from tests.builders import (
    make_bar,
    make_bars_df,
    day,
    make_delivery_csv,
    make_df,
    record,
    snapshot_files,
    write_files,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

MONDAY, TUESDAY = "2022-05-02", "2022-05-03"


def test_retry_completes_partial_batch_without_double_counting(spark, tmp_path):
    def sum_units(df):
        return df.groupBy("bucket").agg(F.sum("units").alias("units"))

    def make_batch(*rows):
        return make_df(spark, "bucket int, units bigint", rows)

    schema = "bucket int, units bigint, batch_id bigint"
    table = PartitionedTable(spark, str(tmp_path / "odd [name]"), schema, ("bucket",))
    table.fold(make_batch((1, 1), (2, 2)), 0, sum_units)
    table.fold(make_batch((1, 10)), 1, sum_units)
    for _ in range(2):
        table.fold(make_batch((1, 10), (2, 20), (3, 30)), 1, sum_units)
        assert collect_sorted_rows(table.read()) == [(1, 11, 1), (2, 22, 1), (3, 30, 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "bucket int, units bigint", ("bucket",)
    )
    table.replace(make_df(spark, table.schema, [(1, 1), (2, 0)]))
    failing_expr = expr("IF(units = 0, raise_error('made to fail'), 5L)")
    with pytest.raises(Exception, match="made to fail"):
        table.replace(table.read().withColumn("units", failing_expr), gather=False)
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 0)]


def test_ingest_loads_or_quarantines_records_idempotently(spark, tmp_path):
    files = {
        f"{MONDAY}/a.csv": make_delivery_csv(
            record("A", MONDAY, "09:00", 1.0, 5),
            "NA,MAIN",
            f'"B",,{MONDAY},09:00,1,1,1,x,9k',
        ),
        f"{TUESDAY}/misfiled.csv": make_delivery_csv(
            record("A", MONDAY, "17:00", 2.0, 7)
        ),
        "2022-05-32/no_day.csv": make_delivery_csv(record("A", MONDAY, "17:00", 2.0)),
    }
    source = write_files(tmp_path / "source", files)
    loaded = loaded_table(spark, str(tmp_path / "bars"))
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    monday_files = FileSet.of_days(spark, source, [day(MONDAY)])
    for file_set in (FileSet.of_all_days(spark, source), monday_files):
        ingest_deliveries(file_set, loaded, quarantine)
        assert collect_sorted_rows(count_ingested_records(loaded, quarantine)) == [
            (f"{MONDAY}/a.csv", 1, 1, 1, 5),
            (f"{TUESDAY}/misfiled.csv", 1, 0, 0, 7),
        ]
    assert loaded.partitions() == [MONDAY]
    assert collect_sorted_rows(
        quarantine.read().select("reason", "malformed_fields", "raw_cells")
    ) == [
        ("incomplete", "", ["NA", "MAIN"]),
        (
            "malformed",
            "MaxPrice,TradedVolume",
            f"B,,{MONDAY},09:00,1,1,1,x,9k".split(","),
        ),
    ]


def test_merge_report_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    old_bars = [
        make_bar("A", MONDAY, "09:00", 1.0),
        make_bar("A", TUESDAY, "09:00", 2.0),
    ]
    old_bars.append(make_bar("B", TUESDAY, "09:00", 3.0))
    new_bars = [
        make_bar("A", TUESDAY, "09:00", 4.0),
        make_bar("C", TUESDAY, "09:00", 5.0),
    ]
    table = report_table(spark, str(tmp_path))
    merge_report(table, daily_report(make_bars_df(spark, old_bars)))
    monday_snapshot = snapshot_files(tmp_path / f"trade_date={MONDAY}")

    merge_report(table, daily_report(make_bars_df(spark, new_bars)))
    merged_rows = collect_sorted_rows(table.read())
    assert [(row[0], row[3], row[-2], row[-1]) for row in merged_rows[1:]] == [
        ("A", 4.0, None, "updated"),
        ("B", 3.0, None, "kept"),
        ("C", 5.0, None, "inserted"),
    ]
    merge_report(table, daily_report(make_bars_df(spark, new_bars)))
    assert [row[:-1] for row in collect_sorted_rows(table.read())] == [
        row[:-1] for row in merged_rows
    ]
    assert (
        monday_snapshot
        and snapshot_files(tmp_path / f"trade_date={MONDAY}") == monday_snapshot
    )


def test_revised_report_matches_full_recompute(spark, tmp_path, awkward_dir):
    bars_df = read_table(spark, awkward_dir, "bars")
    table = report_revision.revisable_table(spark, str(tmp_path))
    report_revision.store_report(table, bars_df.filter(~is_late()))
    assert not report_revision.revise_report(
        table, bars_df.filter(is_late()), 0
    ).isEmpty()
    assert_matches_sql(
        report_revision.read_current_report(table), awkward_dir, FULL_REPORT_SQL
    )

    snapshot_before = snapshot_files(tmp_path)
    assert report_revision.revise_report(table, bars_df.filter(is_late()), 0).isEmpty()
    assert snapshot_files(tmp_path) == snapshot_before


def test_retry_completes_partially_written_revision(spark, tmp_path):
    table = report_revision.revisable_table(spark, str(tmp_path))
    on_time_bars = [
        make_bar("A", MONDAY, "09:00", 10.0),
        make_bar("A", TUESDAY, "09:00", 30.0),
    ]
    report_revision.store_report(table, make_bars_df(spark, on_time_bars))
    old_tuesday_df = materialize(table.read([TUESDAY]))

    late_df = make_bars_df(spark, [make_bar("A", MONDAY, "17:00", 20.0)])
    report_revision.revise_report(table, late_df, 0)
    table.replace(old_tuesday_df)
    report_revision.revise_report(table, late_df, 0)
    report_df = report_revision.read_current_report(table)
    assert [row[-2:] for row in collect_sorted_rows(report_df)] == [
        (20, None),
        (10, 50.0),
    ]


def test_monthly_load_is_idempotent_and_carries_close_across_gaps(spark, tmp_path):
    bars_df = make_bars_df(
        spark,
        [
            make_bar("A", "2022-01-31", "09:00", 0.004),
            make_bar("B", "2022-02-01", "09:00", 7.0),
            make_bar("A", "2022-04-01", "09:00", 0.005),
        ],
    )
    report = carried_closes.carried_report_table(spark, str(tmp_path / "report"))
    closes = carried_closes.last_close_table(spark, str(tmp_path / "closes"))
    carried_closes.load_month(bars_df, day("2022-01-01"), report, closes)
    for _ in range(2):
        carried_closes.load_months(bars_df, report, closes)
        assert [(row[0], *row[-2:]) for row in collect_sorted_rows(report.read())] == [
            ("A", None, None),
            ("A", 25.0, day("2022-01-31")),
            ("B", None, None),
        ]


def test_merge_bars_keeps_latest_version_regardless_of_batch_order(spark, tmp_path):
    original = make_bar("A", MONDAY, "09:00", 1.0)
    corrected = original | {"start_price": 2.0, "arrived_at": datetime(2022, 5, 4)}
    incomplete = original | {"start_price": None, "arrived_at": datetime(2022, 5, 9)}
    table = _get_latest_versions(spark, str(tmp_path))
    merge_bars(table, make_bars_df(spark, [corrected]), 0)
    for _ in range(2):
        merge_bars(table, make_bars_df(spark, [original, original, incomplete]), 1)
    assert collect_sorted_rows(table.read().select("start_price", "version_count")) == [
        (2.0, 3)
    ]


def test_merge_master_preserves_other_columns_and_ignores_older_bars(spark, tmp_path):
    schema = """
        isin string, mnemonic string, security_desc string, security_type string, sector string,
        peer_group_id bigint
    """
    table = master_table(spark, str(tmp_path))
    store_master(
        table, make_df(spark, schema, [("A", "OLD", "Alpha", "share", "mining", 4)])
    )
    merge_master(
        table,
        make_bars_df(spark, [make_bar("A", TUESDAY, "09:00", 1.0, mnemonic="NEW")]),
    )
    merge_master(
        table,
        make_bars_df(spark, [make_bar("A", MONDAY, "09:00", 1.0, mnemonic="OLD")]),
    )
    assert collect_sorted_rows(table.read().drop("bucket")) == [
        ("A", "NEW", "Alpha", "share", "mining", 4, day(TUESDAY), "kept")
    ]


def test_fold_reaggregates_only_keys_in_batch(spark, tmp_path):
    aggregated_isins = []

    def sum_units(df):
        aggregated_isins.extend(row.isin for row in df.collect())
        return df.groupBy("isin", "bucket").agg(F.sum("units").alias("units"))

    schema = "isin string, bucket int, units bigint"
    table = PartitionedTable(
        spark, str(tmp_path), f"{schema}, batch_id bigint", ("bucket",)
    )
    table.fold(
        make_df(spark, schema, [("A", 1, 1), ("B", 1, 2)]), 0, sum_units, ["isin"]
    )
    aggregated_isins.clear()
    table.fold(make_df(spark, schema, [("A", 1, 10)]), 1, sum_units, ["isin"])
    assert set(aggregated_isins) == {"A"}
    assert collect_sorted_rows(table.read()) == [("A", 1, 11, 1), ("B", 1, 2, 1)]


@pytest.mark.parametrize("table_at", [board_table, master_table])
def test_bucket_count_is_configurable_per_table(spark, tmp_path, table_at):
    table = table_at(spark, str(tmp_path), buckets=3)
    assert collect_sorted_rows(
        spark.range(99).select(table.bucket_of("id")).distinct()
    ) == [(0,), (1,), (2,)]


def test_reloading_corrected_file_matches_fresh_load(spark, tmp_path):
    def load(name, *records):
        tuesday_files = {
            f"{TUESDAY}/b.csv": make_delivery_csv(
                record("B", "2022-05-20", "09:00", 1.0), "bad"
            )
        }
        source = write_files(
            tmp_path / "source",
            {f"{MONDAY}/a.csv": make_delivery_csv(*records), **tuesday_files},
        )
        tables = [
            loaded_table(spark, f"{tmp_path}/{name}/bars"),
            quarantine_table(spark, f"{tmp_path}/{name}/quarantine"),
        ]
        days = [day(MONDAY)] if tables[0].partitions() else [day(MONDAY), day(TUESDAY)]
        ingest_deliveries(FileSet.of_days(spark, source, days), *tables)
        return [collect_sorted_rows(table.read()) for table in tables]

    corrected = [
        record("A", MONDAY, "09:00", 1.0, 5),
        record("A", MONDAY, "09:01", 1.0, 7),
    ]
    load("reloaded", corrected[0].replace(MONDAY, "2022-05-20"), corrected[1] + "x")
    loaded_rows, quarantined_rows = load("reloaded", *corrected)
    assert [loaded_rows, quarantined_rows] == load("fresh", *corrected)
    assert (len(loaded_rows), len(quarantined_rows)) == (3, 1)


def test_reload_retains_dirty_records_and_handles_emptied_then_restored_file(
    spark, tmp_path
):
    def load(*records):
        source = write_files(
            tmp_path / "source", {f"{MONDAY}/a.csv": make_delivery_csv(*records)}
        )
        ingest_deliveries(FileSet.of_all_days(spark, source), loaded, quarantine)
        return [
            row[1:]
            for row in collect_sorted_rows(count_ingested_records(loaded, quarantine))
        ]

    loaded = loaded_table(spark, str(tmp_path / "odd [name]"))
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    valid = record("A", MONDAY, "09:00", 1.0, 5)
    # Synthetic test data: a duplicate, records missing an ISIN or a date, and a malformed volume.
    dirty_records = [
        valid,
        valid,
        valid.removeprefix("A"),
        valid.replace(MONDAY, ""),
        valid + "x",
    ]
    for _ in range(2):
        assert load(*dirty_records) == [(2, 2, 1, 10)]
    assert load() == []
    assert load(*dirty_records) == [(2, 2, 1, 10)]


def test_ingest_runs_no_spark_jobs_between_or_after_writes(
    spark, tmp_path, monkeypatch
):
    def get_job_ids():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(sc.statusTracker().getJobIdsForGroup())

    def spy_replace(table, df):
        jobs_before.append(get_job_ids())
        original_replace(table, df)
        jobs_after.append(get_job_ids())

    sc = spark.sparkContext
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(PartitionedTable, "replace", spy_replace)
    files = {
        f"{MONDAY}/a.csv": make_delivery_csv(
            record("A", MONDAY, "09:00", 1.0), "incomplete"
        )
    }
    source = write_files(tmp_path / "source", files)
    loaded = loaded_table(spark, str(tmp_path / "bars"))
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        jobs_before, jobs_after = [], []
        ingest_deliveries(FileSet.of_all_days(spark, source), loaded, quarantine)
        assert jobs_before[1] <= jobs_after[0] and get_job_ids() <= jobs_after[1]


@pytest.fixture
def long_report(spark, tmp_path):
    """Return a report table with 30 days of A and B priced at 10, and C on the first day only."""
    days = [day(MONDAY) + timedelta(offset) for offset in range(30)]
    bars = [
        make_bar(isin, trade_date, "09:00", 10.0)
        for isin in "AB"
        for trade_date in days
    ]
    table = report_revision.revisable_table(spark, str(tmp_path))
    report_revision.store_report(
        table, make_bars_df(spark, [*bars, make_bar("C", MONDAY, "09:00", 8.0)])
    )
    return table


def test_on_time_or_slightly_late_batch_skips_old_partitions(
    spark, tmp_path, long_report
):
    # Deliberately corrupt all old partitions so that reading any of them fails.
    for file in tmp_path.glob("trade_date=2022-05-[012]*/*.parquet"):
        file.write_bytes(b"unreadable")
    bars = [make_bar(isin, "2022-06-01", "09:00", 12.0) for isin in "ACD"]
    bars.append(make_bar("B", "2022-05-30", "17:00", 20.0))
    changed_df = report_revision.revise_report(
        long_report, make_bars_df(spark, bars), 0
    )
    assert [
        (row[0], row[1].day, *row[-2:]) for row in collect_sorted_rows(changed_df)
    ] == [
        ("A", 1, 20.0, "inserted"),
        ("B", 30, 100.0, "updated"),
        ("B", 31, -50.0, "updated"),
        ("C", 1, 50.0, "inserted"),
        ("D", 1, None, "inserted"),
    ]


def test_late_bar_recomputes_window_only_for_its_instrument(
    spark, long_report, monkeypatch
):
    windowed_isins = set()
    original_with_previous_close = report_revision.with_previous_close

    def spy_with_previous_close(daily_df):
        windowed_isins.update(row.isin for row in daily_df.collect())
        return original_with_previous_close(daily_df)

    monkeypatch.setattr(report_revision, "with_previous_close", spy_with_previous_close)
    late_df = make_bars_df(spark, [make_bar("A", TUESDAY, "17:00", 20.0)])
    changed_df = report_revision.revise_report(long_report, late_df, 0)
    assert [(row[1].day, row[-2]) for row in collect_sorted_rows(changed_df)] == [
        (3, 100.0),
        (4, -50.0),
    ]
    assert windowed_isins == {"A"}
