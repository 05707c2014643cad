"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from barmill.analytics.intraday import running_intraday_totals
from barmill.catalog import get_builtin_queries
from barmill.errors import SettingsError
from barmill.sources.deliveries import read_bars
from barmill.sources.listing import FileSet
from barmill.sources.tables import read_table
from barmill.streaming.alerts import start_price_alerts
from barmill.workspace import new_scratch_path, get_shared_dir
from tests.builders import make_bar, make_bars_df, make_delivery_csv, write_files
from tests.comparison import collect_sorted_rows

QUERIES = get_builtin_queries()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "daily_report",
        "weekly_monthly_report",
        "intraday_candles",
        "hourly_price_snapshots",
        "exponential_average_macd",
        "relative_strength_index",
        "max_drawdown",
        "price_streaks",
        "realized_volatility",
    ],
)
def test_bars_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, awkward_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        2,
    )
    assert plan.index("partial_") < plan.index(") Exchange")
    assert "IsNotNull(mnemonic)" in plan
    assert not re.search("security_desc|SinglePartition|Python|Cartesian", plan)


def test_alert_batch_reduction_and_merge_each_shuffle_once(spark, awkward_dir, capsys):
    def capture_plans(prices, table, combine, keys, thin=None):
        return [
            get_query_plan(step(prices), capsys) for step in (thin or combine, combine)
        ]

    bars = read_table(spark, awkward_dir, "bars")
    batch_plan, merge_plan = start_price_alerts(
        bars, None, SimpleNamespace(fold=capture_plans)
    )
    for plan in (batch_plan, merge_plan):
        assert [
            count_plan_nodes(plan, name) for name in ("Scan", "Exchange", "Sort")
        ] == [1, 1, 1]
    assert re.search(
        r"hashpartitioning\(isin#\d+, trade_date#\d+, slice_no", batch_plan
    )


def test_running_totals_shuffle_once_unless_skewed(spark, capsys):
    uniform_bars = [
        make_bar(f"A{n}", "2022-05-02", f"09:0{m}", 1.0)
        for n in range(200)
        for m in range(4)
    ]
    plan = get_query_plan(
        running_intraday_totals(make_bars_df(spark, uniform_bars)), capsys
    )
    assert [
        count_plan_nodes(plan, name) for name in ("Exchange", "Sort", "HashAggregate")
    ] == [1, 1, 0]

    skewed_bars = [
        make_bar("B", "2022-05-02", f"09:0{n % 4}", float(n)) for n in range(200)
    ]
    totals_df = running_intraday_totals(make_bars_df(spark, uniform_bars + skewed_bars))
    plan = get_query_plan(totals_df, capsys)
    assert plan.index("partial_") < plan.index(") Exchange") < plan.index(") Union")
    assert [row[-1] for row in collect_sorted_rows(totals_df)] == [
        10,
        20,
        30,
        40,
    ] * 200 + [500, 1000, 1500, 2000]


def test_top_movers_are_limited_within_each_task(spark, awkward_dir, capsys):
    plan = get_query_plan(QUERIES["top_movers"](spark, awkward_dir), capsys)
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_deliveries_are_scanned_and_parsed_once_without_shuffle(
    spark, tmp_path, capsys
):
    files = FileSet.of_folder(
        spark, write_files(tmp_path, {"a.csv": make_delivery_csv()})
    )
    plan = get_query_plan(read_bars(files), capsys)
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "MapInArrow"),
        plan.count("split(line#"),
    ) == (1, 1, 1)
    assert not re.search(r"\) Exchange", plan[plan.index(") MapInArrow") :])
    assert "EvalPython" not in plan


def test_scratch_paths_are_under_configured_shared_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_busiest_instrument_sketches_are_merged_in_groups_first(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(
        QUERIES["approx_busiest_instruments"](spark, awkward_dir), capsys
    )
    assert plan.index("hashpartitioning(merge_group") < plan.index(
        "partial_approx_top_k_combine"
    )
