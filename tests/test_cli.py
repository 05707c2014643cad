import pyarrow.parquet as pq

from barmill import cli
from tests.builders import (
    make_bar,
    make_bars_df,
    make_delivery_csv,
    record,
    write_files,
)
from tests.test_settings import EXAMPLE_CONFIG_PATH

DAYS = ("2022-05-05", "2022-05-06")


def test_plans_and_runs_job_from_config_file(spark, tmp_path, capsys):
    files = {
        "2022-05-06/bars.csv": make_delivery_csv(
            record("A", "2022-05-06", "09:00", 1.0)
        )
    }
    write_files(tmp_path / "deliveries", files)
    config_path = tmp_path / "job.toml"
    config_path.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace('"data/', f'"{tmp_path}/')
    )

    for command in ("plan", "run", "backfill", "plan"):
        assert cli.main([command, str(config_path), "--as-of", "2022-05-09"]) == 0
    (output_path,) = (tmp_path / "reports/report1").iterdir()
    assert capsys.readouterr().out.splitlines() == [
        "2022-04-20 through 2022-05-09",
        f"2022-04-20 through 2022-05-09: {output_path}",
        "up to date",
    ]


def test_ingests_deliveries_in_batch_and_streaming_modes(spark, tmp_path):
    files = {
        f"{date}.csv": make_delivery_csv(record("A", date, "09:00", 1.0))
        for date in DAYS
    }
    source_dir = write_files(tmp_path / "source", files)
    batch_dir, quarantine_dir, stream_dir, checkpoint_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    assert (
        cli.main(["ingest", source_dir, batch_dir, quarantine_dir, "--days", DAYS[0]])
        == 0
    )
    assert cli.main(["stream", "ingest", source_dir, stream_dir, checkpoint_dir]) == 0
    assert (pq.read_table(batch_dir).num_rows, pq.read_table(stream_dir).num_rows) == (
        1,
        2,
    )


def test_sector_activity_stream_requires_instruments_and_processes_bars(
    spark, tmp_path, awkward_dir
):
    landing_dir, output_dir, checkpoint_dir = (str(tmp_path / name) for name in "abc")
    make_bars_df(spark, [make_bar("A", DAYS[0], "09:00", 1.0)]).write.parquet(
        landing_dir
    )
    command = ["stream", "sector-activity", landing_dir, output_dir, checkpoint_dir]
    assert cli.main(command) == 2
    assert (
        cli.main([*command, "--instruments", f"{awkward_dir}/instruments.parquet"]) == 0
    )
    assert pq.read_table(output_dir).num_rows == 4


def test_lists_queries_and_writes_query_output(spark, tmp_path, awkward_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "\ndaily_report: The daily report" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "daily_report", awkward_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows > 0


def test_invalid_input_logs_error_and_returns_exit_code_2(tmp_path, caplog):
    write_files(tmp_path, {"incomplete.toml": "[source]", "broken.json": "{"})
    assert cli.main(["run", str(tmp_path / "incomplete.toml")]) == 2
    assert cli.main(["run", str(tmp_path / "broken.json")]) == 2
    assert cli.main(["run", str(tmp_path / "absent.toml")]) == 2
    assert cli.main(["query", "no_such_query", str(tmp_path)]) == 2
    assert len(caplog.messages) == 4
