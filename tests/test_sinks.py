import csv
import math

import pytest

from barmill.errors import FormatError
from barmill.sources.sinks import read_output, write_csv, write_table
from tests.awkward_market import EDGE_CASE_TEXTS
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

SCHEMA = "col1 bigint, col2 bigint"


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_overwrites_existing_output(spark, tmp_path, file_format):
    location = str(tmp_path / "table [1]")
    assert write_table(make_df(spark, SCHEMA, [(9, 9)]), location, file_format)
    assert write_table(make_df(spark, SCHEMA, [(1, 3), (2, 4)]), location, file_format)
    assert collect_sorted_rows(read_output(spark, location, file_format, SCHEMA)) == [
        (1, 3),
        (2, 4),
    ]


@pytest.mark.parametrize("file_format", ["csv", ".csv"])
def test_empty_table_skips_write_regardless_of_format(spark, tmp_path, file_format):
    assert not write_table(
        make_df(spark, SCHEMA, []), str(tmp_path / "table"), file_format
    )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("file_format", ["CSV", "json"])
def test_rejects_unsupported_format_without_writing(spark, tmp_path, file_format):
    with pytest.raises(FormatError):
        write_table(
            make_df(spark, SCHEMA, [(1, 3)]), str(tmp_path / "table"), file_format
        )
    assert not any(tmp_path.iterdir())


def test_csv_round_trips_through_stdlib_reader(spark, tmp_path):
    prices = [0.1 + 0.2, 1.2e7, 5e-324, math.nan]
    rows = [
        (text, prices[index % 4], text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_csv(
        make_df(spark, "head string, price double, tail string", rows),
        str(tmp_path / "out"),
    )

    actual_rows = []
    for part_file in tmp_path.glob("out/*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            actual_rows += csv.DictReader(file)
    assert sorted(
        (row["head"], float(row["price"] or 0), row["tail"]) for row in actual_rows
    ) == sorted(
        (text, 0 if math.isnan(price) else price, text) for text, price, _ in rows
    )
