"""Read and write the ledger, a CSV log of processed dates.

A ledger is either a folder, to which each run adds one small file, or a single CSV file that each
run appends to. In both cases, an interrupted write leaves existing entries intact.
"""

import csv
import io
import uuid
from collections.abc import Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from barmill.errors import LedgerSchemaError
from barmill.sources import storage
from barmill.sources.records import split_header
from barmill.sources.sinks import read_output, write_csv

# Required header and timestamp format for every ledger file.
LEDGER_COLUMNS = ["source_date", "datetime_of_processing"]
LEDGER_SCHEMA = "source_date string, datetime_of_processing string"
STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Read all entries as strings, or return an empty DataFrame if the ledger does not exist.

    Raises ``LedgerSchemaError`` if a file's columns differ from ``LEDGER_COLUMNS`` in name, case
    or order.
    """
    if storage.is_file(spark, location):
        return read_ledger_file(spark, location).drop("entry_no")
    _validate_folder(spark, location)
    return read_output(spark, location, "csv", LEDGER_SCHEMA)


def read_ledger_file(spark: SparkSession, location: str) -> DataFrame:
    """Read a single-file ledger, adding each entry's 1-based position as ``entry_no``."""
    rows = _parse_file_entries(location, storage.read_bytes(spark, location))
    columns = [
        pa.array([row[i] or None for row in rows], pa.string()) for i in range(2)
    ]
    entry_numbers = pa.array(range(1, len(rows) + 1), pa.int64())
    return spark.createDataFrame(
        pa.table([entry_numbers, *columns], ["entry_no", *LEDGER_COLUMNS])
    )


def write_ledger(entries: DataFrame, location: str) -> None:
    """Write entries to a new ledger folder."""
    write_csv(entries.select(*LEDGER_COLUMNS), location)


def record_days(
    spark: SparkSession, location: str, days: Sequence[date], run_time: datetime
) -> bool:
    """Append one timestamped entry per day without deduplicating, creating the ledger if needed.

    Returns True if entries were written, or False if ``days`` is empty.
    """
    if not days:
        return False
    entries = [(day.isoformat(), run_time.strftime(STAMP_FORMAT)) for day in days]
    if storage.is_file(spark, location):
        _append_to_file(spark, location, entries)
    else:
        _validate_folder(spark, location)
        entries_df = spark.createDataFrame(
            pa.table(list(map(list, zip(*entries))), LEDGER_COLUMNS)
        )
        # Write one file per run so that its entries become visible atomically.
        write_csv(entries_df.coalesce(1), location, mode="append")
    return True


def _append_to_file(
    spark: SparkSession, location: str, entries: list[tuple[str, str]]
) -> None:
    """Write the existing bytes and new entries to a temp file, then rename it over the ledger."""
    existing = storage.read_bytes(spark, location)
    _parse_file_entries(location, existing)
    line_end = "\r\n" if existing.endswith(b"\r\n") else "\n"
    header = (
        []
        if existing.decode("utf-8-sig", "replace").strip("\r\n")
        else [LEDGER_COLUMNS]
    )
    new_lines = "".join(",".join(row) + line_end for row in (*header, *entries))
    leading_newline = "" if existing.endswith(b"\n") or header else line_end

    file_system, path = storage.for_tasks(spark, location)
    temp_path = f"{path}.{uuid.uuid4().hex}.part"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(existing + (leading_newline + new_lines).encode())
    file_system.move(temp_path, path)


def _parse_file_entries(location: str, content: bytes) -> list[list[str]]:
    text = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    header, *rows = [row for row in csv.reader(text) if row] or [LEDGER_COLUMNS]
    _validate_header(location, header)
    return [[*row, ""] for row in rows]


def _validate_folder(spark: SparkSession, location: str) -> None:
    """Validate the header of each file visible to Spark's readers, which skip marker files."""
    if not storage.exists(spark, location):
        return
    files = spark.read.text(storage.literal(location), wholetext=True)
    first_line = regexp_extract("value", r"\A\ufeff?[\r\n]*([^\r\n]*)", 1)
    headers = split_header(
        files.select(first_line.alias("header_line")).filter("header_line != ''")
    )
    if mismatch := headers.filter(col("header") != lit(LEDGER_COLUMNS)).first():
        _validate_header(location, mismatch.header)


def _validate_header(location: str, header: list[str]) -> None:
    if header != LEDGER_COLUMNS:
        raise LedgerSchemaError(
            f"The ledger at {location} has the columns {header}, not {LEDGER_COLUMNS}"
        )
