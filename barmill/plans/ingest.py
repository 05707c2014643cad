"""Ingest CSV deliveries into a typed bar table and quarantine invalid records.

Both tables include the source file's date in their partition key. Reloading a day's files replaces
only the rows previously loaded from them, even if some of those bars have other trade dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from barmill.functions import cells
from barmill.functions.dates import parse_day_prefix
from barmill.operators.bars import is_complete
from barmill.schema import BAR_FIELDS
from barmill.sources.deliveries import read_records
from barmill.sources.file_lines import STANDARD_CSV, CsvOptions
from barmill.sources.listing import FileSet
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.records import malformed_fields

QUARANTINE_SCHEMA = """
    object_key string, raw_cells array<string>, reason string, malformed_fields string,
    file_day date
"""


def loaded_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of complete bars, each with the object key of its source file."""
    schema = f"object_key string, {BAR_FIELDS.toDDL()}, file_day date"
    return PartitionedTable(
        spark, location, schema, ("Date", "file_day"), ("ISIN", "Time")
    )


def quarantine_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of raw rejected records; ``reason`` is malformed or incomplete."""
    return PartitionedTable(spark, location, QUARANTINE_SCHEMA, ("file_day",))


def ingest_deliveries(
    files: FileSet,
    loaded: PartitionedTable,
    quarantine: PartitionedTable,
    options: CsvOptions = STANDARD_CSV,
) -> None:
    """Validate each record in ``files`` and route it to the loaded or quarantine table.

    ``files`` must include all files for each day it covers. Files without a valid date prefix in
    their key are skipped, and days with no files keep their existing rows.
    """
    file_days_df = files.listing.select(
        parse_day_prefix("object_key").alias("file_day")
    ).dropna()
    file_days = quarantine.partitions_of(file_days_df)
    records = read_records(
        files, BAR_FIELDS, options, malformed_fields(BAR_FIELDS), "cells"
    )
    reason = when(expr("malformed_fields != ''"), "malformed").when(
        ~is_complete(records, BAR_FIELDS.names), "incomplete"
    )
    classified = (
        records.withColumns(
            {"file_day": parse_day_prefix("object_key"), "reason": reason}
        )
        .withColumn("cells", expr("IF(reason IS NULL, NULL, cells)"))
        .filter("file_day IS NOT NULL")
        .persist()
    )
    try:
        rejected = classified.filter("reason IS NOT NULL")
        for table, rows in (
            (loaded, classified.filter("reason IS NULL")),
            (quarantine, rejected.withColumn("raw_cells", cells.unquote_all("cells"))),
        ):
            existing_files = table.files_of("file_day", file_days)
            table.replace(rows)
            table.empty_others(existing_files, "file_day", file_days)
    finally:
        classified.unpersist()


def count_ingested_records(
    loaded: PartitionedTable, quarantine: PartitionedTable
) -> DataFrame:
    """Return record counts by outcome and the loaded volume per file, from the stored tables."""
    valid = loaded.read().select("object_key", "TradedVolume")
    rejected = quarantine.read().select("object_key", "reason")
    return (
        valid.unionByName(rejected, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(
            expr("count_if(reason IS NULL) AS loaded_records"),
            expr("count_if(reason = 'incomplete') AS incomplete_records"),
            expr("count_if(reason = 'malformed') AS malformed_records"),
            expr("coalesce(sum(TradedVolume), 0) AS loaded_volume"),
        )
    )
