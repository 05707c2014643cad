"""Exactly-once append jobs for incoming bars: CSV ingestion, deduplication and routing.

Output is partitioned by batch ID, so a replayed batch overwrites only its own earlier output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.dates import parse_day_prefix
from barmill.operators.bars import clean_bars, is_complete, is_late
from barmill.schema import BAR_COLUMNS, BAR_FIELDS, BAR_SCHEMA, FEED_SCHEMA
from barmill.sources import storage
from barmill.sources.deliveries import read_bars
from barmill.sources.file_lines import STANDARD_CSV, CsvOptions
from barmill.sources.listing import LISTING_SCHEMA, FileSet, ListedFiles, list_files
from barmill.sources.partitioned_table import PartitionedTable
from barmill.streaming.runner import Schedule


def ingested_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of complete ingested bars and their source file keys, partitioned by day."""
    schema = f"object_key string, {BAR_FIELDS.toDDL()}, batch_id bigint"
    return PartitionedTable(
        spark, location, schema, ("Date", "batch_id"), ("ISIN", "Time")
    )


def start_file_ingest(
    source: str,
    table: PartitionedTable,
    schedule: Schedule,
    options: CsvOptions = STANDARD_CSV,
) -> StreamingQuery:
    """Poll a source directory and append complete bars from new files with date-prefixed keys.

    Spark's file source skips some file names and tracks all seen files in memory, so a rate stream
    is used only to trigger batches. Each batch lists the daily directories on the executors and
    records unprocessed files in a manifest table under the checkpoint before reading them.
    """
    spark = table.spark
    deliveries = FileSet.of_all_days(table.spark, source)
    manifest_path = storage.join(schedule.checkpoint, "taken_files")
    manifest = PartitionedTable(
        spark, manifest_path, f"{LISTING_SCHEMA}, batch_id bigint", ("batch_id",)
    )

    def write_batch(_: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id)
        if manifest.read([batch_id]).isEmpty():
            dated_files = list_files(deliveries).filter(
                parse_day_prefix("object_key").isNotNull()
            )
            new_files = dated_files.join(manifest.read(), "object_key", "left_anti")
            manifest.replace(new_files.withColumn("batch_id", batch_id_col))
        files = ListedFiles(source, manifest.read([batch_id]))
        if not files.listing.isEmpty():
            table.replace(
                read_bars(files, BAR_FIELDS, options).withColumn(
                    "batch_id", batch_id_col
                )
            )

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return schedule.start(trigger_stream, table, write_batch)


def unique_bar_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of deduplicated complete bars, partitioned by day."""
    schema = f"{BAR_SCHEMA}, batch_id bigint"
    sort_cols = ("isin", "trade_time")
    return PartitionedTable(
        spark, location, schema, ("trade_date", "batch_id"), sort_cols
    )


def start_deduplication(
    bars: DataFrame, table: PartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Append complete bars, dropping exact duplicates but keeping corrections.

    Duplicates may arrive at any time, so a state store would have to hold every bar ever seen.
    Instead, each batch is compared with the stored bars for only the dates it contains.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(table.partitions_of(batch_df)).filter(
            f"batch_id < {batch_id}"
        )
        distinct_df = batch_df.distinct()
        # With a small batch on the right, Spark can broadcast it and avoid shuffling stored bars.
        duplicates_df = existing_df.join(distinct_df, list(BAR_COLUMNS), "left_semi")
        new_df = distinct_df.join(duplicates_df, list(BAR_COLUMNS), "left_anti")
        table.replace(new_df.withColumn("batch_id", lit(batch_id)))

    return schedule.start(clean_bars(bars), table, write_batch)


def route_tables(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of full feed records, partitioned by route: on_time, late or rejected."""
    return PartitionedTable(
        spark,
        location,
        f"{FEED_SCHEMA}, route string, batch_id bigint",
        ("route", "batch_id"),
    )


def start_routing(
    bars: DataFrame, table: PartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Route each bar: rejected if incomplete, late if received after its day, otherwise on_time."""
    route = (
        when(~is_complete(bars), "rejected")
        .when(is_late(), "late")
        .otherwise("on_time")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df.withColumn("batch_id", lit(batch_id)), gather=False)

    return schedule.start(bars.withColumn("route", route), table, write_batch)


def count_bars_by_route(table: PartitionedTable) -> DataFrame:
    """Return the bar count and total volume per arrival date and route."""
    return (
        table.read()
        .groupBy(expr("CAST(arrived_at AS date) AS arrival_date"), "route")
        .agg(
            expr("count(*) AS bar_count"),
            expr("coalesce(sum(traded_volume), 0) AS volume"),
        )
    )
