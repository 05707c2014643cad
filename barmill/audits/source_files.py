"""Data quality checks on the delivered source files, computed from the line archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    size,
    when,
)

from barmill.functions import cells
from barmill.functions.dates import parse_day_prefix, parse_day_sql
from barmill.operators.joins import join_lookup
from barmill.schema import BAR_FIELDS
from barmill.sources.line_archive import (
    ARCHIVED_BARS_SQL,
    ARCHIVED_CELLS_SQL,
    ARCHIVED_RECORDS_SQL,
    parse_archived_bars,
    get_archived_files,
    normalize_lines,
    get_record_lines,
)
from barmill.sources.records import is_blank, split_header
from barmill.sources.tables import read_table
from barmill.workspace import materialize


def blank_file_audit(archive: DataFrame) -> DataFrame:
    """Report, per file, whether a scan skips it as blank and how many bar fields are missing."""
    files, records = _parse_files_and_records(archive)
    blank_counts = records.groupBy("object_key").agg(
        count_if(is_blank()).alias("blank_records")
    )
    status_expr = """
        CASE WHEN line_count = 0 THEN 'empty' WHEN line_count = 1 THEN 'header_only'
            WHEN blank_records = line_count - 1 THEN 'all_missing' ELSE 'data' END
    """
    missing_fields = array_except(
        lit(BAR_FIELDS.names), expr("coalesce(header, array())")
    )
    return files.join(blank_counts, "object_key", "left").select(
        "object_key",
        expr(f"{status_expr} AS file_status"),
        expr("greatest(line_count - 1, 0) AS record_count"),
        expr("coalesce(blank_records, 0) AS blank_records"),
        size(missing_fields).alias("absent_fields"),
    )


def infer_column_types(archive: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from its values alone.

    Files with no values are excluded.
    """
    files, records = _parse_files_and_records(archive)
    cell_counts = (
        records.selectExpr(
            "object_key", "posexplode(slice(cells, 1, width)) AS (position, cell)"
        )
        .withColumn("text", cells.unquote("cell"))
        .groupBy("object_key", "position")
        .agg(
            count_if(~cells.is_missing("text")).alias("filled"),
            count_if(cells.is_integer("text")).alias("integers"),
            count_if(cells.is_numeric("text")).alias("numerals"),
        )
    )
    file_columns = files.selectExpr(
        "object_key",
        "line_count - 1 AS records",
        "posexplode(header) AS (position, column_name)",
    )
    count_cols = ["filled", "integers", "numerals"]
    return (
        file_columns.join(cell_counts, ["object_key", "position"], "left")
        .fillna(0, count_cols)
        .withColumn(
            "file_values", F.sum("filled").over(Window.partitionBy("object_key"))
        )
        .filter("file_values > 0")
        .select(
            "object_key",
            expr("position + 1 AS column_no"),
            "column_name",
            cells.inferred_type(*map(col, ("records", *count_cols))).alias(
                "inferred_type"
            ),
            expr("records - filled AS missing_cells"),
        )
    )


def misfiled_bar_audit(file_bars: DataFrame) -> DataFrame:
    """Count complete bars whose date differs from their file's date, since a run can miss them."""
    return (
        file_bars.groupBy("object_key", col("Date").alias("bar_date"))
        .agg(expr("count(*) AS records"), expr("sum(TradedVolume) AS volume"))
        .withColumn("file_day", parse_day_prefix("object_key"))
        .filter("file_day != bar_date")
        .groupBy("file_day", "bar_date")
        .agg(
            expr("datediff(file_day, bar_date) AS days_off"),
            expr("sum(records) AS record_count"),
            expr("count(*) AS file_count"),
            expr("sum(volume) AS volume"),
        )
    )


def resent_file_audit(archive: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's records under a new key, double-counting volume.

    Only keys with a date prefix are checked, since runs never read the others. Files are compared
    by a fingerprint of summed line hashes, which tasks can aggregate independently. It ignores
    line endings, empty lines, a byte order mark and line order. The earliest file is the original.
    """
    lines = normalize_lines(
        archive.filter(parse_day_prefix("object_key").isNotNull()), "last_modified"
    )
    first_line = when(expr("line_no = 1"), cells.strip_byte_order_mark("line"))
    hash_exprs = [
        f"sum(CAST(xxhash64({seed}, line) AS decimal(20))) FILTER (WHERE line IS NOT NULL)"
        for seed in (1, 2)
    ]
    files = materialize(
        lines.withColumn("line", coalesce(first_line, "line"))
        .groupBy("object_key")
        .agg(
            expr(f"struct({', '.join(hash_exprs)}) AS fingerprint"),
            expr("max(last_modified) AS landed"),
            expr("count(line) - 1 AS record_count"),
        )
        .filter("record_count > 0")
    )
    originals = files.groupBy("fingerprint").agg(
        expr("min(struct(landed, object_key)).object_key AS original_key"),
        expr("count(*) AS copies"),
    )
    return (
        join_lookup(files, originals.filter("copies > 1"), ["fingerprint"], "copies")
        .filter("object_key != original_key")
        .select("object_key", "original_key", "landed", "record_count")
    )


def header_layouts(archive: DataFrame) -> DataFrame:
    """Return each distinct header with its file count, record count and date range."""
    return (
        get_archived_files(archive)
        .filter("header_line IS NOT NULL")
        .withColumn("file_day", parse_day_prefix("object_key"))
        .groupBy("header_line")
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(line_count - 1) AS record_count"),
            expr("min(file_day) AS first_day"),
            expr("max(file_day) AS last_day"),
        )
    )


def _parse_files_and_records(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return files with their ``header``, and records with ``cells`` and the header ``width``."""
    files = materialize(split_header(get_archived_files(archive)))
    header_widths = files.selectExpr(
        "object_key", "header_no", "line_count", "size(header) AS width"
    )
    return files, get_record_lines(archive, header_widths).withColumn(
        "cells", cells.split_cells("line")
    )


def blank_file_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in the line archive is blank or contains data."""
    return blank_file_audit(read_table(spark, data_dir, "source_lines"))


def csv_schema_inference_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file in the line archive."""
    return infer_column_types(read_table(spark, data_dir, "source_lines"))


def misfiled_bar_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in the line archive whose date differs from their file's date."""
    return misfiled_bar_audit(
        parse_archived_bars(read_table(spark, data_dir, "source_lines"))
    )


def resent_file_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files in the line archive that were resent under a different key."""
    return resent_file_audit(read_table(spark, data_dir, "source_lines"))


def header_layouts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct header layouts in the line archive."""
    return header_layouts(read_table(spark, data_dir, "source_lines"))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

BLANK_FILE_AUDIT_SQL = f"""
    WITH headers AS (SELECT object_key, cell_texts FROM ({ARCHIVED_CELLS_SQL}) WHERE place = 1),
    counts AS (
        SELECT object_key, count(*) AS records, count(*) FILTER (is_blank) AS blanks
        FROM ({ARCHIVED_RECORDS_SQL})
        GROUP BY object_key
    )
    SELECT object_key,
        CASE WHEN cell_texts IS NULL THEN 'empty' WHEN records IS NULL THEN 'header_only'
            WHEN blanks = records THEN 'all_missing' ELSE 'data' END AS file_status,
        coalesce(records, 0) AS record_count, coalesce(blanks, 0) AS blank_records,
        (9 - coalesce(len(list_intersect(cell_texts, {BAR_FIELDS.names})), 0))::INT AS absent_fields
    FROM (SELECT DISTINCT object_key FROM source_lines)
    LEFT JOIN headers USING (object_key)
    LEFT JOIN counts USING (object_key)
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
    WITH records AS (
        SELECT object_key, header, cell_values FROM ({ARCHIVED_RECORDS_SQL})
        QUALIFY NOT bool_and(is_blank) OVER (PARTITION BY object_key)
    ), texts AS (
        SELECT object_key, unnest(generate_series(1, len(header)))::INT AS column_no,
            unnest(header) AS column_name, unnest(cell_values) AS cell
        FROM records
    )
    SELECT object_key, column_no, column_name,
        CASE
            WHEN count(*) = count(TRY_CAST(cell AS BIGINT))
                FILTER (regexp_full_match(cell, '{cells.INTEGER_PATTERN}')) THEN 'bigint'
            WHEN count(cell) = count(*)
                FILTER (regexp_full_match(cell, '{cells.NUMERIC_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) - count(cell) AS missing_cells
    FROM texts
    GROUP BY object_key, column_no, column_name
"""

MISFILED_BAR_AUDIT_SQL = f"""
    SELECT file_day, "Date" AS bar_date, (file_day - "Date")::INT AS days_off,
        count(*) AS record_count, count(DISTINCT object_key) AS file_count,
        sum("TradedVolume")::BIGINT AS volume
    FROM ({ARCHIVED_BARS_SQL})
    WHERE file_day <> "Date"
    GROUP BY file_day, "Date"
"""

RESENT_FILE_AUDIT_SQL = f"""
    SELECT object_key,
        first(object_key) OVER (PARTITION BY text ORDER BY landed, object_key) AS original_key,
        landed, record_count
    FROM (
        SELECT object_key, string_agg(line, chr(10) ORDER BY line) AS text,
            count(*) - 1 AS record_count
        FROM ({ARCHIVED_CELLS_SQL})
        GROUP BY object_key
    )
    JOIN (SELECT object_key, max(last_modified) AS landed FROM source_lines GROUP BY object_key)
        USING (object_key)
    WHERE record_count > 0 AND {parse_day_sql("left(object_key, 10)")} IS NOT NULL
    QUALIFY object_key <> original_key
"""

HEADER_LAYOUTS_SQL = f"""
    SELECT header_line, count(*) AS file_count, sum(records)::BIGINT AS record_count,
        min(file_day) AS first_day, max(file_day) AS last_day
    FROM (
        SELECT first(line ORDER BY place) AS header_line, count(*) - 1 AS records,
            {parse_day_sql("left(object_key, 10)")} AS file_day
        FROM ({ARCHIVED_CELLS_SQL})
        GROUP BY object_key
    )
    GROUP BY header_line
"""
