"""Read CSV deliveries with varying headers, separators and encodings into one typed DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import StringType, StructField, StructType

from barmill.functions import cells
from barmill.functions.columns import create_empty_dataframe, quoted
from barmill.operators.bars import filter_complete_bars
from barmill.schema import BAR_FIELDS, DELIVERY_FIELDS, IMPORT_FIELDS
from barmill.sources.file_lines import (
    STANDARD_CSV,
    CsvOptions,
    read_headers,
    read_lines,
)
from barmill.sources.listing import Files, FileSet
from barmill.sources.records import parse_records


def read_bars(
    files: Files, schema: StructType = BAR_FIELDS, options: CsvOptions = STANDARD_CSV
) -> DataFrame:
    """Read records with no missing or malformed schema fields, along with their object keys."""
    lines = read_lines(files, schema, options)
    return filter_complete_bars(
        parse_records(lines, schema, options.separator), schema.names
    )


def read_records(
    files: Files, schema: StructType, options: CsvOptions, *extra_cols: Column | str
) -> DataFrame:
    """Read all records, including invalid ones. See ``parse_records`` for the output columns."""
    return parse_records(
        read_lines(files, schema, options), schema, options.separator, *extra_cols
    )


def scan_deliveries(
    files: Files,
    schema: StructType = DELIVERY_FIELDS,
    options: CsvOptions = STANDARD_CSV,
) -> DataFrame:
    """Read all files into one typed DataFrame, with null for missing and malformed cells.

    Files that contain no values are skipped. Blank records in other files are kept.
    """
    lines = read_lines(files, schema, options, blank_files=False)
    return parse_records(lines, schema, options.separator)


def scan_imports(
    spark: SparkSession,
    folders: Mapping[str, CsvOptions],
    schema: StructType = IMPORT_FIELDS,
) -> DataFrame:
    """Scan each folder with its own separator and encoding, and union the typed results."""
    folder_dfs = [
        scan_deliveries(FileSet.of_folder(spark, folder), schema, options)
        for folder, options in folders.items()
    ]
    empty_df = create_empty_dataframe(spark, f"object_key string, {schema.toDDL()}")
    return reduce(DataFrame.union, folder_dfs, empty_df)


def infer_schema(files: Files, options: CsvOptions = STANDARD_CSV) -> StructType:
    """Infer a schema covering every header column, using all values to determine each type.

    Inference means reading the files twice, so prefer an explicit schema for recurring feeds.
    """
    header_df = (
        read_headers(files, options)
        .selectExpr("object_key", "posexplode(header) AS (position, name)")
        .groupBy("name")
        .agg(expr("min(struct(object_key, position)) AS first_seen"))
    )
    names = [
        row.name for row in sorted(header_df.collect(), key=lambda row: row.first_seen)
    ]
    if not names:
        return StructType()
    string_schema = StructType([StructField(name, StringType()) for name in names])
    records = scan_deliveries(files, string_schema, options)
    types = records.agg(
        *(_infer_narrowest_type(quoted(name)) for name in names)
    ).first()
    return StructType.fromDDL(
        ", ".join(f"{quoted(n)} {dtype}" for n, dtype in zip(names, types))
    )


def _infer_narrowest_type(col: str) -> Column:
    n_integer = count_if(cells.is_integer(col))
    n_numeric = count_if(cells.is_numeric(col))
    return cells.inferred_type(count("*"), count(col), n_integer, n_numeric)
