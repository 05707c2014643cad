"""Read CSV files with unknown schemas into long format, with one typed row per cell."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode, when

from barmill.functions import cells
from barmill.functions.columns import create_empty_dataframe
from barmill.operators.joins import join_lookup
from barmill.sources.file_lines import CsvOptions, read_blocks
from barmill.sources.listing import Files, FileSet
from barmill.sources.records import split_header

_BLOCK_COLUMN_KEY = ("object_key", "block_no", "position")
_CELL_SCHEMA = """
    object_key string, block_no bigint, record_index int, position int, column_name string,
    text string
"""


def scan_unknown_layouts(
    spark: SparkSession, folders: Mapping[str, CsvOptions]
) -> DataFrame:
    """Read each folder with its CSV options, taking column names from each file's header and
    inferring types from its values.

    Returns one row per ``object_key``, ``record_no`` and ``column_no`` (both 1-based). The value is
    stored in ``bigint_value``, ``double_value`` or ``string_value`` according to the column's
    ``inferred_type`` in that file; all three are null if it is missing. Files with no values yield
    no rows. Object keys must be unique across folders. Files are read twice, first to infer types.
    """
    scans = [
        _read_raw_cells(FileSet.of_folder(spark, path), opts)
        for path, opts in folders.items()
    ]
    cells_df = reduce(
        DataFrame.union, scans, create_empty_dataframe(spark, _CELL_SCHEMA)
    )
    value_exprs = [
        f"IF(inferred_type = '{dtype}', try_cast(text AS {dtype}), NULL) AS {dtype}_value"
        for dtype in ("bigint", "double", "string")
    ]
    return join_lookup(
        cells_df, _infer_column_types(cells_df), _BLOCK_COLUMN_KEY, "records"
    ).selectExpr(
        "object_key",
        "records_before + record_index + 1 AS record_no",
        "position + 1 AS column_no",
        "column_name",
        "inferred_type",
        *value_exprs,
    )


def _read_raw_cells(files: Files, options: CsvOptions) -> DataFrame:
    """Explode each record into one row per header column, with null ``text`` for missing values."""
    blocks = split_header(
        read_blocks(files, options, blank_files=False), options.separator
    )
    return (
        blocks.select("*", posexplode("records").alias("record_index", "line"))
        .withColumn("cells", cells.split_cells("line", options.separator))
        .select("*", posexplode("header").alias("position", "column_name"))
        .withColumn("text", cells.unquote("get(cells, position)"))
        .withColumn("text", when(~cells.is_missing("text"), col("text")))
        .select(
            "object_key", "block_no", "record_index", "position", "column_name", "text"
        )
    )


def _infer_column_types(cells_df: DataFrame) -> DataFrame:
    """Return the file-level inferred type and the record offset for each block and column."""
    window = Window.partitionBy("object_key", "position")

    def sum_per_file(count_col: str) -> Column:
        return F.sum(count_col).over(window)

    return (
        cells_df.groupBy(*_BLOCK_COLUMN_KEY)
        .agg(
            count("*").alias("records"),
            count("text").alias("filled"),
            count_if(cells.is_integer("text")).alias("integers"),
            count_if(cells.is_numeric("text")).alias("numerals"),
        )
        .select(
            *_BLOCK_COLUMN_KEY,
            "records",
            (F.sum("records").over(window.orderBy("block_no")) - col("records")).alias(
                "records_before"
            ),
            cells.inferred_type(
                *map(sum_per_file, ("records", "filled", "integers", "numerals"))
            ).alias("inferred_type"),
        )
    )
