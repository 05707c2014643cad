"""Parse CSV lines into typed records, mapping columns to a schema using each file's header.

The steps are the same for every source of lines: ``locate_fields`` runs once per file, and
``parse_records`` once per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    expr,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from barmill.functions import cells
from barmill.functions.columns import prevent_filter_pushdown, quoted


def split_header(files: DataFrame, separator: str = ",") -> DataFrame:
    """Split each file's ``header_line`` into a ``header`` array of column names."""
    files = files.withColumn("header", cells.split_cells("header_line", separator))
    return files.withColumn("header", cells.unquote_all("header"))


def locate_fields(
    files: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Add each file's header ``width`` and the ``positions`` of the schema fields in the header.

    Duplicate column names resolve to the first occurrence. Missing columns get position -1.
    """
    names = lit(schema.names).cast("array<string>")
    positions = transform(
        names, lambda name: array_position("header", name).cast("int") - 1
    )
    return (
        split_header(files, separator)
        .withColumns({"positions": positions, "width": size("header")})
        .drop("header")
    )


def parse_records(
    lines: DataFrame,
    schema: StructType,
    separator: str = ",",
    *extra_cols: Column | str,
) -> DataFrame:
    """Parse each ``line`` into one typed column per schema field, keeping its ``object_key``.

    Missing and malformed cells become null. ``extra_cols`` are additional columns to return, such
    as ``is_blank()`` or ``malformed_fields(schema)``.
    """
    # Extracting the cells in a loop keeps the generated code small enough for the JVM to compile,
    # regardless of the number of schema fields.
    df = lines.withColumn("cells", cells.split_cells("line", separator)).withColumn(
        "texts", cells.extract_cell_texts("cells", "positions")
    )
    values = [
        cells.parse_cell(f"texts[{i}]", field.dataType).alias(f"value_{i}")
        for i, field in enumerate(schema)
    ]
    cols = [expr(f"value_{i} AS {quoted(name)}") for i, name in enumerate(schema.names)]
    return prevent_filter_pushdown(
        df.select("*", *values).select("object_key", *cols, *extra_cols)
    )


def is_blank() -> Column:
    """Flag records whose cells are all missing, including columns outside the schema.

    Pass the result to ``parse_records`` as an extra column.
    """
    return cells.all_missing("cells", "width").alias("is_blank")


def malformed_fields(schema: StructType) -> Column:
    """Return the comma-separated names of fields that fail to parse as their declared type.

    Pass the result to ``parse_records`` as an extra column.
    """
    malformed_names = [
        when(
            expr(f"value_{i} IS NULL AND texts[{i}] NOT IN ({cells.NULL_MARKERS_SQL})"),
            name,
        )
        for i, name in enumerate(schema.names)
    ]
    return concat_ws(",", *malformed_names).alias("malformed_fields")
