"""Parse deliveries archived as a table of raw lines, so audits need not open the source files.

The archive has one row per line: ``object_key``, a 1-based ``line_no``, ``line_text`` and the
file's arrival time ``last_modified``. Archived lines follow the same parsing rules as files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StructType

from barmill.functions import cells
from barmill.functions.dates import parse_day_prefix, parse_day_sql
from barmill.operators.bars import filter_complete_bars
from barmill.operators.joins import join_lookup
from barmill.schema import BAR_FIELDS, DELIVERY_FIELDS
from barmill.sources.records import locate_fields, parse_records


def normalize_lines(archive: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``line`` without its trailing carriage return (null if empty), plus ``extra_cols``."""
    is_empty = f"line = '' OR (line_no <= 1 AND line = '{cells.BYTE_ORDER_MARK}')"
    return archive.select(
        "object_key",
        "line_no",
        *extra_cols,
        cells.strip_carriage_return("line_text").alias("line"),
    ).withColumn("line", F.expr(f"IF({is_empty}, NULL, line)"))


def get_archived_files(archive: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, header line number and non-empty line count."""
    stripped = when(
        F.expr("header_no = first_no"), cells.strip_byte_order_mark("header_line")
    )
    return (
        normalize_lines(archive)
        .withColumn("filled_no", F.expr("IF(line IS NULL, NULL, line_no)"))
        .groupBy("object_key")
        .agg(
            F.expr("min_by(line, filled_no) AS header_line"),
            F.expr("min(filled_no) AS header_no"),
            F.expr("min(line_no) AS first_no"),
            F.expr("count(line) AS line_count"),
        )
        .withColumn("header_line", coalesce(stripped, "header_line"))
        .drop("first_no")
    )


def get_record_lines(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Return non-empty data lines joined to their file's row from ``get_archived_files``."""
    lines = join_lookup(normalize_lines(archive), files, ["object_key"], "line_count")
    return lines.filter("line IS NOT NULL AND line_no > header_no")


def parse_archived_records(
    archive: DataFrame, schema: StructType = BAR_FIELDS, *extra_cols: Column | str
) -> DataFrame:
    """Parse the archive into typed records. See ``parse_records`` for the output columns."""
    layouts = locate_fields(get_archived_files(archive), schema).drop("header_line")
    return parse_records(get_record_lines(archive, layouts), schema, ",", *extra_cols)


def parse_archived_bars(archive: DataFrame) -> DataFrame:
    """Return complete bars from all files whose object key starts with a date."""
    return filter_complete_bars(
        parse_archived_records(
            archive.filter(parse_day_prefix("object_key").isNotNull())
        ),
        BAR_FIELDS.names,
    )


def get_file_arrival_times(archive: DataFrame) -> DataFrame:
    """Return each file's arrival time, the latest ``last_modified`` among its lines."""
    return archive.groupBy("object_key").agg(
        F.max("last_modified").alias("last_modified")
    )


# Equivalent parsing in DuckDB SQL, used by the reference queries in tests.


def _cast_sql(expr: str, type_name: str) -> str:
    is_numeric = f"regexp_full_match({expr}, '{cells.NUMERIC_PATTERN}')"
    as_decimal = f"TRY_CAST({expr} AS DECIMAL(38, 18))"
    is_integer = (
        f"{is_numeric} AND {as_decimal} % 1 = 0 AND TRY_CAST({expr} AS DOUBLE) % 1 = 0"
    )
    return {
        "string": expr,
        "date": parse_day_sql(expr),
        "double": f"CASE WHEN {is_numeric} THEN TRY_CAST({expr} AS DOUBLE) END",
        "long": f"CASE WHEN {is_integer} THEN TRY_CAST({as_decimal} AS BIGINT) END",
    }[type_name]


def _field_text_sql(name: str) -> str:
    return f"cell_values[list_position(header, '{name}')]"


ARCHIVED_CELLS_SQL = r"""
    SELECT object_key, line, row_number() OVER (PARTITION BY object_key ORDER BY line_no) AS place,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda cell: CASE
                WHEN starts_with(cell, '"') THEN regexp_replace(cell[2:], '"("?)', '\1', 'g')
                ELSE cell END
        ) AS cell_texts
    FROM (
        SELECT object_key, line_no, regexp_replace(
            CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                ELSE line_text END,
            '\r$', '') AS line
        FROM source_lines
    )
    WHERE line <> ''
"""

_TYPED_FIELDS_SQL = {
    field.name: _cast_sql(_field_text_sql(field.name), field.dataType.typeName())
    for field in DELIVERY_FIELDS
}
_FIELD_LIST_SQL = ", ".join(
    f'{value} AS "{name}"' for name, value in _TYPED_FIELDS_SQL.items()
)
_IS_MALFORMED_SQL = " OR ".join(
    f"({_field_text_sql(name)} IS NOT NULL AND {_TYPED_FIELDS_SQL[name]} IS NULL)"
    for name in BAR_FIELDS.names
)

ARCHIVED_RECORDS_SQL = f"""
    SELECT object_key, {parse_day_sql("left(object_key, 10)")} AS file_day, header, cell_values,
        list_count(cell_values) = 0 AS is_blank, {_IS_MALFORMED_SQL} AS is_malformed,
        {_FIELD_LIST_SQL}
    FROM (
        WITH lines AS MATERIALIZED ({ARCHIVED_CELLS_SQL})
        SELECT object_key, head.cell_texts AS header, list_transform(
            body.cell_texts[:len(head.cell_texts)],
            lambda cell: CASE WHEN cell NOT IN ({cells.NULL_MARKERS_SQL}) THEN cell END
        ) AS cell_values
        FROM lines body JOIN lines head USING (object_key)
        WHERE head.place = 1 AND body.place > 1
    )
"""

ARCHIVED_BARS_SQL = f"""
    SELECT * FROM (
        SELECT object_key, file_day, "ISIN", "Mnemonic", "Date", "Time", "StartPrice", "EndPrice",
            "MinPrice", "MaxPrice", "TradedVolume"
        FROM ({ARCHIVED_RECORDS_SQL})
    )
    WHERE COLUMNS(*) IS NOT NULL
"""
