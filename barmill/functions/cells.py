"""Column expressions for splitting CSV lines into cells and parsing them into typed values.

Spark's CSV reader applies one schema to all files by position. Headers vary between deliveries,
so lines are split into arrays here and cells are selected using each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    contains,
    expr,
    forall,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from barmill.errors import SettingsError
from barmill.functions.dates import parse_day

# Strings treated as null, matching the defaults of pandas' CSV reader.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_NULL_MARKER_VARIANTS_SQL = ", ".join(
    f"""'{marker}', '"{marker}"', '"{marker}'""" for marker in NULL_MARKERS
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMERIC_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def split_cells(line: Column | str, separator: str = ",") -> Column:
    """Split a line into an array of cells, preserving quotes.

    A quoted cell may contain the separator. An unclosed quote extends to the end of the line.
    """
    escaped_sep = separator if separator.isalnum() else f"\\{separator}"
    cell_pattern = f'{escaped_sep}((?:"[^"]*+"?+)*+[^{escaped_sep}]*+)'
    quote_aware_split = regexp_extract_all(
        concat(lit(separator), line), lit(cell_pattern)
    )
    return when(contains(line, lit('"')), quote_aware_split).otherwise(
        split(line, escaped_sep)
    )


def strip_carriage_return(line: str) -> Column:
    """Remove the trailing carriage return left by a Windows (CRLF) line ending."""
    return expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def strip_byte_order_mark(text: str) -> Column:
    """Remove the byte order mark (BOM) from the start of a file's text, if present."""
    return expr(
        f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"
    )


def _unquote_expr(cell: str) -> str:
    # Match a quoted cell as adjacent quoted segments; each boundary between two is an escaped quote.
    segment_pattern = r'\G"([^"]*+)(?:("(?="))|"?)'
    return f"""IF(startswith({cell}, '"'), regexp_replace({cell}, r'{segment_pattern}', '$1$2'), {cell})"""


def unquote(cell: str) -> Column:
    """Strip a cell's outer quotes and unescape doubled quotes."""
    return expr(_unquote_expr(cell))


def unquote_all(cells: str) -> Column:
    """Unquote every cell in an array."""
    return expr(f"transform({cells}, cell -> {_unquote_expr('cell')})")


def extract_cell_texts(cells: str, positions: str) -> Column:
    """Return the unquoted cells at the given zero-based positions, or null where out of range."""
    return expr(f"transform({positions}, i -> {_unquote_expr(f'get({cells}, i)')})")


def is_missing(text: str) -> Column:
    """Check whether a cell is null or matches a null marker."""
    return expr(f"{text} IS NULL OR {text} IN ({NULL_MARKERS_SQL})")


def all_missing(cells: Column | str, width: Column | str) -> Column:
    """Check whether the first ``width`` raw (still quoted) cells are all null markers."""
    null_variants = expr(f"array({_NULL_MARKER_VARIANTS_SQL})")
    return forall(
        F.slice(cells, 1, width), lambda cell: array_contains(null_variants, cell)
    )


def is_numeric(text: str) -> Column:
    """Check whether a string is a decimal number with optional sign, fraction and exponent."""
    return expr(rf"{text} RLIKE r'^{NUMERIC_PATTERN}\z'")


def is_integer(text: str) -> Column:
    """Check whether a string consists of digits with an optional sign and fits in 64 bits."""
    return expr(
        rf"{text} RLIKE r'^{INTEGER_PATTERN}\z' AND try_cast({text} AS bigint) IS NOT NULL"
    )


def inferred_type(
    record_count: Column,
    non_null_count: Column,
    integer_count: Column,
    numeric_count: Column,
) -> Column:
    """Infer a column's type from its cell counts.

    As in pandas, an integer column is ``bigint`` only if it has no missing values. Other numeric
    columns are ``double``, and everything else is ``string``.
    """
    bigint_case = when(integer_count == record_count, "bigint")
    return bigint_case.when(numeric_count == non_null_count, "double").otherwise(
        "string"
    )


def parse_integer(text: str) -> Column:
    """Parse an integral value such as 640, 640.0 or 6.4e2 as ``bigint``; otherwise return null."""
    # A bigint has at most 19 significant digits, which a decimal represents exactly.
    bounded_precision_pattern = (
        "[+-]?[0.]*+(?:[0-9][.]?){1,19}+[0.]*(?:[eE][+-]?0*[0-9]{1,4})?"
    )
    decimal_string_expr = f"string(try_cast({text} AS decimal(38, 19)))"
    return expr(rf"""try_cast(CASE
            WHEN {text} RLIKE r'^{INTEGER_PATTERN}(?:[.]0*)?\z' THEN substring_index({text}, '.', 1)
            WHEN {text} RLIKE r'^(?![^eE]*[1-9]){NUMERIC_PATTERN}\z' THEN '0'
            WHEN {text} RLIKE r'^{bounded_precision_pattern}\z' THEN regexp_extract({decimal_string_expr}, '^(-?[1-9].*)[.]0+$')
        END AS bigint)""")


def parse_cell(text: str, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is missing or malformed."""
    match data_type:
        case StringType():
            return expr(f"IF({text} IN ({NULL_MARKERS_SQL}), NULL, {text})")
        case DoubleType():
            return when(is_numeric(text), expr(f"try_cast({text} AS double)"))
        case LongType():
            return parse_integer(text)
        case DateType():
            return parse_day(text)
    raise SettingsError(f"Cells cannot be read as {data_type.simpleString()}")
