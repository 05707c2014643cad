"""Slow, pure-Python reference parser for delivery files, used to validate the Spark reader."""

import csv
import re
from datetime import date
from fractions import Fraction

from pyspark.sql.types import StructType

from barmill.functions.cells import NULL_MARKERS

COLUMN_TYPES = ("bigint", "double", "string")


def scan(
    object_key: str, text: str, schema: StructType, separator: str = ","
) -> list[tuple]:
    """Parse one file into typed records, returning an empty list if every cell is null."""
    header, rows = _parse_table(text, separator)
    row_dicts = [
        dict(reversed(list(zip(header, row + [""] * len(header))))) for row in rows
    ]
    return [
        (
            object_key,
            *(
                _value(cells.get(field.name, ""), field.dataType.typeName())
                for field in schema
            ),
        )
        for cells in row_dicts
    ]


def parse_typed_cells(object_key: str, text: str, separator: str) -> list[tuple]:
    """Return each cell of one file, cast to the narrowest type that fits its entire column."""
    header, rows = _parse_table(text, separator)
    typed_cells = []
    for column_index, name in enumerate(header):
        raw_values = [(row + [""] * len(header))[column_index] for row in rows]
        integers = [
            _value(raw, "long") if re.fullmatch("[+-]?[0-9]+", raw) else None
            for raw in raw_values
        ]
        doubles, strings = (
            [_value(raw, type_name) for raw in raw_values]
            for type_name in ("double", "string")
        )
        is_numeric = doubles.count(None) == strings.count(None)
        inferred_type = (
            "bigint" if None not in integers else "double" if is_numeric else "string"
        )
        for row_number, values in enumerate(zip(integers, doubles, strings), start=1):
            typed_values = [
                v if inferred_type == t else None for t, v in zip(COLUMN_TYPES, values)
            ]
            typed_cells.append(
                (
                    object_key,
                    row_number,
                    column_index + 1,
                    name,
                    inferred_type,
                    *typed_values,
                )
            )
    return typed_cells


def _parse_table(text: str, separator: str) -> tuple[list[str], list[list[str]]]:
    lines = [
        line.removesuffix("\r") for line in text.removeprefix("\N{BOM}").split("\n")
    ]
    header, *rows = [_split_line(line, separator) for line in lines if line] or [[]]
    is_blank = all(cell in NULL_MARKERS for row in rows for cell in row[: len(header)])
    return header, [] if is_blank else rows


def _split_line(line: str, separator: str) -> list[str]:
    # Mask bare carriage returns, which the csv module would treat as record terminators.
    (cells,) = csv.reader([line.replace("\r", "\x01")], delimiter=separator)
    return [cell.replace("\x01", "\r") for cell in cells]


def _value(text: str, type_name: str) -> object:
    if text in NULL_MARKERS:
        return None
    if type_name == "string":
        return text
    try:
        if type_name == "date":
            return (
                date.fromisoformat(text) if re.fullmatch(r"....-..-..", text) else None
            )
        if set(text) - set("0123456789+-.eE"):
            return None
        if type_name == "double":
            return float(text)
        number = Fraction(text)
        return (
            int(number) if number.is_integer() and -(2**63) <= number < 2**63 else None
        )
    except ValueError:
        return None
