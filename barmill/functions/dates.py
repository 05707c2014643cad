"""Strict date and timestamp parsing, and date range generation.

Spark's casts accept partial dates, surrounding spaces and trailing text, so the format is
validated first. The column functions take column names or SQL expressions as arguments.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barmill.errors import SettingsError

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
TIMESTAMP_PATTERN = f"{DAY_PATTERN}( {MINUTE_PATTERN}:[0-5][0-9])?"


def parse_day(text: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return expr(
        rf"IF({text} RLIKE r'^(?!0000){DAY_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def parse_day_prefix(text: str) -> Column:
    """Parse the ten-character date prefix of an object key or ledger entry, or return null."""
    return parse_day(f"left({text}, 10)")


def parse_timestamp(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid.

    A date without a time is parsed as midnight.
    """
    is_valid_format = rf"{text} RLIKE r'^(?!0000){TIMESTAMP_PATTERN}\z'"
    return expr(f"IF({is_valid_format}, try_cast({text} AS timestamp_ntz), NULL)")


def is_valid_hhmm(text: str) -> Column:
    """Check whether a string is exactly ``HH:mm``, from 00:00 to 23:59."""
    return expr(rf"{text} RLIKE r'^{MINUTE_PATTERN}\z'")


def minute_of_day(text: str) -> Column:
    """Convert a string that passes ``is_valid_hhmm`` to minutes since midnight."""
    return expr(
        f"try_cast(left({text}, 2) AS int) * 60 + try_cast(substr({text}, 4, 2) AS int)"
    )


def timestamp_at_minute(day: str, minute_offset: str) -> Column:
    """Build a local timestamp from a date and minute offset, ignoring the session time zone."""
    return expr(f"CAST({day} AS timestamp_ntz) + ({minute_offset}) * INTERVAL 1 MINUTE")


def calendar_days(start: str, end: str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null for an empty range."""
    return expr(f"IF({start} <= {end}, sequence({start}, {end}), NULL)")


def as_day(value: date | str) -> date:
    """Coerce a date or strict ``yyyy-MM-dd`` string to a date, or raise ``SettingsError``."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not (isinstance(value, str) and re.fullmatch(DAY_PATTERN, value)):
        raise SettingsError(f"{value!r} is not a day of the form yyyy-MM-dd")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise SettingsError(f"{value!r} is not a day of the calendar") from error


def day_range(start: date, end: date) -> list[date]:
    """List the dates from ``start`` to ``end`` inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def parse_day_sql(text: str) -> str:
    """Return the DuckDB SQL equivalent of ``parse_day``."""
    is_valid_format = f"regexp_full_match({text}, '{DAY_PATTERN}') AND {text} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({text} AS DATE) END"
