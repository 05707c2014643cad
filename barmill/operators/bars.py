"""Validation, filtering and standardization of bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from barmill.functions.columns import quoted, require_columns
from barmill.functions.dates import (
    MINUTE_PATTERN,
    timestamp_at_minute,
    is_valid_hhmm,
    minute_of_day,
)
from barmill.functions.prices import nan_to_null_sql
from barmill.schema import BAR_COLUMNS, BarRoles
from barmill.sources.tables import read_table


def is_complete(bars: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> Column:
    """Return whether all ``columns`` are non-null and non-NaN. Raises if a column is missing."""
    require_columns(bars, columns)
    float_columns = {
        name for name, dtype in bars.dtypes if dtype in ("double", "float")
    }
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        f"NOT isnan({quoted(name)})" for name in columns if name in float_columns
    ]
    return expr(" AND ".join(conditions))


def is_late() -> Column:
    """Return whether a bar arrived after its trade date, too late for that night's report."""
    return expr("CAST(arrived_at AS date) > trade_date")


def filter_complete_bars(
    bars: DataFrame, columns: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Drop bars with a null or NaN in any of ``columns``, preserving the input schema."""
    return bars.filter(is_complete(bars, columns))


def clean_bars(bars: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Select ``columns`` and drop bars with a null or NaN in any of them. Duplicates are kept."""
    return filter_complete_bars(bars, columns).select(*map(quoted, columns))


def standardize_bars(bars: DataFrame, roles: BarRoles) -> DataFrame:
    """Return a feed's complete bars, with the columns in ``roles`` renamed to the standard names."""
    select_exprs = [
        f"{quoted(source)} AS {name}" for name, source in roles.standard_names().items()
    ]
    return filter_complete_bars(bars, roles.columns).selectExpr(*select_exprs)


def get_timestamped_bars(bars: DataFrame) -> DataFrame:
    """Return complete bars with a strict ``HH:mm`` time, adding ``minute`` of day and ``bar_ts``."""
    return (
        filter_complete_bars(bars)
        .filter(is_valid_hhmm("trade_time"))
        .withColumn("minute", minute_of_day("trade_time"))
        .withColumn("bar_ts", timestamp_at_minute("trade_date", "minute"))
    )


def clean_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine main columns of the complete bars in ``data_dir``."""
    return clean_bars(read_table(spark, data_dir, "bars"))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_FILLED_SQL = [
    nan_to_null_sql(name) if name.endswith("_price") else name for name in BAR_COLUMNS
]

IS_COMPLETE_SQL = (
    "(" + " AND ".join(f"{value} IS NOT NULL" for value in _FILLED_SQL) + ")"
)

COMPLETE_BARS_SQL = f"SELECT * FROM bars WHERE {IS_COMPLETE_SQL}"

CLEAN_BARS_SQL = f"SELECT {', '.join(BAR_COLUMNS)} FROM bars WHERE {IS_COMPLETE_SQL}"

TIMED_BARS_SQL = f"""
    SELECT *, trade_date + TRY_CAST(trade_time || ':00' AS TIME) AS bar_ts
    FROM bars
    WHERE {IS_COMPLETE_SQL} AND regexp_full_match(trade_time, '{MINUTE_PATTERN}')
"""
