"""Price calculations for reports. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def percent_change(value: str, base: str) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is null or zero."""
    return expr(f"try_divide(({value}) - ({base}), {base}) * 100")


def round_to_cents(value: str) -> Column:
    """Round a double to two decimals: multiply by 100, round half to even, and divide by 100.

    Like NumPy, this rounds the binary value, so 1.015 becomes 1.01 whereas Spark's ``bround``
    returns 1.02. Adding zero prevents a tiny loss from being published as ``-0.0``.
    """
    return expr(f"rint(({value}) * 100) / 100 + 0D")


def round_to_cents_sql(value: str) -> str:
    """Return the SQL equivalent of ``round_to_cents`` for DuckDB, which has no ``rint``."""
    scaled = f"(({value}) * 100)"
    is_tie = f"abs({scaled} - trunc({scaled})) = 0.5"
    return f"(CASE WHEN {is_tie} THEN round({scaled} / 2) * 2 ELSE round({scaled}) END / 100 + 0)"


def nan_to_null_sql(column: str) -> str:
    """Return a DuckDB SQL expression that replaces NaN with null.

    Uses a string comparison because Parquet statistics exclude NaN, and DuckDB uses those
    statistics to constant-fold ``isnan``.
    """
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END"
