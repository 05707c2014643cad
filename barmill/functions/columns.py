"""DataFrame-level column and schema helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barmill.errors import MissingColumnError


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and percent signs are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` if any required column is missing (case-sensitive)."""
    available_cols = df.columns
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise MissingColumnError(
            f"Columns {missing_cols} are not among {available_cols}"
        )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive column expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    referenced column. Passing the rows through a generator blocks this pushdown.
    """
    return df.selectExpr("inline(array(struct(*)))")
