"""Write DataFrames as CSV or Parquet. Each output is a folder of part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barmill.errors import FormatError
from barmill.functions.columns import create_empty_dataframe, quoted
from barmill.sources import storage

FORMATS = ("csv", "parquet")

# Follow RFC 4180. By default Spark trims cells, escapes quotes with a backslash and quotes
# empty strings, which other tools parse differently.
_CSV_COMMON_OPTIONS = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {**_CSV_COMMON_OPTIONS, "multiLine": True}


def validate_format(file_format: str) -> None:
    """Raise ``FormatError`` unless ``file_format`` exactly matches a supported format."""
    if file_format not in FORMATS:
        raise FormatError(f"The format {file_format!r} is not one of {FORMATS}")


def write_csv(df: DataFrame, location: str, mode: str = "error") -> None:
    """Write UTF-8 CSV with a header. Nulls, NaNs and empty strings become empty cells."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    nan_to_null = {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    df.withColumns(nan_to_null).write.options(**_CSV_WRITE_OPTIONS).csv(
        location, mode=mode
    )


def write_in_format(
    df: DataFrame, location: str, file_format: str, mode: str = "error"
) -> None:
    """Write a DataFrame, even if it is empty. The default ``mode`` fails if the location exists."""
    validate_format(file_format)
    if file_format == "csv":
        write_csv(df, location, mode)
    else:
        df.write.parquet(location, mode=mode)


def write_table(df: DataFrame, location: str, file_format: str) -> bool:
    """Overwrite ``location`` unless the DataFrame is empty, and return whether it was written.

    An empty DataFrame creates no output, regardless of format. The emptiness check triggers a
    Spark action, so materialize expensive DataFrames first.
    """
    if df.isEmpty():
        return False
    write_in_format(df, location, file_format, mode="overwrite")
    return True


def read_output(
    spark: SparkSession, location: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read output written by this module, or return an empty DataFrame if it does not exist."""
    validate_format(file_format)
    if not storage.exists(spark, location):
        return create_empty_dataframe(spark, schema)
    options = _CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.read.load(storage.literal(location), file_format, schema, **options)
