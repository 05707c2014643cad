"""Export bars for downstream tools that only read CSV."""

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.columns import require_columns
from barmill.functions.prices import nan_to_null_sql
from barmill.schema import BAR_COLUMNS
from barmill.sources.sinks import read_output, write_csv
from barmill.sources.tables import read_table
from barmill.workspace import new_scratch_path

EXPORT_COLUMNS = (*BAR_COLUMNS, "security_desc")


def export_bars(bars: DataFrame, location: str) -> DataFrame:
    """Overwrite the CSV export with all bars, including incomplete ones, and read it back."""
    require_columns(bars, EXPORT_COLUMNS)
    export_df = bars.select(*EXPORT_COLUMNS)
    write_csv(export_df, location, mode="overwrite")
    return read_output(bars.sparkSession, location, "csv", export_df.schema)


def bar_csv_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars in ``data_dir`` after a round trip through the CSV export."""
    return export_bars(
        read_table(spark, data_dir, "bars"), new_scratch_path(spark, "bar-export")
    )


# Equivalent DuckDB SQL, used as the reference implementation in tests.

BAR_CSV_EXPORT_SQL = f"""
    SELECT nullif(isin, '') AS isin, nullif(mnemonic, '') AS mnemonic, trade_date,
        nullif(trade_time, '') AS trade_time, {nan_to_null_sql("start_price")} AS start_price,
        {nan_to_null_sql("end_price")} AS end_price, {nan_to_null_sql("min_price")} AS min_price,
        {nan_to_null_sql("max_price")} AS max_price, traded_volume,
        nullif(security_desc, '') AS security_desc
    FROM bars
"""
