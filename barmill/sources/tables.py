"""Read Parquet tables from a market data folder."""

from pyspark.sql import DataFrame, SparkSession

from barmill.sources import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(
        storage.literal(storage.join(data_dir, f"{name}.parquet"))
    )
