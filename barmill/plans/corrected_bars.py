"""Upsert resent and corrected bars into a table that keeps the latest version of each bar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barmill.defaults import SECOND_LOAD_DAY
from barmill.operators.bars import COMPLETE_BARS_SQL, filter_complete_bars
from barmill.schema import BAR_SCHEMA
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.tables import read_table
from barmill.workspace import new_scratch_path

SLOT_KEY = ("isin", "mnemonic", "trade_date", "trade_time")

# Keep the latest arrival. Break ties by value so the result is independent of batch boundaries.
_PRECEDENCE = "arrived_at, traded_volume, start_price, end_price, min_price, max_price"


def _get_latest_versions(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the corrected bar table: one row per listing and minute, partitioned by day."""
    schema = (
        f"{BAR_SCHEMA}, arrived_at timestamp_ntz, version_count bigint, batch_id bigint"
    )
    return PartitionedTable(
        spark, location, schema, ("trade_date",), ("isin", "trade_time")
    )


def merge_bars(table: PartitionedTable, bars: DataFrame, batch_id: int) -> None:
    """Upsert a batch of bars, ignoring incomplete ones. Idempotent for a given ``batch_id``."""
    versions = filter_complete_bars(bars).selectExpr(
        *SLOT_KEY, *_PRECEDENCE.split(", "), "1L AS version_count"
    )
    table.fold(versions, batch_id, _latest_version, SLOT_KEY)


def _latest_version(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(*SLOT_KEY)
        .agg(
            expr(f"max(struct({_PRECEDENCE})) AS latest"),
            expr("sum(version_count) AS version_count"),
        )
        .select(*SLOT_KEY, "latest.*", "version_count")
    )


def corrected_bar_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bars in ``data_dir`` into a corrected table in two batches and return its rows."""
    bars = read_table(spark, data_dir, "bars")
    table = _get_latest_versions(spark, new_scratch_path(spark, "corrected-bars"))
    in_first_batch = f"arrived_at < TIMESTAMP_NTZ '{SECOND_LOAD_DAY}'"
    merge_bars(table, bars.filter(in_first_batch), batch_id=0)
    merge_bars(table, bars.filter(f"NOT ({in_first_batch})"), batch_id=1)
    return table.read().drop("batch_id")


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark queries.

CORRECTED_BAR_MERGE_SQL = f"""
    SELECT isin, mnemonic, trade_date, trade_time, start_price, end_price, min_price, max_price,
        traded_volume, arrived_at, count(*) OVER slot AS version_count
    FROM ({COMPLETE_BARS_SQL})
    WINDOW slot AS (PARTITION BY isin, mnemonic, trade_date, trade_time)
    QUALIFY row_number() OVER (slot ORDER BY {_PRECEDENCE}) = version_count
"""
