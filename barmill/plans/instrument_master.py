"""Keep instrument master data and mnemonics in sync with the bar feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lead, row_number

from barmill.operators.bars import COMPLETE_BARS_SQL, filter_complete_bars
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.tables import read_table
from barmill.workspace import new_scratch_path

MASTER_BUCKETS = 8
MASTER_SCHEMA = """
    isin string, mnemonic string, security_desc string, security_type string, sector string,
    peer_group_id bigint, last_traded date, merge_action string, bucket int
"""


def master_table(
    spark: SparkSession, location: str, buckets: int = MASTER_BUCKETS
) -> PartitionedTable:
    """Return the master table: one row per instrument, with its latest ``merge_action``."""
    return PartitionedTable(
        spark, location, MASTER_SCHEMA, ("bucket",), ("isin",), buckets
    )


def store_master(table: PartitionedTable, instruments: DataFrame) -> None:
    """Initialize a new master table from ``instruments``."""
    rows = instruments.selectExpr(
        "*", "date(NULL) AS last_traded", "'kept' AS merge_action"
    )
    table.replace(rows.withColumn("bucket", table.bucket_of("isin")))


def merge_master(table: PartitionedTable, bars: DataFrame) -> None:
    """Upsert each traded instrument with the mnemonic and date of its latest complete bar.

    Existing rows and other attributes are preserved. Bars older than ``last_traded`` are ignored.
    """
    latest_bars = (
        filter_complete_bars(bars)
        .groupBy("isin")
        .agg(expr("max(struct(trade_date, trade_time, mnemonic)) AS seen"))
    )
    action = """
        CASE WHEN bucket IS NULL THEN 'inserted'
            WHEN seen IS NOT NULL AND NOT seen.mnemonic <=> mnemonic THEN 'updated'
            ELSE 'kept' END
    """
    table.replace(
        table.read()
        .join(latest_bars, "isin", "full")
        .withColumn("seen", expr("IF(seen.trade_date < last_traded, NULL, seen)"))
        .withColumns(
            {
                "merge_action": expr(action),
                "mnemonic": coalesce("seen.mnemonic", "mnemonic"),
                "last_traded": coalesce("seen.trade_date", "last_traded"),
                "bucket": table.bucket_of("isin"),
            }
        )
    )


def build_mnemonic_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's end-of-day mnemonic.

    Reverting to an earlier mnemonic starts a new version. ``valid_until`` is exclusive, and null
    for the current version.
    """
    listing_window = Window.partitionBy("security_id").orderBy("valid_from")
    return (
        filter_complete_bars(bars)
        .filter("security_id IS NOT NULL")
        .groupBy("security_id", col("trade_date").alias("valid_from"))
        .agg(expr("max(struct(trade_time, mnemonic)).mnemonic AS mnemonic"))
        .withColumn("before", lag("mnemonic").over(listing_window))
        .filter("NOT before <=> mnemonic")
        .select(
            "security_id",
            row_number().over(listing_window).alias("version_no"),
            "mnemonic",
            "valid_from",
            lead("valid_from").over(listing_window).alias("valid_until"),
        )
    )


def instrument_master_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the instruments in ``data_dir``, merge in its bars and return the merge results."""
    table = master_table(spark, new_scratch_path(spark, "instrument-master"))
    store_master(table, read_table(spark, data_dir, "instruments"))
    merge_master(table, read_table(spark, data_dir, "bars"))
    return table.read().select(
        "isin", "mnemonic", "sector", "last_traded", "merge_action"
    )


def mnemonic_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mnemonic history of every listing in ``data_dir``."""
    return build_mnemonic_history(read_table(spark, data_dir, "bars"))


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark queries.

INSTRUMENT_MASTER_MERGE_SQL = f"""
    WITH seen AS (
        SELECT isin, last(mnemonic ORDER BY trade_date, trade_time, mnemonic) AS seen_mnemonic,
            max(trade_date) AS last_traded
        FROM ({COMPLETE_BARS_SQL})
        GROUP BY isin
    )
    SELECT isin, coalesce(seen_mnemonic, master.mnemonic) AS mnemonic, sector, last_traded,
        CASE WHEN master.isin IS NULL THEN 'inserted'
            WHEN seen_mnemonic IS NULL OR seen_mnemonic = master.mnemonic THEN 'kept'
            ELSE 'updated' END AS merge_action
    FROM instruments master FULL JOIN seen USING (isin)
"""

MNEMONIC_HISTORY_SQL = f"""
    WITH days AS (
        SELECT security_id, trade_date, last(mnemonic ORDER BY trade_time, mnemonic) AS mnemonic
        FROM ({COMPLETE_BARS_SQL})
        WHERE security_id IS NOT NULL
        GROUP BY security_id, trade_date
    ), changes AS (
        SELECT * FROM days
        QUALIFY mnemonic IS DISTINCT FROM
            lag(mnemonic) OVER (PARTITION BY security_id ORDER BY trade_date)
    )
    SELECT security_id, (row_number() OVER listing)::INT AS version_no, mnemonic,
        trade_date AS valid_from, lead(trade_date) OVER listing AS valid_until
    FROM changes
    WINDOW listing AS (PARTITION BY security_id ORDER BY trade_date)
"""
