"""Incrementally revise a stored report with late-arriving bars.

Late bars affect their own day and the percent change of the instrument's next day. The table stores
each day's unrounded candle alongside the published values, so a revision reads only the new bars.

A small auxiliary table holds each instrument's recent closes and identifies the partitions a batch
can affect. Older partitions are read only for instruments whose new bars go back further.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    expr,
    inline,
    posexplode,
    struct,
    when,
)

from barmill.functions.columns import create_empty_dataframe
from barmill.operators.bars import COMPLETE_BARS_SQL, is_late
from barmill.operators.candles import (
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    merge_candle,
    compute_daily_prices,
    with_open_close,
    with_previous_close,
)
from barmill.operators.joins import BROADCAST_THRESHOLD_BYTES
from barmill.operators.report import (
    FULL_REPORT_SQL,
    report_measures,
    report_sql,
    with_change,
)
from barmill.schema import DAY_KEY, REPORT_NAMES, REPORT_SCHEMA
from barmill.sources import storage
from barmill.sources.partitioned_table import PartitionedTable
from barmill.sources.tables import read_table
from barmill.workspace import materialize, new_scratch_path

RECENT_CLOSES = 10

_MEASURES = f"struct({', '.join(REPORT_NAMES.measures)})"


def revisable_table(
    spark: SparkSession, location: str, buckets: int = 8
) -> PartitionedTable:
    """Return the report table, including each row's candle and the last batch merged into it.

    ``buckets`` is the number of buckets in the recent closes table.
    """
    schema = f"{REPORT_SCHEMA}, {CANDLE_SCHEMA}, batch_id bigint"
    return PartitionedTable(
        spark, location, schema, ("trade_date",), ("isin",), buckets
    )


def read_current_report(table: PartitionedTable) -> DataFrame:
    """Read the published columns of a revisable table."""
    return table.read().select(*DAY_KEY, *REPORT_NAMES.measures)


def store_report(table: PartitionedTable, bars: DataFrame) -> None:
    """Initialize a new report table from ``bars``, using batch ID -1 to precede all batches."""
    table.replace(
        _with_measures(compute_daily_prices(bars)).selectExpr("*", "-1L AS batch_id")
    )
    _recent_closes(table)


def revise_report(table: PartitionedTable, bars: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch of additional bars into the report. Replaying a batch does not double count.

    Returns the rows whose published values changed, with ``repair_action`` inserted or updated.
    """
    incoming = materialize(
        compute_daily_prices(bars).select(
            *DAY_KEY, struct(*CANDLE_COLUMNS).alias("new")
        )
    )
    closes = _recent_closes(table)
    instruments = materialize(_get_affected_instruments(incoming, closes))
    scope = _compute_batch_scope(instruments, closes, batch_id)
    if not scope.days:
        return create_empty_dataframe(
            table.spark, f"{REPORT_SCHEMA}, repair_action string"
        )

    action = f"""
        CASE WHEN published IS NULL THEN 'inserted'
            WHEN NOT published <=> {_MEASURES} THEN 'updated' END
    """
    affected = _get_affected_candles(table, incoming, instruments, scope, batch_id)
    candles = materialize(_with_measures(affected))
    revised = (
        candles.filter("bar_count IS NOT NULL")
        .withColumn("repair_action", expr(action))
        .filter("new IS NOT NULL OR repair_action IS NOT NULL")
    )
    table.upsert(revised, DAY_KEY)
    if scope.buckets:
        unaffected = closes.read(scope.buckets).join(instruments, "isin", "left_anti")
        latest = _get_latest_closes(candles, closes, batch_id)
        closes.replace(
            unaffected.unionByName(latest.filter(latest.bucket.isin(scope.buckets)))
        )
    changed = revised.filter("repair_action IS NOT NULL")
    return changed.select(*DAY_KEY, *REPORT_NAMES.measures, "repair_action")


def _get_affected_candles(
    table: PartitionedTable,
    incoming: DataFrame,
    instruments: DataFrame,
    scope: Row,
    batch_id: int,
) -> DataFrame:
    """Return each instrument's merged candles from ``first_day`` on, plus prior close-only rows."""
    bounds = instruments.select("isin", "first_day")
    stored = (
        table.read(None if scope.needs_all_days else scope.days)
        .join(
            (
                broadcast(bounds)
                if scope.key_bytes <= BROADCAST_THRESHOLD_BYTES
                else bounds
            ),
            "isin",
        )
        .filter("first_day IS NULL OR trade_date >= first_day")
    )
    joined = (
        stored.selectExpr(
            *DAY_KEY, *CANDLE_COLUMNS, "batch_id", f"{_MEASURES} AS published"
        )
        .join(incoming, list(DAY_KEY), "full")
        .withColumn("new", expr(f"IF(batch_id >= {batch_id}, NULL, new)"))
        .withColumn("batch_id", expr(f"IF(new IS NULL, batch_id, {batch_id})"))
    )
    return with_open_close(merge_candle(joined, "new")).unionByName(
        instruments.select("isin", inline("earlier")), allowMissingColumns=True
    )


def _with_measures(daily: DataFrame) -> DataFrame:
    return with_change(with_previous_close(daily)).select("*", *report_measures())


def _get_affected_instruments(
    incoming: DataFrame, closes: PartitionedTable
) -> DataFrame:
    """Return ``first_day``, ``earlier`` closes and affected ``days`` per instrument in a batch.

    ``first_day`` is null if the preceding close may be older than the retained closes.
    """
    is_too_old = (
        f"size(closes) = {RECENT_CLOSES} AND array_min(closes.trade_date) >= first_day"
    )
    return (
        incoming.groupBy("isin")
        .agg(
            F.min("trade_date").alias("first_day"),
            collect_list("trade_date").alias("days"),
        )
        .join(closes.read(), "isin", "left")
        .withColumn("closes", coalesce("closes", array()))
        .withColumn("first_day", expr(f"IF({is_too_old}, NULL, first_day)"))
        .selectExpr(
            "isin",
            "first_day",
            "batch_id",
            "filter(closes, one -> one.trade_date < first_day) AS earlier",
            "array_union(days, filter(closes.trade_date, day -> day > first_day)) AS days",
        )
    )


def _compute_batch_scope(
    instruments: DataFrame, closes: PartitionedTable, batch_id: int
) -> Row:
    """Compute a batch's affected days, estimated join key size and buckets pending an update."""
    is_pending = expr(f"batch_id IS NULL OR batch_id < {batch_id}")
    return (
        instruments.select("*", posexplode("days").alias("day_no", "day"))
        .agg(
            expr("collect_set(day) AS days"),
            expr("bool_or(first_day IS NULL) AS needs_all_days"),
            expr("sum(octet_length(isin) + 64) FILTER (WHERE day_no = 0) AS key_bytes"),
            collect_set(when(is_pending, closes.bucket_of("isin"))).alias("buckets"),
        )
        .first()
    )


def _recent_closes(table: PartitionedTable) -> PartitionedTable:
    """Return the recent closes table, initializing it from the report if it is empty."""
    schema = """
        isin string, closes array<struct<trade_date date, close double>>, bucket int,
        batch_id bigint
    """
    location = storage.join(table.location, "_recent_closes")
    closes = PartitionedTable(
        table.spark, location, schema, ("bucket",), ("isin",), table.buckets
    )
    if not closes.partitions() and table.partitions():
        closes.replace(
            _get_latest_closes(with_open_close(table.read()), closes, batch_id=-1)
        )
    return closes


def _get_latest_closes(
    daily: DataFrame, closes: PartitionedTable, batch_id: int
) -> DataFrame:
    sorted_closes = "sort_array(collect_list(struct(trade_date, close)), false)"
    return (
        daily.groupBy("isin")
        .agg(expr(f"slice({sorted_closes}, 1, {RECENT_CLOSES}) AS closes"))
        .withColumns(
            {"bucket": closes.bucket_of("isin"), "batch_id": expr(f"{batch_id}L")}
        )
    )


def late_bar_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report from on-time bars in ``data_dir``, merge late bars and return the changes."""
    bars = read_table(spark, data_dir, "bars")
    table = revisable_table(spark, new_scratch_path(spark, "repaired-report"))
    store_report(table, bars.filter(~is_late()))
    return revise_report(table, bars.filter(is_late()), batch_id=0)


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark queries.

_PUNCTUAL_REPORT_SQL = report_sql(
    f"{COMPLETE_BARS_SQL} AND arrived_at::DATE <= trade_date"
)

LATE_BAR_REPAIR_SQL = f"""
    WITH published AS ({_PUNCTUAL_REPORT_SQL}),
        changed AS (SELECT * FROM ({FULL_REPORT_SQL}) EXCEPT SELECT * FROM published)
    SELECT *, 'updated' AS repair_action FROM changed SEMI JOIN published USING (isin, trade_date)
    UNION ALL
    SELECT *, 'inserted' FROM changed ANTI JOIN published USING (isin, trade_date)
"""
