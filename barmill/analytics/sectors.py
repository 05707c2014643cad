"""Trading activity and returns by sector.

Bars are aggregated per instrument before being joined to the instrument master.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product, trunc

from barmill.analytics.returns import LIMITED_RETURNS_SQL, clipped_returns
from barmill.operators.bars import COMPLETE_BARS_SQL, filter_complete_bars
from barmill.sources.tables import read_table


def with_classifications(
    df: DataFrame, instruments: DataFrame, *columns: str
) -> DataFrame:
    """Left join string columns from the instrument master.

    Unmatched rows and null values default to ``unknown``.
    """
    joined = df.join(instruments.select("isin", *columns), "isin", "left")
    return joined.fillna("unknown", list(columns))


def sector_turnover_rollup(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up instrument count, volume and turnover per month and currency at three levels.

    Level 2 is per sector and security type, level 1 is per sector, and level 0 is the total.
    """
    base_keys = ("month_start", "currency")
    instrument_totals = (
        filter_complete_bars(bars)
        .withColumn("month_start", trunc("trade_date", "month"))
        .fillna("unknown", ["currency"])
        .groupBy("isin", *base_keys)
        .agg(
            expr("sum(traded_volume) AS volume"),
            expr("sum(start_price * traded_volume) AS turnover"),
        )
    )
    detail_keys = (*base_keys, "sector", "security_type")
    return (
        with_classifications(instrument_totals, instruments, "sector", "security_type")
        .groupingSets([detail_keys, (*base_keys, "sector"), base_keys], *detail_keys)
        .agg(
            expr("2 - grouping(sector) - grouping(security_type) AS detail_level"),
            expr("count(*) AS instrument_count"),
            expr("sum(volume) AS volume"),
            expr("sum(turnover) AS turnover"),
        )
        .fillna("all", ["sector", "security_type"])
        .select(
            *base_keys,
            "detail_level",
            *detail_keys[2:],
            "instrument_count",
            "volume",
            "turnover",
        )
    )


def sector_index_levels(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute an equal-weight index per sector by compounding its members' mean clipped return."""
    sector_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        with_classifications(clipped_returns(bars), instruments, "sector")
        .groupBy("sector", "trade_date")
        .agg(expr("count(*) AS member_count"), expr("avg(daily_return) AS mean_return"))
        .withColumn(
            "index_level", 100 * product(expr("1 + mean_return")).over(sector_window)
        )
    )


def sector_turnover_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trading in ``data_dir`` by sector and security type, with subtotals."""
    instruments = read_table(spark, data_dir, "instruments")
    return sector_turnover_rollup(read_table(spark, data_dir, "bars"), instruments)


def sector_index_levels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index level for each sector in ``data_dir``."""
    instruments = read_table(spark, data_dir, "instruments")
    return sector_index_levels(read_table(spark, data_dir, "bars"), instruments)


# DuckDB reference SQL, used by the tests to verify the Spark queries.

SECTOR_TURNOVER_ROLLUP_SQL = f"""
    SELECT month_start, currency, (2 - grouping(branch) - grouping(kind))::INT AS detail_level,
        coalesce(branch, 'all') AS sector, coalesce(kind, 'all') AS security_type,
        count(DISTINCT isin) AS instrument_count, sum(traded_volume)::BIGINT AS volume,
        sum(start_price * traded_volume) AS turnover
    FROM (
        SELECT date_trunc('month', trade_date)::DATE AS month_start,
            coalesce(currency, 'unknown') AS currency, coalesce(sector, 'unknown') AS branch,
            coalesce(security_type, 'unknown') AS kind, isin, start_price, traded_volume
        FROM ({COMPLETE_BARS_SQL}) LEFT JOIN instruments USING (isin)
    )
    GROUP BY month_start, currency, ROLLUP (branch, kind)
"""

SECTOR_INDEX_LEVELS_SQL = f"""
    SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date)
        AS index_level
    FROM (
        SELECT coalesce(sector, 'unknown') AS sector, trade_date, count(*) AS member_count,
            avg(daily_return) AS mean_return
        FROM ({LIMITED_RETURNS_SQL}) LEFT JOIN instruments USING (isin)
        GROUP BY 1, 2
    )
"""
