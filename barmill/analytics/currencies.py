"""Daily prices converted to euros, for instruments that are also quoted in other currencies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lead

from barmill.functions.dates import calendar_days
from barmill.operators.bars import COMPLETE_BARS_SQL, filter_complete_bars
from barmill.operators.joins import broadcast_if_small
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table


def forward_fill_daily_rates(rates: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill each currency's daily ``rate`` from its first valid rate through ``end_date``.

    Each day uses its latest revision. Days without a positive rate use the previous valid rate.
    """
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    valid_days = calendar_days(
        "rate_date", f"coalesce(date_sub(next_date, 1), DATE '{end_date}')"
    )
    return (
        rates.filter("nanvl(units_per_eur, 0) > 0")
        .groupBy("currency", "rate_date")
        .agg(expr("max(struct(published_at, units_per_eur)).units_per_eur AS rate"))
        .withColumn("next_date", next_rate_date)
        .select("currency", explode(valid_days).alias("rate_day"), "rate")
    )


def euro_converted_report(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute unrounded daily prices in euros, converting each bar at its trade date's FX rate.

    Bars without a rate are excluded from the metrics and counted in ``unconverted_bars``.
    """
    max_rate_date = rates.agg(F.max("rate_date")).first()[0] or date.max
    converted_bars = (
        filter_complete_bars(bars)
        .withColumn("rate_day", expr(f"least(trade_date, DATE '{max_rate_date}')"))
        .join(
            broadcast_if_small(forward_fill_daily_rates(rates, max_rate_date)),
            ["currency", "rate_day"],
            "left",
        )
        .withColumn("rate", expr("IF(currency = 'EUR', 1, rate)"))
        .withColumn(
            "tick",
            expr(
                "IF(rate IS NULL, NULL, struct(trade_time, start_price / rate AS price))"
            ),
        )
    )
    return converted_bars.groupBy(*DAY_KEY).agg(
        expr("min(tick).price AS opening_price_eur"),
        expr("max(tick).price AS closing_price_eur"),
        expr("min(min_price / rate) AS minimum_price_eur"),
        expr("max(max_price / rate) AS maximum_price_eur"),
        expr("sum(IF(rate IS NULL, NULL, traded_volume)) AS daily_traded_volume"),
        expr("count_if(rate IS NULL) AS unconverted_bars"),
    )


def euro_converted_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices in euros from the bars and FX rates in ``data_dir``."""
    rates = read_table(spark, data_dir, "fx_rates")
    return euro_converted_report(read_table(spark, data_dir, "bars"), rates)


# Equivalent DuckDB SQL, used by the tests as a reference for the query above.

EURO_CONVERTED_REPORT_SQL = f"""
    WITH rated AS (
        SELECT *, CASE WHEN currency = 'EUR' THEN 1 ELSE (
            SELECT last(units_per_eur ORDER BY rate_date, published_at, units_per_eur)
            FROM fx_rates
            WHERE fx_rates.currency = bar.currency AND rate_date <= trade_date
                AND units_per_eur > 0 AND NOT isnan(units_per_eur)
        ) END AS rate
        FROM ({COMPLETE_BARS_SQL}) bar
    )
    SELECT isin, trade_date,
        first(start_price / rate ORDER BY trade_time, start_price / rate)
            FILTER (rate IS NOT NULL) AS opening_price_eur,
        last(start_price / rate ORDER BY trade_time, start_price / rate)
            FILTER (rate IS NOT NULL) AS closing_price_eur,
        min(min_price / rate) AS minimum_price_eur, max(max_price / rate) AS maximum_price_eur,
        (sum(traded_volume) FILTER (rate IS NOT NULL))::BIGINT AS daily_traded_volume,
        count(*) - count(rate) AS unconverted_bars
    FROM rated
    GROUP BY isin, trade_date
"""
