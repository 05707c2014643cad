"""Data quality audits for incomplete, invalid, duplicate and outlier bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barmill.functions.dates import MINUTE_PATTERN, is_valid_hhmm
from barmill.operators.bars import (
    COMPLETE_BARS_SQL,
    IS_COMPLETE_SQL,
    filter_complete_bars,
    is_complete,
)
from barmill.operators.copies import repeat_rows
from barmill.operators.joins import join_lookup
from barmill.operators.medians import compute_exact_medians
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table
from barmill.workspace import materialize

ISIN_PATTERN = "[A-Z]{2}[A-Z0-9]{9}[0-9]"
MIN_BARS_FOR_MEDIAN = 3

_VALUE_COLUMNS = ("start_price", "end_price", "min_price", "max_price", "traded_volume")


def bar_quality_profile(bars: DataFrame) -> DataFrame:
    """Count, per day, the bars dropped as incomplete and the complete bars that fail validation.

    Bars with a null date are grouped into a separate row. A bar can fail multiple checks.
    """
    failure_conditions = {
        "bad_price_bars": "least(start_price, end_price, min_price, max_price) <= 0",
        "bad_range_bars": """
            least(start_price, end_price) < min_price
            OR greatest(start_price, end_price) > max_price
        """,
        "bad_volume_bars": "traded_volume < 0",
        "bad_time_bars": "NOT is_timed",
        "bad_isin_bars": rf"isin NOT RLIKE r'^{ISIN_PATTERN}\z'",
    }
    flags = {"complete": is_complete(bars), "is_timed": is_valid_hhmm("trade_time")}
    return (
        bars.withColumns(flags)
        .groupBy("trade_date")
        .agg(
            expr("count(*) AS bar_count"),
            expr("count_if(NOT complete) AS incomplete_bars"),
            expr("coalesce(sum(IF(complete, 0, traded_volume)), 0) AS dropped_volume"),
            *(
                expr(f"count_if(complete AND ({condition})) AS {name}")
                for name, condition in failure_conditions.items()
            ),
        )
    )


def repeated_bar_audit(bars: DataFrame) -> DataFrame:
    """Report duplicate bars (same listing and minute) and their volume per instrument and day.

    ``single_volume`` is the deduplicated volume, using the latest arrival per listing and minute.
    """
    conflict_condition = " OR ".join(
        f"min({column}) != max({column})" for column in _VALUE_COLUMNS
    )
    minute_stats = (
        filter_complete_bars(bars)
        .groupBy(*DAY_KEY, "mnemonic", "trade_time")
        .agg(
            expr("count(*) AS versions"),
            expr(f"{conflict_condition} AS conflicts"),
            expr("sum(traded_volume) AS volume"),
            expr(
                "max(struct(arrived_at, traded_volume)).traded_volume AS latest_volume"
            ),
        )
    )
    return (
        minute_stats.groupBy(*DAY_KEY)
        .agg(
            expr("sum(versions - 1) AS surplus_bars"),
            expr("count_if(conflicts) AS conflicting_slots"),
            expr("sum(volume) AS reported_volume"),
            expr("sum(latest_volume) AS single_volume"),
        )
        .filter("surplus_bars > 0")
    )


def price_outlier_bars(bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find bars priced above ``median * factor`` or below ``median / factor``.

    Uses the exact median per instrument and day. Days with fewer than three bars or a non-positive
    median are skipped. A day whose highest price is less than ``factor`` times its lowest cannot
    contain an outlier, so medians are computed only for the few remaining days.
    """
    prices = filter_complete_bars(bars).select(*DAY_KEY, "trade_time", "start_price")
    candidate_days = (
        prices.groupBy(*DAY_KEY)
        .agg(
            expr("count(*) AS day_bars"),
            expr(f"max(start_price) >= {factor} * min(start_price) AS is_wide"),
        )
        .filter(f"is_wide AND day_bars >= {MIN_BARS_FOR_MEDIAN}")
        .drop("is_wide")
    )
    candidate_bars = materialize(
        join_lookup(prices, candidate_days, DAY_KEY, "day_bars")
        .groupBy(*prices.columns)
        .agg(expr("count(*) AS copies"))
    )
    medians = compute_exact_medians(
        candidate_bars, DAY_KEY, "start_price", "copies"
    ).filter("median > 0")
    outliers = (
        join_lookup(candidate_bars, medians, DAY_KEY, "row_count")
        .filter(f"start_price > {factor} * median OR start_price < median / {factor}")
        .withColumnsRenamed({"median": "day_median", "row_count": "day_bars"})
    )
    return repeat_rows(outliers, "copies")


def bar_quality_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily data quality profile of the bars in ``data_dir``."""
    return bar_quality_profile(read_table(spark, data_dir, "bars"))


def repeated_bar_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instrument-days in ``data_dir`` whose volume is inflated by duplicate bars."""
    return repeated_bar_audit(read_table(spark, data_dir, "bars"))


def price_outlier_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars in ``data_dir`` priced at more than twice or less than half the daily median."""
    return price_outlier_bars(read_table(spark, data_dir, "bars"))


# DuckDB reference SQL, used by the tests to verify the Spark queries.

BAR_QUALITY_PROFILE_SQL = f"""
    SELECT trade_date, count(*) AS bar_count, count(*) FILTER (NOT ok) AS incomplete_bars,
        coalesce(sum(traded_volume) FILTER (NOT ok), 0)::BIGINT AS dropped_volume,
        count(*) FILTER (
            ok AND (start_price <= 0 OR end_price <= 0 OR min_price <= 0 OR max_price <= 0)
        ) AS bad_price_bars,
        count(*) FILTER (ok AND NOT (
            start_price BETWEEN min_price AND max_price
            AND end_price BETWEEN min_price AND max_price
        )) AS bad_range_bars,
        count(*) FILTER (ok AND traded_volume < 0) AS bad_volume_bars,
        count(*) FILTER (
            ok AND NOT regexp_full_match(trade_time, '{MINUTE_PATTERN}')
        ) AS bad_time_bars,
        count(*) FILTER (ok AND NOT regexp_full_match(isin, '{ISIN_PATTERN}')) AS bad_isin_bars
    FROM (SELECT *, {IS_COMPLETE_SQL} AS ok FROM bars)
    GROUP BY trade_date
"""

REPEATED_BAR_AUDIT_SQL = f"""
    SELECT isin, trade_date, (sum(versions) - count(*))::BIGINT AS surplus_bars,
        count(*) FILTER (kinds > 1) AS conflicting_slots, sum(volume)::BIGINT AS reported_volume,
        sum(latest_volume)::BIGINT AS single_volume
    FROM (
        SELECT isin, trade_date, count(*) AS versions, sum(traded_volume) AS volume,
            count(DISTINCT ({", ".join(_VALUE_COLUMNS)})) AS kinds,
            last(traded_volume ORDER BY arrived_at, traded_volume) AS latest_volume
        FROM ({COMPLETE_BARS_SQL})
        GROUP BY isin, mnemonic, trade_date, trade_time
    )
    GROUP BY isin, trade_date
    HAVING max(versions) > 1
"""

PRICE_OUTLIER_BARS_SQL = f"""
    SELECT isin, trade_date, trade_time, start_price, median(start_price) OVER day AS day_median,
        count(*) OVER day AS day_bars
    FROM ({COMPLETE_BARS_SQL})
    WINDOW day AS (PARTITION BY isin, trade_date)
    QUALIFY day_bars >= 3 AND day_median > 0
        AND (start_price > 2 * day_median OR start_price < day_median / 2)
"""
