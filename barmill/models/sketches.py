"""Approximate counts and quantiles using compact sketches, which avoid shuffling raw bars."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from barmill.operators.bars import filter_complete_bars
from barmill.sources.sinks import read_output, write_in_format
from barmill.sources.tables import read_table
from barmill.workspace import new_scratch_path

# HyperLogLog with 2 ** 15 registers has a standard error of about 0.6%.
REGISTER_BITS = 15

# Per-task frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def build_daily_activity_sketches(bars: DataFrame) -> DataFrame:
    """Count complete bars and build HLL sketches of instruments and instrument-minutes per day."""
    return (
        filter_complete_bars(bars)
        .groupBy("trade_date")
        .agg(
            count("*").alias("bar_count"),
            _build_hll_sketch("isin").alias("instruments"),
            _build_hll_sketch("isin", "trade_date", "trade_time").alias("minutes"),
        )
    )


def estimate_active_instruments(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct instruments and instrument-minutes per day, week and month."""
    periods_expr = """
        stack(3, 'day', trade_date, 'week', trunc(trade_date, 'week'),
            'month', trunc(trade_date, 'month')) AS (period_type, period_start)
    """
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            _estimate_distinct_count("instruments").alias("instruments_estimate"),
            _estimate_distinct_count("minutes").alias("minutes_estimate"),
        )
    )


def estimate_volume_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of each instrument's bar volume, within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        "traded_volume", probabilities, math.ceil(1 / rank_error)
    )
    return (
        filter_complete_bars(bars)
        .groupBy("isin")
        .agg(count("*").alias("bar_count"), estimates.alias("estimates"))
        .selectExpr(
            "isin",
            "bar_count",
            *(
                f"estimates[{i}] AS volume_p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_busiest_instruments(bars: DataFrame, share: float = 0.002) -> DataFrame:
    """Find every instrument with at least ``share`` of all bars, and none below ``share / 2``.

    The frequent-items sketch is sized to keep the count error below ``share / 4`` of all bars.
    """
    threshold = 0.75 * share
    max_items_tracked = math.ceil(20 / share)
    merge_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        filter_complete_bars(bars)
        .select("isin", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(isin, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant key: a global aggregation fails on tasks with no sketch to combine.
        .groupBy(lit("market").alias("whole"))
        .agg(expr(f"{merge_expr} AS sketch"), expr("sum(n) AS total_bars"))
        .withColumn(
            "frequent", expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
        )
        .selectExpr("inline(frequent) AS (isin, bars_estimate)", "total_bars")
        .filter(f"bars_estimate >= {threshold} * total_bars")
    )


def _build_hll_sketch(*columns: str) -> Column:
    return hll_sketch_agg(xxhash64(*columns), REGISTER_BITS)


def _estimate_distinct_count(sketch_col: str) -> Column:
    # Until a sketch is merged with another dense sketch, its estimate depends on insertion order.
    # A self-union makes the estimate depend only on the set of distinct values.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def approx_active_instruments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the bars in ``data_dir``, then read and roll them up by period."""
    sketches = build_daily_activity_sketches(read_table(spark, data_dir, "bars"))
    sketch_path = new_scratch_path(spark, "activity-sketches")
    write_in_format(sketches, sketch_path, "parquet")
    return estimate_active_instruments(
        read_output(spark, sketch_path, "parquet", sketches.schema)
    )


def approx_volume_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 bar volume of each instrument in ``data_dir``."""
    return estimate_volume_quantiles(read_table(spark, data_dir, "bars"))


def approx_busiest_instruments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments that account for at least 0.2% of the bars in ``data_dir``."""
    return find_busiest_instruments(read_table(spark, data_dir, "bars"))
