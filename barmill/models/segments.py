"""Cluster instruments by their intraday trading patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from barmill.operators.bars import get_timestamped_bars
from barmill.sources.tables import read_table
from barmill.workspace import materialize

MIN_BARS = 20

_TIME_OF_DAY_CONDITIONS = {
    "morning_share": "trade_time < '11:00'",
    "midday_share": "trade_time >= '11:00' AND trade_time < '15:00'",
    "afternoon_share": "trade_time >= '15:00'",
}


def compute_time_of_day_shares(bars: DataFrame) -> DataFrame:
    """Compute the share of each instrument's bars before 11:00, from 11:00 to 15:00, and later."""
    share_exprs = [
        f"count_if({condition}) / count(*) AS {name}"
        for name, condition in _TIME_OF_DAY_CONDITIONS.items()
    ]
    return (
        get_timestamped_bars(bars)
        .groupBy("isin")
        .agg(*map(expr, share_exprs), expr("count(*) AS bar_count"))
        .filter(f"bar_count >= {MIN_BARS}")
        .drop("bar_count")
    )


def cluster_trading_patterns(
    bars: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign each instrument a ``segment_no`` using k-means on its time-of-day shares.

    K-means can converge to a poor local optimum, so the lowest-cost of ``n_init`` runs is used.
    """
    assembler = VectorAssembler(
        inputCols=list(_TIME_OF_DAY_CONDITIONS), outputCol="features"
    )
    features_df = assembler.transform(materialize(compute_time_of_day_shares(bars)))
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("segment_no", lit(0))
    models = [
        KMeans(k=n_clusters, predictionCol="segment_no", seed=seed, tol=2e-3).fit(
            features_df
        )
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def trading_pattern_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the instruments in ``data_dir`` into four time-of-day segments."""
    return cluster_trading_patterns(read_table(spark, data_dir, "bars"))
