"""Anomaly scores for each instrument's trading days.

Daily features are standardized using each instrument's median and IQR, which are robust to
outliers. Their covariance is then estimated across the whole market. The score is the Mahalanobis
distance, so a wide price range is less anomalous on high volume than on no volume.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, percentile, when

from barmill.functions.dates import is_valid_hhmm, minute_of_day
from barmill.operators.bars import filter_complete_bars
from barmill.operators.candles import with_previous_close
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table
from barmill.workspace import materialize

# Feature name -> (SQL expression, minimum scale). The minimum prevents inflated z-scores for
# near-constant histories. Price features divide by the mean of both prices to stay finite at zero.
_FEATURES = {
    "price": (
        "try_divide(2 * (close - previous_close), abs(close) + abs(previous_close))",
        0.005,
    ),
    "range": ("sqrt(try_divide(2 * abs(high - low), abs(high) + abs(low)))", 0.03),
    "volume": ("log1p(greatest(volume, 0))", 0.25),
    "activity": ("ln(bar_count)", 0.25),
    "timing": ("mean_minute", 30.0),
}

_NORMAL_IQR = 1.349
_CLIP_LIMIT = 3
_RIDGE = 0.05


def score_unusual_days(bars: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute feature z-scores and a ``score`` in standard deviations per instrument and day.

    ``main_trait`` is the feature with the largest absolute z-score. Days scoring at least
    ``threshold`` are flagged with ``is_unusual``.
    """
    z_scores = materialize(_compute_robust_z_scores(bars))
    z_score_cols = [f"{feature}_deviation" for feature in _FEATURES]
    whitening = np.linalg.inv(
        np.linalg.cholesky(_compute_second_moments(z_scores, z_score_cols))
    )
    squared_terms = [
        "pow("
        + " + ".join(
            f"{weight:.17e} * {name}" for weight, name in zip(row, z_score_cols)
        )
        + ", 2)"
        for row in whitening
    ]
    magnitude_exprs = [
        f"struct(abs({feature}_deviation) AS size, '{feature}' AS trait)"
        for feature in _FEATURES
    ]
    return z_scores.selectExpr(
        *DAY_KEY,
        *z_score_cols,
        f"sqrt({' + '.join(squared_terms)}) AS score",
        f"greatest({', '.join(magnitude_exprs)}).trait AS main_trait",
    ).withColumn("is_unusual", F.expr(f"score >= {threshold}"))


def _compute_robust_z_scores(bars: DataFrame) -> DataFrame:
    """Standardize each feature by the instrument's median and IQR. Missing values score 0."""
    minute = when(is_valid_hhmm("trade_time"), minute_of_day("trade_time"))
    daily_stats = (
        filter_complete_bars(bars)
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("max(struct(trade_time, start_price)).start_price AS close"),
            F.expr("min(min_price) AS low"),
            F.expr("max(max_price) AS high"),
            F.expr("sum(traded_volume) AS volume"),
            F.expr("count(*) AS bar_count"),
            avg(minute).alias("mean_minute"),
        )
    )
    quartiles, z_score_exprs = [], []
    for feature, (_, min_scale) in _FEATURES.items():
        quartiles_col = f"{feature}_quartiles"
        scale_expr = f"greatest(({quartiles_col}[2] - {quartiles_col}[0]) / {_NORMAL_IQR}, {min_scale})"
        quartiles.append(
            percentile(feature, [0.25, 0.5, 0.75])
            .over(Window.partitionBy("isin"))
            .alias(quartiles_col)
        )
        z_score_exprs.append(
            f"coalesce(({feature} - {quartiles_col}[1]) / {scale_expr}, 0) AS {feature}_deviation"
        )
    feature_exprs = [
        f"nanvl({expr}, NULL) AS {feature}" for feature, (expr, _) in _FEATURES.items()
    ]
    features_df = with_previous_close(daily_stats).selectExpr(*DAY_KEY, *feature_exprs)
    return features_df.select("*", *quartiles).selectExpr(*DAY_KEY, *z_score_exprs)


def _compute_second_moments(z_scores: DataFrame, columns: list[str]) -> np.ndarray:
    """Compute the regularized second-moment matrix, clipping z-scores to limit outlier influence."""
    clipped = [
        f"greatest(-{_CLIP_LIMIT}, least({_CLIP_LIMIT}, {name}))" for name in columns
    ]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means = z_scores.selectExpr(
        *(f"avg({clipped[i]} * {clipped[j]})" for i, j in pairs)
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), mean in zip(pairs, means):
        moments[i, j] = moments[j, i] = mean or 0.0
    return moments + _RIDGE * np.eye(len(columns))


def unusual_day_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score for every instrument and day in ``data_dir``."""
    return score_unusual_days(read_table(spark, data_dir, "bars"))
