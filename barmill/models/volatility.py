"""Risk forecasts from a heavy-tailed GARCH(1, 1) model per instrument.

Log returns follow Student's t distribution, whose squared scale is updated as in the Beta-t-GARCH
model of Harvey and Chakravarty (2008): ``omega + alpha * shock + beta * scale``. The shock is the
squared return, downweighted in the tails, so a single bad price neither dominates the forecast nor
needs to be clipped. With normal tails this reduces to the model of Bollerslev (1986).

All parameters are maximum a posteriori estimates under a prior typical for equities. The prior
dominates for an instrument with few returns, and has little effect on one with years of history.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barmill.analytics.returns import daily_returns, collect_return_series
from barmill.functions.matrices import flatten_array_column, build_return_matrix
from barmill.sources.tables import read_table

MAX_PERSISTENCE = 0.995
ALPHA_PRIOR = NormalDist(0.08, 0.05)
PERSISTENCE_PRIOR = NormalDist(0.95, 0.1)

# The prior on the long-run scale acts as this many pseudo-observations of typical daily volatility.
PRIOR_DAYS = 5
PRIOR_VOLATILITY = 0.015

# Candidate degrees of freedom, from very heavy tails to practically normal ones.
DEGREES_OF_FREEDOM_GRID = (3, 5, 10, 1000)

# Coarse-to-fine grid search over persistence and alpha's share of it.
_PERSISTENCE_STEPS = np.repeat(np.linspace(-1, 1, 7), 7)
_SHARE_STEPS = np.tile(np.linspace(-1, 1, 7), 7)
_GRID_WIDTHS = (0.5, 0.15, 0.05, 0.015)
_SCALE_ITERATIONS = 40
_FIT_BATCH_SIZE = 500

_MODEL_SCHEMA = """
    isin string, last_date date, return_count int, tail_degrees bigint, long_run_variance double,
    alpha double, beta double, next_variance double
"""


def fit_volatility_models(bars: DataFrame) -> DataFrame:
    """Fit a model and forecast next-day variance for each instrument with at least one return."""
    series = collect_return_series(daily_returns(bars), min_returns=1).selectExpr(
        "*",
        "date_from_unix_date(array_max(days)) AS last_date",
        "size(days) AS return_count",
    )
    return series.mapInArrow(_fit_batches, _MODEL_SCHEMA)


def forecast_volatility(
    bars: DataFrame, horizon: int = 5, confidence: float = 0.99
) -> DataFrame:
    """Forecast each instrument's risk 1 to ``horizon`` trading days past its last observation.

    ``daily_volatility`` is the volatility of that day's log return, and ``period_volatility`` is
    cumulative up to that day. ``value_at_risk`` is the fractional loss over the period that is not
    exceeded at the given ``confidence``, assuming the period has the same tails as a single day.
    ``tail_weight`` is the reciprocal of the degrees of freedom.
    """
    excess_variance = "(next_variance - long_run_variance)"
    daily_variance = (
        f"long_run_variance + {excess_variance} * pow(persistence, days_ahead - 1)"
    )
    decay_sum = "(1 - pow(persistence, days_ahead)) / (1 - persistence)"
    period_variance = (
        f"days_ahead * long_run_variance + {excess_variance} * {decay_sum}"
    )
    quantiles = ", ".join(
        f"{dof}, {_standardized_t_quantile(dof, confidence)}D"
        for dof in DEGREES_OF_FREEDOM_GRID
    )
    return (
        fit_volatility_models(bars)
        .withColumn("persistence", expr("alpha + beta"))
        .withColumn("days_ahead", expr(f"explode(sequence(1, {horizon}))"))
        .selectExpr(
            "isin",
            "last_date",
            "days_ahead",
            "return_count",
            "long_run_variance * (1 - persistence) AS omega",
            "alpha",
            "beta",
            f"sqrt({daily_variance}) AS daily_volatility",
            f"sqrt({period_variance}) AS period_volatility",
            f"-expm1(-sqrt({period_variance}) * map({quantiles})[tail_degrees]) AS value_at_risk",
            "1 / tail_degrees AS tail_weight",
        )
    )


def _standardized_t_quantile(dof: int, probability: float) -> float:
    """Return a quantile of Student's t distribution scaled to unit variance.

    In terms of the angle ``atan(t / sqrt(dof))``, the density is a power of the cosine.
    """
    angles = np.linspace(-math.pi / 2, math.pi / 2, 200_001)
    density = np.cos(angles) ** (dof - 1)
    cdf = (np.cumsum(density) - density / 2) / density.sum()
    return math.tan(np.interp(probability, cdf, angles)) * math.sqrt(dof - 2)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _FIT_BATCH_SIZE):
            series = batch.slice(start, _FIT_BATCH_SIZE)
            returns = build_return_matrix(
                series, np.unique(flatten_array_column(series, "days")), absent=np.nan
            )
            # Clip to keep the logarithm finite when a price ratio overflows or underflows a double.
            sq_returns = np.log(np.clip(1 + returns, 1e-300, 1e300)) ** 2
            losses, fits = zip(
                *(_fit(sq_returns, dof) for dof in DEGREES_OF_FREEDOM_GRID)
            )
            best_idx = np.argmin(losses, axis=0)
            metadata = {
                name: series[name] for name in ("isin", "last_date", "return_count")
            }
            best_fit = {
                name: np.choose(best_idx, [fit[name] for fit in fits])
                for name in fits[0]
            }
            yield pa.record_batch(metadata | best_fit)


def _fit(sq_returns: np.ndarray, dof: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the loss and parameters fitted to each row of squared returns. NaN is a missing day."""
    long_run_scale = _estimate_long_run_scale(sq_returns, dof)
    persistence = share = np.full_like(long_run_scale, 0.5)
    for width in _GRID_WIDTHS:
        persistence = np.clip(
            persistence + width * _PERSISTENCE_STEPS, 0, MAX_PERSISTENCE
        )
        share = np.clip(share + width * _SHARE_STEPS, 0, 1)
        # Squaring the share makes the grid dense where alpha is small, as it usually is.
        alpha = persistence * share**2
        loss, scale = _run_volatility_filter(
            sq_returns, long_run_scale, alpha, persistence - alpha, dof
        )
        loss += (
            ALPHA_PRIOR.zscore(alpha) ** 2 + PERSISTENCE_PRIOR.zscore(persistence) ** 2
        )
        best_idx = loss.argmin(axis=1, keepdims=True)
        persistence, share, alpha, scale, loss = (
            np.take_along_axis(grid, best_idx, 1)
            for grid in (persistence, share, alpha, scale, loss)
        )
    loss += PRIOR_DAYS * (np.log(long_run_scale) + PRIOR_VOLATILITY**2 / long_run_scale)
    variance_factor = dof / (dof - 2)
    return loss.ravel(), {
        "tail_degrees": np.full(len(sq_returns), dof),
        "long_run_variance": (long_run_scale * variance_factor).ravel(),
        "alpha": alpha.ravel(),
        "beta": (persistence - alpha).ravel(),
        "next_variance": (scale * variance_factor).ravel(),
    }


def _compute_shocks(sq_returns: np.ndarray, scale: np.ndarray, dof: int) -> np.ndarray:
    return (dof + 1) * sq_returns / (dof + sq_returns / scale)


def _estimate_long_run_scale(sq_returns: np.ndarray, dof: int) -> np.ndarray:
    """Estimate each row's best-fitting constant squared scale, which equals its mean shock."""
    num_days = PRIOR_DAYS + np.sum(~np.isnan(sq_returns), axis=1, keepdims=True)
    scale = np.full(num_days.shape, PRIOR_VOLATILITY**2)
    for _ in range(_SCALE_ITERATIONS):
        shock_sum = np.nansum(
            _compute_shocks(sq_returns, scale, dof), axis=1, keepdims=True
        )
        scale = (shock_sum + PRIOR_DAYS * PRIOR_VOLATILITY**2) / num_days
    return scale


def _run_volatility_filter(
    sq_returns: np.ndarray,
    long_run_scale: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
    dof: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return twice the negative log-likelihood, and the final squared scale, for each candidate."""
    constant = math.log(dof) + 2 * (math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2))
    omega = (1 - alpha - beta) * long_run_scale
    loss = np.zeros_like(alpha)
    scale = np.broadcast_to(long_run_scale, alpha.shape)
    for sq_return in sq_returns.T[:, :, None]:
        is_missing = np.isnan(sq_return)
        residual_loss = (dof + 1) * np.log1p(sq_return / (dof * scale))
        loss += np.where(is_missing, 0, constant + np.log(scale) + residual_loss)
        next_scale = (
            omega + alpha * _compute_shocks(sq_return, scale, dof) + beta * scale
        )
        scale = np.where(is_missing, scale, next_scale)
    return loss, scale


def volatility_model_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five days of risk forecasts for each instrument in ``data_dir``."""
    return forecast_volatility(read_table(spark, data_dir, "bars"))
