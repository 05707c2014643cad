"""Next-day forecasts, each from a single model pooled across all instruments.

To avoid look-ahead bias, feature windows end on the previous day and models are trained only on
days before ``first_day``. If no model can be fitted because the training set is empty or its
labels are constant, the forecast falls back to the instrument's historical average and a warning
is logged.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lag, lit

from barmill.analytics.returns import RETURN_LIMIT, daily_returns
from barmill.defaults import FIRST_FORECAST_DAY
from barmill.functions.dates import as_day
from barmill.operators.candles import (
    compute_daily_prices,
    preceding_window,
    instrument_window,
)
from barmill.schema import DAY_KEY
from barmill.sources.tables import read_table
from barmill.workspace import materialize

# Shrink weights toward zero with a prior worth this many examples, to stabilize small-sample fits.
_PRIOR_EXAMPLES = 2
_MIN_REG_PARAM = 1e-3

# Smooth each instrument's history with a prior worth this many days of typical volatility.
_PRIOR_DAYS = 2
_PRIOR_VOLATILITY = 0.015

log = logging.getLogger(__name__)


def volume_forecast(bars: DataFrame, first_day: date | str) -> DataFrame:
    """Forecast each instrument's daily log volume from ``first_day`` onward.

    A linear regression predicts the deviation from the instrument's long-run mean using its recent
    deviations and the day of the week. Days without positive volume are excluded.
    """
    actual_col = "actual_log_volume"
    daily_stats = (
        compute_daily_prices(bars)
        .filter("volume > 0")
        .selectExpr(*DAY_KEY, f"ln(volume) AS {actual_col}")
        .withColumns(
            {
                "previous_log_volume": lag(actual_col).over(instrument_window()),
                "previous_date": lag("trade_date").over(instrument_window()),
                "week_level": avg(actual_col).over(preceding_window(5)),
                "month_level": avg(actual_col).over(preceding_window(20)),
                "level": avg(actual_col).over(preceding_window()),
            }
        )
        .filter("level IS NOT NULL")
    )
    features = {
        "last_departure": "previous_log_volume - level",
        "week_departure": "week_level - level",
        "month_departure": "month_level - level",
        "on_weekend": "double(weekday(trade_date) >= 5)",
        "after_weekend_bars": "double(weekday(previous_date) >= 5)",
    }
    train_df, test_df = _train_test_split(
        daily_stats, f"{actual_col} - level", features, first_day
    )
    if reg_param := _compute_reg_param(train_df):
        model = LinearRegression(regParam=reg_param, solver="normal").fit(train_df)
        test_df = model.transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(0.0))
    return test_df.selectExpr(
        *DAY_KEY,
        actual_col,
        "previous_log_volume",
        "level + prediction AS predicted_log_volume",
    )


def large_move_forecast(
    bars: DataFrame, first_day: date | str, threshold: float = 0.02
) -> DataFrame:
    """Forecast the probability of an absolute daily return above ``threshold`` from ``first_day`` on.

    Uses logistic regression on the instrument's past returns and the time since its last close.
    """
    daily_stats = (
        daily_returns(bars)
        .withColumn("large_move", F.expr(f"abs(daily_return) > {threshold}"))
        .withColumn("size", F.expr(f"least(abs(daily_return), {RETURN_LIMIT})"))
        .withColumns(
            {
                "seen": count("*").over(preceding_window()),
                "large_moves": count_if("large_move").over(preceding_window()),
                "all_sizes": F.sum("size").over(preceding_window()),
                "week_sizes": F.sum("size").over(preceding_window(5)),
                "last_size": lag("size").over(instrument_window()),
            }
        )
        .fillna(0.0, ["all_sizes", "week_sizes", "last_size"])
    )

    def build_log_mean_expr(sum_expr: str, count_expr: str) -> str:
        return f"ln(({sum_expr} + {_PRIOR_DAYS * _PRIOR_VOLATILITY}) / ({count_expr} + {_PRIOR_DAYS}))"

    features = {
        "past_odds": "ln((large_moves + 1) / (seen - large_moves + 2))",
        "usual_size": build_log_mean_expr("all_sizes", "seen"),
        "recent_size": build_log_mean_expr("week_sizes", "least(seen, 5)"),
        "after_jump": f"double(last_size >= {RETURN_LIMIT})",
        "days_waited": "ln(datediff(trade_date, previous_date))",
        "over_weekend": "double(weekday(trade_date) < weekday(previous_date))",
    }
    train_df, test_df = _train_test_split(
        daily_stats, "double(large_move)", features, first_day
    )
    if reg_param := _compute_reg_param(train_df):
        model = LogisticRegression(regParam=reg_param, maxIter=25, tol=1e-4).fit(
            train_df
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.expr("1 / (1 + exp(-past_odds))")
    return test_df.select(*DAY_KEY, "large_move", probability.alias("move_probability"))


def _train_test_split(
    daily_stats: DataFrame, label: str, features: dict[str, str], first_day: date | str
) -> tuple[DataFrame, DataFrame]:
    """Build training and test sets, split at ``first_day``, in a single pass over the bars."""
    columns = {
        name: F.expr(expr) for name, expr in {**features, "label": label}.items()
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(materialize(daily_stats.withColumns(columns)))
    is_train = F.expr(f"trade_date < DATE '{as_day(first_day)}'")
    return examples.filter(is_train), examples.filter(~is_train)


def _compute_reg_param(train_df: DataFrame) -> float | None:
    """Return the regularization strength, or None if the data is empty or has constant labels."""
    n_examples, labels_vary = train_df.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    if not labels_vary:
        log.warning(
            "No model can be fitted; forecasting from each instrument's own past"
        )
        return None
    return max(_PRIOR_EXAMPLES / n_examples, _MIN_REG_PARAM)


def next_day_volume_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted, actual and previous-day log volume for the latest days in ``data_dir``."""
    return volume_forecast(read_table(spark, data_dir, "bars"), FIRST_FORECAST_DAY)


def large_move_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and outcome of a move over 2% for the latest days in ``data_dir``."""
    return large_move_forecast(read_table(spark, data_dir, "bars"), FIRST_FORECAST_DAY)
