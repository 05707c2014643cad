"""Validate approximations against exact results, and models against brute force or holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from barmill.analytics.returns import DAILY_RETURNS_SQL, LIMITED_RETURNS_SQL
from barmill.models import forecasts, sketches
from barmill.models.factors import statistical_risk_factors_query
from barmill.models.segments import trading_pattern_segments_query
from barmill.models.similarity import (
    approx_similar_instruments_query,
    find_similar_instruments,
)
from barmill.models.unusual_days import score_unusual_days, unusual_day_scores_query
from barmill.models.volatility import (
    fit_volatility_models,
    forecast_volatility,
    volatility_model_forecast_query,
)
from barmill.operators.bars import COMPLETE_BARS_SQL, TIMED_BARS_SQL
from barmill.operators.candles import DAILY_PRICES_SQL
from barmill.operators.neighbours import find_nearest_neighbours
from barmill.sources.tables import read_table
from tests.builders import make_bar, make_bars_df
from tests.comparison import assert_same_rows, collect_sorted_rows, fetch_sql_rows

START_DATE = date(2020, 1, 1)


def load_clipped_returns(data_dir):
    """Load clipped returns by instrument and date for instruments with at least 20 returns."""
    sql = f"SELECT * FROM ({LIMITED_RETURNS_SQL}) QUALIFY count(*) OVER (PARTITION BY isin) >= 20"
    returns_pdf = pd.DataFrame(
        fetch_sql_rows(data_dir, sql), columns=["isin", "day", "value"]
    )
    return (
        returns_pdf.pivot(index="isin", columns="day", values="value")
        .astype(float)
        .fillna(0)
    )


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, data_dir):
    sql = f"""
        SELECT kind, date_trunc(kind, trade_date)::DATE AS start, count(*), count(DISTINCT isin),
            count(DISTINCT (isin, trade_date, trade_time))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM ({COMPLETE_BARS_SQL}))
        GROUP BY kind, start
    """
    rows = collect_sorted_rows(
        sketches.approx_active_instruments_query(spark, data_dir)
    )
    for estimate, exact in zip(
        rows, sorted(fetch_sql_rows(data_dir, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    def collect_estimates(bars):
        estimates_df = sketches.estimate_active_instruments(
            sketches.build_daily_activity_sketches(bars)
        )
        return collect_sorted_rows(estimates_df.drop("bar_count"))

    bars = read_table(spark, sample_dir, "bars")
    assert collect_estimates(bars.union(bars).repartition(7)) == collect_estimates(bars)


def test_volume_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT isin, list_sort(list(traded_volume)) FROM ({COMPLETE_BARS_SQL}) GROUP BY isin"
    volumes = dict(fetch_sql_rows(data_dir, sql))
    rows = collect_sorted_rows(sketches.approx_volume_quantiles_query(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        isin: len(values) for isin, values in volumes.items()
    }
    for isin, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = int((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in volumes[isin][max(min_rank - 1, 0) : max_rank]


def test_busiest_instruments_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    isin_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 40 = 1 THEN 'busy' ELSE string(id) END"
    bars = (
        make_bars_df(spark, [make_bar("any", START_DATE, "09:00", 1.0)])
        .withColumn("id", expr("explode(sequence(1, 60000))"))
        .withColumn("isin", expr(isin_expr))
        .repartition(4)
    )
    busy, hot = collect_sorted_rows(
        sketches.find_busiest_instruments(bars, share=0.015)
    )
    assert busy == ("busy", pytest.approx(1000, abs=225), 60000)
    assert hot == ("hot", pytest.approx(20000, abs=225), 60000)


def test_busiest_instrument_counts_are_within_tolerance(spark, data_dir):
    sql = f"SELECT isin, count(*) FROM ({COMPLETE_BARS_SQL}) GROUP BY isin"
    counts = dict(fetch_sql_rows(data_dir, sql))
    total = sum(counts.values())
    rows = collect_sorted_rows(
        sketches.approx_busiest_instruments_query(spark, data_dir)
    )
    assert {row[0] for row in rows} >= {
        isin for isin in counts if counts[isin] >= 0.002 * total
    }
    for isin, estimate, total_bars in rows:
        assert total_bars == total and counts[isin] >= 0.001 * total
        assert abs(estimate - counts[isin]) <= 0.001 * total


def compute_exact_similarities(data_dir):
    returns = load_clipped_returns(data_dir)
    returns = returns[returns.any(axis=1)]
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    return pd.DataFrame(
        np.inner(unit_vectors, unit_vectors), returns.index, returns.index
    )


def test_similarity_search_has_high_recall_with_small_blocks(spark, sample_dir):
    exact_scores = compute_exact_similarities(sample_dir)
    rows = collect_sorted_rows(
        find_similar_instruments(read_table(spark, sample_dir, "bars"), block_rows=12)
    )
    hits = [
        row[3] >= exact_scores[row[0]].drop(row[0]).nlargest(5).iloc[-1] - 1e-6
        for row in rows
    ]
    assert len(hits) == 5 * len(exact_scores)
    assert np.mean(hits) >= 0.9


def test_similar_instruments_match_brute_force_search(spark, data_dir):
    exact_scores = compute_exact_similarities(data_dir)
    rows = collect_sorted_rows(approx_similar_instruments_query(spark, data_dir))
    assert len({(row[0], row[2]) for row in rows}) == len(rows) == 5 * len(exact_scores)
    for isin, rank, neighbour_isin, similarity in rows:
        assert similarity == pytest.approx(
            exact_scores[isin].drop(isin)[neighbour_isin]
        )
        assert similarity == pytest.approx(
            exact_scores[isin].drop(isin).nlargest(rank).iloc[-1]
        )


def test_risk_factors_are_the_leading_singular_vectors(spark, data_dir):
    returns = load_clipped_returns(data_dir)
    rows = collect_sorted_rows(statistical_risk_factors_query(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (factor_no, day) for factor_no in (1, 2, 3) for day in returns.columns
    ]
    if rows:
        factors = np.array([row[2] for row in rows]).reshape(3, -1)
        projection_norms = np.linalg.norm(returns.to_numpy() @ factors.T, axis=0)
        assert factors @ factors.T == pytest.approx(np.eye(3))
        assert projection_norms == pytest.approx(
            np.linalg.svd(returns, compute_uv=False)[:3]
        )


def test_volume_forecast_outperforms_previous_day_baseline(spark, data_dir):
    sql = f"""
        SELECT isin, trade_date, ln(volume),
            lag(ln(volume)) OVER (PARTITION BY isin ORDER BY trade_date) AS previous
        FROM ({DAILY_PRICES_SQL})
        WHERE volume > 0
        QUALIFY previous IS NOT NULL AND trade_date >= '2022-07-01'
    """
    rows = collect_sorted_rows(
        forecasts.next_day_volume_forecast_query(spark, data_dir)
    )
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(data_dir, sql))
    actual, previous, predicted = np.array([row[2:] for row in rows]).reshape(-1, 3).T
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        previous - actual
    )


def test_every_holdout_day_with_a_return_has_valid_probability(spark, data_dir):
    sql = f"""
        SELECT isin, trade_date, abs(daily_return) > 0.02 FROM ({DAILY_RETURNS_SQL})
        WHERE trade_date >= '2022-07-01'
    """
    rows = collect_sorted_rows(forecasts.large_move_classifier_query(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(data_dir, sql))
    assert all(0 <= row[3] <= 1 for row in rows)


def test_large_move_classifier_meets_minimum_auc(spark, sample_dir):
    predictions_pdf = (
        forecasts.large_move_classifier_query(spark, sample_dir).toArrow().to_pandas()
    )
    ranks = predictions_pdf["move_probability"].rank()[predictions_pdf["large_move"]]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(predictions_pdf) - len(ranks))
    assert auc >= 0.62


@pytest.mark.parametrize(
    "forecast", [forecasts.volume_forecast, forecasts.large_move_forecast]
)
def test_forecast_has_no_lookahead_bias(spark, awkward_dir, forecast):
    def predict_through_july_8(bars):
        rows = collect_sorted_rows(
            forecast(bars, "2022-07-01").where("trade_date <= '2022-07-08'")
        )
        return {row[:2]: row[-1] for row in rows}

    bars = read_table(spark, awkward_dir, "bars")
    factor = expr("IF(trade_date >= '2022-07-08', 3, 1)")
    scaled_columns = {
        name: bars[name] * factor for name in ("start_price", "traded_volume")
    }
    scaled_bars = bars.withColumns(scaled_columns)
    assert predict_through_july_8(scaled_bars) == pytest.approx(
        predict_through_july_8(bars)
    )


def test_segment_shares_match_sql(spark, data_dir):
    sql = f"""
        SELECT isin, avg((hour(bar_ts) < 11)::INT), avg((hour(bar_ts) BETWEEN 11 AND 14)::INT),
            avg((hour(bar_ts) >= 15)::INT)
        FROM ({TIMED_BARS_SQL})
        GROUP BY isin
        HAVING count(*) >= 20
    """
    rows = collect_sorted_rows(trading_pattern_segments_query(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(data_dir, sql))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    segments_pdf = (
        trading_pattern_segments_query(spark, sample_dir).toArrow().to_pandas()
    )
    shares = segments_pdf.filter(like="share")
    residuals = shares - shares.groupby(segments_pdf["segment_no"]).transform("mean")
    assert set(segments_pdf["segment_no"]) == {0, 1, 2, 3}
    assert (
        np.linalg.norm(residuals) ** 2
        <= 0.25 * np.linalg.norm(shares - shares.mean()) ** 2
    )


def test_volatility_models_recover_simulated_garch_process(spark):
    rng = np.random.default_rng(7)
    alpha, beta, long_run_variance = 0.15, 0.8, 1e-4
    variance, price, bars = np.full(20, long_run_variance), np.full(20, 50.0), []
    for offset in range(800):
        returns = rng.normal(0, np.sqrt(variance))
        price *= 1 + returns
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * returns**2
            + beta * variance
        )
        bars += [
            make_bar(f"{n:02}", START_DATE + timedelta(offset), "09:00", price[n])
            for n in range(20)
        ]

    forecast_pdf = forecast_volatility(make_bars_df(spark, bars)).toArrow().to_pandas()
    forecast_pdf = forecast_pdf.sort_values(["isin", "days_ahead"])
    next_day_pdf = forecast_pdf[forecast_pdf["days_ahead"] == 1]
    assert next_day_pdf["alpha"].median() == pytest.approx(alpha, abs=0.03)
    assert next_day_pdf["beta"].median() == pytest.approx(beta, abs=0.05)
    error = np.linalg.norm(next_day_pdf["daily_volatility"] - np.sqrt(variance))
    assert error < 0.3 * np.linalg.norm(np.sqrt(long_run_variance) - np.sqrt(variance))
    cumulative_variance = (
        (forecast_pdf["daily_volatility"] ** 2).groupby(forecast_pdf["isin"]).cumsum()
    )
    assert list(forecast_pdf["period_volatility"] ** 2) == pytest.approx(
        list(cumulative_variance)
    )


def test_forecasts_are_stable_for_short_constant_volatility_series(spark):
    prices = 50 * np.cumprod(
        1 + np.random.default_rng(9).normal(0, 0.01, (40, 100)), axis=0
    )
    bars = [
        make_bar(str(n), START_DATE + timedelta(offset), "09:00", price)
        for (offset, n), price in np.ndenumerate(prices)
    ]
    models_df = fit_volatility_models(make_bars_df(spark, bars))
    assert all(
        0.5 < row.next_variance / row.long_run_variance < 2
        for row in models_df.collect()
    )


def test_every_instrument_with_a_return_has_finite_risk_metrics(spark, data_dir):
    forecast_df = volatility_model_forecast_query(spark, data_dir)
    isins_with_returns = fetch_sql_rows(
        data_dir, f"SELECT DISTINCT isin FROM ({DAILY_RETURNS_SQL})"
    )
    assert collect_sorted_rows(forecast_df.select("isin")) == sorted(
        isins_with_returns * 5
    )
    assert all(
        0 <= value < math.inf
        for row in collect_sorted_rows(forecast_df)
        for value in row[4:]
    )
    fractions_df = forecast_df.select("alpha", "beta", "value_at_risk", "tail_weight")
    assert all(
        0 <= value < 1 for row in collect_sorted_rows(fractions_df) for value in row
    )


def test_price_outlier_increases_tail_weight_and_high_volatility_is_not_clipped(spark):
    rng = np.random.default_rng(10)
    volatilities = {"calm": 0.01, "wild": 0.25}
    prices = {
        isin: 50 * np.exp(rng.normal(0, sigma, 200).cumsum())
        for isin, sigma in volatilities.items()
    }
    prices["spiked"] = prices["calm"] * np.where(np.arange(200) == 100, 10, 1)
    bars = [
        make_bar(isin, START_DATE + timedelta(offset), "09:00", price)
        for isin in prices
        for offset, price in enumerate(prices[isin])
    ]
    rows_by_isin = {
        row.isin: row
        for row in forecast_volatility(make_bars_df(spark, bars), 1).collect()
    }
    assert rows_by_isin["wild"].daily_volatility == pytest.approx(0.25, rel=0.2)
    assert rows_by_isin["calm"].value_at_risk == pytest.approx(0.0233, rel=0.2)
    assert (
        rows_by_isin["calm"].value_at_risk < rows_by_isin["spiked"].value_at_risk < 0.06
    )
    assert rows_by_isin["calm"].tail_weight < rows_by_isin["spiked"].tail_weight


def test_model_fits_small_training_set_and_warns_only_when_empty(spark, caplog):
    volumes = [100 if offset % 2 else 10_000 for offset in range(16)]
    bars = [
        make_bar("A", START_DATE + timedelta(n), "09:00", 1.0, volume)
        for n, volume in enumerate(volumes)
    ]

    def compute_holdout_error(split_date):
        rows = collect_sorted_rows(
            forecasts.volume_forecast(make_bars_df(spark, bars), split_date)
        )
        return math.dist([row[-1] for row in rows[-2:]], np.log(volumes[-2:]))

    fitted_error = compute_holdout_error(START_DATE + timedelta(14))
    assert "No model" not in caplog.text
    assert fitted_error < compute_holdout_error(START_DATE) / 2
    assert "No model can be fitted" in caplog.text


def test_neighbour_recall_on_random_vectors_with_one_third_duplicates(spark):
    unit_vectors = np.random.default_rng(11).normal(size=(1500, 40))
    unit_vectors[::3] = unit_vectors[0]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    input_rows = [(str(n), vector) for n, vector in enumerate(unit_vectors.tolist())]
    rows = collect_sorted_rows(
        find_nearest_neighbours(
            spark.createDataFrame(input_rows, ["id", "vector"]), count=5
        )
    )
    fifth_best = np.sort(unit_vectors @ unit_vectors.T)[:, -6]
    assert len(rows) == 5 * len(unit_vectors)
    assert (
        np.mean(
            [
                row[3] >= fifth_best[int(row[0])] - 1e-9
                for row in rows
                if int(row[0]) % 3
            ]
        )
        >= 0.8
    )


def test_injected_anomalies_are_flagged_with_expected_feature(spark):
    rng = np.random.default_rng(8)
    anomalies = {
        (0, 20): {"traded_volume": 500_000},
        (1, 30): {"max_price": 500.0},
        (2, 40): {"trade_time": "23:00"},
    }
    bars = [
        make_bar(
            str(n),
            START_DATE + timedelta(offset),
            trade_time,
            rng.normal(50, 0.2),
            int(rng.integers(80, 120)),
        )
        | anomalies.get((n, offset), {})
        for n in range(4)
        for offset in range(60)
        for trade_time in ("09:00", "12:00", "16:00")
    ]
    unusual_df = score_unusual_days(make_bars_df(spark, bars)).where("is_unusual")
    assert collect_sorted_rows(
        unusual_df.select("isin", "trade_date", "main_trait")
    ) == [
        (str(n), START_DATE + timedelta(offset), feature)
        for (n, offset), feature in zip(anomalies, ("volume", "range", "timing"))
    ]


def test_every_day_with_bars_has_finite_anomaly_score(spark, data_dir):
    rows = collect_sorted_rows(
        unusual_day_scores_query(spark, data_dir).select("isin", "trade_date", "score")
    )
    expected_keys = fetch_sql_rows(
        data_dir, f"SELECT isin, trade_date FROM ({DAILY_PRICES_SQL})"
    )
    assert_same_rows([row[:2] for row in rows], expected_keys)
    assert all(math.isfinite(row[2]) for row in rows)
