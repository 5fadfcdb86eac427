"""Tests for the ARIMA operator on simulated series with known parameters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import arima
from larder.operators.arima import Order
from larder.operators.forecasts import expected_demand
from larder.operators.series import DemandSeries
from tests import brute_force
from tests.comparing import index_by_key


def make_demand_series(spark, demand):
    weeks = tuple(range(4, 4 + 7 * len(demand[0]), 7))
    rows = [
        (1, item_id, dict(zip(weeks, map(int, counts))))
        for item_id, counts in enumerate(demand)
    ]
    sales_df = spark.createDataFrame(
        rows, "place_id long, item_id long, sales map<int, long>"
    )
    return DemandSeries(sales_df, weeks, weekly_records=0)


def simulate_arima_series(ar, ma, num_weeks, seed):
    shocks = np.random.default_rng(seed).normal(0, 1_000, num_weeks)
    diffs = np.convolve(shocks, [1, *ma])[:num_weeks]
    for week in range(len(ar), num_weeks):
        diffs[week] += np.dot(ar, diffs[week - len(ar) : week][::-1])
    return diffs.cumsum().round()


def test_fit_recovers_coefficients_from_long_series(spark):
    ar, ma = [0.6, -0.4], [0.3, 0.5]
    series = make_demand_series(
        spark, [simulate_arima_series(ar, ma, 3_000, seed) for seed in range(3)]
    )
    models = arima.fit(series).collect()
    assert len(models) == 3
    for model in models:
        assert model.ar + model.ma == pytest.approx(ar + ma, abs=0.1)
        assert model.sigma2 == pytest.approx(1e6, rel=0.1)
        assert model.converged


@pytest.mark.parametrize(
    "order, lags",
    [
        (Order(3, 1, 1), [1]),
        (Order(1, 0, 3), []),
        (Order(1, 2, 0), [1, 1]),
        (Order(0, 1, 0), [1]),
        (Order(1, 1, 1, season=4), [1, 4]),
    ],
)
def test_forecast_beyond_stored_horizon_matches_reference(spark, order, lags):
    demand = [simulate_arima_series([0.5], [0.4], 60, seed) for seed in range(4)]
    models_df = arima.fit(make_demand_series(spark, demand), order, steps=1)
    rows = index_by_key(models_df.withColumn("path", expected_demand(25)), "item_id")
    for item_id, counts in enumerate(demand):
        expected = brute_force.forecast(
            counts, rows[item_id]["ar"], rows[item_id]["ma"], 25, lags
        )
        assert rows[item_id]["path"] == pytest.approx(expected, abs=1e-4)


def test_fit_is_independent_of_block_size(spark, monkeypatch):
    series = make_demand_series(spark, np.random.default_rng(3).poisson(2, (40, 80)))
    batched_models = index_by_key(arima.fit(series), "item_id")
    monkeypatch.setattr(arima, "VALUES_PER_BLOCK", 1)
    assert index_by_key(arima.fit(series), "item_id") == batched_models


@pytest.mark.parametrize("weeks", [1, 2, 3, 30])
def test_forecasts_degenerate_series(spark, weeks):
    demand = [
        [4] * weeks,
        range(weeks),
        [9] + [0] * (weeks - 1),
        [t % 2 for t in range(weeks)],
    ]
    models = index_by_key(arima.fit(make_demand_series(spark, demand)), "item_id")
    assert len(models) == 4
    assert (models[0]["ar"], models[0]["ma"], models[0]["aic"]) == (
        [0, 0],
        [0, 0],
        None,
    )
    assert models[0]["forecast"] == [4] * 12


def test_drops_only_series_with_invalid_coefficients(spark):
    ar = F.expr(
        "CASE item_id WHEN 3 THEN array(1D) WHEN 5 THEN array(double('NaN')) WHEN 8 THEN NULL "
        "ELSE array(0.5D) END"
    )
    series = make_demand_series(spark, np.random.default_rng(3).poisson(2, (30, 20)))
    series_with_coefficients = series.transform(
        lambda df: df.withColumns({"ar": ar, "ma": F.lit([0.1])})
    )
    valid_models = index_by_key(
        arima.apply_coefficients(series_with_coefficients, Order(1, 1, 1)), "item_id"
    )
    assert set(valid_models) == set(range(30)) - {3, 5, 8}


def test_failed_fit_reports_error(spark):
    (fit,) = arima.fit_all(
        make_demand_series(spark, [[1, 2, 3]]), Order(0, 1, 1, season=52)
    ).collect()
    assert fit.ar is None and "too short" in fit.error


def test_rejects_non_stationary_coefficients():
    with pytest.raises(ValueError, match="not stationary"):
        Order.of([0.9, 0.3], [])
