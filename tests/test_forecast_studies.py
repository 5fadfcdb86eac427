"""Test jobs that fit models on demand against full-covariance reference calculations."""

import json
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from larder.plans import forecast_studies as studies
from tests import brute_force
from tests.brute_force import assert_good_fits, filter_eligible_series
from tests.comparing import index_by_key, records, run_sql, to_sorted_tuples
from tests.made_up import order_tables, write_tables

SERIES_KEYS = ("place_id", "item_id")


@pytest.fixture(scope="module")
def series(source):
    return brute_force.demand_series(source)[0]


def compute_reference_forecast(demand, model, steps):
    return brute_force.forecast(demand, model["ar"], model["ma"], steps)


def test_on_demand_forecast_covers_the_requested_series(spark, source, series):
    requested_keys = (
        spark.read.parquet(f"{source}/forecast_requests.parquet")
        .select(*SERIES_KEYS)
        .collect()
    )
    models = index_by_key(studies.on_demand_forecast(spark, source), *SERIES_KEYS)
    assert set(models) == set(map(tuple, requested_keys)) & set(series)
    assert_good_fits([(series[key], model) for key, model in models.items()])
    for key, model in models.items():
        assert model["forecast"] == pytest.approx(
            compute_reference_forecast(series[key], model, 12), abs=1e-6
        )


def test_on_demand_forecast_accepts_series_keys_and_horizon(spark, messy):
    keys_df = spark.createDataFrame(
        [(4, 1), (4, 1), (4, 404), (None, 1)], list(SERIES_KEYS)
    )
    (row,) = studies.on_demand_forecast(spark, messy, keys_df, steps=2).collect()
    assert row.forecast == [2, 2]


def test_on_demand_documents_return_one_response_per_request(spark, messy):
    requests = index_by_key(run_sql("FROM forecast_requests", messy), "request_id")
    models = index_by_key(
        studies.on_demand_forecast(spark, messy).drop("ar", "ma"), *SERIES_KEYS
    )
    responses = index_by_key(studies.on_demand_documents(spark, messy), "request_id")
    assert set(responses) == set(requests)
    for request_id, request in requests.items():
        key = (request["place_id"], request["item_id"])
        if None in key:
            expected = "invalid_request", {"error": "Missing place_id or item_id"}
        elif key in models:
            expected = "ok", models[key]
        else:
            expected = "no_data", {
                "error": "No data available for given place_id and item_id"
            }
        assert (
            responses[request_id]["status"],
            json.loads(responses[request_id]["document"]),
        ) == expected


def test_low_order_forecast_covers_every_series(spark, source, series):
    models = index_by_key(studies.low_order_forecast(spark, source), *SERIES_KEYS)
    assert set(models) == set(series)
    for key, model in models.items():
        model |= {"ar": [model["ar1"]], "ma": [model["ma1"]]}
        assert model["forecast"] == pytest.approx(
            compute_reference_forecast(series[key], model, 30), abs=1e-6
        )
    fits = [(series[key], model) for key, model in models.items()]
    assert brute_force.check_gains_over_baseline(fits).min() > -0.5


def test_fulfilled_forecast_trains_on_fulfilled_lines_only(spark, source):
    series, weeks = brute_force.demand_series(source, "status = 'Fulfilled'")
    models = index_by_key(
        studies.fulfilled_demand_forecast(spark, source), *SERIES_KEYS
    )
    assert set(models) == set(filter_eligible_series(series))
    assert_good_fits([(series[key], model) for key, model in models.items()])
    for key, model in models.items():
        assert model["nonzero_weeks"] == np.count_nonzero(series[key])
        assert model["training_data_points"] == len(weeks)
        clipped_forecast = compute_reference_forecast(series[key], model, 12).clip(0)
        assert model["predictions"] == pytest.approx(clipped_forecast, abs=0.00501)


def test_fixed_coefficient_forecast_covers_every_series(spark, source, series):
    rows = index_by_key(
        studies.forecast_from_given_coefficients(spark, source), *SERIES_KEYS, "step"
    )
    last_week = brute_force.demand_series(source)[1][-1]
    assert len(rows) == 12 * len(series)
    for key, demand in series.items():
        expected = brute_force.forecast(demand, [0.5, 0.25], [-0.6, -0.1], 12)
        for step, value in enumerate(expected, 1):
            assert rows[*key, step]["forecast"] == pytest.approx(value, abs=1e-9)
            assert rows[*key, step]["target_week"] == last_week + timedelta(weeks=step)


def test_history_and_forecast_weeks_are_contiguous(spark, messy):
    series, weeks = brute_force.demand_series(messy)
    rows = index_by_key(
        studies.history_with_forecast(spark, messy), *SERIES_KEYS, "week_starting"
    )
    assert len(rows) == len(series) * (len(weeks) + 20)
    fits = []
    for key, demand in series.items():
        history_rows = [rows[*key, week] for week in weeks]
        forecast_rows = [
            rows[*key, weeks[-1] + timedelta(weeks=step)] for step in range(1, 21)
        ]
        assert [row["total_orders"] for row in history_rows] == list(demand)
        assert {(row["kind"], row["forecast"]) for row in history_rows} == {
            ("Historical Data", None)
        }
        assert {(row["kind"], row["total_orders"]) for row in forecast_rows} == {
            ("Forecast", None)
        }
        forecast = [row["forecast"] for row in forecast_rows]
        assert forecast == pytest.approx(
            compute_reference_forecast(demand, forecast_rows[-1], 20), abs=1e-6
        )
        fits.append((demand, forecast_rows[0]))
    assert_good_fits(fits)


def test_backtest_excludes_holdout_weeks_from_training(spark, source, series):
    rows = index_by_key(
        studies.forecast_backtest(spark, source), *SERIES_KEYS, "weeks_held_out"
    )
    train_series = filter_eligible_series(
        {
            (*key, holdout): y[:-holdout]
            for key, y in series.items()
            for holdout in (12, 24, 36)
        }
    )
    assert set(rows) == set(train_series)
    for holdout in (12, 24, 36):
        assert_good_fits(
            [(train_series[key], row) for key, row in rows.items() if key[2] == holdout]
        )
    for key, row in rows.items():
        actuals = series[key[:2]][len(train_series[key]) :][:12]
        predicted = compute_reference_forecast(train_series[key], row, 12).clip(0)
        assert row["actuals"] == list(actuals)
        assert row["predictions"] == pytest.approx(predicted, abs=1e-6)
        assert row["mae"] == pytest.approx(np.abs(actuals - predicted).mean(), abs=1e-6)
        assert row["naive_mae"] == pytest.approx(
            np.abs(actuals - train_series[key][-1]).mean()
        )
    assert sum(row["mae"] - row["naive_mae"] for row in rows.values()) < 0


def test_accuracy_is_weighted_by_item_demand(spark, tmp_path):
    demand = {
        (1, 1): [2] * 20 + [4, 4],
        (1, 2): [3] * 20 + [1, 3],
        (2, 1): [1] * 20 + [0, 0],
    }
    source = write_tables(tmp_path, **order_tables(demand | {(3, 1): [5] * 21}))
    accuracy_df = studies.forecast_accuracy_by_place(spark, source, weeks_held_out=[2])
    assert to_sorted_tuples(accuracy_df) == [
        (1, 2, 12, 0.5, 0.5, 10 / 12 - 1),
        (2, 1, 0, None, None, None),
    ]


def test_order_selection_chooses_lowest_aic(spark, source, series):
    rows = index_by_key(
        studies.forecast_order_selection(spark, source), *SERIES_KEYS, "p", "q"
    )
    orders = list(product(range(3), repeat=2))
    assert set(rows) == {
        (*key, *order) for key in filter_eligible_series(series) for order in orders
    }
    assert all((len(row["ar"]), len(row["ma"])) == key[2:] for key, row in rows.items())
    for key in filter_eligible_series(series):
        best_order = min(orders, key=lambda order: rows[*key, *order]["aic"] or 0)
        assert [order for order in orders if rows[*key, *order]["chosen"]] == [
            best_order
        ]

    fits_with_ma = [(series[key[:2]], row) for key, row in rows.items() if row["q"]]
    assert brute_force.check_gains_over_baseline(fits_with_ma).min() > -0.5
    for key, row in rows.items():
        diffs, p = np.diff(series[key[:2]]), row["p"]
        if p and not row["q"] and diffs.any():
            gamma = np.correlate(diffs, diffs, "full")[len(diffs) - 1 :]
            lags = np.abs(np.subtract.outer(range(p), range(p)))
            yule_walker = np.linalg.solve(gamma[lags], gamma[1 : p + 1])
            baseline_loglik, _ = brute_force.log_likelihood(diffs, yule_walker, [])
            assert p + 1 - row["aic"] / 2 > baseline_loglik - 0.01


def test_seasonal_fits_reach_grid_search_likelihood(spark, source, series):
    models = index_by_key(studies.seasonal_arima_forecast(spark, source), *SERIES_KEYS)
    assert set(models) == set(filter_eligible_series(series))

    def expand_ma_coefficients(ma1, seasonal_ma):
        return [ma1, *[0] * 50, seasonal_ma, ma1 * seasonal_ma]

    differenced_series, fitted_logliks = [], []
    for key, model in models.items():
        ma = expand_ma_coefficients(model["ma1"], model["seasonal_ma"])
        expected = brute_force.forecast(series[key], [], ma, 12, (1, 52))
        assert model["forecast"] == pytest.approx(expected, abs=1e-6)
        diffs = brute_force.difference_series(series[key], (1, 52))
        if diffs.any():
            differenced_series.append(diffs)
            fitted_logliks.append(brute_force.log_likelihood(diffs, [], ma)[0])
        else:
            assert not any(ma)
    grid = product(np.sin(np.linspace(-np.pi / 2, np.pi / 2, 25)), repeat=2)
    grid_logliks = [
        brute_force.log_likelihood(
            np.array(differenced_series), [], expand_ma_coefficients(*params)
        )[0]
        for params in grid
    ]
    assert (
        np.array(fitted_logliks) > np.max(grid_logliks, axis=0) - 0.5
    ).mean() >= 0.99


def test_seasonal_model_requires_two_years_of_history(spark, tmp_path):
    source = write_tables(tmp_path, **order_tables({(1, 1): [1, 2] * 51 + [1]}))
    assert records(studies.seasonal_arima_forecast(spark, source)) == []
