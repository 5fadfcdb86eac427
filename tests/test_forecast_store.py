"""Tests for training, storing and serving forecast models."""

import json
import logging
import shutil
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import arima
from larder.plans import demand, demand_sql
from larder.plans import forecast_serving as serving
from larder.plans import forecast_training as training
from larder.settings import AS_OF
from larder.sources import folders
from larder.sources.forecast_store import ForecastStore
from larder.sources.tables import Tables
from larder.sources.versions import read_published
from tests import brute_force
from tests.brute_force import assert_good_fits, filter_eligible_series
from tests.comparing import assert_results_equal, index_by_key, run_sql
from tests.made_up import make_arrow_table

SERIES_KEYS = ("place_id", "item_id")
NO_DEMAND_RESPONSE = {
    "current_weekly_orders": 0,
    "latest_week": "No recent data",
    "data_available": False,
}
ROUNDING_TOLERANCE = 0.00501
WEEKS_TO_MAX_DATE = (date.max - AS_OF.date()).days // 7


@pytest.fixture(scope="module")
def store(source, tmp_path_factory):
    return str(tmp_path_factory.mktemp("forecasts"))


@pytest.fixture(scope="module")
def models(spark, source, store):
    """Return trained models by key, with a reference forecast (``path``) and ``current`` demand."""
    series, _ = brute_force.demand_series(source)
    current_demand = index_by_key(
        run_sql(demand_sql.CURRENT_WEEKLY_DEMAND, source), *SERIES_KEYS
    )
    rows = index_by_key(
        training.train_forecast_models(spark, source, store), *SERIES_KEYS
    )
    for key, row in rows.items():
        row["path"] = brute_force.forecast(series[key], row["ar"], row["ma"], 104)
        row["current"] = current_demand[key]["current_weekly_orders"]
    return rows


@pytest.fixture
def no_fitting(models, monkeypatch):
    monkeypatch.setattr(
        arima, "fit_all", lambda *_: pytest.fail("the store was not used")
    )


def test_training_fits_every_eligible_series(source, models):
    series, weeks = brute_force.demand_series(source)
    assert set(models) == set(filter_eligible_series(series))
    assert_good_fits([(series[key], model) for key, model in models.items()])
    for (place_id, item_id), model in models.items():
        assert model["model_key"] == f"{place_id}_{item_id}"
        assert (model["training_data_points"], model["last_week"]) == (
            len(weeks),
            weeks[-1],
        )


def test_forecast_table_replaces_previous_version(
    spark, source, store, models, no_fitting, tmp_path
):
    serving.forecast_all_series(spark, source, store, str(tmp_path), steps=2)
    serving.forecast_all_series(spark, source, store, str(tmp_path))
    rows = index_by_key(read_published(spark, str(tmp_path)), *SERIES_KEYS, "step")
    assert len(rows) == 12 * len(models)
    for (*key, step), row in rows.items():
        model = models[tuple(key)]
        assert row["raw_forecast"] == pytest.approx(model["path"][step - 1], abs=1e-6)
        assert row["prediction"] == pytest.approx(
            max(row["raw_forecast"], 0), abs=ROUNDING_TOLERANCE
        )
        assert row["target_week"] == model["last_week"] + timedelta(weeks=step)
        assert row["forecast_date"] == date(2025, 1, 11) + timedelta(weeks=step)


def test_intervals_use_exact_conditional_std_errors(
    spark, source, store, models, no_fitting
):
    rows = index_by_key(
        serving.forecast_intervals(spark, source, store), *SERIES_KEYS, "step"
    )
    assert len(rows) == 12 * len(models)
    for key, model in models.items():
        parameters = (
            model[name] for name in ("training_data_points", "ar", "ma", "sigma2")
        )
        for step, std_error in enumerate(brute_force.std_errors(*parameters, 12), 1):
            row, point_forecast = rows[*key, step], model["path"][step - 1]
            bounds = [
                max(point_forecast + sign * 1.96 * std_error, 0) for sign in (-1, 1)
            ]
            actual = [row["std_error"], row["lower_bound"], row["upper_bound"]]
            assert actual == pytest.approx([std_error, *bounds], abs=1e-6)


def test_report_returns_expected_row_per_request(
    spark, source, store, models, no_fitting
):
    requests = index_by_key(run_sql("FROM forecast_requests", source), "request_id")
    current_demand = index_by_key(
        run_sql(demand_sql.CURRENT_WEEKLY_DEMAND, source), *SERIES_KEYS
    )
    report = index_by_key(
        serving.forecast_report(spark, source, store=store), "request_id"
    )
    assert set(report) == set(requests)
    for request_id, request in requests.items():
        key = (request["place_id"], request["item_id"])
        steps = 12 if request["steps"] is None else request["steps"]
        row, expected = report[request_id], dict.fromkeys(report[request_id])
        expected |= {
            "request_id": request_id,
            **dict(zip(SERIES_KEYS, key)),
            "steps": steps,
        }
        expected["status"] = "invalid_request"
        if all(key) and steps >= 1:
            expected |= {
                **current_demand.get(key, NO_DEMAND_RESPONSE),
                "status": "no_model",
            }
        if (
            expected["status"] == "no_model"
            and key in models
            and steps > WEEKS_TO_MAX_DATE
        ):
            expected["status"] = "failed"
        elif expected["status"] == "no_model" and key in models:
            model, current_orders = models[key], expected["current_weekly_orders"]
            metrics = {
                "predictions": model["path"][:steps].clip(0),
                "total_predicted_period": sum(row["predictions"]),
                "average_predicted_weekly": np.mean(row["predictions"]),
                "difference": row["average_predicted_weekly"] - current_orders,
                "percentage_change": (
                    100 * row["difference"] / current_orders if current_orders else None
                ),
            }
            expected |= {
                name: pytest.approx(x, abs=ROUNDING_TOLERANCE)
                for name, x in metrics.items()
            }
            expected |= {name: model[name] for name in ("aic", "training_data_points")}
            expected["dates"] = [
                date(2025, 1, 18) + timedelta(weeks=n) for n in range(steps)
            ]
            expected["status"] = "ok"
        assert row == expected
    assert {row["status"] for row in report.values()} >= {
        "ok",
        "no_model",
        "invalid_request",
    }


def test_report_supports_horizons_up_to_max_date(
    spark, source, store, models, no_fitting
):
    horizons = [12, 143, 144, 10_001, 100_000, WEEKS_TO_MAX_DATE, WEEKS_TO_MAX_DATE + 1]
    key = max(
        models,
        key=lambda key: np.abs(np.roots([1, *np.negative(models[key]["ar"])])).max(),
    )
    rows = [
        {"request_id": steps, **dict(zip(SERIES_KEYS, key)), "steps": steps}
        for steps in horizons
    ]
    requests_df = spark.createDataFrame(make_arrow_table("forecast_requests", rows))
    report = index_by_key(
        serving.forecast_report(spark, source, requests_df, store), "request_id"
    )

    (ar1, ar2), expected = models[key]["ar"], list(models[key]["path"])
    while len(expected) < WEEKS_TO_MAX_DATE:
        expected.append(
            expected[-1]
            + ar1 * (expected[-1] - expected[-2])
            + ar2 * (expected[-2] - expected[-3])
        )
    for steps in horizons[:-1]:
        assert np.allclose(
            report[steps]["predictions"], np.clip(expected[:steps], 0, None), atol=0.006
        )
        assert report[steps]["dates"][-1] == date(2025, 1, 11) + timedelta(weeks=steps)
    overflow_row = report[horizons[-1]]
    assert (overflow_row["status"], overflow_row["predictions"]) == ("failed", None)
    assert overflow_row["current_weekly_orders"] == models[key]["current"]


def test_documents_serialize_report_as_nested_json(
    spark, source, store, no_fitting, tmp_path
):
    report = index_by_key(
        serving.forecast_report(spark, source, store=store), "request_id"
    )
    documents_df = serving.forecast_documents(
        spark, source, store=store, output=str(tmp_path)
    )
    documents = {
        row.request_id: json.loads(row.document) for row in documents_df.collect()
    }
    lines = [
        json.loads(line) for file in tmp_path.glob("*/part-*") for line in file.open()
    ]
    assert {line["request_id"]: line["document"] for line in lines} == documents
    assert set(documents) == set(report)

    def select_fields(row, *names):
        return {name: row[name] for name in names}

    for request_id, row in report.items():
        document = documents[request_id]
        if row["status"] == "invalid_request":
            is_missing_id = not (row["place_id"] and row["item_id"])
            assert list(document) == ["error"]
            assert is_missing_id == (
                document["error"] == "You must provide both place_id and item_id"
            )
        elif row["status"] == "failed":
            error = "Forecasting failed: dates end at 9999-12-31"
            assert document == {
                "error": error,
                "current_data": select_fields(row, *NO_DEMAND_RESPONSE),
            }
        elif row["status"] == "no_model":
            error = f"No model found for place {row['place_id']}, item {row['item_id']}"
            assert document == {
                "error": error,
                "current_data": select_fields(row, *NO_DEMAND_RESPONSE),
            }
        else:
            pct_change = row["percentage_change"]
            comparison = {
                "current": row["current_weekly_orders"],
                "predicted_avg": row["average_predicted_weekly"],
                "difference": row["difference"],
                "percentage_change": "N/A" if pct_change is None else pct_change,
            }
            forecast = select_fields(
                row, "predictions", "average_predicted_weekly", "total_predicted_period"
            )
            model_metadata = select_fields(
                row, *SERIES_KEYS, "aic", "training_data_points"
            )
            assert document == {
                **select_fields(row, *SERIES_KEYS),
                "current_data": select_fields(row, *NO_DEMAND_RESPONSE),
                "forecast": {**forecast, "dates": [str(day) for day in row["dates"]]},
                "comparison": {"current_vs_avg_predicted": comparison},
                "model_metadata": {
                    **model_metadata,
                    "last_updated": "2025-01-11T12:00:00",
                },
            }


def test_safety_stock_uses_std_error_of_total_demand(
    spark, source, store, models, no_fitting
):
    rows = index_by_key(
        serving.stock_targets(spark, source, store, service_level=0.975), *SERIES_KEYS
    )
    assert set(rows) == set(models)
    for key, model in models.items():
        parameters = (
            model[name] for name in ("training_data_points", "ar", "ma", "sigma2")
        )
        safety_stock = 1.959964 * brute_force.total_std_error(*parameters, 4)
        row = rows[key]
        expected_demand = model["path"][:4].clip(0).round(2).sum()
        assert row["cover_until"] == model["last_week"] + timedelta(weeks=5, days=-1)
        assert row["expected_demand"] == pytest.approx(expected_demand)
        assert row["safety_stock"] == pytest.approx(
            safety_stock, abs=ROUNDING_TOLERANCE
        )
        assert (
            -ROUNDING_TOLERANCE
            <= row["stock_target"] - expected_demand - safety_stock
            < 1
        )


def test_outlook_and_movers_summarize_each_place(
    spark, source, store, models, no_fitting
):
    by_place = defaultdict(dict)
    for (place_id, item_id), model in models.items():
        by_place[place_id][item_id] = (
            model["path"][:12].clip(0).round(2).sum(),
            model["current"],
        )
    outlook = index_by_key(
        serving.place_demand_outlook(spark, source, store), "place_id"
    )
    movers = index_by_key(
        serving.forecast_top_movers(spark, source, store), "place_id", "mover_rank"
    )
    assert set(outlook) == set(by_place)
    assert len(movers) == sum(min(len(items), 5) for items in by_place.values())

    for place_id, items in by_place.items():
        total, current = np.sum(list(items.values()), axis=0)
        diff = total / 12 - current
        expected = [
            place_id,
            len(items),
            current,
            total,
            total / 12,
            diff,
            100 * diff / current if current else None,
        ]
        assert list(outlook[place_id].values()) == pytest.approx(expected, abs=1e-9)

        item_diffs = {
            item_id: total / 12 - current for item_id, (total, current) in items.items()
        }
        top_movers = [movers[place_id, rank + 1] for rank in range(min(len(items), 5))]
        sort_keys = [(-abs(row["difference"]), row["item_id"]) for row in top_movers]
        assert sort_keys == sorted(sort_keys)
        for row in top_movers:
            assert row["difference"] == pytest.approx(
                item_diffs.pop(row["item_id"]), abs=ROUNDING_TOLERANCE
            )
        assert all(
            abs(diff) <= -sort_keys[-1][0] + ROUNDING_TOLERANCE
            for diff in item_diffs.values()
        )


def test_retraining_upserts_models(spark, source, models):
    series, weeks = brute_force.demand_series(source)
    previous_week_count = sum(week < date(2024, 10, 7) for week in weeks)
    previous_series = filter_eligible_series(
        {key: counts[:previous_week_count] for key, counts in series.items()}
    )
    rows = index_by_key(training.retrain_forecast_store(spark, source), *SERIES_KEYS)
    assert set(rows) == set(models) > set(previous_series)
    for key, row in rows.items():
        expected = (
            ("replaced", previous_week_count)
            if key in previous_series
            else ("added", None)
        )
        assert (row["action"], row["previous_data_points"]) == expected
        assert row["last_updated"] == datetime(2025, 1, 11, 12)
        assert all(row[name] == models[key][name] for name in ("ar", "ma", "aic"))


def test_rolling_forward_keeps_coefficients_and_updates_the_store(
    spark, source, tmp_path
):
    series, weeks = brute_force.demand_series(source)
    train_series = filter_eligible_series(
        {key: counts[:-4] for key, counts in series.items()}
    )
    rows = index_by_key(
        training.roll_forecasts_forward(spark, source, str(tmp_path)), *SERIES_KEYS
    )
    stored_models = index_by_key(
        ForecastStore(spark, str(tmp_path)).load().models, *SERIES_KEYS
    )
    assert set(rows) == set(stored_models) == set(train_series)
    assert_good_fits([(train_series[key], row) for key, row in rows.items()])
    for key, row in rows.items():
        updated_forecast = brute_force.forecast(series[key], row["ar"], row["ma"], 12)
        stale_forecast = brute_force.forecast(
            train_series[key], row["ar"], row["ma"], 16
        )[4:]
        assert row["new_demand"] == list(series[key][-4:])
        assert row["forecast"] == pytest.approx(updated_forecast, abs=1e-6)
        assert row["stale_forecast"] == pytest.approx(stale_forecast, abs=1e-6)
        assert (stored_models[key]["last_week"], stored_models[key]["forecast"]) == (
            weeks[-1],
            row["forecast"],
        )

    rerun_rows = index_by_key(
        training.roll_forecasts_forward(spark, source, str(tmp_path)), *SERIES_KEYS
    )
    for key, row in rerun_rows.items():
        assert row["new_demand"] == []
        assert row["forecast"] == row["stale_forecast"] == rows[key]["forecast"]


def test_training_logs_row_counts(spark, small, caplog):
    with caplog.at_level(logging.INFO, "larder"):
        model_count = training.train_forecast_models(spark, small).count()
    weekly_count = demand.weekly_demand(spark, small).count()
    assert (
        f"'weekly_records': {weekly_count}, 'forecast_models': {model_count}"
        in caplog.text
    )


def test_stored_weekly_demand_gives_the_same_models(spark, small, tmp_path):
    demand.merge_weekly_demand(spark, small, str(tmp_path), [date(2024, 12, 1)])
    models_df = training.train_forecast_models(spark, f"weekly:{tmp_path}")
    assert_results_equal(models_df, training.train_forecast_models(spark, small))
    with pytest.raises(ValueError, match="holds only weekly demand"):
        demand.current_weekly_demand(spark, f"weekly:{tmp_path}")


def test_failed_index_write_preserves_previous_models(
    spark, small, tmp_path, monkeypatch
):
    initial_df = training.train_forecast_models(
        spark, small, str(tmp_path), min_nonzero_weeks=60
    )
    initial_count = initial_df.count()
    write_table = folders.write_table

    def fail_on_index_write(df, path):
        if path.endswith("/index"):
            raise InterruptedError
        return write_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_table", fail_on_index_write)
        training.train_forecast_models(spark, small, str(tmp_path))
    assert ForecastStore(spark, str(tmp_path)).load().models.count() == initial_count

    rerun_df = training.train_forecast_models(spark, small, str(tmp_path))
    assert rerun_df.count() > initial_count
    assert_results_equal(rerun_df, training.train_forecast_models(spark, small))


def test_corrupt_models_are_skipped_and_reported(spark, small, tmp_path, caplog):
    store = ForecastStore(spark, str(tmp_path))
    fits_df = arima.fit_all(demand.load_demand_series(spark, small))
    forecast_with_nulls = F.when(F.col("item_id") % 10 > 0, F.col("forecast"))
    indexed_count = store.save(
        fits_df.withColumn("forecast", forecast_with_nulls), AS_OF
    )
    initial_loaded_count = store.load().models.count()
    # Corrupt one model file by overwriting it with non-Parquet bytes.
    max(Path(store.folder.latest().path).glob("models/part-*")).write_bytes(
        b"not parquet"
    )

    health = training.forecast_store_health(spark, small, str(tmp_path)).first()
    assert (
        0
        < health.models_loaded
        < initial_loaded_count
        < health.models_listed
        == indexed_count
    )
    assert f"skipping {indexed_count - health.models_loaded} unreadable" in caplog.text
    forecasts_df = serving.forecast_all_series(spark, small, str(tmp_path))
    assert forecasts_df.count() == 12 * health.models_loaded

    request = {"request_id": 1, **forecasts_df.select(*SERIES_KEYS).first().asDict()}
    requests_df = spark.createDataFrame(
        make_arrow_table("forecast_requests", [request])
    )
    caplog.clear()
    assert (
        serving.forecast_report(spark, small, requests_df, str(tmp_path)).first().status
        == "ok"
    )
    assert "unreadable" not in caplog.text

    training.roll_forecasts_forward(spark, small, str(tmp_path))
    updated_health = training.forecast_store_health(spark, small, str(tmp_path)).first()
    assert (updated_health.models_loaded, updated_health.models_failed) == (
        health[1],
        indexed_count - health[1],
    )


def test_series_without_a_forecast_are_counted(spark, small, caplog):
    series = demand.load_demand_series(spark, small)
    assert arima.fit(
        series, arima.Order(0, 1, 1, season=len(series.weeks) + 1)
    ).isEmpty()
    assert f"{series.sales.count()} series got no model" in caplog.text


def test_explicit_store_without_models_raises_instead_of_training(
    spark, small, tmp_path
):
    with pytest.raises(FileNotFoundError, match="run train_forecast_models first"):
        serving.forecast_report(spark, small, store=str(tmp_path / "mistyped"))


def test_serving_can_log_missing_inputs_and_continue(
    spark, source, store, no_fitting, tmp_path, caplog
):
    baseline_df = serving.forecast_report(spark, source, store=store).filter(
        "status <> 'invalid_request'"
    )
    requests_df = Tables(spark, source).forecast_requests.join(
        baseline_df, "request_id", "left_semi"
    )
    requests_df = folders.materialized(requests_df)

    with pytest.raises(FileNotFoundError, match="food_orders"):
        serving.forecast_report(spark, str(tmp_path), requests_df, store)
    report_df = serving.forecast_report(
        spark, str(tmp_path), requests_df, store, carry_on=True
    )
    assert (
        "serving without current demand" in caplog.text and "food_orders" in caplog.text
    )
    assert set(report_df.select(*NO_DEMAND_RESPONSE).collect()) == {
        (0, "Error fetching data", False)
    }
    assert_results_equal(
        *(
            df.select("request_id", "status", "predictions")
            for df in (report_df, baseline_df)
        )
    )

    corrupt_store = shutil.copytree(
        store, tmp_path / "store", ignore=shutil.ignore_patterns("index")
    )
    report_df = serving.forecast_report(
        spark, source, requests_df, str(corrupt_store), carry_on=True
    )
    assert "serving without the stored models" in caplog.text
    expected_df = baseline_df.withColumn("status", F.lit("no_model"))
    assert_results_equal(
        *(
            df.select("request_id", "status", *NO_DEMAND_RESPONSE)
            for df in (report_df, expected_df)
        )
    )


def test_failed_fits_are_logged_and_not_indexed(spark, small, tmp_path, caplog):
    series = demand.load_demand_series(spark, small)
    oversized_season_order = arima.Order(0, 1, 1, season=len(series.weeks) + 1)
    store = ForecastStore(spark, str(tmp_path))
    assert store.save(arima.fit_all(series, oversized_season_order), AS_OF) == 0
    series_count = series.sales.count()
    assert f"{series_count} of {series_count} fits failed" in caplog.text
    assert store.load().models.isEmpty()
