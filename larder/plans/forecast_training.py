"""Jobs that populate and refresh the forecast model store."""

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import in_utc, is_representable
from larder.operators import arima, demand
from larder.operators.demand import SERIES_KEYS
from larder.operators.forecasts import expected_demand
from larder.operators.series import DemandSeries
from larder.plans.demand import load_demand_series, weekly_demand
from larder.session import run_concurrently
from larder.settings import AS_OF, FORECAST_STEPS, MIN_NONZERO_WEEKS
from larder.sources.folders import materialized
from larder.sources.forecast_store import ForecastStore, LoadedModels
from larder.sources.tables import Tables

log = logging.getLogger(__name__)


def _build_demand_with_inputs(
    tables: Tables, orders_before: datetime | None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    if tables.weekly_folder and not orders_before:
        return weekly_demand(tables.spark, tables.source), {}
    places, orders, lines = tables.order_tables()
    if orders_before:
        orders = orders.filter(
            F.col("created") < int(in_utc(orders_before).timestamp())
        )
    inputs = {"places": places, "orders": orders, "order_items": lines}
    return demand.weekly_demand(places, orders, lines), inputs


def _count_rows(name: str, rows: DataFrame) -> int:
    """Return the row count, logging a warning for orders with out-of-range timestamps."""
    if name != "orders":
        return rows.count()
    is_out_of_range = ~is_representable(F.col("created"))
    count, out_of_range_count = rows.agg(
        F.count("*"), F.count_if(is_out_of_range)
    ).first()
    if out_of_range_count:
        log.warning(
            "left out %d order(s) whose created is beyond any timestamp",
            out_of_range_count,
        )
    return count


def train(
    tables: Tables,
    store: ForecastStore,
    as_of: datetime,
    min_nonzero_weeks: int = MIN_NONZERO_WEEKS,
    orders_before: datetime | None = None,
) -> dict[str, int]:
    """Fit and store a model for each series with enough history; log and return the row counts."""
    weekly, inputs = _build_demand_with_inputs(tables, orders_before)
    count_actions = (partial(_count_rows, name, df) for name, df in inputs.items())
    series, *input_counts = run_concurrently(
        tables.spark, lambda: DemandSeries.gather(weekly), *count_actions
    )
    model_count = store.save(
        arima.fit_all(series.with_history(min_nonzero_weeks)), as_of
    )
    counts = dict(zip(inputs, input_counts))
    counts |= {"weekly_records": series.weekly_records, "forecast_models": model_count}
    log.info("trained forecast models into %s: %s", store.folder.root, counts)
    return counts


def get_or_train_store(
    tables: Tables, store: str | None, as_of: datetime
) -> ForecastStore:
    """Return the given store, which must contain models, or train one if ``store`` is None."""
    model_store = ForecastStore(tables.spark, store)
    if store is None:
        train(tables, model_store, as_of)
    elif model_store.folder.is_empty():
        raise FileNotFoundError(
            f"{store} holds no models; run train_forecast_models first"
        )
    return model_store


def get_or_train_models(
    tables: Tables, store: str | None, as_of: datetime
) -> LoadedModels:
    """Load all models from the store returned by :func:`get_or_train_store`."""
    return get_or_train_store(tables, store, as_of).load()


def train_forecast_models(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    min_nonzero_weeks: int = MIN_NONZERO_WEEKS,
) -> DataFrame:
    """Fit an ARIMA(2,1,2) to each series with enough history and replace the stored models."""
    model_store = ForecastStore(spark, store)
    train(Tables(spark, source), model_store, as_of, min_nonzero_weeks)
    return model_store.load().models.select(
        *SERIES_KEYS,
        "model_key",
        "ar",
        "ma",
        "sigma2",
        "aic",
        "training_data_points",
        "last_week",
    )


def retrain_forecast_store(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    baseline_as_of: datetime = datetime(2024, 10, 7, tzinfo=timezone.utc),
) -> DataFrame:
    """Retrain the stored models and report whether each was replaced or added.

    An empty store is first initialized with models trained on orders before ``baseline_as_of``.
    """
    tables = Tables(spark, source)
    model_store = ForecastStore(spark, store)
    if model_store.folder.is_empty():
        train(tables, model_store, baseline_as_of, orders_before=baseline_as_of)
    previous_index = model_store.index().select(
        *SERIES_KEYS, F.col("training_data_points").alias("previous_data_points")
    )
    train(tables, model_store, as_of)
    action = F.when(F.col("previous_data_points").isNull(), "added").otherwise(
        "replaced"
    )
    retrained_models = model_store.load().models.join(
        previous_index, list(SERIES_KEYS), "left"
    )
    return retrained_models.select(
        *SERIES_KEYS,
        action.alias("action"),
        "previous_data_points",
        "training_data_points",
        "last_updated",
        "ar",
        "ma",
        "aic",
    )


def roll_forecasts_forward(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    steps: int = FORECAST_STEPS,
    new_weeks: int = 4,
) -> DataFrame:
    """Update the stored models with the weeks observed since training, without refitting.

    The forecast origin moves to the latest week. Returns the updated and stale forecasts for the
    same weeks. A series whose model cannot be updated is recorded as failed. An empty store is
    first initialized by training on all but the last ``new_weeks`` weeks.
    """
    series = load_demand_series(spark, source)
    model_store = ForecastStore(spark, store)
    if model_store.folder.is_empty():
        train_series = series.without_last(new_weeks).with_history(MIN_NONZERO_WEEKS)
        model_store.save(arima.fit_all(train_series), as_of)

    weeks_since = F.size(
        F.filter(series.mondays(), lambda week_start: week_start > F.col("last_week"))
    )
    loaded = model_store.load()
    stale_models = loaded.models.withColumn("weeks_since", weeks_since)
    week_offset = F.col("weeks_since")
    matched_series = series.matching(
        stale_models.select(
            *SERIES_KEYS,
            "ar",
            "ma",
            "converged",
            "weeks_since",
            F.slice(expected_demand(week_offset + steps), week_offset + 1, steps).alias(
                "stale_forecast"
            ),
        )
    )
    updated = materialized(arima.apply_coefficients_to_all(matched_series, steps=steps))
    unmatched = loaded.index.join(updated, list(SERIES_KEYS), "left_anti").select(
        *SERIES_KEYS,
        F.lit("its model was unreadable, or its demand is gone").alias("error"),
    )
    model_store.save(
        updated.unionByName(
            unmatched.union(model_store.failures()), allowMissingColumns=True
        ),
        as_of,
    )
    return updated.filter("error IS NULL").select(
        *SERIES_KEYS,
        "ar",
        "ma",
        F.slice("total_orders", len(series.weeks) + 1 - week_offset, week_offset).alias(
            "new_demand"
        ),
        expected_demand(steps).alias("forecast"),
        "stale_forecast",
    )


def forecast_store_health(
    spark: SparkSession, source: str, store: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a one-row summary of the store: model counts by status and model freshness."""
    model_store = get_or_train_store(Tables(spark, source), store, as_of)
    loaded = model_store.load()
    readable_models = loaded.models.select(*SERIES_KEYS, "converged", "last_week")
    return loaded.index.join(readable_models, list(SERIES_KEYS), "left").agg(
        F.count("*").alias("models_listed"),
        F.count("last_week").alias("models_loaded"),
        F.count_if(~F.col("converged")).alias("models_unconverged"),
        F.lit(model_store.failures().count()).cast("bigint").alias("models_failed"),
        F.max("last_week").alias("last_week"),
        F.max("last_updated").alias("last_updated"),
    )
