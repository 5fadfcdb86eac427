"""Jobs that serve forecasts from the model store. Stored models are never retrained."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.functions.pruning import build_key_filter
from larder.functions.times import in_utc
from larder.operators import current_demand, forecast_answers, forecasts
from larder.operators.demand import SERIES_KEYS
from larder.plans.demand import series_eligibility
from larder.plans.forecast_training import get_or_train_store, get_or_train_models
from larder.session import run_concurrently
from larder.settings import AS_OF, DEMAND_WEEKS_BACK, FORECAST_STEPS
from larder.sources.outages import unless_lost
from larder.sources.tables import Tables
from larder.sources.versions import publish, publish_documents


def latest_demand(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each series' latest week of demand in the lookback window."""
    window_start = current_demand.lookback_start(as_of, DEMAND_WEEKS_BACK)
    return current_demand.latest_weeks(tables.orders, tables.lines, window_start)


def load_models_and_demand(
    tables: Tables, store: str | None, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Load the stored models and the latest weekly demand to compare their forecasts against."""
    return get_or_train_models(tables, store, as_of).models, latest_demand(
        tables, as_of
    )


def _build_responses(
    tables: Tables,
    requests: DataFrame | None,
    store: str | None,
    as_of: datetime,
    carry_on: bool,
) -> DataFrame:
    requests = tables.unless_given(requests, "forecast_requests")
    model_store = get_or_train_store(tables, store, as_of)
    key_filter = build_key_filter(requests, SERIES_KEYS)
    loaders = {
        "the stored models": lambda: model_store.load(key_filter).models,
        "current demand": lambda: key_filter(latest_demand(tables, as_of)),
    }
    load_tasks = (
        partial(unless_lost, name, loader, carry_on) for name, loader in loaders.items()
    )
    models, recent_demand = run_concurrently(tables.spark, *load_tasks)
    return forecast_answers.build_responses(
        current_demand.with_current_demand(requests, recent_demand),
        model_store.no_models() if models is None else models,
        in_utc(as_of).date(),
    )


def forecast_request_triage(spark: SparkSession, source: str) -> DataFrame:
    """Classify each forecast request as servable or give the reason it cannot be served."""
    requests = Tables(spark, source).forecast_requests
    return forecast_answers.classify_requests(
        requests, series_eligibility(spark, source)
    )


def forecast_report(
    spark: SparkSession,
    source: str,
    requests: DataFrame | None = None,
    store: str | None = None,
    as_of: datetime = AS_OF,
    carry_on: bool = False,
) -> DataFrame:
    """Return a forecast for each request, compared against the series' current demand.

    ``requests`` defaults to the source's forecast requests. Requests that are invalid or have no
    model get a row stating the reason. If ``carry_on`` is set, errors reading the orders or model
    store are logged instead of failing the job, and responses are built without that input.
    """
    responses = _build_responses(
        Tables(spark, source), requests, store, as_of, carry_on
    )
    return responses.select(*forecast_answers.REPORT_COLUMNS)


def forecast_documents(
    spark: SparkSession,
    source: str,
    requests: DataFrame | None = None,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
    carry_on: bool = False,
) -> DataFrame:
    """Publish the ``forecast_report`` responses as JSON Lines."""
    responses = _build_responses(
        Tables(spark, source), requests, store, as_of, carry_on
    )
    return publish_documents(forecast_answers.documents(responses), output)


def forecast_all_series(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Publish forecasts for every series with a model, one row per series and week."""
    models = get_or_train_models(Tables(spark, source), store, as_of).models
    return publish(forecasts.forecast_table(models, steps, as_of), output)


def forecast_intervals(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Forecast each modelled series with 95% prediction intervals, for sizing safety stock."""
    return forecasts.prediction_intervals(
        get_or_train_models(Tables(spark, source), store, as_of).models, steps
    )


def stock_targets(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    cover_weeks: int = 4,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the target stock level, in portions, for each place and item with a model.

    ``service_level`` is the probability of avoiding a stockout within ``cover_weeks``.
    """
    models = get_or_train_models(Tables(spark, source), store, as_of).models
    return forecasts.stock_targets(models, cover_weeks, service_level)


def place_demand_outlook(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Compare each place's aggregate forecast with its current demand."""
    return forecasts.place_outlook(
        *load_models_and_demand(Tables(spark, source), store, as_of), steps
    )


def forecast_top_movers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    steps: int = FORECAST_STEPS,
    count: int = 5,
) -> DataFrame:
    """Return the items at each place that need the largest stock increase or decrease."""
    models, recent_demand = load_models_and_demand(Tables(spark, source), store, as_of)
    return forecasts.get_top_movers(models, recent_demand, steps, count)
