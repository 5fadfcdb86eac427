"""Jobs that fit models on demand, without a store: variants, comparisons and backtests."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.measures import mean_absolute_error
from larder.operators import arima, demand, forecast_answers
from larder.operators.arima import Order
from larder.operators.demand import SERIES_KEYS, WEEK_KEYS
from larder.operators.forecasts import (
    accuracy_by_place,
    expected_demand,
    forecast_steps,
    predictions,
)
from larder.operators.series import DemandSeries
from larder.plans.demand import load_demand_series, load_requested_series
from larder.settings import (
    BACKTEST_WEEKS,
    FORECAST_STEPS,
    MIN_NONZERO_WEEKS,
    WEEKS_PER_YEAR,
)
from larder.sources.tables import Tables
from larder.sources.versions import publish_documents


def on_demand_forecast(
    spark: SparkSession,
    source: str,
    pairs: DataFrame | None = None,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Return a raw forecast for each requested series, regardless of history length.

    ``pairs`` holds the (place, item) keys and defaults to those in the forecast requests.
    """
    models = arima.fit(load_requested_series(spark, source, pairs), steps=steps)
    return models.select(
        *SERIES_KEYS, "ar", "ma", expected_demand(steps).alias("forecast")
    )


def on_demand_documents(
    spark: SparkSession,
    source: str,
    requests: DataFrame | None = None,
    output: str | None = None,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Publish a raw forecast for each request as JSON Lines, for callers without a model store.

    Each series is fitted once, even if requested repeatedly. Every response covers ``steps`` weeks.
    """
    requests = Tables(spark, source).unless_given(requests, "forecast_requests")
    forecasts = on_demand_forecast(spark, source, requests, steps)
    return publish_documents(
        forecast_answers.raw_forecast_documents(requests, forecasts), output
    )


def low_order_forecast(
    spark: SparkSession,
    source: str,
    p: int = 1,
    d: int = 1,
    q: int = 1,
    steps: int = 30,
) -> DataFrame:
    """Return a long-horizon raw forecast per series from a low-order ARIMA, (1,1,1) by default."""
    return arima.fit(load_demand_series(spark, source), Order(p, d, q), steps).select(
        *SERIES_KEYS,
        F.get("ar", 0).alias("ar1"),
        F.get("ma", 0).alias("ma1"),
        "aic",
        expected_demand(steps).alias("forecast"),
    )


def seasonal_arima_forecast(
    spark: SparkSession,
    source: str,
    period: int = WEEKS_PER_YEAR,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Return raw seasonal ARIMA(0,1,1)(0,1,1) forecasts. Requires two periods of history."""
    series = load_demand_series(spark, source).with_history(
        MIN_NONZERO_WEEKS, min_weeks=2 * period
    )
    return arima.fit(series, Order(0, 1, 1, season=period), steps).select(
        *SERIES_KEYS,
        F.get("ma", 0).alias("ma1"),
        F.get("ma", period - 1).alias("seasonal_ma"),
        expected_demand(steps).alias("forecast"),
    )


def fulfilled_demand_forecast(
    spark: SparkSession, source: str, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast from fulfilled order lines only, so results are comparable with current demand."""
    tables = Tables(spark, source)
    fulfilled = tables.lines.filter(demand.is_fulfilled())
    series = DemandSeries.gather(
        demand.weekly_demand(tables.places, tables.orders, fulfilled)
    )
    return arima.fit(series.with_history(MIN_NONZERO_WEEKS), steps=steps).select(
        *SERIES_KEYS,
        "nonzero_weeks",
        "training_data_points",
        "ar",
        "ma",
        "aic",
        predictions(steps).alias("predictions"),
    )


def forecast_from_given_coefficients(
    spark: SparkSession,
    source: str,
    ar: Sequence[float] = (0.5, 0.25),
    ma: Sequence[float] = (-0.6, -0.1),
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Forecast every series with fixed coefficients. Useful for series too short to fit."""
    coefficients = {
        "ar": F.lit(list(ar)).cast("array<double>"),
        "ma": F.lit(list(ma)).cast("array<double>"),
    }
    series = load_demand_series(spark, source).transform(
        lambda df: df.withColumns(coefficients)
    )
    models = arima.apply_coefficients(series, Order.of(ar, ma), steps)
    return forecast_steps(models, steps).select(
        *SERIES_KEYS, "step", "target_week", "forecast"
    )


def history_with_forecast(
    spark: SparkSession, source: str, steps: int = 20
) -> DataFrame:
    """Union each series' history with its raw forecast, one row per week, for plotting."""
    series = load_demand_series(spark, source)
    history = series.panel().select(
        *WEEK_KEYS, F.lit("Historical Data").alias("kind"), "total_orders"
    )
    forecasts = forecast_steps(arima.fit(series, steps=steps), steps).select(
        *SERIES_KEYS,
        F.col("target_week").alias("week_starting"),
        F.lit("Forecast").alias("kind"),
        "forecast",
        "ar",
        "ma",
    )
    return history.unionByName(forecasts, allowMissingColumns=True)


def forecast_backtest(
    spark: SparkSession,
    source: str,
    weeks_held_out: Sequence[int] = BACKTEST_WEEKS,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Compute the MAE on held-out weeks for each model and for a naive last-value baseline."""
    series = load_demand_series(spark, source)

    def backtest_fold(holdout_weeks: int) -> DataFrame:
        horizon = min(steps, holdout_weeks)
        train_series = series.without_last(holdout_weeks).with_history(
            MIN_NONZERO_WEEKS
        )
        clipped_forecast = F.transform(
            expected_demand(horizon), lambda y: F.greatest(y, F.lit(0.0))
        )
        return arima.fit(train_series, steps=horizon).select(
            *SERIES_KEYS,
            F.lit(holdout_weeks).alias("weeks_held_out"),
            "ar",
            "ma",
            F.slice("later_demand", 1, horizon).alias("actuals"),
            clipped_forecast.alias("predictions"),
            F.array_repeat(F.element_at("total_orders", -1), horizon).alias("naive"),
        )

    metrics = {
        "mae": mean_absolute_error(F.col("actuals"), F.col("predictions")),
        "naive_mae": mean_absolute_error(F.col("actuals"), F.col("naive")),
    }
    return (
        reduce(DataFrame.union, map(backtest_fold, weeks_held_out))
        .withColumns(metrics)
        .drop("naive")
    )


def forecast_accuracy_by_place(
    spark: SparkSession,
    source: str,
    weeks_held_out: Sequence[int] = BACKTEST_WEEKS,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Summarize backtest accuracy and forecast bias per place."""
    return accuracy_by_place(forecast_backtest(spark, source, weeks_held_out, steps))


def forecast_order_selection(
    spark: SparkSession, source: str, max_p: int = 2, max_q: int = 2
) -> DataFrame:
    """Grid search ARIMA(p,1,q) up to the given orders and flag the lowest-AIC model per series."""
    series = load_demand_series(spark, source).with_history(MIN_NONZERO_WEEKS)
    fits = [
        arima.fit(series, Order(p, 1, q), steps=1).select(
            *SERIES_KEYS, F.lit(p).alias("p"), F.lit(q).alias("q"), "ar", "ma", "aic"
        )
        for p, q in product(range(max_p + 1), range(max_q + 1))
    ]
    aic_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.asc_nulls_last("aic"), "p", "q"
    )
    return reduce(DataFrame.union, fits).withColumn(
        "chosen", F.row_number().over(aic_window) == 1
    )
