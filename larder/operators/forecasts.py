"""Generate forecasts and summaries from model rows using only native Spark SQL expressions."""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import array_sum, as_prediction, percentage_change
from larder.functions.times import in_utc
from larder.operators import arima
from larder.operators.current_demand import with_current_demand
from larder.operators.demand import SERIES_KEYS
from larder.operators.ordering import top_n_per_group

Z_SCORE_95 = 1.96

_WEEKS_PER_BLOCK = 128


def expected_demand(steps: Column | int) -> Column:
    """Forecast the next ``steps`` weeks, extending the stored forecasts recursively as needed.

    Appending copies the array, so the forecast grows in short blocks, each seeded by the previous.
    """
    steps = F.lit(steps)
    num_lags = F.size("recursion")
    extra_steps = F.greatest(steps - F.size("forecast"), F.lit(0))
    block_size = F.least(extra_steps, num_lags + _WEEKS_PER_BLOCK)

    def append_week(values: Column, _: Column) -> Column:
        terms = F.transform(
            "recursion", lambda weight, lag: weight * F.element_at(values, -1 - lag)
        )
        return F.array_append(values, array_sum(terms))

    def append_block(blocks: Column, _: Column) -> Column:
        last_block = F.element_at(blocks, -1)
        initial_values = F.slice(
            last_block, F.size(last_block) - num_lags + 1, num_lags
        )
        values = F.aggregate(
            F.array_repeat(F.lit(0), block_size), initial_values, append_week
        )
        return F.array_append(blocks, F.slice(values, num_lags + 1, block_size))

    iterations = F.array_repeat(
        F.lit(0), F.ceil(extra_steps / (num_lags + _WEEKS_PER_BLOCK)).cast("int")
    )
    return F.slice(
        F.flatten(F.aggregate(iterations, F.array("forecast"), append_block)), 1, steps
    )


def predictions(steps: Column | int) -> Column:
    """Return :func:`expected_demand` rounded and clipped at zero for display."""
    return F.transform(expected_demand(steps), as_prediction)


def forecast_steps(models: DataFrame, steps: int) -> DataFrame:
    """Explode to one row per model and ``step``, with its ``target_week`` and ``forecast``."""
    model_cols = [name for name in models.columns if name != "forecast"]
    return (
        models.select(
            *model_cols, F.posexplode(expected_demand(steps)).alias("step", "forecast")
        )
        .withColumn("step", F.col("step") + 1)
        .withColumn("target_week", F.date_add("last_week", F.col("step") * 7))
    )


def forecast_table(models: DataFrame, steps: int, as_of: datetime) -> DataFrame:
    """Return forecasts dated relative to both the last training week and the as-of date."""
    return forecast_steps(models, steps).select(
        *SERIES_KEYS,
        "step",
        "target_week",
        F.date_add(F.lit(in_utc(as_of).date()), F.col("step") * 7).alias(
            "forecast_date"
        ),
        F.col("forecast").alias("raw_forecast"),
        as_prediction(F.col("forecast")).alias("prediction"),
    )


def prediction_intervals(models: DataFrame, steps: int) -> DataFrame:
    """Return forecasts with standard errors and 95% prediction intervals clipped at zero."""
    margin = F.col("std_error") * Z_SCORE_95
    return (
        forecast_steps(arima.with_std_errors(models, steps), steps)
        .withColumn("std_error", F.element_at("std_errors", F.col("step")))
        .select(
            *SERIES_KEYS,
            "step",
            "target_week",
            "ar",
            "ma",
            "sigma2",
            "forecast",
            "std_error",
            F.greatest(F.col("forecast") - margin, F.lit(0.0)).alias("lower_bound"),
            F.greatest(F.col("forecast") + margin, F.lit(0.0)).alias("upper_bound"),
        )
    )


def stock_targets(models: DataFrame, weeks: int, service_level: float) -> DataFrame:
    """Compute the stock needed to cover the next ``weeks`` with probability ``service_level``.

    Forecast errors are correlated across weeks, so safety stock uses the standard error of total
    demand rather than a sum of the weekly errors.
    """
    safety_stock = F.col("total_std_error") * NormalDist().inv_cdf(service_level)
    targets = arima.with_std_errors(models, weeks).select(
        *SERIES_KEYS,
        F.date_add("last_week", 7 * weeks + 6).alias("cover_until"),
        F.round(array_sum(predictions(weeks)), 2).alias("expected_demand"),
        F.round(safety_stock, 2).alias("safety_stock"),
    )
    required_stock = F.greatest(
        F.round(F.col("expected_demand") + F.col("safety_stock"), 2), F.lit(0.0)
    )
    return targets.withColumn("stock_target", F.ceil(required_stock))


def accuracy_by_place(backtests: DataFrame) -> DataFrame:
    """Aggregate backtests per place. Errors are relative to actual demand, null if it is zero."""
    num_weeks = F.size("actuals")
    actual_total = F.sum(array_sum(F.col("actuals")))
    return backtests.groupBy("place_id").agg(
        F.count("*").alias("trials"),
        actual_total.cast("bigint").alias("actual_orders"),
        F.try_divide(F.sum(F.col("mae") * num_weeks), actual_total).alias(
            "error_share"
        ),
        F.try_divide(F.sum(F.col("naive_mae") * num_weeks), actual_total).alias(
            "naive_error_share"
        ),
        (F.try_divide(F.sum(array_sum(F.col("predictions"))), actual_total) - 1).alias(
            "bias"
        ),
    )


def _totals_with_current_demand(
    models: DataFrame, latest_weeks: DataFrame, steps: int
) -> DataFrame:
    totals = models.select(*SERIES_KEYS, array_sum(predictions(steps)).alias("total"))
    return with_current_demand(totals, latest_weeks)


def place_outlook(models: DataFrame, latest_weeks: DataFrame, steps: int) -> DataFrame:
    """Compare predicted and current demand per place, summed over its modelled items."""
    current_orders = F.col("current_weekly_orders")
    return (
        _totals_with_current_demand(models, latest_weeks, steps)
        .groupBy("place_id")
        .agg(
            F.count("*").cast("int").alias("modelled_items"),
            F.sum(current_orders).alias("current_weekly_orders"),
            F.sum("total").alias("total_predicted_period"),
        )
        .withColumn("average_predicted_weekly", F.col("total_predicted_period") / steps)
        .withColumn("difference", F.col("average_predicted_weekly") - current_orders)
        .withColumn(
            "percentage_change", percentage_change(F.col("difference"), current_orders)
        )
    )


def get_top_movers(
    models: DataFrame, latest_weeks: DataFrame, steps: int, top_n: int
) -> DataFrame:
    """Return each place's ``top_n`` items by absolute predicted change in weekly demand."""
    weekly_average = F.round(F.col("total") / steps, 2)
    changes = _totals_with_current_demand(models, latest_weeks, steps).select(
        *SERIES_KEYS,
        "current_weekly_orders",
        weekly_average.alias("average_predicted_weekly"),
        F.round(weekly_average - F.col("current_weekly_orders"), 2).alias("difference"),
    )
    sort_order = [F.abs("difference").desc(), "item_id"]
    movers = top_n_per_group(changes, ["place_id"], sort_order, top_n, "mover_rank")
    return movers.select("place_id", "mover_rank", *changes.columns[1:])
