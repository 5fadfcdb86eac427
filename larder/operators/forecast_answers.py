"""Validate forecast requests and build their responses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import times
from larder.functions.documents import json_object
from larder.functions.measures import array_sum, percentage_change
from larder.operators.current_demand import CURRENT_COLUMNS
from larder.operators.demand import SERIES_KEYS
from larder.operators.forecasts import predictions
from larder.operators.joins import join_lookup
from larder.settings import FORECAST_STEPS

REPORT_COLUMNS = (
    "request_id",
    *SERIES_KEYS,
    "steps",
    "status",
    *CURRENT_COLUMNS,
    "predictions",
    "dates",
    "total_predicted_period",
    "average_predicted_weekly",
    "difference",
    "percentage_change",
    "aic",
    "training_data_points",
)


def has_series_keys() -> Column:
    """Return whether a request has both series keys. Callers send 0 for a missing id."""
    return F.expr("coalesce(place_id <> 0 AND item_id <> 0, false)")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default horizon and add a ``problem`` error code, null for valid requests."""
    steps = F.coalesce("steps", F.lit(FORECAST_STEPS))
    error_code = F.when(~has_series_keys(), "missing_id").when(steps < 1, "bad_steps")
    return requests.withColumns({"steps": steps, "problem": error_code})


def classify_requests(requests: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Label each request with the first reason it cannot get a forecast, or ``ok``."""
    history_status = (
        F.when(F.col("eligible"), "ok")
        .when(~F.col("eligible"), "short_history")
        .otherwise("unknown_series")
    )
    return join_lookup(validate_requests(requests), eligibility, SERIES_KEYS).select(
        "request_id",
        *SERIES_KEYS,
        "steps",
        F.coalesce("nonzero_weeks", F.lit(0)).alias("nonzero_weeks"),
        F.coalesce("problem", history_status).alias("outcome"),
    )


def build_responses(
    requests: DataFrame, models: DataFrame, as_of_date: Column | date
) -> DataFrame:
    """Build one row per request, comparing its forecast with its current demand columns.

    A request is marked ``failed`` if its dates would exceed the maximum SQL date. Forecasts are
    expanded after the join, so only the narrow model rows are shuffled.
    """
    is_valid = F.col("problem").isNull()
    is_ok = F.col("status") == "ok"
    steps = F.col("steps")
    current_orders = F.col("current_weekly_orders")
    as_of_date = F.lit(as_of_date)
    status = (
        F.when(~is_valid, "invalid_request")
        .when(F.col("forecast").isNull(), "no_model")
        .when(steps > F.date_diff(F.lit(date.max), as_of_date) / 7, "failed")
        .otherwise("ok")
    )
    pct_change = percentage_change(F.col("difference"), current_orders)
    return (
        join_lookup(validate_requests(requests), models, SERIES_KEYS)
        .withColumn("status", status)
        .withColumns(
            {
                **{name: F.when(is_valid, F.col(name)) for name in CURRENT_COLUMNS},
                **{
                    name: F.when(is_ok, F.col(name))
                    for name in ("aic", "training_data_points")
                },
                "predictions": F.when(is_ok, predictions(steps)),
                "dates": F.when(is_ok, times.weeks_after(as_of_date, steps)),
            }
        )
        .withColumn(
            "total_predicted_period", F.round(array_sum(F.col("predictions")), 2)
        )
        .withColumn(
            "average_predicted_weekly",
            F.round(F.col("total_predicted_period") / steps, 2),
        )
        .withColumn(
            "difference", F.round(F.col("average_predicted_weekly") - current_orders, 2)
        )
        .withColumn("percentage_change", F.round(pct_change, 2))
        .select(*REPORT_COLUMNS, "last_updated")
    )


def documents(responses: DataFrame) -> DataFrame:
    """Serialize each response to the JSON document returned to the caller."""
    current_data = F.struct(*CURRENT_COLUMNS)
    comparison = F.struct(
        F.col("current_weekly_orders").alias("current"),
        F.col("average_predicted_weekly").alias("predicted_avg"),
        "difference",
        F.coalesce(
            F.col("percentage_change").cast("variant"), F.lit("N/A").cast("variant")
        ).alias("percentage_change"),
    )
    last_updated = times.to_utc_wall_time(F.col("last_updated"))
    success_json = json_object(
        place_id=F.col("place_id"),
        item_id=F.col("item_id"),
        current_data=current_data,
        forecast=F.struct(
            "predictions", "dates", "average_predicted_weekly", "total_predicted_period"
        ),
        comparison=F.struct(comparison.alias("current_vs_avg_predicted")),
        model_metadata=F.struct(
            *SERIES_KEYS,
            "aic",
            "training_data_points",
            last_updated.alias("last_updated"),
        ),
    )
    status = F.col("status")
    failure_json = json_object(
        error=F.when(
            status == "failed", f"Forecasting failed: dates end at {date.max}"
        ).otherwise(
            F.format_string("No model found for place %d, item %d", *SERIES_KEYS)
        ),
        current_data=current_data,
    )
    rejection_json = json_object(
        error=F.when(has_series_keys(), "steps must be at least 1").otherwise(
            "You must provide both place_id and item_id"
        )
    )
    document = F.when(status == "ok", success_json).when(
        status == "invalid_request", rejection_json
    )
    return responses.select(
        "request_id", "status", document.otherwise(failure_json).alias("document")
    )


def raw_forecast_documents(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build a JSON document per request with its series' raw ``forecast`` or an error message."""
    missing_keys = F.col("place_id").isNull() | F.col("item_id").isNull()
    missing_forecast = F.col("forecast").isNull()
    status = (
        F.when(missing_keys, "invalid_request")
        .when(missing_forecast, "no_data")
        .otherwise("ok")
    )
    error = F.when(missing_keys, "Missing place_id or item_id").otherwise(
        "No data available for given place_id and item_id"
    )
    success_json = json_object(
        **{name: F.col(name) for name in (*SERIES_KEYS, "forecast")}
    )
    document = F.when(missing_forecast, json_object(error=error)).otherwise(
        success_json
    )
    joined = join_lookup(requests, forecasts, SERIES_KEYS)
    return joined.select(
        "request_id", status.alias("status"), document.alias("document")
    )
