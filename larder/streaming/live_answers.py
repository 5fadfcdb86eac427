"""Serve forecasts and recommendations in one stream, as of the time each request was received.

Orders and purchases are partitioned by time, and partitions expire once they fall outside every
lookback window. Fulfilled lines are bucketed by order and never expire, since their order may
arrive later.
"""

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.pruning import build_key_filter
from larder.functions.times import SECONDS_PER_DAY, day_of, is_since, parse_instant
from larder.operators import activity, current_demand, demand, forecast_answers
from larder.operators.demand import SERIES_KEYS
from larder.operators.joins import resident
from larder.session import run_concurrently
from larder.settings import ACTIVITY_DAYS_BACK, DEMAND_WEEKS_BACK
from larder.sources.folders import materialized, create_scratch_folder
from larder.sources.forecast_store import ForecastStore
from larder.sources.keyed_table import hash_buckets
from larder.sources.partitioned import PartitionedTable
from larder.sources.recommender_store import RecommenderStore
from larder.sources.schemas import to_ddl
from larder.sources.versions import pin_settings
from larder.streaming.feeds import AppendOnlyTable, Feed
from larder.streaming.responses import dish_list_type, recommending

STREAMS = (
    "forecast_requests",
    "recommendation_requests",
    "food_orders",
    "order_items",
    "user_events",
)

_PERIOD_SECONDS = 28 * SECONDS_PER_DAY
# Timestamps more than about 300 years after 1970 share the last period to cap the partition count.
_MAX_PERIOD_INDEX = 4000

_RESPONSE_COLUMNS = {
    "service": "string",
    "request_id": "bigint",
    "status": "string",
    "data_available": "boolean",
    "current_weekly_orders": "bigint",
    "latest_week": "string",
    "predictions": "array<double>",
    "dates": "array<date>",
    "total_quantity": "bigint",
    "total_spent": "double",
}


def stream_live_answers(
    spark: SparkSession,
    feed: Feed,
    forecast_store: str,
    recommender_store: str,
    output: str | None = None,
    weeks_back: int = DEMAND_WEEKS_BACK,
    days_back: int = ACTIVITY_DAYS_BACK,
) -> DataFrame:
    """Serve forecast and recommendation requests while ingesting orders and purchases.

    Each request uses the data ingested up to its batch, excluding events later than the request.
    Both lookback windows and the forecast dates are relative to its ``received`` time. Requests
    may lag those of earlier batches by four weeks before they miss expired rows. Each response is
    appended once and never updated.
    """
    output = output or create_scratch_folder(spark)
    pin_settings(spark, output, weeks_back=weeks_back, days_back=days_back)
    models = ForecastStore(spark, forecast_store).load().models
    recommender = RecommenderStore(spark, recommender_store).load()
    schema = to_ddl(_RESPONSE_COLUMNS | {"item_ids": dish_list_type(recommender)})
    table = AppendOnlyTable(spark, f"{output}/table")

    purchased_at = F.unix_seconds(parse_instant(F.col("eventtime")))
    order_days = 7 * weeks_back + 1
    orders = _LookbackBuffer(
        spark, f"{output}/orders", F.col("created"), _created_since, order_days
    )
    events = _LookbackBuffer(
        spark, f"{output}/events", purchased_at, bought_since, days_back
    )
    order_bucket = hash_buckets(spark, f"{output}/lines", "order_id")
    lines = PartitionedTable(spark, f"{output}/lines", order_bucket)

    def serve_forecasts(batch_tables: dict[str, DataFrame], batch: int) -> DataFrame:
        requests = materialized(batch_tables["forecast_requests"])
        fulfilled = batch_tables["order_items"].filter(demand.is_fulfilled())
        lines.add(
            fulfilled.select("order_id", "item_id", "created"), batch, ["order_id"]
        )
        recent_orders = orders.advance(
            batch_tables["food_orders"].drop("status"), requests, batch
        )
        enriched_requests = current_demand.with_demand_known_at_request_time(
            requests,
            recent_orders.transform(build_key_filter(requests, ["place_id"])),
            lines.read().transform(build_key_filter(requests, ["item_id"])),
            weeks_back,
        )
        request_date = day_of(F.unix_seconds("received"))
        responses = forecast_answers.build_responses(
            enriched_requests, lookup_models(requests), request_date
        )
        return responses.withColumn("service", F.lit("forecast"))

    def serve_recommendations(
        batch_tables: dict[str, DataFrame], batch: int
    ) -> DataFrame:
        requests = materialized(batch_tables["recommendation_requests"])
        recent_events = events.advance(batch_tables["user_events"], requests, batch)
        responses = recommend(
            activity.with_point_in_time_activity(requests, recent_events, days_back),
            requests,
        )
        return responses.withColumn("service", F.lit("recommendation")).drop(
            "predictions"
        )

    def handle_requests(batch_tables: dict[str, DataFrame], batch: int) -> DataFrame:
        forecasts, recommendations = run_concurrently(
            spark,
            lambda: serve_forecasts(batch_tables, batch),
            lambda: serve_recommendations(batch_tables, batch),
        )
        responses = forecasts.unionByName(recommendations, allowMissingColumns=True)
        return responses.select(*_RESPONSE_COLUMNS, "item_ids")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        table.append(
            batch, lambda: handle_requests(feed.rows_of(batch_df, STREAMS), batch)
        )

    with resident(models, SERIES_KEYS) as lookup_models, recommending(
        recommender
    ) as recommend:
        feed.for_each_batch(feed.arrivals(spark, STREAMS), output, process_batch)
    return table.read(schema)


def bought_since(second: int) -> Column:
    """Match purchases at or after the given epoch second, without parsing much older timestamps."""
    return is_since(F.col("eventtime"), datetime.fromtimestamp(second, timezone.utc))


def _created_since(second: int) -> Column:
    return F.col("created") >= second


def _period_index(seconds: Column) -> Column:
    return F.least(
        F.greatest(F.floor(seconds / _PERIOD_SECONDS), F.lit(0)),
        F.lit(_MAX_PERIOD_INDEX),
    )


class _LookbackBuffer:
    """Timestamped rows, retained while they can fall within a request's lookback window.

    ``since`` builds a lower-bound predicate on ``seconds`` that can be pushed down to scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seconds: Column,
        since: Callable[[int], Column],
        days: int,
    ):
        self.seconds = seconds
        self.since = since
        self.days = days
        self.rows = PartitionedTable(spark, root, _period_index(seconds))

    def advance(
        self, new_rows: DataFrame, requests: DataFrame, batch: int
    ) -> DataFrame:
        """Append the batch, expire old rows, and read the partitions that its requests need."""
        received = F.unix_seconds("received")
        window_start = (
            F.least(F.min(received), F.lit(int(time.time())))
            - self.days * SECONDS_PER_DAY
        )
        request_count, first_period, last_period = requests.agg(
            F.count(received),
            _period_index(window_start),
            _period_index(F.max(received)),
        ).first()
        if request_count and first_period > 1:
            new_rows = new_rows.filter(self.since((first_period - 1) * _PERIOD_SECONDS))
        timestamped_rows = new_rows.filter(self.seconds.isNotNull())
        self.rows.add(
            timestamped_rows,
            batch,
            order=[],
            expire_below=first_period - 1 if request_count else None,
        )
        return self.rows.read(range(first_period, last_period + 1))
