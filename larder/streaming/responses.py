"""Serve request streams from the stored models, which are loaded once at startup.

With an ``as_of`` time, demand and activity are also read once, and every response is as of that
time. Without one, each micro-batch reloads them and uses the current time.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.pruning import build_key_filter
from larder.functions.times import in_utc
from larder.operators import forecast_answers, recommendation_answers
from larder.operators.activity import with_activity
from larder.operators.current_demand import with_current_demand
from larder.operators.demand import SERIES_KEYS
from larder.operators.joins import resident
from larder.plans.forecast_serving import latest_demand
from larder.plans.forecast_training import get_or_train_models
from larder.plans.recommendations import latest_activity, get_or_train_recommender
from larder.settings import AS_OF
from larder.sources.folders import materialized, create_scratch_folder
from larder.sources.recommender_store import Recommender
from larder.sources.schemas import to_ddl
from larder.sources.tables import Tables
from larder.streaming.feeds import AppendOnlyTable, Feed

RequestHandler = Callable[[DataFrame], DataFrame]

_FORECAST_RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "place_id": "bigint",
    "item_id": "bigint",
    "steps": "int",
    "status": "string",
    "current_weekly_orders": "bigint",
    "predictions": "array<double>",
    "average_predicted_weekly": "double",
    "difference": "double",
}


def stream_forecast_responses(
    spark: SparkSession,
    source: str,
    feed: Feed,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime | None = AS_OF,
) -> DataFrame:
    """Append one response to a table for each incoming forecast request."""
    models = get_or_train_models(
        Tables(spark, source), store, _resolve_as_of(as_of)
    ).models
    with (
        resident(models, SERIES_KEYS) as lookup_models,
        _side_input(spark, source, latest_demand, SERIES_KEYS, as_of) as lookup_demand,
    ):

        def handle_requests(requests: DataFrame) -> DataFrame:
            enriched_requests = with_current_demand(requests, lookup_demand(requests))
            return forecast_answers.build_responses(
                enriched_requests, lookup_models(requests), _resolve_as_of(as_of).date()
            )

        requests = feed.read(spark, "forecast_requests")
        return _run_response_stream(
            feed, requests, handle_requests, _FORECAST_RESPONSE_COLUMNS, output
        )


def stream_recommendation_responses(
    spark: SparkSession,
    source: str,
    feed: Feed,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime | None = AS_OF,
) -> DataFrame:
    """Append one response to a table for each incoming recommendation request."""
    recommender = get_or_train_recommender(
        Tables(spark, source), store, _resolve_as_of(as_of)
    )
    columns = {
        "request_id": "bigint",
        "customer_id": "string",
        "top_n": "int",
        "status": "string",
        "data_available": "boolean",
        "cluster_id": "int",
        "item_ids": dish_list_type(recommender),
        "titles": "array<string>",
        "confidence": "string",
    }
    with (
        recommending(recommender) as recommend,
        _side_input(
            spark, source, latest_activity, ["user_id"], as_of
        ) as lookup_activity,
    ):

        def handle_requests(requests: DataFrame) -> DataFrame:
            requests = requests.withColumn("user_id", F.col("customer_id"))
            return recommend(
                with_activity(requests, lookup_activity(requests)), requests
            )

        return _run_response_stream(
            feed,
            feed.read(spark, "recommendation_requests"),
            handle_requests,
            columns,
            output,
        )


def dish_list_type(stored: Recommender) -> str:
    """Return the DDL array type for this recommender's dish IDs."""
    return f"array<{dict(stored.ranking.dtypes)['item_id']}>"


@contextmanager
def recommending(
    stored: Recommender,
) -> Iterator[Callable[[DataFrame, DataFrame], DataFrame]]:
    """Yield a function that builds responses from activity-enriched requests and raw requests."""
    cluster_top_items = materialized(
        recommendation_answers.collect_cluster_top_items(stored.ranking)
    )
    customer_count = stored.customer_count()
    array_columns: dict[str, Column] = {
        "item_ids": F.col("predictions.item_id").cast(dish_list_type(stored)),
        "titles": F.col("predictions.title"),
    }
    with resident(stored.customers(), ["user_id"]) as lookup_members:

        def recommend(enriched_requests: DataFrame, requests: DataFrame) -> DataFrame:
            members = lookup_members(requests.selectExpr("customer_id AS user_id"))
            return recommendation_answers.answer(
                enriched_requests, members, cluster_top_items, customer_count
            ).withColumns(array_columns)

        yield recommend


def _resolve_as_of(as_of: datetime | None) -> datetime:
    return in_utc(as_of or datetime.now(timezone.utc))


@contextmanager
def _side_input(
    spark: SparkSession,
    source: str,
    read: Callable[[Tables, datetime], DataFrame],
    keys: Sequence[str],
    as_of: datetime | None,
) -> Iterator[RequestHandler]:
    """Yield a function that looks up the demand or activity rows for a batch of requests."""

    def lookup_latest(requests: DataFrame) -> DataFrame:
        return read(Tables(spark, source), _resolve_as_of(None)).transform(
            build_key_filter(requests, keys)
        )

    if as_of is None:
        yield lookup_latest
    else:
        with resident(read(Tables(spark, source), as_of), keys) as lookup_snapshot:
            yield lookup_snapshot


def _run_response_stream(
    feed: Feed,
    requests: DataFrame,
    handle_requests: RequestHandler,
    columns: dict[str, str],
    output: str | None,
) -> DataFrame:
    output = output or create_scratch_folder(requests.sparkSession)
    table = AppendOnlyTable(requests.sparkSession, f"{output}/table")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        table.append(batch, lambda: handle_requests(batch_df).select(*columns))

    feed.for_each_batch(requests, output, process_batch)
    return table.read(to_ddl(columns))
