"""Build responses to recommendation requests."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.documents import json_object
from larder.functions.measures import array_sum
from larder.operators.activity import ACTIVITY_COLUMNS
from larder.operators.dishes import DESCRIPTION_COLUMNS
from larder.operators.joins import join_lookup
from larder.operators.purchases import is_valid_event
from larder.operators.recommendations import get_top_ranked_items
from larder.settings import MAX_TOP_N, TOP_N

_SUMMARY_COLUMNS = (
    "predictions",
    "total_recommendations",
    "avg_predicted_price",
    "total_popularity_score",
)
REPORT_COLUMNS = (
    "request_id",
    "customer_id",
    "top_n",
    "status",
    "available_customers",
    "data_available",
    "total_quantity",
    "total_spent",
    "cluster_id",
    "user_segment",
    *_SUMMARY_COLUMNS,
    "confidence",
)
_TOP_ITEMS_TYPE = (
    "array<struct<item_id: string, title: string, price: double, time_of_day: string, "
    "popularity_score: double, total_purchases: bigint, unique_users: bigint, cluster_rank: int>>"
)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Parse and cap ``top_n``. Non-integers use the default, and values below 1 become null."""
    trimmed = F.trim("top_n")
    parsed = F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.cast("double")).otherwise(
        TOP_N
    )
    top_n = F.when(parsed >= 1, F.least(parsed, F.lit(MAX_TOP_N)).cast("int"))
    return requests.withColumn("top_n", top_n)


def triage_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Label each request with the first reason it cannot be served, or ``ok``."""
    purchase_counts = events.groupBy(F.col("visitorid").alias("customer_id")).agg(
        F.count_if(is_valid_event()).alias("purchases")
    )
    outcome = (
        F.when(F.col("top_n").isNull(), "bad_top_n")
        .when(F.col("purchases").isNull(), "never_seen")
        .when(F.col("purchases") == 0, "no_valid_purchase")
        .otherwise("ok")
    )
    enriched = join_lookup(
        normalize_requests(requests), purchase_counts, ["customer_id"]
    )
    return enriched.select(
        "request_id", "customer_id", "top_n", outcome.alias("outcome")
    )


def collect_cluster_top_items(ranking: DataFrame) -> DataFrame:
    """Return one row per cluster with its top ``MAX_TOP_N`` items, enough for any request."""
    item = F.struct(
        F.col("item_id").cast("string").alias("item_id"),
        *DESCRIPTION_COLUMNS,
        "popularity_score",
        "total_purchases",
        "unique_users",
        "cluster_rank",
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("cluster_rank", item.alias("dish")))
    )["dish"]
    return (
        get_top_ranked_items(ranking, MAX_TOP_N)
        .groupBy("cluster")
        .agg(sorted_items.alias("menu"))
    )


def answer(
    requests: DataFrame,
    members: DataFrame | None,
    cluster_top_items: DataFrame | None,
    member_count: int,
) -> DataFrame:
    """Return one row per request with the customer's activity and their cluster's top items.

    The output of :func:`collect_cluster_top_items` is broadcast to avoid shuffling requests on
    the low-cardinality cluster key. If ``members`` or ``cluster_top_items`` is unavailable (None),
    the requests that depend on it get the status ``failed``.
    """
    is_valid = F.col("top_n").isNotNull()
    status = F.col("status")
    is_ok = status == "ok"
    is_unknown = status == "unknown_customer"
    top_items = F.coalesce("menu", F.array())
    item_count = F.col("total_recommendations")
    enriched = normalize_requests(requests).withColumn("user_id", F.col("customer_id"))
    outcome = F.when(~is_valid, "invalid_request")
    if members is None:
        missing_component = "User clusters"
        enriched = enriched.withColumn("cluster", F.lit(None).cast("int"))
    else:
        missing_component = (
            "Cluster recommendations" if cluster_top_items is None else None
        )
        enriched = join_lookup(enriched, members, ["user_id"])
        outcome = outcome.when(F.col("cluster").isNull(), "unknown_customer")
    if missing_component:
        enriched = enriched.withColumn("menu", F.lit(None).cast(_TOP_ITEMS_TYPE))
    else:
        enriched = enriched.join(F.broadcast(cluster_top_items), "cluster", "left")
    activity_cols = [name for name in ACTIVITY_COLUMNS if name in requests.columns]
    return (
        enriched.withColumn(
            "status", outcome.otherwise("failed" if missing_component else "ok")
        )
        .withColumns(
            {
                **{name: F.when(is_valid, F.col(name)) for name in activity_cols},
                "error": F.when(
                    status == "failed",
                    f"Prediction failed: {missing_component} not loaded",
                ),
                "available_customers": F.when(is_unknown, member_count).cast("long"),
                "cluster_id": F.when(is_ok, F.col("cluster")),
                "predictions": F.when(is_ok, F.slice(top_items, 1, F.col("top_n"))),
            }
        )
        .withColumn("total_recommendations", F.array_size("predictions"))
        .withColumns(
            {
                "user_segment": F.concat(
                    F.lit("Cluster "), F.col("cluster_id").cast("string")
                ),
                "avg_predicted_price": F.round(
                    array_sum(F.col("predictions.price"))
                    / F.greatest(item_count, F.lit(1)),
                    2,
                ),
                "total_popularity_score": F.round(
                    array_sum(F.col("predictions.popularity_score")), 2
                ),
                "confidence": F.when(item_count == F.col("top_n"), "High").when(
                    is_ok, "Medium"
                ),
            }
        )
    )


def documents(responses: DataFrame, metadata: Row) -> DataFrame:
    """Serialize each response as the JSON object returned to the caller."""
    model_metadata = {
        "model_version": metadata.model_version,
        "training_date": metadata.training_date,
        "total_clusters": metadata.n_clusters,
    }
    current_data = F.struct("user_id", *ACTIVITY_COLUMNS)
    basis = F.lit("Collaborative filtering based on similar users").alias(
        "recommendation_basis"
    )
    success_json = json_object(
        customer_id=F.col("customer_id"),
        cluster_id=F.col("cluster_id"),
        current_data=current_data,
        recommendations=F.struct(*_SUMMARY_COLUMNS),
        insights=F.struct("user_segment", basis, "confidence"),
        model_metadata=F.struct(
            *(
                F.lit(value or "unknown").alias(name)
                for name, value in model_metadata.items()
            )
        ),
    )
    unknown_customer_json = json_object(
        error=F.format_string(
            "No recommendations available for customer %s. Customer not found in training data.",
            "customer_id",
        ),
        current_data=current_data,
        available_customers=F.col("available_customers"),
    )
    status = F.col("status")
    document = (
        F.when(status == "ok", success_json)
        .when(status == "unknown_customer", unknown_customer_json)
        .when(
            status == "failed",
            json_object(error=F.col("error"), current_data=current_data),
        )
        .otherwise(json_object(error=F.lit("top_n must be at least 1")))
    )
    return responses.select("request_id", "status", document.alias("document"))
