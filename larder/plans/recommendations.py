"""Jobs that train the recommender and generate recommendations."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.pruning import build_key_filter
from larder.functions.times import days_before
from larder.operators import (
    activity,
    dishes,
    drift,
    purchases,
    recommendation_answers,
    recommendations,
    similarity,
)
from larder.operators.segments import SegmentationModel
from larder.plans.customers import clean_user_events, user_item_purchases
from larder.plans.segments import split_purchases_at_cutoff
from larder.session import run_concurrently
from larder.settings import (
    ACTIVITY_DAYS_BACK,
    AS_OF,
    MAX_TOP_N,
    SEED,
    NUM_SEGMENTS,
    TOP_N,
)
from larder.sources.folders import materialized
from larder.sources.outages import unless_lost
from larder.sources.recommender_store import Recommender, RecommenderStore
from larder.sources.tables import Tables, unreadable
from larder.sources.versions import FULL_VERSION, publish, publish_documents

log = logging.getLogger(__name__)


def train(
    tables: Tables,
    store: RecommenderStore,
    as_of: datetime,
    n_clusters: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> Recommender:
    """Segment customers, rank items per segment, save the recommender and log the row counts."""
    catalog = dishes.priced_dishes(tables.catalog)
    events = purchases.clean_events(tables.events)
    model = SegmentationModel.learn(events, n_clusters, seed)
    sales = materialized(
        recommendations.aggregate_cluster_sales(model.features.units, model.members)
    )
    ranking, event_count = run_concurrently(
        tables.spark,
        lambda: recommendations.rank_items_by_cluster(sales, catalog),
        model.features.event_count,
    )
    components = model.components() | {
        "cluster_recommendations": ranking,
        "item_details": dishes.item_details(catalog, sales),
    }
    recommender = store.save(components, as_of, n_clusters, seed)
    counts = {
        "catalog_items": recommender.metadata.total_items,
        "user_events": event_count,
        "users": recommender.metadata.total_users,
        "clusters": recommender.metadata.row_counts["kmeans_model"]
        // model.features.width,
    }
    log.info("trained the recommender into %s: %s", recommender.path, counts)
    return recommender


def _get_or_train_store(
    tables: Tables, store: str | None, as_of: datetime
) -> RecommenderStore:
    model_store = RecommenderStore(tables.spark, store)
    if store is None:
        train(tables, model_store, as_of)
    elif not any(
        version.kind == FULL_VERSION for version in model_store.folder.newest_first()
    ):
        raise FileNotFoundError(
            f"{store} holds no recommender; run train_recommender first"
        )
    return model_store


def get_or_train_recommender(
    tables: Tables, store: str | None, as_of: datetime, carry_on: bool = False
) -> Recommender:
    """Load the recommender from the given store, or train one if ``store`` is None."""
    return _get_or_train_store(tables, store, as_of).load(carry_on=carry_on)


def _load_ranking(
    spark: SparkSession, source: str, store: str | None, as_of: datetime
) -> DataFrame:
    return get_or_train_recommender(Tables(spark, source), store, as_of).ranking


def train_recommender(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    n_clusters: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Train the recommender, save it as the current version and return each customer's segment."""
    recommender = train(
        Tables(spark, source), RecommenderStore(spark, store), as_of, n_clusters, seed
    )
    return recommender.components["user_clusters"]


def recommender_store_summary(
    spark: SparkSession, source: str, store: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Check the integrity of the stored recommender and return its metadata."""
    return _get_or_train_store(Tables(spark, source), store, as_of).summary()


def cluster_item_ranking(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the per-segment item popularity ranking that all recommendations are based on."""
    return publish(_load_ranking(spark, source, store, as_of), output)


def time_of_day_top_items(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    count: int = TOP_N,
) -> DataFrame:
    """Return the top items per segment and time of day."""
    return recommendations.rank_items_by_time_of_day(
        _load_ranking(spark, source, store, as_of), count
    )


def demographic_item_ranking(
    spark: SparkSession, source: str, count: int = MAX_TOP_N
) -> DataFrame:
    """Return the top items per age group and country, for cold-start customers with no segment."""
    tables = Tables(spark, source)
    events = purchases.clean_events(tables.events)
    return recommendations.rank_items_by_demographics(
        purchases.aggregate_units_bought(events),
        purchases.user_profiles(events),
        dishes.priced_dishes(tables.catalog),
        ["age_group", "country"],
        count,
    )


def recommend_all_customers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
    count: int = TOP_N,
) -> DataFrame:
    """Publish the top items in each stored customer's segment."""
    recommender = get_or_train_recommender(Tables(spark, source), store, as_of)
    top_items = recommendations.recommend_for_all_members(
        recommender.customers(), recommender.ranking, count
    )
    return publish(top_items, output)


def unbought_item_recommendations(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
    count: int = TOP_N,
) -> DataFrame:
    """Publish the top items in each stored customer's segment, excluding their past purchases."""
    recommender = get_or_train_recommender(Tables(spark, source), store, as_of)
    units = user_item_purchases(spark, source)
    top_items = recommendations.recommend_unpurchased_items(
        recommender.customers(), recommender.ranking, units, count
    )
    return publish(top_items, output)


def recommendation_request_triage(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each recommendation request can be served and, if not, why."""
    tables = Tables(spark, source)
    return recommendation_answers.triage_requests(
        tables.recommendation_requests, tables.events
    )


def _build_responses(
    tables: Tables,
    requests: DataFrame | None,
    recommender: Recommender,
    as_of: datetime,
    carry_on: bool,
) -> DataFrame:
    requests = tables.unless_given(requests, "recommendation_requests")
    requests = requests.withColumn("user_id", requests["customer_id"])
    filter_requested_users = build_key_filter(requests, ["user_id"])
    recent_activity = unless_lost(
        "recent activity",
        lambda: filter_requested_users(latest_activity(tables, as_of)),
        carry_on,
    )
    has_user_clusters = "user_clusters" in recommender.components
    has_ranking = "cluster_recommendations" in recommender.components
    return recommendation_answers.answer(
        activity.with_activity(requests, recent_activity),
        filter_requested_users(recommender.customers()) if has_user_clusters else None,
        (
            recommendation_answers.collect_cluster_top_items(recommender.ranking)
            if has_ranking
            else None
        ),
        recommender.customer_count() if has_user_clusters else 0,
    )


def latest_activity(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each customer's activity within the default lookback window."""
    return activity.recent_activity(
        tables.events, days_before(as_of, ACTIVITY_DAYS_BACK)
    )


def recommendation_report(
    spark: SparkSession,
    source: str,
    requests: DataFrame | None = None,
    store: str | None = None,
    as_of: datetime = AS_OF,
    carry_on: bool = False,
) -> DataFrame:
    """Return the customer's recommended items and recent activity for each request.

    ``requests`` defaults to the requests in the source. Invalid requests and unknown customers
    are flagged in the result. With ``carry_on``, unreadable events or components are logged instead
    of failing the job. Only requests that need an unavailable component are marked ``failed``,
    with the reason in an additional ``error`` column.
    """
    tables = Tables(spark, source)
    recommender = get_or_train_recommender(tables, store, as_of, carry_on)
    responses = _build_responses(tables, requests, recommender, as_of, carry_on)
    return responses.select(
        *recommendation_answers.REPORT_COLUMNS, *["error"] * carry_on
    )


def recommendation_documents(
    spark: SparkSession,
    source: str,
    requests: DataFrame | None = None,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
    carry_on: bool = False,
) -> DataFrame:
    """Publish the ``recommendation_report`` responses as JSON Lines."""
    tables = Tables(spark, source)
    recommender = get_or_train_recommender(tables, store, as_of, carry_on)
    responses = _build_responses(tables, requests, recommender, as_of, carry_on)
    return publish_documents(
        recommendation_answers.documents(responses, recommender.metadata), output
    )


def recommendation_holdout_hits(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days_back: int = ACTIVITY_DAYS_BACK,
    count: int = TOP_N,
) -> DataFrame:
    """Compare segment recommendations with a global popularity baseline on held-out purchases.

    Both are trained with the last ``days_back`` days held out. Returns one row per customer with
    purchases in both the training and holdout periods, and logs the hit rates.
    """
    cutoff = days_before(as_of, days_back)
    history, holdout = split_purchases_at_cutoff(spark, source, cutoff)
    model = SegmentationModel.learn(history)
    hits = materialized(
        recommendations.count_holdout_hits(
            model.members,
            model.features.units,
            purchases.aggregate_units_bought(holdout),
            count,
        )
    )
    log.info(
        "held-out purchases: %s",
        recommendations.compute_hit_rates(hits).first().asDict(),
    )
    return hits


def recommend_from_text_feed(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    count: int = TOP_N,
) -> DataFrame:
    """Train on a catalog and events that may be string-typed, and recommend items per customer.

    Any string is a valid item ID. Unparseable numbers are treated as null. Their count is logged
    per column, and ``unreadable_values`` holds the count for each customer's events.
    """
    tables = Tables(spark, source)
    model_store = RecommenderStore(spark, store)
    train(tables, model_store, as_of)
    recommender = model_store.load()
    raw_events = tables.raw("user_events")
    parse_errors = sum(
        (flag.cast("int") for flag in unreadable(raw_events, "user_events").values()),
        F.lit(0),
    )
    by_customer = raw_events.groupBy(F.col("visitorid").cast("string").alias("user_id"))
    top_items = F.slice(F.coalesce("menu", F.array()), 1, count)
    return (
        purchases.user_profiles(purchases.clean_events(tables.events))
        .join(
            by_customer.agg(F.sum(parse_errors).alias("unreadable_values")), "user_id"
        )
        .join(recommender.customers(), "user_id")
        .join(
            F.broadcast(
                recommendation_answers.collect_cluster_top_items(recommender.ranking)
            ),
            "cluster",
            "left",
        )
        .select(
            "user_id",
            "unreadable_values",
            "orders_count",
            "total_spent",
            "cluster",
            top_items["item_id"].alias("item_ids"),
            top_items["title"].alias("titles"),
        )
    )


def similar_dishes(
    spark: SparkSession, source: str, output: str | None = None, count: int = MAX_TOP_N
) -> DataFrame:
    """Publish non-personalized item-to-item recommendations based on co-purchases.

    ``similarity`` is the cosine similarity of the two items' units-per-customer vectors.
    """
    similar_items = similarity.find_similar_items(
        user_item_purchases(spark, source), count
    )
    renamed = similar_items.withColumnsRenamed(
        {"item_id": "dish", "similar_item_id": "item_id"}
    )
    catalog = dishes.priced_dishes(Tables(spark, source).catalog)
    enriched = dishes.fill_display_defaults(dishes.with_descriptions(renamed, catalog))
    return publish(
        enriched.select(*renamed.columns, "title").toDF(
            *similar_items.columns, "title"
        ),
        output,
    )


def recommender_drift_report(
    spark: SparkSession,
    source: str,
    trained_at: datetime | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Measure customer and item distribution drift since training, to help decide when to retrain.

    ``trained_at`` defaults to 30 days before ``as_of``. ``unseen`` flags labels that were absent
    from the training data.
    """
    trained_at = trained_at or days_before(as_of, ACTIVITY_DAYS_BACK)
    return drift.label_drift(clean_user_events(spark, source), trained_at)
