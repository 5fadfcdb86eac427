"""Jobs that train, profile and update customer segments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.functions.times import days_before
from larder.operators import maintained, purchases, segments
from larder.operators.clustering import kmeans
from larder.operators.features import CustomerFeatures
from larder.operators.segments import SegmentationModel
from larder.plans.customers import clean_user_events, build_customer_features
from larder.session import run_concurrently
from larder.settings import ACTIVITY_DAYS_BACK, AS_OF, SEED, NUM_SEGMENTS
from larder.sources.recommender_store import (
    SEGMENT_COMPONENTS,
    Recommender,
    RecommenderStore,
)
from larder.sources.tables import Tables


def split_purchases_at_cutoff(
    spark: SparkSession, source: str, cutoff: datetime
) -> list[DataFrame]:
    """Split cleaned purchases into those before the cutoff and those at or after it.

    Purchases without a timestamp go in the first split.
    """
    splits = maintained.split_events_by_period(Tables(spark, source).events, [cutoff])
    return [purchases.clean_events(events) for events in splits]


def get_or_train_segments(
    history: DataFrame, store: str | None, trained_at: datetime
) -> Recommender:
    """Load the stored segments, first training on the cleaned ``history`` if the store is empty."""
    model_store = RecommenderStore(history.sparkSession, store)
    if model_store.folder.is_empty():
        model_store.save(
            SegmentationModel.learn(history).components(),
            trained_at,
            NUM_SEGMENTS,
            SEED,
        )
    return model_store.load(SEGMENT_COMPONENTS)


def segment_profiles(
    spark: SparkSession, source: str, n_clusters: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each segment's size, spend, most common demographics and centroid."""
    return SegmentationModel.learn(
        clean_user_events(spark, source), n_clusters
    ).profiles()


def segments_from_given_start(
    spark: SparkSession,
    source: str,
    groups: DataFrame | None = None,
    n_clusters: int = NUM_SEGMENTS,
) -> DataFrame:
    """Run k-means deterministically, starting from existing cluster assignments.

    ``groups`` has columns (user_id, cluster), with cluster IDs below ``n_clusters``. By default,
    customers are initially grouped by area.
    """
    features = build_customer_features(spark, source)
    if groups is None:
        groups = segments.assign_groups_by_label(features, "area", n_clusters)
    return segments.refine_clusters(
        features, groups.select("user_id", "cluster"), n_clusters
    )


def segment_count_sweep(
    spark: SparkSession, source: str, counts: Sequence[int] = (2, 4, 6, 8, 10, 12)
) -> DataFrame:
    """Run clustering for each segment count, to help choose one with the elbow method."""
    return segments.count_sweep(build_customer_features(spark, source), counts)


def assign_new_customers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = ACTIVITY_DAYS_BACK,
) -> DataFrame:
    """Assign new customers to their nearest segment, store them and return all assignments.

    The model is not retrained, and existing assignments are unchanged. An empty store is first
    initialized by training on purchases older than ``days_back`` days.
    """
    events = clean_user_events(spark, source)
    cutoff = days_before(as_of, days_back)
    recommender = get_or_train_segments(
        split_purchases_at_cutoff(spark, source, cutoff)[0], store, cutoff
    )
    existing_users = recommender.customers().select("user_id")
    scaler = recommender.components["scaler"]
    new_user_features = CustomerFeatures.encoded_as(
        purchases.user_profiles(events).join(existing_users, "user_id", "left_anti"),
        purchases.aggregate_units_bought(events).join(
            existing_users, "user_id", "left_anti"
        ),
        recommender.components["label_encoders"],
        scaler,
    )
    centroids = recommender.components["kmeans_model"]
    n_clusters = recommender.metadata.n_clusters
    recommender.add_customers(
        kmeans.assign(new_user_features.points(scaler), centroids, n_clusters)
    )
    return recommender.customers().select(
        "user_id", "is_new", "cluster", "squared_distance"
    )


def segment_migration(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days_back: int = ACTIVITY_DAYS_BACK,
) -> DataFrame:
    """Count customer migrations from the segments of ``days_back`` days ago to the current ones."""
    events = clean_user_events(spark, source)
    history, _ = split_purchases_at_cutoff(spark, source, days_before(as_of, days_back))
    previous_model, current_model = run_concurrently(
        spark,
        lambda: SegmentationModel.learn(history),
        lambda: SegmentationModel.learn(events),
    )
    return segments.count_cluster_migrations(
        previous_model.members, current_model.members
    )
