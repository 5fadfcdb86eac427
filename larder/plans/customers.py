"""Jobs that derive customer profiles, features and dish statistics from purchase events."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import days_before, in_utc
from larder.operators import activity, dishes, features, maintained, purchases
from larder.operators.features import CustomerFeatures
from larder.settings import ACTIVITY_DAYS_BACK, AS_OF
from larder.sources.folders import materialized
from larder.sources.keyed_table import KeyedTable
from larder.sources.tables import Tables, conform_to_schema
from larder.sources.versions import pin_settings


def clean_user_events(spark: SparkSession, source: str) -> DataFrame:
    """Return paid purchases for training, with timestamps parsed and null profile fields filled."""
    return purchases.clean_events(Tables(spark, source).events)


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's demographics at first purchase and their total spend."""
    return purchases.user_profiles(clean_user_events(spark, source))


def user_item_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Return the total units purchased per customer and dish."""
    return purchases.filter_known_customers(
        purchases.aggregate_units_bought(clean_user_events(spark, source))
    )


def label_dictionaries(spark: SparkSession, source: str) -> DataFrame:
    """Return the label encodings for age group, area, gender and country."""
    return features.label_dictionaries(clean_user_events(spark, source))


def build_customer_features(spark: SparkSession, source: str) -> CustomerFeatures:
    """Build features for all customers."""
    return CustomerFeatures.learn(clean_user_events(spark, source))


def user_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return a sparse vector per customer: four label codes, orders, spend, then units per dish."""
    return build_customer_features(spark, source).vectors()


def feature_scaler(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and standard deviation used to standardize each customer feature."""
    return build_customer_features(spark, source).scaler().drop("item_id")


def standardized_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's profile z-scores and the squared norm of their standardized vector."""
    customer_features = build_customer_features(spark, source)
    return customer_features.standardized(materialized(customer_features.scaler()))


def _load_dishes_and_units(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    catalog = dishes.priced_dishes(Tables(spark, source).catalog)
    return catalog, purchases.aggregate_units_bought(clean_user_events(spark, source))


def item_details(spark: SparkSession, source: str) -> DataFrame:
    """Return each priced catalog dish with its time of day, units sold and unique buyer count."""
    catalog, units_bought = _load_dishes_and_units(spark, source)
    return dishes.item_details(catalog, dishes.compute_popularity(units_bought))


def item_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Rank all sold dishes by descending popularity and flag those missing from the catalog."""
    return dishes.overall_ranking(*_load_dishes_and_units(spark, source))


def recent_user_activity(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    days_back: int = ACTIVITY_DAYS_BACK,
) -> DataFrame:
    """Summarize each customer's recent purchases, with a message for those who have none."""
    events = Tables(spark, source).events
    customers = events.select(F.col("visitorid").alias("user_id")).dropna().distinct()
    recent_activity = activity.recent_activity(events, days_before(as_of, days_back))
    return activity.with_activity(customers, recent_activity)


def activity_at_request_time(
    spark: SparkSession, source: str, days_back: int = ACTIVITY_DAYS_BACK
) -> DataFrame:
    """Return point-in-time recent activity as of when each recommendation request was received."""
    tables = Tables(spark, source)
    requests = tables.recommendation_requests.drop("top_n")
    return activity.with_point_in_time_activity(
        requests, tables.events, days_back
    ).drop("received")


def merge_user_profiles(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch_starts: Sequence[datetime] = (
        datetime(2024, 1, 1, tzinfo=timezone.utc),
        datetime(2024, 12, 1, tzinfo=timezone.utc),
    ),
    new_events: DataFrame | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert stored customer profiles and return the updated table.

    By default, source purchases are split into batches at ``batch_starts``. Earlier events and
    those with null timestamps are merged last, as a backfill. To load an incremental batch, pass
    ``new_events`` with the next batch ID as ``batch``. Batches already in the store are skipped,
    so a rerun resumes where the last run stopped.
    """
    table = KeyedTable(spark, store, ["user_id"])
    if new_events is None:
        start_times = sorted(map(in_utc, batch_starts))
        pin_settings(spark, table.folder.root, batch_starts=start_times)
        backfill, *regular_batches = maintained.split_events_by_period(
            Tables(spark, source).events, start_times
        )
        batches = dict(enumerate([*regular_batches, backfill]))
    else:
        batches = {batch: conform_to_schema(new_events, "user_events")}
    for batch_id, events in batches.items():
        maintained.merge_purchases(table, purchases.clean_events(events), batch_id)
    return table.read().select(*purchases.profile_columns(), *maintained.BATCH_COLUMNS)
