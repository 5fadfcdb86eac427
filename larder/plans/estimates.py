"""Approximate aggregation jobs that trade a small, bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import activity, sketches
from larder.plans.customers import clean_user_events
from larder.plans.demand import weekly_demand
from larder.settings import ACTIVITY_DAYS_BACK
from larder.sources.tables import Tables


def approx_item_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly and overall dish popularity, with unique buyers estimated to within 5%."""
    return sketches.estimate_monthly_popularity(clean_user_events(spark, source))


def approx_active_users(
    spark: SparkSession, source: str, days_back: int = ACTIVITY_DAYS_BACK
) -> DataFrame:
    """Estimate daily and rolling active user counts to within 5%."""
    return sketches.active_users(
        activity.parse_events(Tables(spark, source).events), days_back
    )


def approx_demand_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate quantiles and the maximum of weekly item demand for each place."""
    return sketches.estimate_demand_quantiles(weekly_demand(spark, source))


def approx_top_items(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Return menu items with about ``min_share`` or more of order lines, with estimated counts."""
    return sketches.find_frequent_items(Tables(spark, source).lines, min_share)
