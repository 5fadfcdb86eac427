"""Clean raw purchase events and aggregate them into customer profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import is_positive, money_sum
from larder.functions.times import parse_instant

DEMOGRAPHIC_COLUMNS = ("age_group", "area", "gender", "country")
PROFILE_ATTRIBUTES = (*DEMOGRAPHIC_COLUMNS, "orders_count")
PROFILE_DEFAULTS = {**dict.fromkeys(DEMOGRAPHIC_COLUMNS, "Unknown"), "orders_count": 0}


def is_valid_event() -> Column:
    """Return whether an event is a paid purchase. Refunds and giveaways do not show preference."""
    return is_positive(F.col("originalprice")) & (F.col("quantity") > 0)


def clean_events(events: DataFrame) -> DataFrame:
    """Filter to valid events, fill null profile attributes, compute spend and parse timestamps."""
    return (
        events.filter(is_valid_event())
        .fillna(PROFILE_DEFAULTS)
        .select(
            F.col("visitorid").alias("user_id"),
            "item_id",
            "quantity",
            "originalprice",
            (F.col("quantity") * F.col("originalprice")).alias("total_spent"),
            parse_instant(F.col("eventtime")).alias("event_time"),
            *PROFILE_ATTRIBUTES,
        )
    )


def build_profile_states(cleaned_events: DataFrame) -> DataFrame:
    """Aggregate each customer's spend and ``earliest`` event into a mergeable state.

    Null timestamps sort last and ties are broken by the smallest attribute values, so the result
    is independent of row order and batch boundaries.
    """
    event = F.struct(
        F.col("event_time").isNull().alias("untimed"), "event_time", *PROFILE_ATTRIBUTES
    )
    events = cleaned_events.filter("user_id IS NOT NULL").withColumn("earliest", event)
    return events.groupBy("user_id").agg(*profile_merge_aggregates())


def profile_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge profile states."""
    total_spent = money_sum(F.col("total_spent"))
    return [F.min("earliest").alias("earliest"), total_spent.alias("total_spent")]


def profile_columns() -> list[str]:
    """Return the columns that flatten a profile state into a profile."""
    return [
        "user_id",
        *(f"earliest.{name}" for name in PROFILE_ATTRIBUTES),
        "total_spent",
    ]


def user_profiles(cleaned_events: DataFrame) -> DataFrame:
    """Return each customer's demographics and order count at first purchase, and total spend."""
    return build_profile_states(cleaned_events).select(*profile_columns())


def aggregate_units_bought(cleaned_events: DataFrame) -> DataFrame:
    """Sum units per customer and item. Anonymous purchases are kept under a null ``user_id``."""
    by_user_item = cleaned_events.filter("item_id IS NOT NULL").groupBy(
        "user_id", "item_id"
    )
    return by_user_item.agg(F.sum("quantity").alias("total_purchases"))


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``."""
    return df.filter("user_id IS NOT NULL")
