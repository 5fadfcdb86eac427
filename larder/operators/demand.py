"""Aggregate orders and order lines into demand per place, item and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.pruning import build_key_filter
from larder.functions.times import day_of, from_epoch, week_starting
from larder.operators.joins import join_lookup

SERIES_KEYS = ("place_id", "item_id")
WEEK_KEYS = (*SERIES_KEYS, "week_starting")
FULFILLED = "Fulfilled"


def is_fulfilled() -> Column:
    """Return whether an order line was fulfilled. The status must match exactly."""
    return F.col("status") == FULFILLED


def count_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join orders to lines on ``order_id`` and count rows grouped by all other columns.

    Duplicate orders are pre-aggregated into a weight, so an order resent n times with its lines
    produces O(n) joined rows instead of O(n^2). Lines are not pre-aggregated: an order rarely
    repeats an item, so doing so would shuffle the largest table twice for little gain, and Spark's
    skew join handling splits very large orders across tasks.
    """
    has_join_key = F.col("order_id").isNotNull()
    weighted_orders = (
        orders.filter(has_join_key)
        .groupBy(*orders.columns)
        .agg(F.count("*").alias("copies"))
    )
    joined = lines.filter(has_join_key).join(weighted_orders, "order_id")
    group_cols = [
        name for name in (*orders.columns, *lines.columns) if name != "order_id"
    ]
    return joined.groupBy(*group_cols).agg(F.sum("copies").alias("line_count"))


def _weekly_counts(places: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count weekly lines for known places. Places join after aggregation, on fewer rows."""
    order_weeks = orders.select(
        F.col("id").alias("order_id"),
        "place_id",
        week_starting(day_of(F.col("created"))).alias("week_starting"),
    ).filter("place_id IS NOT NULL AND week_starting IS NOT NULL")
    line_counts = count_lines(order_weeks, lines.filter("item_id IS NOT NULL"))
    place_counts = places.groupBy(F.col("id").alias("place_id")).agg(
        F.count("*").alias("listings")
    )
    return (
        join_lookup(line_counts, place_counts, ["place_id"], "inner")
        .withColumn("total_orders", F.col("line_count") * F.col("listings"))
        .drop("line_count", "listings")
    )


def weekly_demand(places: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count order lines of any status per place, item and order week (starting Monday).

    Counts match a three-way inner join: lines without a matching order or place are dropped,
    and duplicate ids fan out.
    """
    counts = _weekly_counts(places, orders, lines.select("order_id", "item_id"))
    return counts.select(*WEEK_KEYS, "total_orders")


def weekly_fulfilled_demand(
    places: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return :func:`weekly_demand` with the count and share of fulfilled lines."""
    flagged_lines = lines.select(
        "order_id", "item_id", is_fulfilled().alias("fulfilled")
    )
    fulfilled_count = F.when(F.col("fulfilled"), F.col("total_orders")).otherwise(0)
    return (
        _weekly_counts(places, orders, flagged_lines)
        .groupBy(*WEEK_KEYS)
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum(fulfilled_count).alias("fulfilled_orders"),
        )
        .withColumn(
            "fulfilled_share", F.col("fulfilled_orders") / F.col("total_orders")
        )
    )


def series_eligibility(weekly_df: DataFrame, min_nonzero_weeks: int) -> DataFrame:
    """Summarize each series' history and flag whether it is long enough to train a model."""
    return (
        weekly_df.groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("nonzero_weeks"),
            F.min("week_starting").alias("first_week"),
            F.max("week_starting").alias("last_week"),
            F.sum("total_orders").alias("total_orders"),
        )
        .withColumn("eligible", F.col("nonzero_weeks") >= min_nonzero_weeks)
    )


def enrich_order_lines(
    places: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each line to its order and place. Lines join last so they are shuffled only once."""
    lines_df = lines.select(
        F.col("order_id").alias("id_order"),
        F.col("id").alias("id_item"),
        from_epoch(F.col("created")).alias("created_item"),
        F.col("status").alias("status_item"),
        "title",
        "item_id",
    )
    orders_df = orders.select(
        F.col("id").alias("id_order"),
        from_epoch(F.col("created")).alias("created_order"),
        F.col("status").alias("status_order"),
        "place_id",
    )
    places_df = places.withColumnsRenamed({"id": "place_id", "title": "title_place"})
    joined = lines_df.join(orders_df.join(places_df, "place_id"), "id_order")
    return joined.select(
        *orders_df.columns, *lines_df.columns[1:], *places_df.columns[1:]
    )


def prune_orders_for_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter to orders that a batch of lines may reference, to avoid joining the full history."""
    return orders.transform(
        build_key_filter(lines.selectExpr("order_id AS id"), ["id"])
    )
