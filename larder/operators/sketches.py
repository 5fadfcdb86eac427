"""Approximate aggregations with mergeable sketches, to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.times import to_utc_wall_time
from larder.operators.dishes import with_popularity_score

# 2**14 registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
_HLL_PRECISION = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# The count error is at most 3.5 / 16,384 (0.022%) of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_COUNT_ERROR = 0.00025
_NUM_MERGE_TASKS = 256


def _customer_sketch() -> Column:
    """Build an HLL sketch of user IDs, hashed because HLL skips the empty string, a valid ID."""
    hashed_id = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return F.hll_sketch_agg(hashed_id, _HLL_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union makes the result independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_monthly_popularity(cleaned_events: DataFrame) -> DataFrame:
    """Return exact units and estimated buyers per dish, by UTC month and overall (``all``)."""
    month = F.substring(
        to_utc_wall_time(F.col("event_time")).cast("date").cast("string"), 1, 7
    )
    return with_popularity_score(
        cleaned_events.filter("item_id IS NOT NULL")
        .groupBy("item_id", month.alias("month"))
        .agg(F.sum("quantity").alias("units"), _customer_sketch().alias("buyers"))
        .withColumn(
            "period", F.explode(F.array_compact(F.array("month", F.lit("all"))))
        )
        .groupBy("item_id", "period")
        .agg(
            F.sum("units").alias("total_purchases"),
            _estimate_distinct_count(F.hll_union_agg("buyers")).alias("unique_users"),
        )
    )


def active_users(parsed_events: DataFrame, window_days: int) -> DataFrame:
    """Estimate daily and trailing ``window_days`` active users for each UTC date with events.

    Events are scanned once into daily sketches. Only the sketches are exploded across the window.
    """
    is_same_day = F.col("age") == 0
    return (
        parsed_events.groupBy(
            to_utc_wall_time(F.col("event_time")).cast("date").alias("day")
        )
        .agg(F.count("*").alias("events"), _customer_sketch().alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("event_count"),
            F.max(F.when(is_same_day, _estimate_distinct_count(F.col("users")))).alias(
                "daily_users"
            ),
            _estimate_distinct_count(F.hll_union_agg("users")).alias("active_users"),
        )
        .dropna()
    )


def estimate_demand_quantiles(weekly_demand: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum of weekly demand per place."""
    quantiles = F.percentile_approx(
        "total_orders", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return weekly_demand.groupBy("place_id").agg(
        F.count("*").alias("value_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
        F.max("total_orders").alias("max_orders"),
    )


def find_frequent_items(order_lines: DataFrame, min_share: float) -> DataFrame:
    """Return all items with at least ``min_share`` of order lines, and possibly some just below.

    Sketches are merged in two stages so that no single task receives one from every input file.
    """
    if min_share < 2 * _COUNT_ERROR:
        raise ValueError(
            f"shares below {2 * _COUNT_ERROR} are lost in the sketch's error"
        )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})"
    return (
        order_lines.filter("item_id IS NOT NULL")
        .select("item_id", (F.spark_partition_id() % _NUM_MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(item_id, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        # Group by a constant because a global sketch merge fails on empty partitions.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {_MAX_TRACKED_ITEMS})"
            ).alias("items"),
            F.sum("lines").alias("total_lines"),
        )
        .select(F.inline("items").alias("item_id", "estimated_lines"), "total_lines")
        .filter(
            F.col("estimated_lines")
            >= F.col("total_lines") * (min_share - _COUNT_ERROR)
        )
    )
