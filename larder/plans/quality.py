"""Data quality jobs that profile the raw tables and count the rows that reach training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import demand, dishes, purchases, quality
from larder.session import run_concurrently, build_small_task_session
from larder.settings import MIN_NONZERO_WEEKS
from larder.sources.tables import Tables


def source_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicates, orphaned foreign keys, and invalid prices and timestamps per table."""
    count_actions = (
        Tables(spark, source).raw(name).count for name in quality.AUDITED_TABLES
    )
    tables = Tables(
        build_small_task_session(spark, sum(run_concurrently(spark, *count_actions))),
        source,
    )
    full_tables = {
        name: tables.read(name, keep_extra=True) for name in quality.AUDITED_TABLES
    }
    return quality.audit_tables(full_tables)


def distinct_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Count orders and order lines by raw status value. Only one value counts as fulfilled."""
    tables = Tables(spark, source)
    orders = tables.orders.select(F.lit("food_orders").alias("source"), "status")
    lines = tables.lines.select(F.lit("order_items").alias("source"), "status")
    return (
        orders.union(lines)
        .groupBy("source", "status")
        .agg(F.count("*").alias("row_count"))
    )


def stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows at each stage of both training pipelines, without training any models."""
    tables = Tables(spark, source)
    weekly = demand.weekly_demand(*tables.order_tables())
    row_count = F.count("*")
    stages = [
        (tables.places, {"places": row_count}),
        (tables.orders, {"orders": row_count}),
        (tables.lines, {"order_items": row_count}),
        (
            demand.series_eligibility(weekly, MIN_NONZERO_WEEKS),
            {
                "weekly_records": F.sum("nonzero_weeks"),
                "forecast_models": F.count_if("eligible"),
            },
        ),
        (dishes.priced_dishes(tables.catalog), {"catalog_items": row_count}),
        (
            purchases.clean_events(tables.events),
            {"user_events": row_count, "users": F.count_distinct("user_id")},
        ),
    ]
    counts = (
        quality.aggregate_named_counts(df, "stage", aggregations)
        for df, aggregations in stages
    )
    return reduce(DataFrame.union, counts)
