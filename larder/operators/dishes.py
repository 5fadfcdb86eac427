"""Catalog details, sales metrics and popularity rankings for dishes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import is_positive, popularity_score
from larder.functions.times import parse_instant, time_of_day
from larder.operators.joins import join_lookup
from larder.operators.ordering import with_row_number

SALES_COLUMNS = ("total_purchases", "unique_users", "popularity_score")
DESCRIPTION_COLUMNS = ("title", "price", "time_of_day")


def priced_dishes(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a positive price, adding the time of day each became available."""
    return catalog.filter(is_positive(F.col("price"))).select(
        F.col("id").alias("item_id"),
        "title",
        "price",
        "currencycode",
        time_of_day(parse_instant(F.col("availabletime"))).alias("time_of_day"),
    )


def with_popularity_score(sales: DataFrame) -> DataFrame:
    """Add a popularity score based on units sold and unique buyers."""
    score = popularity_score(F.col("total_purchases"), F.col("unique_users"))
    return sales.withColumn("popularity_score", score)


def compute_popularity(units: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute units sold, unique buyers and popularity score per customer group and dish.

    ``units`` has one row per customer and dish, so no distinct count is needed.
    """
    return with_popularity_score(
        units.groupBy(*group_cols, "item_id").agg(
            F.sum("total_purchases").alias("total_purchases"),
            F.count("user_id").alias("unique_users"),
        )
    )


def popularity_sort_order() -> list[Column]:
    """Return the sort order shared by all dish rankings."""
    return [F.desc("popularity_score"), F.asc("item_id")]


def overall_ranking(dishes: DataFrame, units: DataFrame) -> DataFrame:
    """Rank all sold dishes by popularity and flag those present in the catalog."""
    ranked = with_row_number(
        compute_popularity(units), [], popularity_sort_order(), "overall_rank"
    )
    catalog_ids = dishes.select("item_id", F.lit(True).alias("in_catalog")).distinct()
    return ranked.join(catalog_ids, "item_id", "left").fillna({"in_catalog": False})


def item_details(dishes: DataFrame, sales: DataFrame) -> DataFrame:
    """Add sales totals to every priced catalog row, defaulting to 0 for unsold dishes.

    ``sales`` is :func:`compute_popularity` output, over all customers or disjoint customer groups.
    """
    count_cols = ["total_purchases", "unique_users"]
    totals = sales.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return join_lookup(dishes, totals, ["item_id"]).fillna(dict.fromkeys(count_cols, 0))


def with_descriptions(df: DataFrame, dishes: DataFrame) -> DataFrame:
    """Add each dish's title, price and time of day, deduplicating dishes by lowest price."""
    is_untitled = F.col("title").isNull().alias("untitled")
    sort_key = F.struct("price", is_untitled, "title", "time_of_day")
    descriptions = (
        dishes.groupBy("item_id")
        .agg(F.min(sort_key).alias("dish"))
        .select("item_id", *(f"dish.{name}" for name in DESCRIPTION_COLUMNS))
    )
    return join_lookup(df, descriptions, ["item_id"]).select(
        *df.columns, *DESCRIPTION_COLUMNS
    )


def fill_display_defaults(df: DataFrame) -> DataFrame:
    """Replace a null title, price or time of day with its display default."""
    title = F.coalesce(
        "title", F.concat(F.lit("Food Item "), F.col("item_id").cast("string"))
    )
    return df.withColumn("title", title).fillna({"price": 0.0, "time_of_day": "Any"})
