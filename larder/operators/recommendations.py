"""Rank items within customer groups and generate recommendations from those rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import dishes
from larder.operators.dishes import DESCRIPTION_COLUMNS, SALES_COLUMNS
from larder.operators.ordering import with_row_number, top_n_per_group
from larder.operators.purchases import filter_known_customers


def _select_cluster_assignments(members: DataFrame) -> DataFrame:
    return members.select("user_id", "cluster")


def aggregate_cluster_sales(units: DataFrame, members: DataFrame) -> DataFrame:
    """Compute item popularity per cluster. Purchases by non-members have a null cluster."""
    return dishes.compute_popularity(
        units.join(_select_cluster_assignments(members), "user_id", "left"), ["cluster"]
    )


def rank_items_by_cluster(sales: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Rank :func:`aggregate_cluster_sales` rows by popularity per cluster and add descriptions."""
    member_sales = sales.filter("cluster IS NOT NULL")
    ranked = with_row_number(
        member_sales, ["cluster"], dishes.popularity_sort_order(), "cluster_rank"
    )
    return dishes.with_descriptions(ranked, catalog_items)


def rank_items_by_demographics(
    units: DataFrame,
    profiles: DataFrame,
    catalog_items: DataFrame,
    group_cols: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` most popular items, grouped by the profile columns ``group_cols``."""
    sales = dishes.compute_popularity(
        units.join(profiles.select("user_id", *group_cols), "user_id"), group_cols
    )
    top_items = top_n_per_group(
        sales, group_cols, dishes.popularity_sort_order(), top_n, "segment_rank"
    )
    enriched = dishes.fill_display_defaults(
        dishes.with_descriptions(top_items, catalog_items)
    )
    return enriched.select(
        *group_cols, "segment_rank", "item_id", *SALES_COLUMNS, *DESCRIPTION_COLUMNS
    )


def get_top_ranked_items(ranking: DataFrame, top_n: int) -> DataFrame:
    """Return at most ``top_n`` top-ranked items per cluster, with display defaults filled in."""
    return dishes.fill_display_defaults(ranking.filter(F.col("cluster_rank") <= top_n))


def recommend_for_all_members(
    members: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Recommend each cluster's top items to its members; only those few rows are broadcast."""
    recommendations = _select_cluster_assignments(members).join(
        F.broadcast(get_top_ranked_items(ranking, top_n)), "cluster"
    )
    return recommendations.select(
        "user_id",
        "cluster_rank",
        "cluster",
        "item_id",
        "popularity_score",
        *DESCRIPTION_COLUMNS
    )


def recommend_unpurchased_items(
    members: DataFrame, ranking: DataFrame, units: DataFrame, top_n: int
) -> DataFrame:
    """Return each member's first ``top_n`` unpurchased items from their cluster's ranking.

    For a member who bought n items, the results lie within the first n + ``top_n`` ranks. Only the
    purchased ranks are collected and excluded, which avoids joining members to the full ranking.
    """
    ranks = ranking.select("cluster", "item_id", "cluster_rank")
    purchased_ranks = F.collect_list("cluster_rank")
    unpurchased_ranks = F.slice(
        F.array_except(
            F.sequence(F.lit(1), F.size(purchased_ranks) + top_n), purchased_ranks
        ),
        1,
        top_n,
    )
    candidates = (
        _select_cluster_assignments(members)
        .join(units.select("user_id", "item_id"), "user_id", "left")
        .join(ranks, ["cluster", "item_id"], "left")
        .groupBy("user_id", "cluster")
        .agg(unpurchased_ranks.alias("gaps"))
        .select("user_id", "cluster", F.posexplode("gaps").alias("nth", "cluster_rank"))
    )
    return candidates.join(
        dishes.fill_display_defaults(ranking), ["cluster", "cluster_rank"]
    ).select(
        "user_id",
        (F.col("nth") + 1).alias("pick"),
        "cluster",
        "item_id",
        "cluster_rank",
        "popularity_score",
        "title",
    )


def rank_items_by_time_of_day(ranking: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-ranked items per cluster and catalog time of day."""
    group_cols = ["cluster", "time_of_day"]
    top_items = top_n_per_group(
        dishes.fill_display_defaults(ranking),
        group_cols,
        ["cluster_rank"],
        top_n,
        "pick",
    )
    return top_items.select(
        *group_cols,
        "pick",
        "item_id",
        "cluster_rank",
        "popularity_score",
        "title",
        "price"
    )


def count_holdout_hits(
    members: DataFrame, train_units: DataFrame, holdout_units: DataFrame, top_n: int
) -> DataFrame:
    """Count each member's holdout items in their cluster's top N and in the overall top N.

    Both lists are broadcast; they hold ``top_n`` ids per cluster and in total, respectively.
    """
    order_by = dishes.popularity_sort_order()
    cluster_sales = dishes.compute_popularity(
        train_units.join(_select_cluster_assignments(members), "user_id"), ["cluster"]
    )
    cluster_top = top_n_per_group(cluster_sales, ["cluster"], order_by, top_n, "hit")
    overall_top = (
        dishes.compute_popularity(filter_known_customers(train_units))
        .orderBy(*order_by)
        .limit(top_n)
    )
    hits = cluster_top.select("cluster", "item_id", "hit")
    baseline_hits = overall_top.select("item_id", F.lit(1).alias("baseline_hit"))
    return (
        holdout_units.join(_select_cluster_assignments(members), "user_id")
        .join(F.broadcast(hits), ["cluster", "item_id"], "left")
        .join(F.broadcast(baseline_hits), "item_id", "left")
        .groupBy("user_id", "cluster")
        .agg(
            F.count("*").cast("int").alias("items_bought"),
            F.count("hit").cast("int").alias("hits"),
            F.count("baseline_hit").cast("int").alias("baseline_hits"),
        )
    )


def compute_hit_rates(hits: DataFrame) -> DataFrame:
    """Return one row with the user count and the shares with a cluster hit and a baseline hit."""
    return hits.agg(
        F.count("*").alias("users"),
        F.avg(F.signum("hits")).alias("hit_rate"),
        F.avg(F.signum("baseline_hits")).alias("baseline_hit_rate"),
    )
