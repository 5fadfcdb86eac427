"""Tests that approximate aggregates match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from larder.operators import sketches
from larder.plans import customers_sql, demand_sql, estimates
from tests.comparing import assert_results_equal, index_by_key, records, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_popularity(spark, source):
    quantities, buyers = Counter(), defaultdict(set)
    for event in records(run_sql(customers_sql.CLEAN_USER_EVENTS, source)):
        months = [f"{event['event_time']:%Y-%m}"] if event["event_time"] else []
        for period in ["all", *months] if event["item_id"] is not None else []:
            quantities[event["item_id"], period] += event["quantity"]
            buyers[event["item_id"], period] |= {event["user_id"]} - {None}
    rows = index_by_key(
        estimates.approx_item_popularity(spark, source), "item_id", "period"
    )
    assert {key: row["total_purchases"] for key, row in rows.items()} == quantities
    for key, row in rows.items():
        assert row["unique_users"] == approx_count(len(buyers[key]))
        expected_score = 0.7 * quantities[key] + 0.3 * row["unique_users"]
        assert row["popularity_score"] == pytest.approx(expected_score)


def test_active_users(spark, source):
    date_expr = f"CAST({customers_sql.parse_timestamp_sql('eventtime')} AS DATE)"
    daily_visits_sql = f"""
        SELECT {date_expr} AS date, list(visitorid) AS visits FROM user_events
        WHERE visitorid IS NOT NULL AND {date_expr} IS NOT NULL GROUP BY ALL
    """
    visits = {
        row["date"]: row["visits"] for row in records(run_sql(daily_visits_sql, source))
    }
    rows = index_by_key(estimates.approx_active_users(spark, source), "activity_date")
    assert set(rows) == set(visits)
    for date, row in rows.items():
        users_30d = {
            user
            for days_ago in range(30)
            for user in visits.get(date - timedelta(days=days_ago), [])
        }
        assert row["event_count"] == len(visits[date])
        assert row["daily_users"] == approx_count(len(set(visits[date])))
        assert row["active_users"] == approx_count(len(users_30d))


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    events_df = spark.range(0, 300_000, numPartitions=1).select(
        (F.col("id") % 200_000).cast("string").alias("user_id"),
        F.timestamp_seconds(F.floor(F.log2(F.col("id") + 1)) * 20 * 86_400).alias(
            "event_time"
        ),
    )
    estimates_df = sketches.active_users(events_df, 30)
    daily_counts = [2**power for power in range(18)] + [300_001 - 2**18]
    rows = estimates_df.orderBy("activity_date").collect()
    assert [row.daily_users for row in rows] == approx_count(daily_counts)
    assert [row.active_users for row in rows] == approx_count(
        [a + b for a, b in zip(daily_counts, [0, *daily_counts])]
    )

    duplicated_df = events_df.union(events_df.orderBy(F.desc("user_id"))).repartition(5)
    recomputed_df = sketches.active_users(duplicated_df, 30)
    assert_results_equal(
        recomputed_df.drop("event_count"), estimates_df.drop("event_count")
    )


def test_demand_quantiles(spark, source):
    sorted_counts_sql = f"""
        SELECT place_id, list(total_orders ORDER BY total_orders) AS counts
        FROM ({demand_sql.WEEKLY_DEMAND}) GROUP BY place_id
    """
    exact_rows = index_by_key(run_sql(sorted_counts_sql, source), "place_id")
    rows = index_by_key(estimates.approx_demand_quantiles(spark, source), "place_id")
    assert set(rows) == set(exact_rows)
    for place_id, row in rows.items():
        counts = exact_rows[place_id]["counts"]
        assert (row["value_count"], row["max_orders"]) == (len(counts), counts[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [
                rank for rank, count in enumerate(counts, 1) if count == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(counts)) for rank in ranks)
                <= 0.002 * len(counts) + 1
            )


def assert_frequent_items(result_df, true_counts):
    rows = index_by_key(result_df, "item_id")
    total = sum(true_counts.values())
    assert {
        item_id for item_id, count in true_counts.items() if count >= 0.001 * total
    } <= set(rows)
    for item_id, row in rows.items():
        assert row["total_lines"] == total
        assert true_counts[item_id] >= 0.0005 * total
        assert abs(row["estimated_lines"] - true_counts[item_id]) <= 0.00025 * total


def test_top_items(spark, source):
    items = run_sql("SELECT item_id FROM order_items WHERE item_id IS NOT NULL", source)
    assert_frequent_items(
        estimates.approx_top_items(spark, source), Counter(items[0].to_pylist())
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_id = F.when(F.col("id") % 2 == 0, F.floor(F.sqrt("id"))).otherwise(
        -F.col("id")
    )
    order_items_df = spark.range(0, 500_000, numPartitions=9).select(
        item_id.alias("item_id")
    )
    true_counts = Counter(order_items_df.toArrow()[0].to_pylist())
    assert_frequent_items(
        sketches.find_frequent_items(order_items_df, 0.001), true_counts
    )
