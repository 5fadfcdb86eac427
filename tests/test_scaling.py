"""Tests that query plans and operators scale to large and skewed data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder import session
from larder.functions import pruning
from larder.operators import activity, current_demand, demand, joins
from larder.operators.joins import join_lookup, resident
from larder.operators.ordering import with_row_number, top_n_per_group, totals_so_far
from larder.operators.quality import AUDITED_TABLES
from larder.plans import customers, exploration, quality
from larder.plans import demand as demand_jobs
from larder.sources import folders
from larder.sources.tables import Tables
from larder.streaming.feeds import Feed
from tests.comparing import to_sorted_tuples
from tests.made_up import to_epoch_seconds


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so a few thousand rows are planned like many gigabytes."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def create_skewed_df(spark, key_col: str, value_col: str):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 150_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, 0, id % 1000) AS {key_col}", f"xxhash64(id) AS {value_col}"
    )


def test_skew_join_applies_against_unmaterialized_aggregate(spark, as_if_large):
    totals_df = spark.range(5_000).groupBy((F.col("id") % 900).alias("key")).count()
    joined_df = join_lookup(
        join_lookup(create_skewed_df(spark, "key", "value"), totals_df, ["key"]),
        totals_df,
        ["key"],
    )
    assert get_final_plan(joined_df).count("Join(skew=true)") == 2


def test_stream_splits_hot_key_without_reshuffling_cached_lookup(
    spark, as_if_large, tmp_path, monkeypatch
):
    create_skewed_df(spark, "key", "value").write.parquet(str(tmp_path / "keys"))
    stream_df = spark.readStream.schema("key long, value long").parquet(
        str(tmp_path / "keys")
    )
    lookup_plans, hot_key_task_counts = [], []

    def materialized_spy(df):
        lookup_plans.append(get_final_plan(df))
        return folders.materialized(df)

    def process_batch(batch_df, _):
        joined_df = join_lookup(batch_df, get_lookup_rows(batch_df), ["key"])
        pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert (pdf["answer"] == -pdf["key"]).all() and len(pdf) == 150_000
        hot_key_task_counts.append(pdf[pdf["key"] == 0]["task"].nunique())

    monkeypatch.setattr(joins, "materialized", materialized_spy)
    with resident(
        spark.range(2_000).selectExpr("id AS key", "-id AS answer"), ["key"]
    ) as get_lookup_rows:
        Feed(str(tmp_path)).for_each_batch(stream_df, str(tmp_path), process_batch)
    assert hot_key_task_counts[0] >= 4
    reshuffle_pattern = (
        r"Exchange.*\n(?:.*(?:Filter|TableCache).*\n)*.*InMemoryTableScan"
    )
    assert "InMemoryTableScan" in lookup_plans[0] and not re.search(
        reshuffle_pattern, lookup_plans[0]
    )


@pytest.mark.parametrize("limit, expected", [(100, [3, 6]), (0, [3, 4, 5, 6])])
def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, limit, expected):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_BYTES", limit)
    keys_df = spark.createDataFrame([(3,), (6,), (6,), (None,)], "id long")
    filtered_df = spark.range(10).transform(pruning.build_key_filter(keys_df, ["id"]))
    assert to_sorted_tuples(filtered_df) == [(key,) for key in expected]
    assert ("Broadcast" in get_final_plan(filtered_df)) == bool(limit)


def test_audit_aggregates_keys_before_shuffle(spark, small):
    plan = get_final_plan(quality.source_quality_audit(spark, small))
    assert all(
        "Aggregate" in child_node
        for child_node in re.findall(r" Exchange .*\n(.*)", plan)
    )


def test_audit_scales_shuffle_partitions_with_row_count(spark, messy, monkeypatch):
    tables = Tables(spark, messy)
    original_conf = spark.conf.getAll
    row_count = sum(tables.raw(name).count() for name in AUDITED_TABLES)
    monkeypatch.setattr(session, "_SMALL_TASK_ROWS", row_count // 9)
    plan = get_final_plan(quality.source_quality_audit(spark, messy))
    assert set(re.findall(r"Exchange hashpartitioning.*, (\d+)\), ENSURE", plan)) == {
        "9"
    }
    assert spark.conf.getAll == original_conf


def test_count_lines_uses_skew_join_for_large_order(spark, as_if_large):
    orders_df = spark.range(1_000).selectExpr("id AS order_id", "id % 7 AS place_id")
    counts_df = demand.count_lines(
        orders_df, create_skewed_df(spark, "order_id", "item_id")
    )
    assert "skew=true" in get_final_plan(counts_df)


def test_duplicate_keys_are_counted_without_join_explosion(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "id % 1 AS id", "id % 60 AS created"
    )
    duplicates_df = duplicates_df.withColumns(
        dict.fromkeys(["place_id", "order_id", "item_id"], F.col("id"))
    )
    assert (
        demand.weekly_demand(duplicates_df, duplicates_df, duplicates_df)
        .first()
        .total_orders
        == 200_000**3
    )


def test_shared_account_activity_avoids_join_explosion(spark, empty):
    """A many-to-many join of 100,000 events and 100,000 requests would not finish."""
    minutes_df = spark.range(100_000).withColumn(
        "second", F.col("id") * 60 + to_epoch_seconds("2024-01-01")
    )
    requests_df = minutes_df.selectExpr(
        "id AS request_id",
        "'guest' AS customer_id",
        "timestamp_seconds(second) AS received",
    )
    events_df = minutes_df.selectExpr(
        "'guest' AS visitorid",
        "id AS item_id",
        "1L AS quantity",
        "date_format(timestamp_seconds(second), 'yyyy-MM-dd HH:mm:ssXXX') AS eventtime",
    ).unionByName(Tables(spark, empty).events, allowMissingColumns=True)
    result_df = activity.with_point_in_time_activity(requests_df, events_df, 30)
    events_in_window = F.least(F.col("request_id"), F.lit(30 * 24 * 60)) + 1
    is_correct = (F.col("total_quantity") == events_in_window) & (
        F.col("unique_items_purchased") == events_in_window
    )
    assert result_df.where(is_correct).count() == 100_000


def test_requests_use_running_totals_only_for_incomplete_days(spark, monkeypatch):
    orders_df = spark.range(60).withColumn(
        "created", F.col("id") * 86_400 + to_epoch_seconds("2024-01-01")
    )
    orders_df = orders_df.withColumns(
        {"place_id": F.lit(4), "item_id": F.lit(1), "order_id": F.col("id")}
    )
    lines_df = orders_df.union(
        orders_df.withColumn("created", F.col("created") + 7_200)
    )
    requests_df = orders_df.selectExpr(
        "id", "place_id", "item_id", "timestamp_seconds(created + 3600) AS received"
    )
    probe_counts = []

    def running_totals_spy(events_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return totals_so_far(events_df, probes_df, *args)

    monkeypatch.setattr(current_demand, "totals_so_far", running_totals_spy)
    result_df = current_demand.with_demand_known_at_request_time(
        requests_df, orders_df, lines_df, weeks_back=4
    )
    days_since_sunday = [min((day + 1) % 7, day) for day in range(60)]
    expected = [
        (day, 2 * prior_days + 1) for day, prior_days in enumerate(days_since_sunday)
    ]
    assert (
        sorted(to_sorted_tuples(result_df.select("id", "current_weekly_orders")))
        == expected
    )
    assert probe_counts == [60]


def test_multi_table_batch_reads_each_table_from_its_source_files(
    spark, messy, tmp_path
):
    feed = Feed(f"{tmp_path}/a feed")
    table_names = ["places", "food_orders"]
    batches = []
    places_df = Tables(spark, messy).places
    places_df.coalesce(1).write.parquet(f"{feed.folder}/places")
    (file,) = tmp_path.glob("a feed/places/*.parquet")
    file.with_name("copy [1] 100%.parquet").write_bytes(file.read_bytes())
    (tmp_path / "a feed" / "food_orders").mkdir()

    def process_batch(batch_df, _):
        batches.append(feed.rows_of(batch_df, table_names))

    feed.for_each_batch(feed.arrivals(spark, table_names), str(tmp_path), process_batch)
    (batch,) = batches
    assert (
        batch["places"].count() == 2 * places_df.count()
        and batch["food_orders"].isEmpty()
    )
    assert len(batch["places"].inputFiles()) == 2


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = create_skewed_df(spark, "key", "value").where("key < 5")
    key_counts, expected = Counter(), []
    for key, value in sorted(to_sorted_tuples(df), reverse=True):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert sorted(
        to_sorted_tuples(with_row_number(df, ["key"], [F.desc("value")], "rank"))
    ) == sorted(expected)


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        create_skewed_df(spark, "key", "value"), ["key"], ["value"], 3, "rank"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", get_final_plan(top_df))


def test_running_totals_accumulate_across_slices(spark):
    rng = random.Random(2)
    events = [(rng.randrange(2), rng.randrange(-60, 60), n, n % 17) for n in range(150)]
    probes = [(key, at) for key in range(3) for at in range(-70, 70, 3)]
    totals_df = totals_so_far(
        spark.createDataFrame(events, "key int, at int, amount long, peak long"),
        spark.createDataFrame(probes * 2, "key int, at int"),
        keys=["key"],
        sums=["amount"],
        maxima=["peak"],
        slice_width=7,
    )
    expected = []
    for key, at in probes:
        matched_events = [
            event for event in events if event[0] == key and event[1] <= at
        ]
        amount = sum(event[2] for event in matched_events) if matched_events else None
        expected.append(
            (key, at, amount, max((event[3] for event in matched_events), default=None))
        )
    assert sorted(to_sorted_tuples(totals_df)) == expected


def test_scans_prune_columns_and_push_down_filters(spark, small, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    weekly_plan = get_final_plan(demand_jobs.weekly_demand(spark, small))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", weekly_plan)) == {
        "id:bigint",
        "id:bigint,created:bigint,place_id:bigint",
        "item_id:bigint,order_id:bigint",
    }
    recent_plan = get_final_plan(demand_jobs.recent_weekly_demand(spark, small))
    assert (
        f"GreaterThanOrEqual(created,{to_epoch_seconds('2024-12-14')})" in recent_plan
    )
    assert "EqualTo(status,Fulfilled)" in recent_plan
    assert "GreaterThanOrEqual(order_id," in recent_plan
    activity_plan = get_final_plan(customers.recent_user_activity(spark, small))
    assert "GreaterThanOrEqual(eventtime,2024-12-11)" in activity_plan


def test_decomposition_shuffles_only_before_exploding_series(spark, small):
    plan = get_final_plan(exploration.seasonal_strength(spark, small))
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")
