"""Incrementally maintain dish popularity and customer activity from a stream of purchases.

Both need an exact distinct count. The state store holds one row per (customer, dish) pair, so a
hot key such as a best seller or a shared account never becomes one large value in a single task.
"""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import activity, dishes, purchases
from larder.settings import ACTIVITY_DAYS_BACK, AS_OF
from larder.sources.folders import create_scratch_folder
from larder.sources.keyed_table import KeyedTable, hash_buckets
from larder.sources.versions import pin_lookback_start
from larder.streaming.feeds import Feed
from larder.streaming.look_back import RecentPurchases


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _with_first_purchases(events: DataFrame) -> DataFrame:
    """Return the events plus a ``first_purchase`` marker row for each new (customer, dish) pair.

    Streaming deduplication shuffles every row first, so pairs are deduplicated map-side beforehand.
    """
    pairs = events.select("user_id", "item_id").dropna()
    distinct_pairs = pairs.mapInArrow(
        _deduplicate_arrow_batches, pairs.schema
    ).dropDuplicates()
    return events.unionByName(
        distinct_pairs.withColumn("first_purchase", F.lit(1)), True
    )


def _upsert_updates(totals: DataFrame, key: str, feed: Feed, output: str) -> DataFrame:
    """Upsert each batch's changed totals, using one bucket per state store partition.

    Spark does not rebalance a stateful stream, so rows are written from their existing partitions.
    """
    spark = totals.sparkSession
    root = f"{output}/table"
    table = KeyedTable(
        spark, root, [key], hash_buckets(spark, root, key, as_shuffled=True)
    )

    def process_batch(updates: DataFrame, batch: int) -> None:
        if table.needs(batch):
            table.upsert(updates, batch)
        else:
            # A replayed batch must be recomputed for the state store to advance.
            updates.write.format("noop").mode("append").save()

    feed.for_each_batch(totals, output, process_batch)
    return table.read()


def stream_item_popularity(
    spark: SparkSession, feed: Feed, output: str | None = None
) -> DataFrame:
    """Maintain each dish's units sold, exact buyer count and popularity score from purchases."""
    output = output or create_scratch_folder(spark)
    events = purchases.clean_events(feed.read(spark, "user_events")).filter(
        "item_id IS NOT NULL"
    )
    totals = (
        _with_first_purchases(events)
        .groupBy("item_id")
        .agg(
            F.sum("quantity").alias("total_purchases"),
            F.count("first_purchase").alias("unique_users"),
        )
    )
    return _upsert_updates(
        dishes.with_popularity_score(totals), "item_id", feed, output
    )


def stream_user_activity(
    spark: SparkSession,
    feed: Feed,
    output: str | None = None,
    as_of: datetime | None = AS_OF,
    days_back: int = ACTIVITY_DAYS_BACK,
    moving: bool = False,
) -> DataFrame:
    """Maintain each customer's activity metrics, starting ``days_back`` days before the as-of time.

    The lookback start is fixed for the lifetime of ``output``; without ``as_of``, a restart reuses
    it. With ``moving``, the window slides with the wall clock or each run's ``as_of``, and older
    purchases expire.
    """
    output = output or create_scratch_folder(spark)
    if moving:
        state = RecentPurchases(spark, output, days_back, as_of)
        feed.for_each_batch(feed.read(spark, "user_events"), output, state.add)
        return state.summaries()
    since = pin_lookback_start(spark, output, as_of, days_back)
    recent_events = activity.recent_events(feed.read(spark, "user_events"), since)
    totals = (
        _with_first_purchases(recent_events)
        .groupBy("user_id")
        .agg(
            F.count("first_purchase").alias("unique_items_purchased"),
            *activity.additive_measures(),
        )
    )
    return _upsert_updates(totals, "user_id", feed, output)
