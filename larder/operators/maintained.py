"""Incremental tables that both batch and streaming jobs update, one numbered batch at a time."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import is_since
from larder.operators import demand, purchases
from larder.sources.keyed_table import KeyedTable

BATCH_COLUMNS = ("first_batch", "last_batch")

# Partition numbers wrap around, so extreme timestamps cannot create unbounded partitions.
_DAYS_PER_PARTITION, _PARTITIONS = 56, 512


def open_weekly_demand_table(spark: SparkSession, root: str | None) -> KeyedTable:
    """Open the weekly demand table, partitioned by week since new lines fall in recent weeks."""
    period = F.floor(F.unix_date("week_starting") / _DAYS_PER_PARTITION)
    return KeyedTable(spark, root, demand.WEEK_KEYS, F.pmod(period, F.lit(_PARTITIONS)))


def _merge_with_batch_columns(
    table: KeyedTable, df: DataFrame, batch: int, aggregates: list[Column]
) -> None:
    batch_aggs = [
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]
    batch_df = df.withColumns(dict.fromkeys(BATCH_COLUMNS, F.lit(batch)))
    table.merge(batch_df, batch, aggregates + batch_aggs)


def merge_lines(
    table: KeyedTable,
    places: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    batch: int,
) -> None:
    """Aggregate a batch of order lines by order week and merge it into the weekly demand table."""
    if table.needs(batch):
        batch_demand = demand.weekly_demand(
            places, demand.prune_orders_for_lines(orders, lines), lines
        )
        merge_weekly_demand(table, batch_demand, batch)


def merge_weekly_demand(table: KeyedTable, batch_demand: DataFrame, batch: int) -> None:
    """Add a batch's weekly demand to the stored totals."""
    _merge_with_batch_columns(
        table, batch_demand, batch, [F.sum("total_orders").alias("total_orders")]
    )


def merge_purchases(table: KeyedTable, cleaned_events: DataFrame, batch: int) -> None:
    """Merge a batch of cleaned events into stored profile states, keeping the earliest event."""
    _merge_with_batch_columns(
        table,
        purchases.build_profile_states(cleaned_events),
        batch,
        purchases.profile_merge_aggregates(),
    )


def build_period_filters(since: Sequence[Column]) -> list[Column]:
    """Return one filter per period. Rows with a null timestamp fall in the first period.

    ``since`` holds one predicate per boundary, earliest first, true for rows at or after it.
    """
    if not since:
        return [F.lit(True)]
    middle_filters = [started & ~ended for started, ended in pairwise(since)]
    return [~F.coalesce(since[0], F.lit(False)), *middle_filters, since[-1]]


def split_events_by_period(
    events: DataFrame, starts: Sequence[datetime]
) -> list[DataFrame]:
    """Split raw events at the ascending ``starts``; see :func:`build_period_filters`."""
    since = [is_since(F.col("eventtime"), start) for start in starts]
    return [events.filter(in_period) for in_period in build_period_filters(since)]
