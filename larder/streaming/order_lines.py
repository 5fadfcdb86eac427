"""Join a stream of orders to a stream of order lines, regardless of which arrives first.

Spark's built-in stream-stream join must either drop rows behind a watermark or keep both sides in
executor state forever, with each order handled by a single task. Here both sides are stored in a
time-partitioned table instead, and each side of a micro-batch is joined to the partitions in its
join window. No match is lost to late data, and a skewed order with many lines is split as in any
other join. Files are sorted by side, so a scan for orders skips the lines and vice versa.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.pruning import build_key_filter
from larder.functions.times import SECONDS_PER_DAY, from_epoch
from larder.sources.folders import materialized, create_scratch_folder
from larder.sources.partitioned import PartitionedTable
from larder.sources.versions import pin_settings
from larder.streaming.feeds import AppendOnlyTable, Feed

# Period indexes wrap around, so outlier timestamps cannot create unbounded partitions.
_NUM_PERIODS = 512
_MAX_SECONDS = 2**63 - 1


def stream_order_lines(
    spark: SparkSession,
    feed: Feed,
    output: str | None = None,
    days_before: int = 1,
    days_after: int = 30,
) -> DataFrame:
    """Join each line to its order and append the result as soon as both have arrived.

    A line matches an order only if it was created between ``days_before`` days before and
    ``days_after`` days after that order. These bounds are fixed for the lifetime of ``output``.
    """
    output = output or create_scratch_folder(spark)
    pin_settings(spark, output, days_before=days_before, days_after=days_after)
    bounds = (-days_before * SECONDS_PER_DAY, days_after * SECONDS_PER_DAY)
    period = F.expr(
        f"pmod(created div {max(*map(abs, bounds), SECONDS_PER_DAY)}, {_NUM_PERIODS})"
    )
    state = PartitionedTable(spark, f"{output}/arrivals", period)
    table = AppendOnlyTable(spark, f"{output}/table")
    stream_df = _read_orders_and_lines(spark, feed)

    def join_batch(new_rows: DataFrame, batch: int) -> DataFrame:
        if not batch:
            return _join_orders_to_lines(new_rows, new_rows, bounds)
        key_filter = build_key_filter(new_rows, ["order_id"])
        order_side = new_rows
        if periods := state.partitions_of(
            _expand_to_join_window(
                new_rows.filter("NOT is_order"), -bounds[1], -bounds[0]
            )
        ):
            order_side = new_rows.union(key_filter(state.read(periods, batch - 1)))
        joined = _join_orders_to_lines(order_side, new_rows, bounds)
        if periods := state.partitions_of(
            _expand_to_join_window(new_rows.filter("is_order"), *bounds)
        ):
            joined = joined.union(
                _join_orders_to_lines(
                    new_rows, key_filter(state.read(periods, batch - 1)), bounds
                )
            )
        return joined

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        new_rows = materialized(batch_df)
        state.add(new_rows, batch, order=["is_order", "order_id"])
        table.append(batch, lambda: join_batch(new_rows, batch))

    feed.for_each_batch(stream_df, output, process_batch)
    return table.read(_join_orders_to_lines(stream_df, stream_df, bounds).schema)


def _read_orders_and_lines(spark: SparkSession, feed: Feed) -> DataFrame:
    """Union orders and lines into one stream, dropping rows with a null join key or timestamp."""
    orders = feed.read(spark, "food_orders").selectExpr(
        "true AS is_order", "id AS order_id", "created", "status", "place_id"
    )
    lines = feed.read(spark, "order_items").selectExpr(
        "false AS is_order", "order_id", "created", "status", "id AS line_id", "item_id"
    )
    combined = orders.unionByName(lines, allowMissingColumns=True)
    return combined.dropna(subset=["order_id", "created"])


def _expand_to_join_window(
    df: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Return a timestamp in every period that overlaps a row's join window.

    The window spans ``start_offset`` to ``end_offset`` seconds after the row. Neither offset
    exceeds one period, so the two endpoints and the row's own timestamp cover it.
    """

    def shift_created(seconds: int) -> Column:
        on_overflow = F.lit(_MAX_SECONDS if seconds > 0 else -_MAX_SECONDS)
        return F.coalesce(F.try_add("created", F.lit(seconds)), on_overflow)

    timestamps = F.array(
        shift_created(start_offset), "created", shift_created(end_offset)
    )
    return df.select(F.explode(timestamps).alias("created"))


def _join_orders_to_lines(
    order_side: DataFrame, line_side: DataFrame, bounds: tuple[int, int]
) -> DataFrame:
    """Join the orders in ``order_side`` to the lines in ``line_side`` within the time bounds."""
    orders = order_side.filter("is_order").selectExpr(
        "order_id", "place_id", "created AS created_order", "status AS status_order"
    )
    lines = line_side.filter("NOT is_order").selectExpr(
        "order_id",
        "line_id",
        "item_id",
        "created AS created_item",
        "status AS status_item",
    )
    return (
        orders.join(lines, "order_id")
        .filter(F.try_subtract("created_item", "created_order").between(*bounds))
        .withColumns(
            {
                name: from_epoch(F.col(name))
                for name in ("created_order", "created_item")
            }
        )
    )
