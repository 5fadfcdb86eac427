"""Incrementally maintain demand aggregates from a stream of order lines.

Lines are counted however late or early they arrive, so a watermark cannot be used to finalize a
week. Each micro-batch is aggregated and merged into a stored table. Lines whose order has not
arrived yet are buffered separately.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import midnight_epoch
from larder.operators import current_demand, demand, maintained
from larder.operators.demand import SERIES_KEYS, WEEK_KEYS
from larder.settings import AS_OF, DEMAND_WEEKS_BACK
from larder.sources.folders import create_scratch_folder
from larder.sources.keyed_table import KeyedTable
from larder.sources.tables import Tables
from larder.sources.versions import pin_lookback_start
from larder.streaming.feeds import Feed
from larder.streaming.look_back import RecentDemand
from larder.streaming.waiting_lines import PendingLinesBuffer


def build_weekly_demand_counter(
    spark: SparkSession, source: str, output: str
) -> PendingLinesBuffer:
    """Build a counter that aggregates lines into weekly demand, rereading the source each batch."""

    def count_lines(tables: Tables, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return demand.weekly_demand(tables.places, orders, lines)

    return PendingLinesBuffer(
        spark, source, f"{output}/lines", count_lines, needs_place=True
    )


def stream_weekly_demand(
    spark: SparkSession, source: str, feed: Feed, output: str | None = None
) -> DataFrame:
    """Maintain weekly demand from streamed order lines; late lines count toward their order's week.

    A line that arrives before its order or place is counted once both are in the source.
    """
    output = output or create_scratch_folder(spark)
    table = maintained.open_weekly_demand_table(spark, f"{output}/table")
    counter = build_weekly_demand_counter(spark, source, output)

    def process_batch(lines: DataFrame, batch: int) -> None:
        maintained.merge_weekly_demand(table, counter.counts_of(lines, batch), batch)

    line_stream = feed.read(spark, "order_items").select("order_id", "item_id")
    feed.for_each_batch(line_stream, output, process_batch)
    counts = table.read().unionByName(
        counter.counts_still_due(), allowMissingColumns=True
    )
    return counts.groupBy(*WEEK_KEYS).agg(F.sum("total_orders").alias("total_orders"))


def stream_current_demand(
    spark: SparkSession,
    source: str,
    feed: Feed,
    output: str | None = None,
    as_of: datetime | None = AS_OF,
    weeks_back: int = DEMAND_WEEKS_BACK,
    moving: bool = False,
) -> DataFrame:
    """Maintain the fulfilled demand in each series' latest week from streamed order lines.

    Lines from a newer week reset the count, and lines from an older week have no effect. A line
    that arrives before its order is counted once the order is in the source. The lookback start is
    fixed for the lifetime of ``output``; without ``as_of``, a restart reuses it. With ``moving``,
    the window slides with the wall clock or each run's ``as_of``, and older counts expire.
    """
    output = output or create_scratch_folder(spark)
    state = (RecentDemand if moving else _FixedStartDemand)(
        spark, output, weeks_back, as_of
    )

    def count_lines(_: Tables, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return state.count(orders, lines.withColumn("status", F.lit(demand.FULFILLED)))

    counter = PendingLinesBuffer(
        spark, source, f"{output}/lines", count_lines, needs_place=False
    )

    def process_batch(lines: DataFrame, batch: int) -> None:
        state.add(counter.counts_of(lines, batch), batch)

    fulfilled = feed.read(spark, "order_items").filter(demand.is_fulfilled())
    feed.for_each_batch(fulfilled.select("order_id", "item_id"), output, process_batch)
    latest = state.latest_weeks(counter.counts_still_due())
    return current_demand.format_current_demand(latest).drop("data_available")


class _FixedStartDemand:
    """Fixed-start variant of :class:`RecentDemand` that stores only each series' latest week."""

    def __init__(
        self, spark: SparkSession, output: str, weeks_back: int, as_of: datetime | None
    ):
        self._since = midnight_epoch(
            pin_lookback_start(spark, output, as_of, 7 * weeks_back).date()
        )
        self._table = KeyedTable(spark, f"{output}/table", SERIES_KEYS)
        same_week = F.min("week") == F.max("week")
        total = F.when(same_week, F.sum("line_count")).otherwise(
            F.max_by("line_count", "week")
        )
        self._stored_and_new = [total.alias("line_count"), F.max("week").alias("week")]

    def count(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return current_demand.latest_weeks(orders, lines, self._since)

    def add(self, counts: DataFrame, batch: int) -> None:
        self._table.merge(counts, batch, self._stored_and_new)

    def latest_weeks(self, pending_counts: DataFrame) -> DataFrame:
        counts = self._table.read().unionByName(pending_counts)
        return counts.groupBy(*SERIES_KEYS).agg(*self._stored_and_new)
