"""Sliding lookback windows over streamed rows, stored in weekly partitions until they expire.

A window's aggregates change even when no data arrives, so they are computed on read. The cost
depends on the amount of data in the window, not on the age of the stream. While a stream runs,
another session may open its ``output`` with the same class and read from it.
"""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import SECONDS_PER_DAY, days_before, midnight_epoch
from larder.operators import activity, current_demand
from larder.operators.demand import SERIES_KEYS
from larder.sources.partitioned import PartitionedTable
from larder.sources.versions import pin_settings

_WEEK_SECONDS = 7 * SECONDS_PER_DAY
# Timestamps from the year 2123 on share a partition, so outliers cannot create unbounded partitions.
_MAX_WEEK_INDEX = 8000


class _SlidingWindow:
    """A window of ``days`` days before ``as_of``, or before the current time at each call."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        epoch_seconds: Column,
        days: int,
        as_of: datetime | None,
    ):
        pin_settings(spark, output, moving_days=days)
        week = F.least(F.floor(epoch_seconds / _WEEK_SECONDS), F.lit(_MAX_WEEK_INDEX))
        self._rows = PartitionedTable(spark, f"{output}/recent", week)
        self._days, self._as_of = days, as_of
        if (
            self._rows.folder.next_number()
            and self._first_week() < self._rows.expired_below()
        ):
            raise ValueError(
                f"{output} has moved on, and no longer reaches {self._start()}"
            )

    def _start(self) -> datetime:
        return days_before(self._as_of or datetime.now(timezone.utc), self._days)

    def _first_midnight(self) -> int:
        return midnight_epoch(self._start().date())

    def _first_week(self) -> int:
        return self._first_midnight() // _WEEK_SECONDS

    def _keep(self, df: DataFrame, batch: int, sort_columns: Collection[str]) -> None:
        self._rows.add(df, batch, sort_columns, expire_below=self._first_week())


class RecentPurchases(_SlidingWindow):
    """The purchases of the last ``days_back`` days."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days_back: int,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, output, F.unix_seconds("event_time"), days_back, as_of)

    def add(self, events: DataFrame, batch: int) -> None:
        """Ingest a batch of raw events, unless the batch is already committed."""
        recent_events = activity.recent_events(events, self._start())
        purchases = recent_events.select(
            "user_id", "event_time", "item_id", "quantity", "price", "spent"
        )
        self._keep(purchases, batch, ["user_id"])

    def summaries(self) -> DataFrame:
        """Return activity metrics for each customer with a purchase in the lookback window."""
        return (
            self._rows.read()
            .filter(F.col("event_time") >= self._start())
            .groupBy("user_id")
            .agg(
                F.count_distinct("item_id").alias("unique_items_purchased"),
                *activity.additive_measures(),
            )
        )


class RecentDemand(_SlidingWindow):
    """The fulfilled lines of the last ``weeks_back`` weeks, counted per series and day."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        weeks_back: int,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, output, F.col("created"), 7 * weeks_back, as_of)

    def count(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Aggregate the lines into daily demand within the lookback window."""
        return current_demand.demand_by_day(orders, lines, self._first_midnight())

    def add(self, counts: DataFrame, batch: int) -> None:
        """Append a batch's :meth:`count` result, unless the batch is already committed."""
        self._keep(counts, batch, SERIES_KEYS)

    def latest_weeks(self, pending_counts: DataFrame | None = None) -> DataFrame:
        """Return each series' latest ``week`` and ``line_count``, including any pending counts."""
        daily_counts = (
            self._rows.read()
            if pending_counts is None
            else self._rows.read().unionByName(pending_counts)
        )
        return current_demand.latest_weeks_from_daily(
            daily_counts, self._first_midnight()
        )
