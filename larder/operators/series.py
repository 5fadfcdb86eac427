"""Weekly demand as zero-filled time series on a shared week axis."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.demand import SERIES_KEYS
from larder.session import spread
from larder.sources.folders import materialized

# Ten thousand years. Limits the axis length, and therefore the row size of a single series.
MAX_WEEKS = 521_775


@dataclass(frozen=True)
class DemandSeries:
    """Sparse time series, one row per place and item, zero-filled only after the last shuffle.

    ``sales`` maps each series' weeks with demand to their counts, and ``weeks`` is the axis. Both
    identify a week by its Monday in days since the Unix epoch. ``weekly_records`` is the number of
    weekly demand rows the series were built from.
    """

    sales: DataFrame
    weeks: tuple[int, ...]
    weekly_records: int

    @classmethod
    def gather(cls, weekly_demand: DataFrame) -> DemandSeries:
        """Build the series on an axis of all weeks that have sales in any series."""
        entry = F.struct(F.unix_date("week_starting"), "total_orders")
        entries = F.sort_array(F.collect_list(entry))
        by_series = spread(weekly_demand, SERIES_KEYS).groupBy(*SERIES_KEYS)
        sales = materialized(by_series.agg(F.map_from_entries(entries).alias("sales")))
        week_counts = (
            sales.select(F.explode(F.map_keys("sales")).alias("week"))
            .groupBy("week")
            .agg(F.count("*").alias("records"))
            .orderBy("week")
            .take(MAX_WEEKS + 1)
        )
        weeks = _validate_week_axis([row.week for row in week_counts])
        return cls(sales, weeks, weekly_records=sum(row.records for row in week_counts))

    def on_axis(self, weeks: Sequence[int]) -> DemandSeries:
        """Reindex the series to a wider axis that includes weeks without sales."""
        return replace(self, weeks=_validate_week_axis(weeks))

    def on_full_calendar(self) -> DemandSeries:
        """Reindex the series to consecutive weeks, including those with no sales at all."""
        if not self.weeks:
            return self
        return self.on_axis(range(self.weeks[0], self.weeks[-1] + 1, 7))

    def without_last(self, num_weeks: int) -> DemandSeries:
        """Hold out the last ``num_weeks`` axis weeks, moving their values to ``later_demand``."""
        split_index = max(len(self.weeks) - num_weeks, 0)
        train_weeks = self.weeks[:split_index]
        holdout_weeks = self.weeks[split_index:]
        cutoff = F.lit(train_weeks[-1] if train_weeks else None)
        sales = self.sales.withColumns(
            {
                "later_demand": _zero_filled_values(holdout_weeks),
                "sales": F.map_filter("sales", lambda week, _: week <= cutoff),
            }
        )
        return replace(self, sales=sales, weeks=train_weeks)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> DemandSeries:
        """Apply ``func`` to filter the series or add columns, keeping the same axis."""
        return replace(self, sales=func(self.sales))

    def with_history(
        self, min_nonzero_weeks: int = 0, min_weeks: int = 0
    ) -> DemandSeries:
        """Keep series with enough nonzero weeks; none if the axis is shorter than ``min_weeks``."""
        has_history = (F.size("sales") >= min_nonzero_weeks) & F.lit(
            len(self.weeks) >= min_weeks
        )
        return replace(self, sales=self.sales.filter(has_history))

    def matching(self, table: DataFrame, how: str = "inner") -> DemandSeries:
        """Join the series to a table that has one row per series key."""
        joined = self.sales.join(table, list(SERIES_KEYS), how)
        return replace(self, sales=spread(joined, SERIES_KEYS))

    def mondays(self) -> Column:
        """Return the axis as an array of dates."""
        date_exprs = ", ".join(f"date_from_unix_date({week})" for week in self.weeks)
        return F.expr(f"CAST(array({date_exprs}) AS array<date>)")

    def last_week(self) -> Column:
        """Return the last Monday on the axis."""
        return F.date_from_unix_date(
            F.lit(self.weeks[-1] if self.weeks else None).cast("int")
        )

    def arrays(self) -> DataFrame:
        """Return one row per series, with ``total_orders`` as an array in axis order."""
        columns = {
            "nonzero_weeks": F.size("sales"),
            "total_orders": _zero_filled_values(self.weeks),
        }
        return self.sales.withColumns(columns).drop("sales")

    def panel(self) -> DataFrame:
        """Return one row per series and axis week, partitioning by series before exploding."""
        exploded = spread(self.sales, SERIES_KEYS).select(
            *SERIES_KEYS,
            F.posexplode(_zero_filled_entries(self.weeks)).alias("t", "cell"),
        )
        return exploded.select(
            *SERIES_KEYS,
            F.date_from_unix_date("cell.key").alias("week_starting"),
            "t",
            F.col("cell.value").alias("total_orders"),
        )


def _validate_week_axis(weeks: Sequence[int]) -> tuple[int, ...]:
    if len(weeks) > MAX_WEEKS:
        first, last = (np.datetime64(weeks[idx], "D") for idx in (0, -1))
        raise ValueError(
            f"orders span over {MAX_WEEKS} weeks, from that of {first} to that of {last}; "
            "is created really in seconds?"
        )
    return tuple(weeks)


def _week_axis_literal(weeks: tuple[int, ...]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(str, weeks))}) AS array<int>)")


def _zero_filled_entries(weeks: tuple[int, ...]) -> Column:
    """Return sorted (key, value) entries for ``weeks``, with 0 for weeks without sales."""
    first, last = (F.lit(weeks[idx] if weeks else None) for idx in (0, -1))
    sales_entries = F.map_entries(
        F.map_filter("sales", lambda week, _: week.between(first, last))
    )
    zero_entries = F.transform(
        F.array_except(_week_axis_literal(weeks), F.map_keys("sales")),
        lambda week: F.struct(
            week.alias("key"), F.lit(0).cast("bigint").alias("value")
        ),
    )
    return F.sort_array(F.concat(sales_entries, zero_entries))


def _zero_filled_values(weeks: tuple[int, ...]) -> Column:
    return _zero_filled_entries(weeks)["value"]
