"""Incrementally refresh weekly forecasts from the order stream."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import in_utc
from larder.operators import arima, maintained
from larder.operators.demand import SERIES_KEYS
from larder.operators.forecasts import predictions
from larder.operators.series import MAX_WEEKS, DemandSeries
from larder.settings import FORECAST_STEPS, MIN_NONZERO_WEEKS
from larder.sources.folders import create_scratch_folder
from larder.sources.keyed_table import KeyedTable
from larder.sources.schemas import to_ddl
from larder.streaming.demand import build_weekly_demand_counter
from larder.streaming.feeds import Feed

REVISION_COLUMNS = {
    "place_id": "bigint",
    "item_id": "bigint",
    "revision": "int",
    "reason": "string",
    "batch": "int",
    "closed_week": "date",
    "fitted_week": "date",
    "training_data_points": "int",
    "lines_counted": "bigint",
    "ar": "array<double>",
    "ma": "array<double>",
    "predictions": "array<double>",
}


def stream_forecast_refresh(
    spark: SparkSession,
    source: str,
    feed: Feed,
    output: str | None = None,
    steps: int = FORECAST_STEPS,
    refit_after_weeks: int = 13,
    latest_plausible: datetime | None = None,
) -> DataFrame:
    """Emit new forecasts when a week closes, and corrected forecasts when late lines arrive.

    A week closes once lines from a later week arrive. Weeks after ``latest_plausible`` (by default,
    each batch's processing time) are treated as clock errors and do not close earlier weeks. A
    series reuses its coefficients until they are ``refit_after_weeks`` old. Returns the full
    revision history; the highest ``revision`` of each series is its current forecast.
    """
    output = output or create_scratch_folder(spark)
    refresher = _ForecastRefresher(
        weekly=maintained.open_weekly_demand_table(spark, f"{output}/weekly_demand"),
        calendar=KeyedTable(
            spark, f"{output}/calendar", ["week_starting"], partition=F.lit(0)
        ),
        issues=KeyedTable(spark, f"{output}/table", SERIES_KEYS),
        steps=steps,
        refit_after_weeks=refit_after_weeks,
    )
    counter = build_weekly_demand_counter(spark, source, output)

    def process_batch(lines: DataFrame, batch: int) -> None:
        new_counts = counter.counts_of(lines, batch)
        maintained.merge_weekly_demand(refresher.weekly, new_counts, batch)
        now = in_utc(latest_plausible or datetime.now(timezone.utc))
        refresher.note_weeks(new_counts, batch, now.date())
        if refresher.issues.needs(batch):
            refresher.issues.upsert(refresher.due(batch), batch)

    line_stream = feed.read(spark, "order_items").select("order_id", "item_id")
    feed.for_each_batch(line_stream, output, process_batch)
    return refresher.issues.history()


@dataclass(frozen=True)
class _ForecastRefresher:
    weekly: KeyedTable
    calendar: KeyedTable
    issues: KeyedTable
    steps: int
    refit_after_weeks: int

    def note_weeks(self, new_counts: DataFrame, batch: int, today: date) -> None:
        """Upsert weeks with demand into the calendar; set ``first_batch`` once a week has begun."""
        weeks = new_counts.select(
            "week_starting", F.lit(None).cast("int").alias("first_batch")
        )
        if batch:
            weeks = weeks.unionByName(self.calendar.read(batch - 1))
        first_batch = F.coalesce(
            F.min("first_batch"), F.when(F.col("week_starting") <= today, batch)
        )
        self.calendar.upsert(
            weeks.groupBy("week_starting").agg(first_batch.alias("first_batch")), batch
        )

    def closed_series(self, batch: int) -> DemandSeries:
        """Return the forecastable series the batch may have changed, limited to closed weeks.

        A new week extends every series. Most batches contain no new week, in which case only the
        series with late lines are read.
        """
        week = F.unix_date("week_starting")
        started_weeks = self.calendar.read(batch).dropna()
        calendar = started_weeks.select(week.alias("week"), "first_batch").take(
            MAX_WEEKS + 2
        )
        closed_weeks = sorted(row.week for row in calendar)[:-1]
        is_closed = week <= F.lit(max(closed_weeks, default=None))
        if any(row.first_batch == batch for row in calendar):
            demand = self.weekly.read(batch)
        else:
            late_updates = self.weekly.changed_in(batch).filter(is_closed)
            demand = self.weekly.find(late_updates.select(*SERIES_KEYS), batch)
        series = DemandSeries.gather(demand.filter(is_closed)).on_axis(closed_weeks)
        return series.with_history(MIN_NONZERO_WEEKS)

    def due(self, batch: int) -> DataFrame:
        """Build revisions for the series whose closed weeks changed since their last forecast."""
        series = self.closed_series(batch)
        if batch:
            latest_revisions = self.issues.find(series.sales.select(*SERIES_KEYS))
        else:
            latest_revisions = self.issues.spark.createDataFrame(
                [], to_ddl(REVISION_COLUMNS)
            )
        line_count = F.aggregate(
            F.map_values("sales"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        history_changed = (line_count != F.col("lines_counted")) | (
            F.col("training_data_points") != len(series.weeks)
        )
        reason = (
            F.when(F.col("revision").isNull(), "first_issue")
            .when(F.col("closed_week") < series.last_week(), "week_closed")
            .when(history_changed, "late_lines")
        )
        changed = series.matching(latest_revisions, "left").transform(
            lambda df: df.withColumns({"reason": reason, "lines_counted": line_count})
            .dropna(subset="reason")
            .drop("predictions", "training_data_points")
        )

        model_age_days = F.date_diff(series.last_week(), "fitted_week")
        is_fresh = F.coalesce(model_age_days < 7 * self.refit_after_weeks, F.lit(False))
        fresh_series = changed.transform(lambda df: df.filter(is_fresh))
        stale_series = changed.transform(
            lambda df: df.filter(~is_fresh).drop("ar", "ma")
        )
        refitted = arima.fit(stale_series, steps=self.steps).withColumn(
            "fitted_week", F.col("last_week")
        )
        return (
            refitted.unionByName(
                arima.apply_coefficients(fresh_series, steps=self.steps), True
            )
            .withColumns(
                {
                    "revision": F.coalesce("revision", F.lit(0)) + 1,
                    "batch": F.lit(batch),
                    "closed_week": F.col("last_week"),
                    "predictions": predictions(self.steps),
                }
            )
            .select(*REVISION_COLUMNS)
        )
