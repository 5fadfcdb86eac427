"""Jobs that aggregate orders into demand."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import from_epoch, midnight_epoch
from larder.operators import current_demand, demand, maintained
from larder.operators.current_demand import CURRENT_COLUMNS, lookback_start
from larder.operators.demand import SERIES_KEYS
from larder.operators.forecast_answers import has_series_keys
from larder.operators.series import DemandSeries
from larder.settings import AS_OF, DEMAND_WEEKS_BACK, MIN_NONZERO_WEEKS
from larder.sources.tables import Tables, conform_to_schema
from larder.sources.versions import FULL_VERSION, pin_settings, read_published


def enriched_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Join order lines to their orders and places, converting epoch seconds to timestamps."""
    return demand.enrich_order_lines(*Tables(spark, source).order_tables())


def weekly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return the forecast training data: line counts per place, item and Monday-start week."""
    tables = Tables(spark, source)
    if tables.weekly_folder:
        table = maintained.open_weekly_demand_table(spark, tables.weekly_folder)
        is_published = table.folder.latest().kind == FULL_VERSION
        stored_demand = (
            read_published(spark, tables.weekly_folder)
            if is_published
            else table.read()
        )
        return stored_demand.drop(*maintained.BATCH_COLUMNS)
    return demand.weekly_demand(*tables.order_tables())


def weekly_fulfilled_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly demand with the count and share of fulfilled order lines.

    Shows the gap between forecasts, which count all lines, and current demand (fulfilled only).
    """
    return demand.weekly_fulfilled_demand(*Tables(spark, source).order_tables())


def weekly_demand_after_cutoff(
    spark: SparkSession, source: str, cutoff: date = date(2022, 5, 1)
) -> DataFrame:
    """Return demand for weeks whose Monday is after ``cutoff``, to exclude the ramp-up period."""
    tables = Tables(spark, source)
    first_monday = date.fromordinal(cutoff.toordinal() + 7 - cutoff.weekday())
    orders = tables.orders.filter(F.col("created") >= midnight_epoch(first_monday))
    return demand.weekly_demand(tables.places, orders, tables.lines)


def load_demand_series(spark: SparkSession, source: str) -> DemandSeries:
    """Load all weekly demand as zero-filled time series."""
    return DemandSeries.gather(weekly_demand(spark, source))


def demand_panel(spark: SparkSession, source: str) -> DataFrame:
    """Return the model input panel: each series over all weeks in which any series had sales."""
    return load_demand_series(spark, source).panel()


def demand_panel_full_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return the demand panel on a regular weekly index, including weeks with no sales."""
    return load_demand_series(spark, source).on_full_calendar().panel()


def series_eligibility(
    spark: SparkSession, source: str, min_nonzero_weeks: int = MIN_NONZERO_WEEKS
) -> DataFrame:
    """Summarize each series' history and flag whether it has enough to train a model."""
    return demand.series_eligibility(weekly_demand(spark, source), min_nonzero_weeks)


def load_requested_series(
    spark: SparkSession, source: str, pairs: DataFrame | None
) -> DemandSeries:
    """Load the series in ``pairs`` (default: the forecast requests) on the global time index."""
    if pairs is None:
        pairs = Tables(spark, source).forecast_requests
    return load_demand_series(spark, source).matching(
        pairs.select(*SERIES_KEYS).distinct()
    )


def requested_series_history(
    spark: SparkSession, source: str, pairs: DataFrame | None = None
) -> DataFrame:
    """Return each requested series' weeks and demand as parallel arrays for plotting."""
    series = load_requested_series(spark, source, pairs)
    return series.arrays().select(
        *SERIES_KEYS, series.mondays().alias("weeks"), "total_orders"
    )


def demand_by_instant(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    weeks_back: int = DEMAND_WEEKS_BACK,
) -> DataFrame:
    """Count recent fulfilled lines per series and order timestamp, the basis of current demand."""
    tables = Tables(spark, source)
    window_start = lookback_start(as_of, weeks_back)
    return current_demand.demand_by_instant(
        tables.orders, tables.lines, window_start
    ).select(
        *SERIES_KEYS, from_epoch(F.col("created")).alias("ordered_at"), "line_count"
    )


def recent_weekly_demand(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    weeks_back: int = DEMAND_WEEKS_BACK,
) -> DataFrame:
    """Count fulfilled lines per series and Sunday-start week in the lookback window."""
    tables = Tables(spark, source)
    window_start = lookback_start(as_of, weeks_back)
    return current_demand.recent_weekly_demand(
        tables.orders, tables.lines, window_start
    )


def current_weekly_demand(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    weeks_back: int = DEMAND_WEEKS_BACK,
) -> DataFrame:
    """Count fulfilled lines in each series' latest nonzero week, or 0 if the lookback has none."""
    tables = Tables(spark, source)
    window_start = lookback_start(as_of, weeks_back)
    return current_demand.current_demand_of_all_series(
        tables.orders, tables.lines, window_start
    )


def demand_at_request_time(
    spark: SparkSession, source: str, weeks_back: int = DEMAND_WEEKS_BACK
) -> DataFrame:
    """Return point-in-time current demand as of when each forecast request was received."""
    tables = Tables(spark, source)
    requests = tables.forecast_requests.filter(has_series_keys())
    requests_with_demand = current_demand.with_demand_at_request_time(
        requests, tables.orders, tables.lines, weeks_back
    )
    return requests_with_demand.select("request_id", *SERIES_KEYS, *CURRENT_COLUMNS)


def merge_weekly_demand(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch_starts: Sequence[date] = (date(2024, 12, 1), date(2025, 1, 1)),
    new_lines: DataFrame | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert stored weekly demand and return the updated table.

    By default, source order lines are split into batches at ``batch_starts``, using each line's own
    timestamp. Earlier lines and those with null timestamps form batch 0. To load an incremental
    batch, pass ``new_lines`` with the next batch ID as ``batch``. Batches already in the store are
    skipped, so a rerun resumes where the last run stopped.
    """
    places, orders, order_lines = Tables(spark, source).order_tables()
    table = maintained.open_weekly_demand_table(spark, store)
    if new_lines is None:
        pin_settings(spark, table.folder.root, batch_starts=sorted(batch_starts))
        start_conditions = [
            F.col("created") >= midnight_epoch(day) for day in sorted(batch_starts)
        ]
        batches = dict(
            enumerate(
                map(
                    order_lines.where, maintained.build_period_filters(start_conditions)
                )
            )
        )
    else:
        batches = {batch: conform_to_schema(new_lines, "order_items")}
    for batch_id, batch_lines in batches.items():
        maintained.merge_lines(table, places, orders, batch_lines, batch_id)
    return table.read()
