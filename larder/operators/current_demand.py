"""Recent fulfilled demand, used as the baseline for forecast comparisons.

Unlike the training demand, it counts only fulfilled lines, uses weeks starting on Sunday, and
does not filter out unknown places.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import times
from larder.functions.pruning import within_range
from larder.operators.demand import SERIES_KEYS, count_lines, is_fulfilled
from larder.operators.joins import join_lookup
from larder.operators.ordering import totals_so_far
from larder.sources.folders import materialized

CURRENT_COLUMNS = ("current_weekly_orders", "latest_week", "data_available")

_SLICE_SECONDS = times.SECONDS_PER_DAY


def lookback_start(as_of: datetime, weeks_back: int) -> int:
    """Return midnight ``weeks_back`` weeks before the as-of date, in epoch seconds."""
    return times.midnight_epoch(times.days_before(as_of, 7 * weeks_back).date())


def _order_week() -> Column:
    return times.sunday_week(times.day_of(F.col("created")))


def _fulfilled_counts(orders: DataFrame, lines: DataFrame, period: Column) -> DataFrame:
    """Count fulfilled lines per series and period. The recent order id range prunes most lines."""
    valid_orders = orders.filter("place_id IS NOT NULL").select(
        F.col("id").alias("order_id"), "place_id", period
    )
    fulfilled = lines.filter(within_range(valid_orders, "order_id") & is_fulfilled())
    return count_lines(
        valid_orders,
        fulfilled.filter("item_id IS NOT NULL").select("order_id", "item_id"),
    )


def demand_by_instant(orders: DataFrame, lines: DataFrame, since: int) -> DataFrame:
    """Count fulfilled lines per series and ``created`` second, for orders from ``since`` on."""
    return _fulfilled_counts(
        orders.filter(F.col("created") >= since), lines, F.col("created")
    )


def recent_weekly_demand(orders: DataFrame, lines: DataFrame, since: int) -> DataFrame:
    """Count fulfilled lines and distinct order timestamps per series and week."""
    year, week_number = times.year_and_week(F.col("week"))
    return (
        demand_by_instant(orders, lines, since)
        .groupBy(*SERIES_KEYS, _order_week().alias("week"))
        .agg(
            F.sum("line_count").alias("weekly_orders"),
            F.count("*").alias("order_instants"),
        )
        .select(
            *SERIES_KEYS,
            year.alias("order_year"),
            week_number.alias("week_number"),
            times.week_label(F.col("week")).alias("week_label"),
            "weekly_orders",
            "order_instants",
        )
    )


def _select_latest_week(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy(*SERIES_KEYS).agg(
        F.max("week").alias("week"), F.max_by("line_count", "week").alias("line_count")
    )


def latest_weeks(orders: DataFrame, lines: DataFrame, since: int) -> DataFrame:
    """Return the latest ``week`` and its ``line_count`` per series, from ``since`` on."""
    recent_orders = orders.filter(F.col("created") >= since)
    return _select_latest_week(
        _fulfilled_counts(recent_orders, lines, _order_week().alias("week"))
    )


def demand_by_day(orders: DataFrame, lines: DataFrame, since: int) -> DataFrame:
    """Like :func:`demand_by_instant`, with ``created`` truncated to midnight."""
    midnight = F.col("created") - F.pmod("created", F.lit(times.SECONDS_PER_DAY))
    recent_orders = orders.filter(F.col("created") >= since)
    return _fulfilled_counts(recent_orders, lines, midnight.alias("created"))


def latest_weeks_from_daily(days: DataFrame, since: int) -> DataFrame:
    """Compute :func:`latest_weeks` from :func:`demand_by_day` rows, allowing several per day."""
    by_week = days.filter(F.col("created") >= since).groupBy(
        *SERIES_KEYS, _order_week().alias("week")
    )
    return _select_latest_week(by_week.agg(F.sum("line_count").alias("line_count")))


def _latest_week_columns(weeks: Column) -> list[Column]:
    """Return the latest ``week`` and its total count from an array of (week, line_count)."""
    latest_week = F.array_max(weeks["week"])
    line_count = F.aggregate(
        F.filter(weeks, lambda entry: entry["week"] == latest_week),
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + entry["line_count"],
    )
    return [latest_week.alias("week"), line_count.alias("line_count")]


def format_current_demand(df: DataFrame) -> DataFrame:
    """Convert ``week`` and ``line_count`` (null without recent demand) to the output columns."""
    return df.withColumns(
        {
            "current_weekly_orders": F.coalesce("line_count", F.lit(0)),
            "latest_week": F.coalesce(
                times.week_label(F.col("week")), F.lit("No recent data")
            ),
            "data_available": F.col("week").isNotNull(),
        }
    ).drop("week", "line_count")


def with_current_demand(df: DataFrame, latest_demand: DataFrame | None) -> DataFrame:
    """Add current demand from :func:`latest_weeks`, or error defaults if unavailable (None)."""
    if latest_demand is None:
        error_defaults = (
            F.lit(0).cast("bigint"),
            F.lit("Error fetching data"),
            F.lit(False),
        )
        return df.withColumns(dict(zip(CURRENT_COLUMNS, error_defaults)))
    return format_current_demand(join_lookup(df, latest_demand, SERIES_KEYS))


def current_demand_of_all_series(
    orders: DataFrame, lines: DataFrame, since: int
) -> DataFrame:
    """Compute current demand for every (place, item) pair ever ordered, using a single join."""
    recent_week = F.when(F.col("created") >= since, _order_week()).alias("week")
    counts = count_lines(
        orders.filter("place_id IS NOT NULL").select(
            F.col("id").alias("order_id"), "place_id", recent_week
        ),
        lines.filter("item_id IS NOT NULL").select(
            "order_id", "item_id", is_fulfilled().alias("fulfilled")
        ),
    )
    return format_current_demand(
        _select_latest_week(
            counts.withColumn("week", F.when(F.col("fulfilled"), F.col("week")))
        )
    )


def with_demand_at_request_time(
    requests: DataFrame, orders: DataFrame, lines: DataFrame, weeks_back: int
) -> DataFrame:
    """Add the series' current demand to each request, as of its ``received`` timestamp.

    Requests and sales are unioned into one timeline to avoid a range join. Both windows are bounded
    regardless of series volume: one by the seconds in a day, the other by the number of days.
    """
    days_back = 7 * weeks_back
    timed_requests = requests.withColumn("created", F.unix_seconds("received"))
    min_ts, max_ts = timed_requests.agg(F.min("created"), F.max("created")).first()
    since = (min_ts or 0) - (days_back + 1) * times.SECONDS_PER_DAY
    sales = demand_by_instant(
        orders.filter(F.col("created") <= F.lit(max_ts)), lines, since
    )

    time_keys = [*SERIES_KEYS, "created"]
    day_keys = [*SERIES_KEYS, "day"]
    timeline = (
        timed_requests.select(*time_keys, F.lit(True).alias("asked"))
        .unionByName(sales, allowMissingColumns=True)
        .groupBy(*time_keys)
        .agg(F.max("asked").alias("asked"), F.sum("line_count").alias("line_count"))
        .withColumn("day", times.day_of(F.col("created")))
    )

    def build_sales_entry(count: Column) -> Column:
        entry = F.struct(
            times.sunday_week(F.col("day")).alias("week"), count.alias("line_count")
        )
        return F.when(count.isNotNull(), entry)

    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days_back, -1)
    )
    earlier_days = (
        timeline.groupBy(*day_keys)
        .agg(build_sales_entry(F.sum("line_count")).alias("sold"))
        .select(
            *day_keys,
            F.collect_list("sold").over(lookback_window).alias("earlier_days"),
        )
    )
    running_total = F.sum("line_count").over(
        Window.partitionBy(*day_keys).orderBy("created")
    )
    request_totals = timeline.withColumn("today", running_total).filter("asked")
    daily_sales = F.array_append("earlier_days", build_sales_entry(F.col("today")))
    latest_demand = (
        join_lookup(request_totals, earlier_days, day_keys)
        .withColumn("days", daily_sales)
        .select(*time_keys, *_latest_week_columns(F.col("days")))
    )
    return format_current_demand(
        join_lookup(timed_requests, latest_demand, time_keys)
    ).drop("created")


def with_demand_known_at_request_time(
    requests: DataFrame, orders: DataFrame, fulfilled_lines: DataFrame, weeks_back: int
) -> DataFrame:
    """Like :func:`with_demand_at_request_time`, excluding lines created after the request.

    A line counts toward its order's day, but only once both records exist. Each request reads the
    days of its latest visible week and needs a running total only for days incomplete at that time.
    """
    valid_orders = orders.selectExpr("id AS order_id", "place_id", "created").dropna()
    valid_lines = fulfilled_lines.filter(
        within_range(valid_orders, "order_id") & F.col("item_id").isNotNull()
    )
    sales = count_lines(
        valid_orders,
        valid_lines.selectExpr("order_id", "item_id", "created AS written"),
    )
    events = sales.select(
        *SERIES_KEYS,
        times.day_of(F.col("created")).alias("day"),
        F.greatest("created", "written").alias("at"),
        "line_count",
    )
    timed_requests = requests.withColumn("at", F.unix_seconds("received"))
    time_keys = [*SERIES_KEYS, "at"]
    events = materialized(events)
    day_keys = [*SERIES_KEYS, "day"]
    sales_days = materialized(
        _latest_week_sales_days(
            timed_requests.select(*time_keys).dropna().distinct(), events, weeks_back
        )
    )
    partial_days = sales_days.filter("at < last").select(*day_keys, "at")
    partial_day_events = events.join(
        partial_days.select(*day_keys).distinct(), day_keys, "left_semi"
    )
    running_totals = totals_so_far(
        partial_day_events, partial_days, day_keys, ["line_count"], [], _SLICE_SECONDS
    )
    latest_week = F.max(times.sunday_week(F.col("day"))).alias("week")
    latest_demand = (
        running_totals.union(
            sales_days.filter("at >= last").select(*running_totals.columns)
        )
        .groupBy(*time_keys)
        .agg(latest_week, F.sum("line_count").alias("line_count"))
    )
    return format_current_demand(
        join_lookup(timed_requests, latest_demand, time_keys)
    ).drop("at")


def _latest_week_sales_days(
    request_times: DataFrame, marks: DataFrame, weeks_back: int
) -> DataFrame:
    """Return the sales days of the latest week visible for each series and request time ``at``.

    Each day has its full ``line_count`` and ``last`` sales event time from ``marks``. Days are
    bucketed into lookback-sized blocks, so each request joins to one row covering two blocks.
    """
    block_days = 7 * weeks_back + 1
    request_day = times.day_of(F.col("at"))
    block = F.floor(F.unix_date("day") / block_days)
    week = times.sunday_week(F.col("day")).alias("week")
    days_by_block = (
        marks.groupBy(*SERIES_KEYS, "day")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.sum("line_count").alias("line_count"),
        )
        .withColumn("block", F.explode(F.array(block, block + 1)))
        .groupBy(*SERIES_KEYS, "block")
        .agg(
            F.collect_list(F.struct("day", week, "first", "last", "line_count")).alias(
                "days"
            )
        )
    )
    request_blocks = request_times.withColumn(
        "block", F.floor(F.unix_date(request_day) / block_days)
    )

    def is_visible(entry: Column) -> Column:
        return (entry["first"] <= F.col("at")) & (
            F.date_diff(request_day, entry["day"]) < block_days
        )

    latest_week_days = F.filter("days", lambda entry: entry["week"] == F.col("week"))
    return (
        join_lookup(request_blocks, days_by_block, [*SERIES_KEYS, "block"], "inner")
        .withColumn("days", F.filter("days", is_visible))
        .withColumn("week", F.array_max("days.week"))
        .select(*request_times.columns, F.inline(latest_week_days))
    )
