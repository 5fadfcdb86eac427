"""Recent customer activity metrics. Unlike training, these include refunds and free items."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import money_sum, nan_to_null
from larder.functions.pruning import build_key_filter
from larder.functions.times import SECONDS_PER_DAY, is_since, parse_instant
from larder.operators.joins import join_lookup
from larder.operators.ordering import totals_so_far
from larder.operators.purchases import (
    DEMOGRAPHIC_COLUMNS,
    PROFILE_DEFAULTS,
    PROFILE_ATTRIBUTES,
)
from larder.sources.folders import materialized
from larder.sources.schemas import SCHEMAS, to_ddl

MEASURE_COLUMNS = (
    "unique_items_purchased",
    "total_quantity",
    "total_spent",
    "avg_item_price",
    "last_purchase_date",
)
ACTIVITY_COLUMNS = (
    *MEASURE_COLUMNS,
    *DEMOGRAPHIC_COLUMNS,
    "total_orders",
    "data_available",
    "message",
)

_MICROS_PER_SECOND = 1_000_000
_SLICE_MICROS = 600 * _MICROS_PER_SECOND
_AMOUNTS = ("quantity", "spent", "price")
_SIDE_KEYS = ("user_id", "block", "side")
_HEAD, _TAIL = 1, -1


def parse_events(events: DataFrame) -> DataFrame:
    """Drop events without a visitor ID and derive ``event_time``, ``price`` and ``spent``."""
    price = nan_to_null(F.col("originalprice"))
    return events.filter("visitorid IS NOT NULL").select(
        F.col("visitorid").alias("user_id"),
        parse_instant(F.col("eventtime")).alias("event_time"),
        "item_id",
        "quantity",
        price.alias("price"),
        (price * F.col("quantity")).alias("spent"),
        *PROFILE_ATTRIBUTES,
    )


def recent_events(events: DataFrame, since: datetime) -> DataFrame:
    """Return the events at or after ``since``, parsed by :func:`parse_events`."""
    return parse_events(events.filter(is_since(F.col("eventtime"), since)))


def additive_measures() -> list[Column]:
    """Return the activity aggregates that do not require tracking distinct items."""
    return [
        F.sum("quantity").alias("total_quantity"),
        money_sum(F.col("spent")).alias("total_spent"),
        F.try_divide(money_sum(F.col("price")), F.count("price")).alias(
            "avg_item_price"
        ),
        F.max("event_time").alias("last_purchase_date"),
    ]


def recent_activity(events: DataFrame, since: datetime) -> DataFrame:
    """Compute per-customer :func:`summaries` of the events at or after ``since``."""
    return summaries(recent_events(events, since))


def summaries(parsed_events: DataFrame) -> DataFrame:
    """Aggregate :func:`parse_events` output to one row per customer, with their latest profile."""
    return (
        parsed_events.fillna(PROFILE_DEFAULTS)
        .groupBy("user_id")
        .agg(
            F.count_distinct("item_id").alias("unique_items_purchased"),
            *additive_measures(),
            F.max(F.struct("event_time", *PROFILE_ATTRIBUTES)).alias("latest"),
        )
        .select(
            "user_id",
            *MEASURE_COLUMNS,
            *(f"latest.{name}" for name in DEMOGRAPHIC_COLUMNS),
            F.col("latest.orders_count").alias("total_orders"),
        )
    )


def with_activity(df: DataFrame, activity: DataFrame | None) -> DataFrame:
    """Join :func:`recent_activity` on ``user_id``, with a message if none exists or loading failed."""
    is_inactive = F.col("last_purchase_date").isNull()
    message = F.when(is_inactive, "No recent activity found for this customer")
    if activity is None:
        empty_events = df.sparkSession.createDataFrame(
            [], to_ddl(SCHEMAS["user_events"])
        )
        activity = summaries(parse_events(empty_events))
        message = F.lit("Error fetching data")
    return join_lookup(df, activity, ["user_id"]).withColumns(
        {"data_available": ~is_inactive, "message": message}
    )


def with_point_in_time_activity(
    requests: DataFrame, events: DataFrame, days_back: int
) -> DataFrame:
    """Add to each request the customer's activity over the ``days_back`` days up to ``received``.

    Joining requests to events would be quadratic for a shared account. Instead, time is bucketed
    into window-sized blocks, so every window is the head of the request's block plus the tail of
    the previous block. Heads are running totals, and tails are running totals over negated time.
    Totals are never subtracted, so an extreme value affects only the windows that contain it.
    """
    window_micros = days_back * SECONDS_PER_DAY * _MICROS_PER_SECOND
    keyed_requests = requests.withColumns(
        {"user_id": F.col("customer_id"), "time": F.unix_micros("received")}
    )
    window_events = materialized(
        _filter_to_request_windows(events, keyed_requests, window_micros)
    )
    amounts = _explode_window_sides(
        window_events, window_micros, tail_shift=window_micros
    ).select(
        *_SIDE_KEYS,
        "at",
        *_AMOUNTS,
        F.col("price").isNotNull().cast("int").alias("priced"),
        "time",
    )
    side_totals = totals_so_far(
        marks=amounts.unionByName(
            _distinct_dish_markers(window_events, window_micros),
            allowMissingColumns=True,
        ),
        probes=_explode_window_sides(
            keyed_requests, window_micros, tail_shift=0
        ).select(*_SIDE_KEYS, "at"),
        keys=_SIDE_KEYS,
        sums=[*_AMOUNTS, "priced", "dishes"],
        maxima=["time"],
        slice_width=_SLICE_MICROS,
    )
    window_totals = side_totals.groupBy(
        "user_id", (F.col("at") * F.col("side")).alias("time")
    ).agg(
        F.max("time").isNotNull().alias("data_available"),
        F.coalesce(F.sum("dishes"), F.lit(0)).alias("unique_items_purchased"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("spent").alias("total_spent"),
        F.try_divide(F.sum("price"), F.sum("priced")).alias("avg_item_price"),
        F.timestamp_micros(F.max("time")).alias("last_purchase_date"),
    )
    enriched_requests = join_lookup(keyed_requests, window_totals, ["user_id", "time"])
    return enriched_requests.select(
        *requests.columns, "data_available", *MEASURE_COLUMNS
    )


def _filter_to_request_windows(
    events: DataFrame, requests: DataFrame, window_micros: int
) -> DataFrame:
    """Prune events to the requests' customers and time range, adding ``time`` in microseconds."""
    min_time, max_time = requests.agg(F.min("time"), F.max("time")).first()
    since = datetime.fromtimestamp(
        ((min_time or 0) - window_micros) // _MICROS_PER_SECOND, timezone.utc
    )
    return (
        recent_events(events, since)
        .select(
            "user_id", F.unix_micros("event_time").alias("time"), *_AMOUNTS, "item_id"
        )
        .filter(F.col("time") <= F.lit(max_time))
        .transform(build_key_filter(requests, ["user_id"]))
    )


def _explode_window_sides(
    df: DataFrame, window_micros: int, tail_shift: int
) -> DataFrame:
    """Explode each row into a head row at ``time`` and a tail row at ``time + tail_shift``.

    An event contributes to requests from its own timestamp up to one window length later.
    """

    def build_side_struct(side: int, time: Column) -> Column:
        block = time - F.pmod(time, F.lit(window_micros))
        return F.struct(
            block.alias("block"), F.lit(side).alias("side"), (time * side).alias("at")
        )

    time = F.col("time")
    sides = F.array(
        build_side_struct(_HEAD, time), build_side_struct(_TAIL, time + tail_shift)
    )
    return df.select("*", F.inline(sides))


def _distinct_dish_markers(events: DataFrame, window_micros: int) -> DataFrame:
    """Build marker rows that sum to the distinct dish count of each window.

    Within a block, a dish counts from its first purchase onward, and also until its last purchase
    in the previous block leaves the window. The second interval is clipped where the first begins
    to avoid double counting.
    """
    head, tail = (
        F.min(F.when(F.col("side") == side, F.col("at"))) for side in (_HEAD, _TAIL)
    )
    clipped_tail = F.when(tail.isNotNull(), F.greatest(tail, 1 - head))
    return (
        _explode_window_sides(
            events.filter("item_id IS NOT NULL"),
            window_micros,
            tail_shift=window_micros,
        )
        .groupBy("user_id", "block", "item_id")
        .agg(
            F.create_map(F.lit(_HEAD), head, F.lit(_TAIL), clipped_tail).alias("starts")
        )
        .select("user_id", "block", F.explode("starts").alias("side", "at"))
        .withColumn("dishes", F.lit(1))
        .dropna(subset="at")
    )
