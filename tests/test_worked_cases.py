"""Edge-case tests for each job, using synthetic data and hand-computed expected results."""

import math
from datetime import date, datetime, timezone

import pytest

from larder.plans import (
    customers,
    demand,
    exploration,
    forecast_serving,
    forecast_training,
    quality,
    recommendations,
)
from tests.comparing import index_by_key, to_sorted_tuples
from tests.made_up import to_epoch_seconds, order_tables, make_purchase, write_tables


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_sales_at(*timestamps: str) -> dict:
    """Build source tables with one fulfilled order per timestamp, for the same place and item."""
    return {
        "places": [{"id": 1}],
        "food_orders": [
            {"id": i, "created": to_epoch_seconds(ts), "place_id": 1}
            for i, ts in enumerate(timestamps)
        ],
        "order_items": [
            {"order_id": i, "item_id": 1, "status": "Fulfilled"}
            for i in range(len(timestamps))
        ],
    }


def test_quality_audit_and_stage_counts_with_duplicate_and_invalid_rows(
    spark, tmp_path
):
    order_item = {"id": 1, "order_id": 1, "item_id": 1}
    event = make_purchase("a", 1, price=math.nan)
    source = write_tables(
        tmp_path,
        places=[{"id": 1}, {"id": 1, "title": "renamed"}, {}, {}],
        food_orders=[{"id": 1, "created": 0, "place_id": 1}] * 3
        + [{"id": 2, "place_id": 9}, {"created": 0}],
        order_items=[
            order_item,
            order_item,
            order_item | {"note": "differs"},
            {"order_id": 7},
            {"item_id": 1},
        ],
        catalog_items=[
            {"id": 1, "price": 2.0, "availabletime": "2024-05-01"},
            {"id": 1, "price": math.nan, "availabletime": "2023-02-30T08:15:00Z"},
            {"id": 2, "price": 0.0},
            {"price": -1.0, "availabletime": "2024-05-01 18:30:00"},
        ],
        user_events=[event] * 3
        + [make_purchase(None, 1, 0), make_purchase("a", 5, None, time="n/a")]
        + [make_purchase("a", None), make_purchase("A", 1), make_purchase(None, 1)],
    )
    audit_counts = {
        row[:2]: row[2]
        for row in to_sorted_tuples(quality.source_quality_audit(spark, source))
    }
    assert audit_counts == {
        ("places", "repeated_id"): 1,
        ("food_orders", "repeated_id"): 2,
        ("food_orders", "null_created"): 1,
        ("food_orders", "unknown_place"): 2,
        ("order_items", "repeated_row"): 1,
        ("order_items", "null_item"): 1,
        ("order_items", "unknown_order"): 2,
        ("catalog_items", "repeated_id"): 1,
        ("catalog_items", "bad_price"): 3,
        ("catalog_items", "bad_time"): 2,
        ("user_events", "repeated_row"): 2,
        ("user_events", "null_visitor"): 2,
        ("user_events", "unknown_item"): 2,
        ("user_events", "bad_price"): 3,
        ("user_events", "bad_quantity"): 2,
        ("user_events", "bad_time"): 1,
    }
    assert dict(to_sorted_tuples(quality.stage_counts(spark, source))) == {
        "places": 4,
        "orders": 5,
        "order_items": 5,
        "weekly_records": 1,
        "forecast_models": 0,
        "catalog_items": 1,
        "user_events": 3,
        "users": 2,
    }
    assert to_sorted_tuples(demand.weekly_demand(spark, source)) == [
        (1, 1, date(1969, 12, 29), 2 * 3 * 3)
    ]


def test_forecast_triage_reports_first_failed_check(spark, tmp_path):
    cases = {
        (1, 1, None): (12, 20, "ok"),
        (1, 1, 2**31 - 1): (2**31 - 1, 20, "ok"),
        (1, 1, 0): (0, 20, "bad_steps"),
        (1, 2, 1): (1, 19, "short_history"),
        (1, 3, 1): (1, 0, "unknown_series"),
        (0, 1, -1): (-1, 0, "missing_id"),
        (1, None, 1): (1, 0, "missing_id"),
    }
    columns = ("request_id", "place_id", "item_id", "steps")
    requests = [dict(zip(columns, (i, *case))) for i, case in enumerate(cases)]
    tables = order_tables({(1, 1): [1] * 20, (1, 2): [0] + [5] * 19})
    source = write_tables(tmp_path, forecast_requests=requests, **tables)
    actual = to_sorted_tuples(forecast_serving.forecast_request_triage(spark, source))
    assert [row[3:] for row in actual] == list(cases.values())


def test_recommendation_triage_parses_raw_top_n(spark, tmp_path):
    cases = {
        ("a", None): (3, "ok"),
        ("a", "05"): (5, "ok"),
        ("a", "9" * 20): (10, "ok"),
        ("a", "2.5"): (3, "ok"),
        ("a", "-" + "9" * 20): (None, "bad_top_n"),
        ("nobody", "0"): (None, "bad_top_n"),
        ("a ", "all"): (3, "never_seen"),
        ("unpriced", ""): (3, "no_valid_purchase"),
    }
    columns = ("request_id", "customer_id", "top_n")
    source = write_tables(
        tmp_path,
        recommendation_requests=[
            dict(zip(columns, (i, *case))) for i, case in enumerate(cases)
        ],
        user_events=[
            make_purchase("a", 1),
            make_purchase("unpriced", 1, price=math.nan),
        ],
    )
    actual = to_sorted_tuples(
        recommendations.recommendation_request_triage(spark, source)
    )
    assert [row[2:] for row in actual] == list(cases.values())


def test_demand_at_request_time_splits_week_at_year_boundary(spark, tmp_path):
    cases = {
        "2024-12-29 23:59:59.999": (0, "No recent data"),
        "2024-12-31 23:59:59": (2, "2024-W52"),
        "2025-01-01 00:00:00": (1, "2025-W00"),
        "2025-01-04 23:59:59": (2, "2025-W00"),
        "2025-01-05 00:00:00": (1, "2025-W01"),
        "2025-02-02 23:59:59": (1, "2025-W01"),
        "2025-02-03 00:00:00": (0, "No recent data"),
    }
    order_times = [
        "2024-12-30",
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-01-04 12:00",
        "2025-01-05",
    ]
    requests = [
        {
            "request_id": i,
            "received": parse_utc_timestamp(ts),
            "place_id": 1,
            "item_id": 1,
        }
        for i, ts in enumerate(cases)
    ]
    source = write_tables(
        tmp_path, forecast_requests=requests, **create_sales_at(*order_times)
    )
    actual = to_sorted_tuples(demand.demand_at_request_time(spark, source))
    assert [row[3:5] for row in actual] == list(cases.values())
    weekly_df = demand.recent_weekly_demand(spark, source).select(
        "week_label", "weekly_orders"
    )
    assert to_sorted_tuples(weekly_df) == [
        ("2024-W52", 2),
        ("2025-W00", 2),
        ("2025-W01", 1),
    ]


def test_activity_720_hour_window_has_inclusive_bounds(spark, tmp_path):
    events = [
        make_purchase("a", 1, 1, time="2024-12-12T11:59:59.999Z"),
        make_purchase("a", 2, 10, 1.0, time="2024-12-12T14:00:00+02:00"),
        make_purchase("a", 2, -100, 3.0, time="2025-01-01"),
        make_purchase("a", 3, 1_000, math.nan, time="2025-01-11 12:00:00"),
        make_purchase(
            "a", None, 10_000, 5.0, time="2025-01-11T12:00:00.001Z", area="last"
        ),
        make_purchase("idle", 1, time="n/a"),
    ]
    request = {
        "request_id": 1,
        "received": parse_utc_timestamp("2025-01-11 12:00"),
        "customer_id": "a",
    }
    source = write_tables(
        tmp_path, user_events=events, recommendation_requests=[request]
    )
    metric_columns = [
        "unique_items_purchased",
        "total_quantity",
        "total_spent",
        "avg_item_price",
    ]

    (request_activity,) = to_sorted_tuples(
        customers.activity_at_request_time(spark, source).select(*metric_columns)
    )
    assert request_activity == (2, 910, -290, 2)
    recent_activity = index_by_key(
        customers.recent_user_activity(spark, source), "user_id"
    )
    assert [recent_activity["a"][column] for column in (*metric_columns, "area")] == [
        2,
        10_910,
        49_710,
        3,
        "last",
    ]
    assert (
        recent_activity["idle"]["data_available"],
        recent_activity["idle"]["total_quantity"],
    ) == (False, None)


def test_label_encoding_item_ranking_and_drift_report(spark, tmp_path):
    before_cutoff = "2024-12-12T11:59:59Z"
    source = write_tables(
        tmp_path,
        catalog_items=[
            {"id": 1, "title": "Dear", "price": 9.0},
            {"id": 1, "price": 2.0},
        ],
        user_events=[
            make_purchase("a", 1, 1, time=before_cutoff, area="é"),
            make_purchase("b", 1, 2, time=None, area="Unknown"),
            make_purchase("a", 2, 4, time="2024-12-12T12:00:00Z", area="a"),
            make_purchase("c", 3, 4),
            make_purchase("c", 4, 99, price=math.nan, area="never counted"),
        ],
    )
    area_labels_df = (
        customers.label_dictionaries(spark, source)
        .filter("feature = 'area'")
        .drop("feature")
    )
    assert to_sorted_tuples(area_labels_df) == [
        ("Unknown", 0, 2),
        ("a", 1, 1),
        ("é", 2, 1),
    ]

    ranking_df = recommendations.demographic_item_ranking(spark, source)
    assert to_sorted_tuples(
        ranking_df.select("segment_rank", "popularity_score", "title", "price")
    ) == [
        (1, 3.1, "Food Item 2", 0),
        (2, 3.1, "Food Item 3", 0),
        (3, 2.7, "Food Item 1", 2),
    ]

    drift_df = recommendations.recommender_drift_report(spark, source).filter(
        "feature = 'area'"
    )
    assert to_sorted_tuples(drift_df.drop("feature")) == [
        ("Unknown", 1, 1, False, 0, 0.5),
        ("a", 0, 1, True, 0.5, 0.5),
        ("é", 1, 0, False, -0.5, 0.5),
    ]


def test_decomposition_detects_seasonality_trend_and_spike(spark, tmp_path):
    weeks = range(4 * 52)
    series = {
        (1, 1): [1 + 3 * (week % 52 < 10) for week in weeks],
        (1, 2): [1 + week for week in weeks],
        (1, 3): [53 if week == 104 else 1 for week in weeks],
    }
    source = write_tables(tmp_path, **order_tables(series))
    seasonal_stats, trend_stats, _ = (
        row[2:]
        for row in to_sorted_tuples(exploration.seasonal_strength(spark, source))
    )
    assert seasonal_stats == pytest.approx(
        (1, None, 3)
    ) and trend_stats == pytest.approx((None, 1, 0), abs=1e-9)

    # The spike raises the trend by 1; the seasonal component absorbs a third of the remaining 51.
    (spike,) = to_sorted_tuples(
        exploration.demand_anomalies(spark, source).filter("score > 0")
    )
    assert spike[1:5] == (3, date(2023, 1, 16), 53, pytest.approx(1 + 1 + 17))


def test_timestamps_in_wrong_epoch_unit_raise_or_are_logged(spark, tmp_path, caplog):
    tables = create_sales_at("2025-01-06", "2025-01-06", "2025-01-06")
    tables["food_orders"][1]["created"] *= 10**3
    tables["food_orders"][2]["created"] *= 10**6
    source = write_tables(tmp_path, **tables)
    with pytest.raises(ValueError, match="from that of 2025-01-06 to that of 569"):
        demand.demand_panel_full_calendar(spark, source)
    forecast_training.train_forecast_models(spark, source)
    assert "left out 1 order(s)" in caplog.text
