"""Test that streaming jobs match batch results for any arrival order and recover on restart."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from larder.plans import (
    customers_sql,
    demand_sql,
    forecast_serving,
    forecast_training,
    recommendations,
)
from larder.sources.keyed_table import KeyedTable
from larder.sources.recommender_store import SEGMENT_COMPONENTS, RecommenderStore
from larder.sources.schemas import MissingColumnError
from larder.sources.versions import pin_settings
from larder.streaming import demand, order_lines, purchases, responses
from larder.streaming.feeds import AppendOnlyTable, Feed
from larder.streaming.forecast_refresh import stream_forecast_refresh
from larder.streaming.live_answers import STREAMS, stream_live_answers
from larder.streaming.look_back import RecentPurchases
from larder.streaming.segment_updates import stream_segment_updates
from tests import brute_force
from tests.comparing import assert_results_equal, index_by_key, run_sql
from tests.made_up import (
    make_arrow_table,
    to_epoch_seconds,
    order_tables,
    make_purchase,
    write_tables,
)


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to a feed table as one Parquet file."""

    def write_file(table: str, rows: pa.Table) -> None:
        folder = tmp_path / "feed" / table
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")

    return write_file


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after it writes a batch but before Spark commits it."""
    original_for_each_batch = Feed.for_each_batch

    def failing_for_each_batch(self, stream_df, output, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        original_for_each_batch(self, stream_df, output, process_then_fail)

    def run(job) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(Feed, "for_each_batch", failing_for_each_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job()

    return run


@pytest.fixture
def in_three_runs(messy, deliver):
    """Return a runner that delivers the messy tables in three splits, restarting the job for each."""

    def run(job, *tables, second_run=None):
        for split_index in range(3):
            for table in tables:
                rows = pq.read_table(f"{messy}/{table}.parquet")
                deliver(table, rows.take(list(range(split_index, len(rows), 3))))
            result = second_run(job) if second_run and split_index == 1 else job()
        return result

    return run


def test_weekly_demand(spark, messy, feed, output, in_three_runs, crash):
    def run_job():
        return demand.stream_weekly_demand(spark, messy, feed, output)

    result = in_three_runs(run_job, "order_items", second_run=crash)
    assert_results_equal(result, run_sql(demand_sql.WEEKLY_DEMAND, messy))


def test_current_demand(spark, messy, feed, output, in_three_runs, crash):
    def run_job():
        return demand.stream_current_demand(spark, messy, feed, output)

    current_sql = demand_sql.CURRENT_WEEKLY_DEMAND
    sql = f"SELECT * EXCLUDE data_available FROM ({current_sql}) WHERE data_available"
    assert_results_equal(
        in_three_runs(run_job, "order_items", second_run=crash), run_sql(sql, messy)
    )


@pytest.mark.parametrize(
    "stream, total, expected",
    [
        (demand.stream_weekly_demand, "total_orders", [1, 3, 4, 5, 6, 7]),
        (demand.stream_current_demand, "current_weekly_orders", [2, 4, 5, 5, 6, 7]),
    ],
    ids=["weekly", "current"],
)
def test_line_with_late_arriving_order_or_place_is_counted_once(
    spark, feed, output, deliver, crash, tmp_path, stream, total, expected
):
    def write_source(orders, places):
        created = to_epoch_seconds("2025-01-07")
        rows = [
            {"id": n, "created": created, "place_id": 2 if n == 3 else 1}
            for n in orders
        ]
        write_tables(
            tmp_path / "source", food_orders=rows, places=[{"id": n} for n in places]
        )

    def deliver_lines(*order_ids):
        lines = [
            {"order_id": n, "item_id": 1, "status": "Fulfilled"} for n in order_ids
        ]
        deliver("order_items", make_arrow_table("order_items", lines))

    def run_job():
        return (
            stream(spark, str(tmp_path / "source"), feed, output)
            .agg(F.sum(total))
            .first()[0]
        )

    write_source(orders=[1, 3], places=[1])
    deliver_lines(1, 2, 3, 404, None)
    counts = [run_job()]
    write_source(orders=[1, 2, 3], places=[1])
    deliver_lines(1)
    crash(run_job)
    counts.append(run_job())
    deliver_lines(1)
    counts.append(run_job())
    write_source(orders=[1, 2, 3], places=[1, 2])
    counts.append(run_job())
    for _ in range(2):
        deliver_lines(1)
        counts.append(run_job())
    assert counts == expected


def test_joins_orders_and_lines_regardless_of_arrival_order(
    spark, messy, feed, output, in_three_runs, crash
):
    def run_job():
        return order_lines.stream_order_lines(spark, feed, output)

    sql = """
        SELECT order_id, place_id, to_timestamp(o.created) AS created_order,
               o.status AS status_order, l.id AS line_id, item_id,
               to_timestamp(l.created) AS created_item, l.status AS status_item
        FROM food_orders o JOIN order_items l ON order_id = o.id
        WHERE l.created - o.created BETWEEN -86400 AND 30 * 86400
    """
    result = in_three_runs(run_job, "food_orders", "order_items", second_run=crash)
    assert_results_equal(result, run_sql(sql, messy))


def test_joins_line_to_order_in_adjacent_time_partition(spark, feed, output, deliver):
    month = 30 * 86_400
    timestamps = [
        -(2**62),
        -month - 1,
        -1,
        month - 1,
        512 * month - 1,
        512 * month,
        2**62,
    ]
    orders = [{"id": ts, "created": ts} for ts in timestamps]
    lines = [
        {"order_id": ts, "created": ts + gap}
        for ts in timestamps
        for gap in (-86_400, month)
    ]
    deliver("food_orders", make_arrow_table("food_orders", orders))
    deliver("order_items", make_arrow_table("order_items", []))
    assert order_lines.stream_order_lines(spark, feed, output).isEmpty()
    deliver("order_items", make_arrow_table("order_items", [{}]))
    deliver("order_items", make_arrow_table("order_items", lines))
    joined_rows = (
        order_lines.stream_order_lines(spark, feed, output).select("order_id").collect()
    )
    assert sorted(row.order_id for row in joined_rows) == sorted(timestamps * 2)


@pytest.fixture
def match(spark, feed, output, deliver):
    """Return a function that joins new (order id, time) rows and counts all matches so far by id."""

    def run(orders, lines, **bounds):
        for table, key, rows in ("food_orders", "id", orders), (
            "order_items",
            "order_id",
            lines,
        ):
            deliver(
                table,
                make_arrow_table(table, [{key: n, "created": ts} for n, ts in rows]),
            )
        joined_df = order_lines.stream_order_lines(spark, feed, output, **bounds)
        return Counter(row.order_id for row in joined_df.select("order_id").collect())

    return run


def test_join_prunes_state_partitions_by_time_range_for_each_side(match, monkeypatch):
    original_append = AppendOnlyTable.append
    scanned_files = []

    def append_spy(self, batch_id, build_df):
        df = build_df()
        scanned_files.extend(file for file in df.inputFiles() if "/arrivals/" in file)
        original_append(self, batch_id, lambda: df)

    monkeypatch.setattr(AppendOnlyTable, "append", append_spy)
    monthly_rows = [(n, (30 * n + 15) * 86_400) for n in range(9)]
    match(orders=monthly_rows, lines=monthly_rows)
    assert match(orders=[monthly_rows[6]], lines=[monthly_rows[2]]) == Counter(
        [*range(9), 2, 6]
    )
    assert {Path(f).parent.name for f in scanned_files} == {
        f"partition={n}" for n in (1, 2, 6, 7)
    }


def test_stored_orders_and_lines_are_not_interleaved(match, output):
    match(orders=[(1, 0), (3, 0)], lines=[(2, 0), (4, 0)])
    (file,) = Path(output, "arrivals").rglob("*.parquet")
    assert pq.ParquetFile(file).read()["order_id"].to_pylist() == [2, 4, 1, 3]


def test_duplicate_keys_fan_out_and_nulls_never_match_across_batches(match):
    null_rows = [(None, 0), (1, None), (2, None)]
    assert (
        match(orders=[(1, 0), (1, 0), *null_rows], lines=[(2, 0), (2, 0), *null_rows])
        == {}
    )
    assert match(orders=[], lines=[]) == {}
    rows = [(1, 0), (2, 0), *null_rows]
    assert match(orders=rows, lines=rows) == {1: 3, 2: 3}


@pytest.mark.parametrize("before, after", [(1, 30), (30, 30), (-2, 5)])
def test_joins_late_rows_from_either_side_at_interval_bounds(match, before, after):
    day = 86_400
    bounds = {"days_before": before, "days_after": after}
    gaps = [-before * day - 1, -before * day, 0, after * day, after * day + 1]
    ts_pairs = [
        (ts, ts + gap) for ts in (-1, 45 * day, 60 * day - 1, 60 * day) for gap in gaps
    ]
    ts_pairs += [
        (2**63 - after * day, 2**63 - 1),
        (-(2**63), -(2**63) + after * day - 1),
    ]
    orders, lines = (list(enumerate(side)) for side in zip(*ts_pairs, *ts_pairs))
    match(orders[: len(ts_pairs)], lines[len(ts_pairs) :], **bounds)
    actual = match(orders[len(ts_pairs) :], lines[: len(ts_pairs)], **bounds)
    in_range = [
        -before * day <= line - order <= after * day for order, line in ts_pairs * 2
    ]
    assert actual == {n: 1 for n, is_match in enumerate(in_range) if is_match}


def test_item_popularity(spark, messy, feed, output, in_three_runs, crash):
    def run_job():
        return purchases.stream_item_popularity(spark, feed, output)

    result = in_three_runs(run_job, "user_events", second_run=crash)
    assert_results_equal(result, run_sql(customers_sql.ITEM_SALES, messy))


def test_user_activity(spark, messy, feed, output, in_three_runs, crash):
    def run_job():
        return purchases.stream_user_activity(spark, feed, output)

    result = in_three_runs(run_job, "user_events", second_run=crash)
    expected = run_sql(
        f"FROM ({customers_sql.RECENT_USER_ACTIVITY}) WHERE data_available", messy
    )
    assert_results_equal(result, expected.select(range(6)))
    with pytest.raises(ValueError, match="was built with .*2024-12-12"):
        purchases.stream_user_activity(spark, feed, output, days_back=7)


def test_user_activity_batch_writes_one_file_per_bucket(spark, feed, output, deliver):
    events = [make_purchase(f"user {n}", 1, time="2025-01-01") for n in range(200)]
    deliver("user_events", make_arrow_table("user_events", events))
    result = purchases.stream_user_activity(spark, feed, output)
    files_per_bucket = Counter(Path(file).parent for file in result.inputFiles())
    assert result.count() == 200
    assert len(files_per_bucket) > 1 and set(files_per_bucket.values()) == {1}


@pytest.mark.parametrize("earlier_layout", [{}, {"buckets": 3}])
def test_user_activity_keeps_bucket_count_when_shuffle_partitions_change(
    spark, feed, output, deliver, configure, earlier_layout
):
    if earlier_layout:
        pin_settings(spark, f"{output}/table/layout", **earlier_layout)
    users = ["", " ", *"abcdefgh"]
    rows = [
        (1, "2025-01-01"),
        (1, "2025-01-01"),
        (None, "2025-01-02"),
        (2, None),
        (3, "n/a"),
    ]
    events = [
        make_purchase(user, item, time=ts)
        for user in [*users, None]
        for item, ts in rows
    ]
    for num_partitions, batch_events in (4, []), (4, events), (7, events):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        deliver("user_events", make_arrow_table("user_events", batch_events))
        result = purchases.stream_user_activity(spark, feed, output)

    expected = sorted((user, 1, 6) for user in users)
    matched_df = KeyedTable(spark, f"{output}/table", ["user_id"]).find(
        result.select("user_id")
    )
    assert sorted(row[:3] for row in result.collect()) == expected
    assert sorted(row[:3] for row in matched_df.collect()) == expected
    buckets = {Path(file).parent.name for file in result.inputFiles()}
    assert buckets <= {
        f"partition={n}" for n in range(earlier_layout.get("buckets", 4))
    }


def test_sliding_window_expires_old_purchases(spark, feed, output, deliver, crash):
    def deliver_purchases(*rows):
        events = [make_purchase(user, item, time=ts) for user, item, ts in rows]
        deliver("user_events", make_arrow_table("user_events", events))

    def run_job(as_of):
        df = purchases.stream_user_activity(
            spark, feed, output, as_of, days_back=10, moving=True
        )
        return {row[0]: row[1:3] for row in df.collect()}

    deliver_purchases(
        ("a", 1, "2025-01-01"),
        ("a", 2, "2025-01-20"),
        ("b", 1, "2025-01-02"),
        ("c", 1, "n/a"),
    )
    assert run_job(datetime(2025, 1, 11)) == {"a": (2, 2), "b": (1, 1)}
    deliver_purchases(
        ("a", 2, "2025-01-25"), ("b", 1, "2025-01-19 23:59:59"), ("d", 1, "9999-01-01")
    )
    crash(lambda: run_job(datetime(2025, 1, 30)))
    assert run_job(datetime(2025, 1, 30)) == {"a": (1, 2), "d": (1, 1)}

    wall_clock_window = RecentPurchases(spark, output, 10)
    assert wall_clock_window._rows.read().count() == 3
    assert set(index_by_key(wall_clock_window.summaries(), "user_id")) == {"d"}
    with pytest.raises(ValueError, match="has moved on"):
        run_job(datetime(2025, 1, 11))
    with pytest.raises(ValueError, match="was built with"):
        purchases.stream_user_activity(spark, feed, output, days_back=10)


def test_sliding_window_matches_current_demand_at_final_as_of_time(
    spark, messy, feed, output, in_three_runs, crash
):
    run_times = iter(
        [datetime(2024, 10, 1), datetime(2024, 12, 1), datetime(2025, 1, 11, 12)]
    )

    def run_job():
        return demand.stream_current_demand(
            spark, messy, feed, output, next(run_times), moving=True
        )

    current_sql = demand_sql.CURRENT_WEEKLY_DEMAND
    sql = f"SELECT * EXCLUDE data_available FROM ({current_sql}) WHERE data_available"
    assert_results_equal(
        in_three_runs(run_job, "order_items", second_run=crash), run_sql(sql, messy)
    )


def test_forecast_requests_are_processed_exactly_once(
    spark, messy, feed, output, in_three_runs, tmp_path
):
    store = str(tmp_path / "store")
    forecast_training.train_forecast_models(spark, messy, store)

    def run_job():
        return responses.stream_forecast_responses(spark, messy, feed, store, output)

    result = in_three_runs(run_job, "forecast_requests")
    report = forecast_serving.forecast_report(spark, messy, store=store)
    assert_results_equal(result, report.select(*result.columns))


def test_recommendation_requests_are_processed_exactly_once(
    spark, messy, feed, output, in_three_runs, tmp_path
):
    store = str(tmp_path / "store")
    recommendations.train_recommender(spark, messy, store)

    def run_job():
        return responses.stream_recommendation_responses(
            spark, messy, feed, store, output
        )

    result = in_three_runs(run_job, "recommendation_requests")
    report = recommendations.recommendation_report(
        spark, messy, store=store
    ).withColumns(
        {
            "item_ids": F.expr("transform(predictions, dish -> bigint(dish.item_id))"),
            "titles": F.expr("transform(predictions, dish -> dish.title)"),
        }
    )
    assert_results_equal(result, report.select(*result.columns))


def test_each_batch_reads_latest_demand_when_as_of_is_none(
    spark, feed, deliver, tmp_path, monkeypatch
):
    tables = order_tables({(4, 1): [2] * 20})
    today = to_epoch_seconds(f"{date.today()}")
    source = write_tables(tmp_path / "source", **tables)
    original_append = responses.AppendOnlyTable.append

    def append_then_add_order(*args):
        original_append(*args)
        tables["food_orders"].append({"id": -1, "created": today, "place_id": 4})
        tables["order_items"].append(
            {"order_id": -1, "item_id": 1, "status": "Fulfilled"}
        )
        write_tables(tmp_path / "source", **tables)

    monkeypatch.setattr(responses.AppendOnlyTable, "append", append_then_add_order)
    for request_id in 1, 2:
        request = {"request_id": request_id, "place_id": 4, "item_id": 1}
        deliver("forecast_requests", make_arrow_table("forecast_requests", [request]))
    result = responses.stream_forecast_responses(spark, source, feed, as_of=None)
    assert sorted(row.current_weekly_orders for row in result.collect()) == [0, 1]


def test_live_responses_are_point_in_time_correct(
    spark, feed, output, deliver, crash, tmp_path
):
    history = order_tables({(4, 1): [2] * 20}) | {
        "user_events": [make_purchase("u", 7)]
    }
    source = write_tables(tmp_path / "source", **history)
    forecast_training.train_forecast_models(spark, source, f"{tmp_path}/models")
    recommendations.train_recommender(spark, source, f"{tmp_path}/dishes")

    def run_job():
        return stream_live_answers(
            spark, feed, f"{tmp_path}/models", f"{tmp_path}/dishes", output
        )

    def deliver_batch(requests, orders=(), lines=(), events=()):
        request_rows = [
            {
                "request_id": n,
                "received": datetime.fromtimestamp(to_epoch_seconds(ts), timezone.utc),
            }
            | {"place_id": 4, "item_id": 1, "steps": 1, "customer_id": "u"}
            for n, ts in requests.items()
        ]
        orders = [
            {"id": n, "created": to_epoch_seconds(ts), "place_id": 4}
            for n, ts in orders
        ]
        lines = [
            {
                "order_id": n,
                "created": ts and to_epoch_seconds(ts),
                "item_id": 1,
                "status": "Fulfilled",
            }
            for n, ts in lines
        ]
        for table, rows in zip(
            STREAMS, (request_rows, request_rows, orders, lines, list(events))
        ):
            deliver(table, make_arrow_table(table, rows))

    deliver_batch(
        {1: "2024-03-05 12:00", 2: "2024-03-06"},
        orders=[(1, "2024-03-05")],
        lines=[(1, "2024-03-05"), (1, None), (1, "2024-03-06"), (2, "2024-03-06")],
        events=[
            make_purchase("u", 7, 1, time="2024-03-01"),
            make_purchase("u", 7, 10, time="2024-03-06"),
        ],
    )
    crash(run_job)
    deliver_batch(
        {3: "2024-03-31", 4: "2024-03-31 00:00:01"}, orders=[(2, "2024-03-07")]
    )
    run_job()
    deliver_batch(
        {5: "2024-09-01"}, events=[make_purchase("u", 7, 100, time="2024-03-02")]
    )
    actual = index_by_key(run_job(), "service", "request_id")

    assert len(actual) == 10
    assert [actual["forecast", n]["current_weekly_orders"] for n in range(1, 6)] == [
        2,
        3,
        4,
        4,
        0,
    ]
    quantities = [actual["recommendation", n]["total_quantity"] for n in range(1, 6)]
    assert quantities == [1, 11, 11, 10, None]
    assert actual["forecast", 5]["dates"] == [date(2024, 9, 1) + timedelta(weeks=1)]
    assert actual["recommendation", 5]["item_ids"] == [7]
    for state_table in "orders", "events":
        assert (
            '"pieces": {}'
            in max(Path(output, state_table).glob("*/_contents.json")).read_text()
        )


def test_reads_requests_from_json_lines(spark, tmp_path):
    # Synthetic requests; the last two are deliberately malformed.
    lines = [
        '{"request_id": 1, "place_id": 4, "item_id": 1}',
        '{"request_id": 2, "place_id": 4, "item_id": 1, "steps": 1}',
        '{"request_id": 3, "place_id": "four", "item_id": 1}',
        "not json",
    ]
    (tmp_path / "forecast_requests").mkdir()
    (tmp_path / "forecast_requests" / "first.json").write_text("\n".join(lines))
    source = write_tables(tmp_path / "source", **order_tables({(4, 1): [2] * 20}))
    feed = Feed(str(tmp_path), file_format="json")
    actual = index_by_key(
        responses.stream_forecast_responses(spark, source, feed), "request_id"
    )
    assert {
        key: (row["status"], row["predictions"]) for key, row in actual.items()
    } == {
        1: ("ok", [2] * 12),
        2: ("ok", [2]),
        3: ("invalid_request", None),
        None: ("invalid_request", None),
    }


def test_feed_missing_required_column_raises(spark, feed, deliver):
    deliver("user_events", make_arrow_table("user_events", []).drop("quantity"))
    with pytest.raises(MissingColumnError, match="quantity"):
        purchases.stream_item_popularity(spark, feed)


def test_forecasts_refresh_on_week_close_and_late_lines(
    spark, feed, output, deliver, crash, tmp_path
):
    counts = {
        1: [1 + week * 7 % 5 for week in range(30)],
        2: [1 + week % 3 for week in range(30)],
    }
    tables = order_tables({(1, item): series for item, series in counts.items()})
    for order_id, day in (-1, "2099-01-01"), (-2, "2098-01-01"):
        tables["food_orders"].append(
            {"id": order_id, "created": to_epoch_seconds(day), "place_id": 1}
        )
    source = write_tables(tmp_path / "source", **tables)
    lines = tables["order_items"]

    def run_job():
        return stream_forecast_refresh(spark, source, feed, output, 3, 4)

    def deliver_lines(rows):
        deliver("order_items", make_arrow_table("order_items", rows))

    def get_lines_between(start, end):
        return [
            line
            for line in lines
            if to_epoch_seconds(start) <= line["created"] <= to_epoch_seconds(end)
        ]

    deliver_lines(get_lines_between("2000-01-01", "2024-12-02"))
    run_job()
    late_line = min(lines, key=lambda line: (line["item_id"], line["created"]))
    deliver_lines(
        [late_line, {"order_id": -1, "item_id": 2}, {"order_id": -2, "item_id": 2}]
    )
    crash(run_job)
    deliver_lines(get_lines_between("2024-12-09", "2024-12-09"))
    run_job()
    deliver_lines(get_lines_between("2024-12-16", "2025-01-06"))
    forecasts = index_by_key(run_job(), "item_id", "revision")

    first_week = date(2024, 11, 25)
    next_week = date(2024, 12, 2)
    last_week = date(2024, 12, 30)
    revision_history = {
        key: (row["reason"], row["closed_week"], row["fitted_week"])
        for key, row in forecasts.items()
    }
    assert revision_history == {
        (1, 1): ("first_issue", first_week, first_week),
        (1, 2): ("late_lines", first_week, first_week),
        (1, 3): ("week_closed", next_week, first_week),
        (1, 4): ("week_closed", last_week, last_week),
        (2, 1): ("first_issue", first_week, first_week),
        (2, 2): ("week_closed", next_week, first_week),
        (2, 3): ("week_closed", last_week, last_week),
    }
    assert (
        forecasts[1, 1]["ar"]
        == forecasts[1, 2]["ar"]
        == forecasts[1, 3]["ar"]
        != forecasts[1, 4]["ar"]
    )
    for (item, revision), row in forecasts.items():
        observed = np.array(counts[item][: row["training_data_points"]], float)
        observed[0] += item == 1 and revision > 1
        expected = brute_force.forecast(observed, row["ar"], row["ma"], 3).clip(0)
        assert row["lines_counted"] == observed.sum()
        assert row["predictions"] == pytest.approx(expected, abs=0.00501)


def test_forecasts_are_revised_when_pending_line_matches_late_order(
    spark, feed, output, deliver, tmp_path
):
    tables = order_tables({(1, 1): [1 + week % 3 for week in range(22)]})
    source = write_tables(tmp_path / "source", **tables)
    pending_line = {"order_id": -1, "item_id": 1}
    deliver(
        "order_items",
        make_arrow_table("order_items", [*tables["order_items"], pending_line]),
    )
    stream_forecast_refresh(spark, source, feed, output)
    tables["food_orders"].append(
        {"id": -1, "created": to_epoch_seconds("2024-12-03"), "place_id": 1}
    )
    write_tables(tmp_path / "source", **tables)
    deliver("order_items", make_arrow_table("order_items", [{}]))
    first, second = (
        stream_forecast_refresh(spark, source, feed, output).sort("revision").collect()
    )
    assert (second.reason, second.lines_counted) == (
        "late_lines",
        first.lines_counted + 1,
    )


def test_segments_update_on_new_purchases(
    spark, messy, feed, output, deliver, crash, tmp_path
):
    store = str(tmp_path / "store")
    bulk_purchases = [
        make_purchase(f"c{20 + item_id}", item_id, 200) for item_id in range(10)
    ]
    batches = [
        [
            make_purchase("c1", 9, 6),
            make_purchase("fresh", 1, area="new"),
            make_purchase(None, 1),
        ],
        [make_purchase("c1", 12, 9), make_purchase("c2", 404), *bulk_purchases],
    ]

    def run_job():
        return stream_segment_updates(spark, messy, feed, store, output)

    deliver("user_events", make_arrow_table("user_events", batches[0]))
    crash(run_job)
    deliver("user_events", make_arrow_table("user_events", batches[1]))
    result = run_job().toPandas().set_index("user_id").sort_index()

    stored_df = (
        RecommenderStore(spark, store)
        .load(SEGMENT_COMPONENTS)
        .components["user_clusters"]
    )
    trained_clusters = stored_df.toPandas().set_index("user_id")["cluster"].sort_index()
    history = brute_force.clean_events(messy)
    features = brute_force.z_scores(history)
    trained_centroids = features.groupby(trained_clusters).mean()
    clusters = (
        brute_force.squared_distances(features, trained_centroids)
        .idxmin(axis=1)
        .to_dict()
    )
    events = pq.read_table(f"{messy}/user_events.parquet").to_pylist()
    for batch_id, batch in enumerate(batches):
        centroids = features.groupby(clusters).mean()
        events += batch
        snapshot_path = write_tables(tmp_path / f"after{batch_id}", user_events=events)
        features = brute_force.z_scores(
            brute_force.clean_events(snapshot_path), training=history
        )
        buyers = features.loc[list({row["visitorid"] for row in batch} - {None})]
        clusters |= (
            brute_force.squared_distances(buyers, centroids).idxmin(axis=1).to_dict()
        )

    assert result["cluster"].to_dict() == clusters
    assert result["trained_cluster"].dropna().to_dict() == trained_clusters.to_dict()
    assert any(
        clusters[row["visitorid"]] != trained_clusters[row["visitorid"]]
        for row in bulk_purchases
    )
    assert list(result.loc[["c4", "fresh", "c1"], "last_batch"]) == [0, 1, 2]
    shifts = ((features.groupby(clusters).mean() - trained_centroids) ** 2).sum(
        axis=1
    ) ** 0.5
    cluster_sizes = Counter(clusters.values())
    for row in result.itertuples():
        assert row.segment_size == cluster_sizes[row.cluster]
        assert row.centre_shift == pytest.approx(shifts[row.cluster], abs=1e-9)
