"""Test column expressions against manually computed values."""

import math
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from larder.functions import measures, times
from tests.comparing import records
from tests.made_up import to_epoch_seconds


def evaluate_expression(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in records(df.select(expression(df.value).alias("result")))
    ]


def test_monday_and_sunday_weeks_match_python_datetime(spark):
    days = [
        date(1968, 12, 20) + timedelta(days=offset) for offset in range(0, 23_000, 3)
    ]
    end_of_day_epochs = [to_epoch_seconds(f"{day}T23:59:59") for day in days]
    assert evaluate_expression(spark, "long", end_of_day_epochs, times.day_of) == days
    assert evaluate_expression(spark, "date", days, times.week_starting) == [
        day - timedelta(days=day.weekday()) for day in days
    ]
    assert evaluate_expression(
        spark, "date", days, lambda day: times.week_label(times.sunday_week(day))
    ) == [f"{day:%Y-W%U}" for day in days]


def test_out_of_range_epochs_return_null(spark):
    for convert in (times.from_epoch, times.day_of):
        assert (
            evaluate_expression(spark, "long", [2**63 - 1, -(2**63), None], convert)
            == [None] * 3
        )


def test_timestamp_strings_parse_as_utc_unless_offset_is_given(spark):
    expected = {
        "2024-05-01T18:30:00Z": datetime(2024, 5, 1, 18, 30),
        "2024-05-01T18:30:00.250Z": datetime(2024, 5, 1, 18, 30, 0, 250_000),
        "2024-05-01T20:30:00+02:00": datetime(2024, 5, 1, 18, 30),
        "2024-05-01T13:30:00-0500": datetime(2024, 5, 1, 18, 30),
        "2024-05-01T20:30+02": datetime(2024, 5, 1, 18, 30),
        "2024-05-01T18:30": datetime(2024, 5, 1, 18, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-05-01": datetime(2024, 5, 1),
        **dict.fromkeys([None, "", "n/a", "now", "12:30", "2024", "2024-05-01\n"]),
        **dict.fromkeys(
            ["0000-00-00 00:00:00", "2023-02-30T08:15:00Z", "2024-05-01T25:00:00Z"]
        ),
    }
    assert evaluate_expression(spark, "string", expected, times.parse_instant) == list(
        expected.values()
    )


def test_string_prefilter_keeps_cutoff_timestamp_with_earlier_local_date(spark):
    cutoff = datetime(2024, 5, 2, 0, 30, tzinfo=timezone.utc)
    timestamps = ["2024-05-01T12:30:00-12:00", "2024-04-30T23:00:00Z"]
    matches = evaluate_expression(
        spark, "string", timestamps, lambda col: times.may_be_since(col, cutoff)
    )
    assert matches == [True, False]


def test_time_of_day_changes_at_5_12_and_18_utc(spark):
    labels_by_hour = {
        0: "Night",
        4: "Night",
        5: "Morning",
        11: "Morning",
        12: "Afternoon",
    }
    labels_by_hour |= {17: "Afternoon", 18: "Evening", 23: "Evening"}
    expected = {
        f"2024-01-01 {hour:02d}:59:59": label for hour, label in labels_by_hour.items()
    }
    expected |= {
        "2024-01-01T06:30:00+02:00": "Night",
        "junk": "Unknown",
        None: "Unknown",
    }
    labels = evaluate_expression(
        spark,
        "string",
        expected,
        lambda col: times.time_of_day(times.parse_instant(col)),
    )
    assert labels == list(expected.values())


def test_invalid_or_non_finite_features_become_zero(spark):
    raw_values = ["x", None, "NaN", "Infinity", "-Infinity", "2.5"]
    assert evaluate_expression(
        spark, "string", raw_values, measures.finite_or_zero
    ) == [0, 0, 0, 0, 0, 2.5]


def test_predictions_are_rounded_and_non_negative(spark):
    raw_forecasts = [-1.2, 3.456, math.nan, 4.5]
    assert evaluate_expression(
        spark, "double", raw_forecasts, measures.as_prediction
    ) == [0, 3.46, 0, 4.5]


def test_equal_popularity_scores_tie_exactly(spark):
    def compute_score(step):
        return measures.popularity_score(1_000 - 3 * step, 1 + 7 * step)

    assert set(evaluate_expression(spark, "long", range(100), compute_score)) == {700.3}


def test_money_sum_is_independent_of_row_order(spark):
    rng = random.Random(1)
    amounts = [rng.randrange(1, 9_999) / 100 for _ in range(5_000)]
    rows = [
        (trial, amount) for trial in range(8) for amount in rng.sample(amounts, 5_000)
    ]
    grouped = spark.createDataFrame(rows, "order int, amount double").groupBy("order")
    totals_df = grouped.agg(measures.money_sum(F.col("amount")).alias("total"))
    assert {row.total for row in totals_df.collect()} == {math.fsum(amounts)}
