"""Tests for the CLI and for batch jobs on empty input tables."""

import inspect
from datetime import date

import pyarrow.parquet as pq
import pytest

from larder import cli
from larder.sources.versions import read_published
from tests.comparing import to_sorted_tuples
from tests.made_up import make_arrow_table, make_purchase
from tests.test_sql_agreement import SQL_BY_TRANSFORM


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_trains_models_then_serves_forecasts_from_store(spark, messy, tmp_path, capsys):
    store_path, output_path, requests_path = (
        str(tmp_path / name) for name in ("store", "output", "requests")
    )
    request = {"request_id": 1, "place_id": 4, "item_id": 1, "steps": 2}
    pq.write_table(make_arrow_table("forecast_requests", [request]), requests_path)
    common_args = [
        "--source",
        messy,
        "--store",
        store_path,
        "--as-of",
        "2025-01-07T23:30:00-02:00",
    ]

    cli.main(["train_forecast_models", *common_args, "--min-nonzero-weeks", "110"])
    assert "4_1" in capsys.readouterr().out
    cli.main(
        [
            "forecast_report",
            *common_args,
            "--requests",
            requests_path,
            "--output",
            output_path,
        ]
    )
    (response,) = read_published(spark, output_path).collect()
    assert (response.predictions, response.percentage_change) == ([2, 2], 0)
    assert [str(day) for day in response.dates] == ["2025-01-15", "2025-01-22"]


def test_streaming_job_runs_from_cli(spark, tmp_path):
    (tmp_path / "user_events").mkdir()
    events = make_arrow_table(
        "user_events", [make_purchase("a", 7, 2), make_purchase("a", 7)]
    )
    pq.write_table(events, tmp_path / "user_events" / "first.parquet")
    options = cli.build_parser().parse_args(
        ["stream_item_popularity", "--feed", str(tmp_path)]
    )
    assert to_sorted_tuples(cli.run(spark, options)) == [(7, 3, 1, 2.4)]


def test_rerunning_command_resumes_stream_with_lookback_window(spark, tmp_path):
    (tmp_path / "user_events").mkdir()
    command = [
        "stream_user_activity",
        "--feed",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    for run in 1, 2:
        events = [
            make_purchase("a", 7, time=f"{date.today()}"),
            make_purchase("a", 8, time="2001-01-01"),
        ]
        events_path = tmp_path / "user_events" / f"{run}.parquet"
        pq.write_table(make_arrow_table("user_events", events), events_path)
        assert (
            cli.run(spark, cli.build_parser().parse_args(command))
            .first()
            .total_quantity
            == run
        )


BATCH_JOBS_WITHOUT_SQL = [
    job
    for job in cli.discover_jobs().values()
    if inspect.getmodule(job).__package__ == "larder.plans"
    and job not in SQL_BY_TRANSFORM
]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", BATCH_JOBS_WITHOUT_SQL)
def test_batch_job_handles_empty_input(runs, job, tables):
    empty_health_report = [(0, 0, 0, 0, None, None)]
    assert to_sorted_tuples(runs[job, tables].result()) == (
        empty_health_report if "health" in job.__name__ else []
    )
